"""Exact Jaccard similarity self-join on word shingles, using vertical partitioning.

Based on Rong et al., "Fast and Scalable Distributed Set Similarity Joins for Big Data Analytics"
(2017). The shingle hash space is range-partitioned into fragments, which splits each set into
segments. A pair's overlap is computed per fragment, and the partial overlaps are summed.

Candidate pairs are pruned in three ways, none of which causes false negatives:

* Documents with identical sets are represented by the one with the smallest id.
* Prefix and positional filtering: matching sets must share one of their rarest shingles, early
  enough in both to still reach the required overlap (Xiao et al., "Efficient Similarity Joins for
  Near Duplicate Detection", 2008).
* When finding groups, documents that share a rare shingle are first compared with a leader, the
  most typical of them. Documents connected through a leader are not compared with each other, so
  the cost of a near-duplicate cluster is linear in its size.

Shingles are compared by their 64-bit hashes.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tillhouse.llm import shingles
from tillhouse.llm.documents import select_id_and_text, deduplicate_by_id
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import filter_by_keys, lookup
from tillhouse.runtime import materialize

# Approximate block size for comparing documents that share a shingle.
BLOCK_DOCUMENTS = 2048


@dataclass(frozen=True)
class SimilarityConfig:
    """Two documents match if ``100 * intersection >= percent * union`` for their shingle sets.

    :param fragments: number of partitions of the shingle hash space. Does not affect the result.
    """

    shingle_words: int = 5
    percent: int = 80
    fragments: int = 4

    def __post_init__(self) -> None:
        if min(self.shingle_words, self.fragments) < 1 or not 0 < self.percent <= 100:
            raise ValueError(f"{self} needs positive numbers, and at most 100 percent")


def find_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each ``doc_id`` with its ``n_shingles`` and ``component_id``.

    ``component_id`` is the smallest id in the document's connected component of matches.

    A text that is null or has no words has no shingles and matches nothing. Rows are deduplicated
    by id, as in ``deduplicate_by_id``. A row with a null id matches nothing and has a null
    component. Other columns are ignored, and empty input returns no rows.
    """
    return _assign_components(
        _Corpus.of(deduplicate_by_id(select_id_and_text(docs)), similarity)
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the full row with the smallest id in each group from ``find_duplicate_groups``."""
    docs = deduplicate_by_id(docs)
    groups = _assign_components(_Corpus.of(select_id_and_text(docs), similarity))
    duplicate_ids = groups.filter(col("doc_id") != col("component_id")).select("doc_id")
    return filter_by_keys(
        docs, materialize(duplicate_ids, "duplicates"), "doc_id", "left_anti"
    )


def find_similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return all matching pairs of distinct sets, and the ``representative`` of each ``doc_id``.

    Each pair has two representatives (``one`` < ``other``), their ``overlap`` and their
    ``jaccard``. Edge cases are handled as in ``find_duplicate_groups``. The number of pairs is
    quadratic in the size of a near-duplicate cluster, so prefer that function if groups suffice.
    """
    corpus = _Corpus.of(deduplicate_by_id(select_id_and_text(docs)), similarity)
    matches = corpus.links(
        _cross_label_candidate_pairs(corpus.prefixes.withColumn("label", col("doc_id")))
    )
    return matches.select("one", "other", "overlap", "jaccard"), corpus.members


@dataclass(frozen=True)
class _Corpus:
    """Materialized intermediate tables for the similarity join."""

    similarity: SimilarityConfig
    members: DataFrame
    prefixes: DataFrame
    segments: DataFrame

    @classmethod
    def of(cls, texts: DataFrame, similarity: SimilarityConfig) -> "_Corpus":
        shingle_words = similarity.shingle_words
        members = _assign_representatives(
            materialize(shingles.summarize_shingle_sets(texts, shingle_words), "sets")
        )
        is_duplicate = col("doc_id") != col("representative")
        sizes = members.filter(~is_duplicate).select(
            "doc_id", col("n_shingles").alias("size")
        )
        texts_with_id = texts.filter(col("doc_id").isNotNull())
        shared_shingles = shingles.find_shared_shingles(
            filter_by_keys(
                texts_with_id, members.filter(is_duplicate), "doc_id", "left_anti"
            ),
            shingle_words,
            total=sizes.agg(F.sum("size")).first()[0] or 0,
        )
        candidate_sets = materialize(
            _build_prefixes(shared_shingles, sizes, similarity.percent), "prefixes"
        )
        candidate_texts = filter_by_keys(texts, candidate_sets, "doc_id")
        segments = shingles.split_shingle_sets(
            candidate_texts, shingle_words, similarity.fragments
        )
        prefixes = _explode_prefixes(candidate_sets, similarity.percent)
        return cls(similarity, members, prefixes, materialize(segments, "segments"))

    def links(self, candidates: DataFrame) -> DataFrame:
        """Return the candidate pairs that meet the similarity threshold.

        ``candidates`` has the ids ``one`` and ``other``, and the sum of their set sizes as ``sizes``.
        """
        pairs = materialize(candidates.distinct(), "pairs")
        candidate_ids = pairs.select(explode(array("one", "other")).alias("doc_id"))
        segments = filter_by_keys(self.segments, candidate_ids, "doc_id")

        def segment_key(id_column: str) -> Column:
            return struct(col(id_column).alias("doc_id"), "fragment").alias("segment")

        fragment_ids = explode(sequence(lit(0), lit(self.similarity.fragments - 1)))
        pair_segments = pair_fragments = pairs.withColumn("fragment", fragment_ids)
        for side, opposite_side in (("other", "one"), ("one", "other")):
            pair_segments = lookup(
                pair_segments.withColumn("segment", segment_key(side)),
                segments.select(
                    segment_key("doc_id"), col("shingles").alias(f"in_{side}")
                ),
                "segment",
                spread_by=opposite_side,
                how="inner",
                sample_from=pair_fragments.select(segment_key(side)),
            )
        partial_overlap = F.size(array_intersect("in_one", "in_other"))
        overlap = col("overlap")
        union = col("sizes") - col("overlap")
        return (
            pair_segments.groupBy(*pairs.columns)
            .agg(F.sum(partial_overlap).alias("overlap"))
            .filter(100 * overlap >= self.similarity.percent * union)
            .withColumn("jaccard", overlap / union)
        )


def _assign_components(corpus: _Corpus) -> DataFrame:
    leader_edges = materialize(
        corpus.links(_leader_candidate_pairs(corpus.prefixes)), "links"
    )
    labels = leader_edges.groupBy(col("other").alias("doc_id")).agg(
        F.min(struct("leader_rarity", "one"))["one"].alias("label")
    )
    labelled_prefixes = corpus.prefixes.join(labels, "doc_id", "left").withColumn(
        "label", coalesce("label", "doc_id")
    )
    cross_label_edges = corpus.links(_cross_label_candidate_pairs(labelled_prefixes))
    edges = leader_edges.select("one", "other").union(
        cross_label_edges.select("one", "other")
    )
    roots = connected_components(edges, "one", "other").toDF("representative", "root")
    return lookup(corpus.members, roots, "representative", spread_by="doc_id").select(
        "doc_id", "n_shingles", coalesce("root", "representative").alias("component_id")
    )


def _assign_representatives(shingle_sets: DataFrame) -> DataFrame:
    """Map each document to the smallest id with the same set, or to itself if it cannot match."""
    min_ids = shingle_sets.groupBy("digest").agg(F.min("doc_id").alias("first"))
    can_match = col("doc_id").isNotNull() & (col("n_shingles") > 0)
    representative = when(can_match, col("first")).otherwise(col("doc_id"))
    members = lookup(shingle_sets, min_ids, "digest", spread_by="doc_id")
    return materialize(
        members.select("doc_id", "n_shingles", representative.alias("representative")),
        "members",
    )


def _build_prefixes(
    shared_shingles: DataFrame, sizes: DataFrame, percent: int
) -> DataFrame:
    """Build the ``prefix`` of each set that has enough shared shingles to reach the threshold.

    Any matching set must contain a shingle from this prefix. Lower ``rarity`` means a more
    typical set.
    """
    set_stats = (
        shared_shingles.repartition("doc_id")
        .groupBy("doc_id")
        .agg(
            collect_list("rank").alias("ranks"),
            count("*").alias("shared"),
            F.sum(1 / shingles.estimate_document_frequency(col("rank"))).alias(
                "shared_rarity"
            ),
        )
    )
    size = col("size")
    shared_count = col("shared")
    overlap_slack = shared_count - ceil(size * percent / 100)
    return (
        set_stats.join(sizes, "doc_id")
        .filter(overlap_slack >= 0)
        .select(
            "doc_id",
            "size",
            "shared",
            ((size - shared_count + col("shared_rarity")) / size).alias("rarity"),
            F.slice(sort_array("ranks"), 1, (overlap_slack + 1).cast("int")).alias(
                "prefix"
            ),
        )
    )


def _explode_prefixes(candidate_sets: DataFrame, percent: int) -> DataFrame:
    """Explode prefixes into one row per set and shingle ``rank``.

    ``reach`` is the maximum size of a matching set if this is the rarest shingle the pair shares.
    """
    entries = candidate_sets.select("*", posexplode("prefix").alias("position", "rank"))
    max_overlap = col("shared") - col("position")
    max_partner_size = floor(max_overlap * (100 + percent) / percent) - col("size")
    return entries.select(
        "rank", "doc_id", "size", "rarity", max_partner_size.alias("reach")
    )


def _passes_positional_filter(partner: Column) -> Column:
    return (partner["size"] <= col("reach")) & (col("size") <= partner["reach"])


def _leader_candidate_pairs(prefixes: DataFrame) -> DataFrame:
    """Pair each set (``other``) with the leader (lowest-rarity set) of each shingle in its prefix."""
    leaders = prefixes.groupBy("rank").agg(
        F.min(struct("rarity", "doc_id", "size", "reach")).alias("leader")
    )
    leader = col("leader")
    return (
        lookup(prefixes, leaders, "rank", spread_by="doc_id", how="inner")
        .filter((leader["doc_id"] != col("doc_id")) & _passes_positional_filter(leader))
        .select(
            leader["doc_id"].alias("one"),
            col("doc_id").alias("other"),
            (leader["size"] + col("size")).alias("sizes"),
            leader["rarity"].alias("leader_rarity"),
        )
    )


def _cross_label_candidate_pairs(prefixes: DataFrame) -> DataFrame:
    """Return all candidate pairs whose sets have different ``label`` values.

    Each shingle's posting list is hash-partitioned into blocks. Only sets whose label differs from
    the leader's are replicated to probe the blocks, so sets with the leader's label are never
    joined with each other.
    """
    shingle_stats = (
        prefixes.groupBy("rank")
        .agg(
            F.min(struct("rarity", "doc_id", "label"))["label"].alias("main_label"),
            (F.min("label") != F.max("label")).alias("mixed"),
            struct(F.min("size").alias("size"), F.max("reach").alias("reach")).alias(
                "easiest"
            ),
            ceil(count("*") / BLOCK_DOCUMENTS).alias("blocks"),
        )
        .filter("mixed")
    )
    postings = lookup(prefixes, shingle_stats, "rank", spread_by="doc_id", how="inner")
    postings = postings.filter(_passes_positional_filter(col("easiest"))).drop(
        "rarity", "mixed", "easiest"
    )
    postings = materialize(postings, "holders")

    has_main_label = col("label") == col("main_label")
    probes = postings.filter(~has_main_label).select(
        "rank",
        explode(sequence(lit(0), col("blocks") - 1)).alias("block"),
        struct("doc_id", "size", "reach", "label").alias("visitor"),
    )
    probe = col("visitor")
    return (
        postings.withColumn("block", pmod(xxhash64("doc_id"), col("blocks")))
        .join(probes, ["rank", "block"])
        .filter(
            (has_main_label | (col("label") < probe["label"]))
            & _passes_positional_filter(probe)
        )
        .select(
            least("doc_id", probe["doc_id"]).alias("one"),
            greatest("doc_id", probe["doc_id"]).alias("other"),
            (col("size") + probe["size"]).alias("sizes"),
        )
    )
