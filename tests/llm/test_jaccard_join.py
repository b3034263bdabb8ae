"""Test the Jaccard similarity join against a brute-force, all-pairs comparison."""

import random
import re
from itertools import combinations

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    create_text_df,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_matches_sql, collect_sorted_rows
from tillhouse.llm import jaccard_join
from tillhouse.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    find_duplicate_groups,
    find_similar_pairs,
)
from tillhouse.llm.queries import near_duplicate_groups
from tillhouse.llm.shingles import find_shared_shingles
from tillhouse.llm.sql import NEAR_DUPLICATE_GROUPS_SQL


def shingle_set(text, length):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    starts = range(max(len(words) - length + 1, bool(words)))
    return frozenset(tuple(words[start : start + length]) for start in starts)


def brute_force_pairs(shingle_sets, threshold_percent):
    return [
        (left_id, right_id, len(a & b))
        for (left_id, a), (right_id, b) in combinations(enumerate(shingle_sets), 2)
        if a and 100 * len(a & b) >= threshold_percent * (len(a) + len(b) - len(a & b))
    ]


def brute_force_groups(texts, similarity):
    shingle_sets = [shingle_set(text, similarity.shingle_words) for text in texts]
    roots = list(range(len(shingle_sets)))
    for left_id, right_id, _ in brute_force_pairs(shingle_sets, similarity.percent):
        min_root, max_root = sorted((roots[left_id], roots[right_id]))
        roots = [min_root if root == max_root else root for root in roots]
    return [
        (doc_id, len(shingle_sets[doc_id]), root) for doc_id, root in enumerate(roots)
    ]


def generate_overlapping_texts():
    """Generate texts with several overlap patterns: clusters near the similarity threshold,
    a chain of sliding windows, nested prefixes and a shared line."""
    texts = [
        replace_random_words(generate_text(base_seed, 90), seed, seed % 5)
        for base_seed in (1, 2)
        for seed in range(70)
    ]
    source_words = generate_text(3, 400).split()
    texts += [" ".join(source_words[start : start + 100]) for start in range(0, 300, 7)]
    texts += [" ".join(source_words[:end]) for end in range(1, 30)]
    texts += [
        f"{generate_text(4, 30)}\n{generate_text(seed, seed % 9)}"
        for seed in range(100, 170)
    ]
    random.Random(0).shuffle(texts)
    return texts


def test_query_matches_sql(spark, sample_dir):
    groups_df = near_duplicate_groups(spark, sample_dir)
    assert_matches_sql(groups_df, sample_dir, NEAR_DUPLICATE_GROUPS_SQL)


@pytest.mark.parametrize(
    "similarity",
    [SimilarityConfig(4, 85), SimilarityConfig(2, 60, fragments=7)],
    ids=str,
)
def test_groups_match_brute_force(spark, as_if_large, monkeypatch, similarity):
    monkeypatch.setattr(jaccard_join, "BLOCK_DOCUMENTS", 8)
    monkeypatch.setattr("tillhouse.llm.shingles.SHINGLES_PER_FRAGMENT", 70)
    monkeypatch.setattr("tillhouse.operators.joins.MAX_BROADCAST_KEYS", -1)
    texts = generate_overlapping_texts()
    groups_df = find_duplicate_groups(documents(spark, texts), similarity)
    assert collect_sorted_rows(groups_df) == brute_force_groups(texts, similarity)


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark):
    texts = generate_overlapping_texts()
    shingle_sets = [shingle_set(text, 5) for text in texts]
    representatives = [shingle_sets.index(shingles) for shingles in shingle_sets]
    pairs_df, members_df = find_similar_pairs(documents(spark, texts))
    assert collect_sorted_rows(members_df, "doc_id", "representative") == list(
        enumerate(representatives)
    )
    assert collect_sorted_rows(pairs_df, "one", "other", "overlap") == [
        (left_id, right_id, overlap)
        for left_id, right_id, overlap in brute_force_pairs(shingle_sets, 80)
        if (left_id, right_id) == (representatives[left_id], representatives[right_id])
    ]


def test_handles_edge_case_texts_and_pair_at_exact_threshold(spark):
    words = generate_text(5, 24).split()
    boundary_texts = [" ".join(words), " ".join(words[:20]), " ".join(words[5:])]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE\n",
        "É",
        "é",
        EDGE_CASE_TEXTS[-1] + " more",
        *boundary_texts,
    ]
    groups_df = find_duplicate_groups(
        with_conflicting_columns(documents(spark, texts), "size", "component_id")
    )
    assert collect_sorted_rows(groups_df) == brute_force_groups(
        texts, SimilarityConfig()
    )
    assert [root for _, _, root in collect_sorted_rows(groups_df)[-3:]] == [22, 22, 24]


def test_deduplicates_by_group_and_id_and_preserves_columns(spark):
    text = generate_text(1, 200)
    rows = [
        (7, text),
        (3, replace_random_words(text, 1, 1)),
        (5, "b"),
        (5, "a"),
        (5, "b"),
    ]
    rows += [(None, text), (8, None)]
    docs = with_conflicting_columns(create_text_df(spark, rows), "place", "count")
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert set(collect_sorted_rows(deduped_df, "doc_id", "text")) == {
        rows[1],
        (5, "b"),
        (None, text),
        (8, None),
    }
    assert deduped_df.count() == 4


def test_handles_empty_input(spark):
    assert find_duplicate_groups(documents(spark, [])).isEmpty()


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    candidate_counts = []
    original_links = jaccard_join._Corpus.links

    def spy_on_links(corpus, candidates):
        candidate_counts.append(candidates.distinct().count())
        return original_links(corpus, candidates)

    monkeypatch.setattr(jaccard_join._Corpus, "links", spy_on_links)
    near_duplicates_df = documents(
        spark,
        (replace_random_words(generate_text(1, 300), seed, 2) for seed in range(1500)),
    )
    assert set(
        collect_sorted_rows(find_duplicate_groups(near_duplicates_df), "component_id")
    ) == {(0,)}
    assert sum(candidate_counts) < 10 * 1500


def test_skewed_shingle_is_distributed_across_partitions(spark):
    docs = (
        spark.range(0, 3200, numPartitions=32)
        .toDF("doc_id")
        .withColumn("text", lit("same"))
    )
    shared_shingles_df = find_shared_shingles(docs, length=1, total=3200)
    partition_counts = collect_sorted_rows(
        shared_shingles_df.groupBy("rank", spark_partition_id()).count(),
        "count",
        "rank",
    )
    assert len({rank for _, rank in partition_counts}) == 1
    assert (
        sum(count for count, _ in partition_counts) == 3200
        and partition_counts[-1][0] < 3200 / 3
    )
