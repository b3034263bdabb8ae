"""Queries that run each operator on a directory of ``documents``, ``labels`` and ``pages`` tables.

Every query scans its full table and returns one row per document, page or piece. Large outputs
are reduced to digests, which is enough to compare runs.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_sort,
    col,
    concat_ws,
    crc32,
    exists,
    length,
    sha2,
    size,
    to_json,
    transform,
)

from tillhouse.llm import (
    chunk_dedup,
    divergence,
    importance,
    jaccard_join,
    lexicon,
    licenses,
    multiset_hash,
    packing,
    secret_scan,
    site_templates,
)

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
NEAR_DUPLICATE_CONFIG = jaccard_join.SimilarityConfig(shingle_words=4, percent=85)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """Return the path to ``name`` in the directory set by the ``TOKENIZER_DIR`` env variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def importance_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight and sampling flag, targeting those labelled good."""
    docs = _read_texts(spark, data_dir)
    target_ids = importance.sample_target_ids(table(spark, data_dir, "labels"))
    weighted = importance.with_importance_weights(
        docs, importance.fit_log_ratios(docs, target_ids)
    )
    sample = importance.resample(weighted.drop("text"))
    return sample.select(
        "doc_id", "kept", "n_ngrams", "log_ratio", "log_weight", "sample_key"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    pages = table(spark, data_dir, "pages").select("page_id", "url", "html")
    texts = site_templates.extract_text(pages, site_templates.learn_templates(pages))
    return texts.select("page_id", "url", "text", _n_chars(), "n_template_blocks")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a fingerprint for each document that is independent of paragraph order."""
    hashed = multiset_hash.with_fingerprints(_read_texts(spark, data_dir))
    return hashed.select(
        "doc_id", multiset_hash.to_hex(col("fingerprint")).alias("fingerprint")
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    docs = _read_texts(spark, data_dir)
    compiled_lexicon = lexicon.build_lexicon(docs, tokenizer_file(WORD_TOKENIZER))
    return lexicon.round_trip(docs, compiled_lexicon).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, divergences from its language reference, and filter result."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    return divergence.evaluate_quality(docs, divergence.fit_references(docs)).drop(
        "text", "lang"
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document, with each notice's location and wording."""
    notices = col("notices")
    return licenses.find_licenses(_read_texts(spark, data_dir)).select(
        "doc_id",
        array_join(array_sort(array_distinct(notices["license"])), ",").alias(
            "licenses"
        ),
        size(notices).cast("bigint").alias("n_notices"),
        exists(notices, lambda notice: notice["similarity"] < 1).alias("reworded"),
        to_json(notices).alias("notices"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a digest of plaintext secrets, plus the spans of all secrets.

    The span of an assignment runs from its key name to the end of its value.
    """
    plaintext = F.filter("secrets", lambda secret: size(secret["layers"]) == 0)

    def count_kind(kind: str) -> Column:
        matches = F.filter(plaintext, lambda secret: secret["kind"] == kind)
        return size(matches).cast("bigint").alias(f"n_{kind}")

    def format_spans(secrets: Column | str) -> Column:
        spans = transform(
            secrets, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(spans, ",")

    return secret_scan.find_secrets(
        _read_texts(spark, data_dir), whole_match=True
    ).select(
        "doc_id",
        *(count_kind(rule.kind) for rule in secret_scan.RULES),
        sha2(format_spans(plaintext), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
        (size("secrets") - size(plaintext)).cast("bigint").alias("n_encoded"),
        "fully_decoded",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group."""
    return jaccard_join.find_duplicate_groups(
        _read_texts(spark, data_dir), NEAR_DUPLICATE_CONFIG
    )


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages seen in an earlier document, returning the text and the removed spans."""
    spans = transform(
        "removed_spans", lambda span: concat_ws(":", span["start"], span["end"])
    )
    return chunk_dedup.remove_repeated_passages(_read_texts(spark, data_dir)).select(
        "doc_id",
        "text",
        _n_chars(),
        "n_removed_words",
        array_join(spans, ",").alias("removed_spans"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    pieces = packing.pack_documents(
        _read_texts(spark, data_dir), tokenizer_file(BYTE_TOKENIZER)
    )
    return pieces.withColumn("ids", crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "documents").select("doc_id", "text")


def _n_chars() -> Column:
    return length("text").cast("bigint").alias("n_chars")
