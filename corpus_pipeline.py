"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last return the five document ``COLUMNS``; extra input columns are dropped. Nulls in
``doc_id``, ``lang`` or ``source`` are passed through, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length

from tillhouse.llm import chunk_dedup, importance, jaccard_join, packing, secret_scan
from tillhouse.llm.queries import BYTE_TOKENIZER, table, tokenizer_file
from tillhouse.runtime import create_scratch_dir, scratch_scope

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def select_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Select documents by importance resampling, targeting those marked high quality in ``labels``.

    Null texts and texts with no words are dropped. Duplicate rows are kept or dropped together.
    """
    docs = docs.select(*COLUMNS)
    target_ids = importance.sample_target_ids(table(spark, sf_dir, "labels"))
    weighted_df = importance.with_importance_weights(
        docs, importance.fit_log_ratios(docs, target_ids)
    )
    return importance.resample(weighted_df).filter("kept").select(*COLUMNS)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each connected component of near-duplicates.

    Two documents match if their five-word shingles have a Jaccard similarity of at least 80%.
    Rows are also deduplicated by ID. Texts with no words never match and are kept.
    """
    return jaccard_join.drop_near_duplicates(docs.select(*COLUMNS))


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove long passages that also occur in a lower-ID document, and drop documents left blank.

    Rows are also deduplicated by ID. Texts that were already null or empty are kept unchanged.
    """
    deduped_df = chunk_dedup.remove_repeated_passages(docs.select(*COLUMNS))
    return _recompute_n_chars(
        deduped_df.filter((col("n_removed_words") == 0) | col("text").rlike(r"\S"))
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder. Null texts and duplicate rows are kept.

    Documents that cannot be fully decoded are dropped, since they cannot be safely redacted.
    """
    scanned_df = secret_scan.find_secrets(docs.select(*COLUMNS)).filter("fully_decoded")
    return _recompute_n_chars(scanned_df.withColumn("text", col("redacted_text")))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's packed segments with token IDs and positions; null text yields only EOS."""
    segments_df = packing.pack_documents(docs, tokenizer_file(BYTE_TOKENIZER))
    return segments_df.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_classifier", select_by_quality),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("substring_dedup", remove_repeated_passages),
    ("secret_scans", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Each output is written as Parquet to the shared scratch
    directory and read back by the next stage. The files persist until the application ends.
    """
    docs = table(spark, sf_dir, "documents")
    scratch_dir = create_scratch_dir(spark, "corpus")
    for name, stage in STAGES:
        with scratch_scope():
            stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("bigint")).select(*COLUMNS)
