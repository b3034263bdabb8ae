"""Tests for behaviour shared by all operators: batch size limits, invalid UTF-8 and the CLI."""

from pyspark.sql.functions import col, concat, lit, repeat

from tests.support import collect_sorted_rows
from tillhouse.llm.__main__ import main
from tillhouse.llm.documents import normalized_text
from tillhouse.llm.queries import table
from tillhouse.llm.workers import BATCH_BYTES, map_batches, with_batch_columns


def test_batches_respect_byte_limit(spark):
    text_col = concat(repeat(lit("x"), 100_000), col("id").cast("string")).alias("text")
    texts_df = spark.range(0, 200, numPartitions=1).select(text_col)
    mapped_df = map_batches(texts_df, lambda batch: [[batch.nbytes]], "size bigint")
    with_size_df = with_batch_columns(
        texts_df, lambda b: [[b.nbytes] * len(b)], [normalized_text()], "size bigint"
    )
    assert (
        max(collect_sorted_rows(mapped_df) + collect_sorted_rows(with_size_df, "size"))[
            0
        ]
        < 1.1 * BATCH_BYTES
    )


def test_replaces_invalid_utf8_bytes(spark):
    # The input is deliberately invalid UTF-8.
    corrupt_df = spark.range(1).select(lit(b"a\xff").cast("string").alias("text"))
    result_df = with_batch_columns(
        corrupt_df,
        lambda texts: [texts.to_pylist()],
        [normalized_text()],
        "read string",
    )
    assert collect_sorted_rows(result_df, "read") == [("a�",)]


def test_cli_runs_query_and_writes_result(spark, sample_dir, tmp_path):
    main(["document_fingerprints", sample_dir, f"{tmp_path}/result"])
    result_df = spark.read.parquet(f"{tmp_path}/result")
    docs = table(spark, sample_dir, "documents").join(result_df, "doc_id")
    assert docs.count() == result_df.count()
    assert docs.groupBy("text", "fingerprint").count().count() == len(
        set(collect_sorted_rows(docs, "text"))
    )
