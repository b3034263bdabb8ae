"""Streaming ingestion into the bronze and silver layers."""

from collections.abc import Callable
from datetime import datetime
from functools import partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators import cleaning
from tillhouse.operators.csv_records import (
    to_bronze_rows,
    bronze_table,
    parse_file_headers,
    split_records,
)
from tillhouse.plans.bronze import union_landed_records
from tillhouse.runtime import run_parallel_by_name
from tillhouse.schemas import BRONZE_SCHEMAS, CUSTOMERS, PURCHASES, Dataset
from tillhouse.sources.csv_folder import (
    assign_line_ids,
    check_no_hidden_source_files,
    stream_lines,
)
from tillhouse.sources.layer import Layer
from tillhouse.streaming.job import StreamingJob
from tillhouse.streaming.tables import BatchPartitionedTable, UpsertTable

# Lines without a line_id are assigned IDs offset by batch_id * LINES_PER_BATCH.
LINES_PER_BATCH = 10**12
LISTING_INTERVAL_SECONDS = 300


class BronzeIngest(StreamingJob):
    """Appends records from incoming CSV files to the bronze tables exactly once.

    The input is ``csv_folder.stream_lines`` or a stream of lines that already have a ``line_id``.
    In both cases, a file must not span micro-batches. The job's output folder is a bronze layer
    that the silver stage can read.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._tables = {
            name: BatchPartitionedTable(spark, Layer(spark, folder).path(name), schema)
            for name, schema in BRONZE_SCHEMAS.items()
        }

    def watch(self, source_dir: str, every: str | None = None) -> None:
        """Ingest ``source_dir`` via ``start``, failing on hidden files that Spark would skip."""
        query = self.start(stream_lines(self.spark, source_dir), every=every)
        try:
            while not query.awaitTermination(LISTING_INTERVAL_SECONDS):
                check_no_hidden_source_files(self.spark, source_dir)
        finally:
            query.stop()

    def changes(self, lines_df: DataFrame) -> DataFrame:
        return lines_df

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        if "line_id" not in batch_df.columns:
            batch_df = assign_line_ids(
                batch_df, first_id=batch_id * LINES_PER_BATCH + 1
            )
        bronze_df = to_bronze_rows(
            split_records(batch_df, parse_file_headers(batch_df))
        )

        def append_to_table(name: str) -> None:
            self._tables[name].write(bronze_table(bronze_df, name), batch_id)

        run_parallel_by_name(self.spark, BRONZE_SCHEMAS, append_to_table)

    def read(self) -> DataFrame:
        return union_landed_records(
            {name: table.read() for name, table in self._tables.items()}
        )


class SilverTable(StreamingJob):
    """Deduplicates by key, keeping the first valid row in source order even if it arrives late.

    Extra input columns are preserved.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        dataset: Dataset,
        validate: Callable[[DataFrame], DataFrame],
    ):
        super().__init__(spark, folder)
        self._key = dataset.key
        self._screen = validate
        path = f"{folder}/{dataset.silver_table}"
        self._table = UpsertTable(
            spark, path, dataset.silver_schema, [dataset.key], widens=True
        )

    @classmethod
    def of_customers(
        cls, spark: SparkSession, folder: str, as_of: datetime | None = None
    ) -> Self:
        """Create the customers job, validating dates against ``as_of`` (default: batch time)."""
        return cls(
            spark, folder, CUSTOMERS, partial(cleaning.screen_customers, as_of=as_of)
        )

    @classmethod
    def of_purchases(
        cls,
        spark: SparkSession,
        folder: str,
        cutoff: float | None,
        as_of: datetime | None = None,
    ) -> Self:
        """Create the purchases job with a fixed outlier ``cutoff``.

        The cutoff usually comes from running ``compute_outlier_cutoff`` on historical data. Using
        a percentile of the stream itself would make a row's validity depend on its batch.
        """
        validate = partial(cleaning.screen_purchases, as_of=as_of, cutoff=cutoff)
        return cls(spark, folder, PURCHASES, validate)

    def changes(self, raw_df: DataFrame) -> DataFrame:
        valid_df = cleaning.filter_valid_rows(self._screen(raw_df))
        return cleaning.deduplicate_with_counts(valid_df, self._key).select("first.*")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._table.upsert(batch_df, batch_id)

    def read(self) -> DataFrame:
        return self._table.read()
