"""Replay stored tables through a streaming job to backfill it or test a change to it."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from tillhouse.filesystem import Location
from tillhouse.operators.joins import estimate_size_bytes
from tillhouse.runtime import run_in_parallel, create_scratch_dir
from tillhouse.streaming.job import StreamingJob, read_parquet_stream

# AQE cannot repartition streaming state, so the partition count is derived from the input size.
BYTES_PER_PARTITION = 128 << 20


@dataclass(frozen=True)
class ReplayFeed:
    """A stored table to replay. Rows with the same value in the ``unit`` column share a batch."""

    rows: DataFrame
    unit: str


def replay(job: StreamingJob, *feeds: ReplayFeed, deliveries: int = 3) -> DataFrame:
    """Stream every row of the feeds through ``job`` and return the resulting table.

    Rows are hash-partitioned into ``deliveries`` batches, so they arrive in arbitrary order. The
    job stops after each batch and resumes from its checkpoint for the next.
    """
    spark = job.spark
    folders = [Location(spark, create_scratch_dir(spark, "replay")) for _ in feeds]
    run_in_parallel(
        spark,
        (
            partial(_split_into_batches, *pair, deliveries)
            for pair in zip(feeds, folders)
        ),
    )
    streams = [
        read_parquet_stream(spark, f"{folder.uri}/inbox", feed.rows.schema)
        for feed, folder in zip(feeds, folders)
    ]
    input_bytes = sum(estimate_size_bytes(feed.rows) for feed in feeds)
    num_partitions = max(
        spark.sparkContext.defaultParallelism, input_bytes // BYTES_PER_PARTITION
    )
    for batch_index in range(deliveries):
        for folder in folders:
            staged_dir = folder / f"waiting/delivery={batch_index}"
            if staged_dir.exists():
                staged_dir.move_to(folder / f"inbox/{batch_index}")
        job.catch_up(*streams, partitions=num_partitions)
    return job.read()


def _split_into_batches(feed: ReplayFeed, folder: Location, deliveries: int) -> None:
    # Use xxhash64: reusing Spark's shuffle hash would skew each batch into a subset of partitions.
    batched_df = feed.rows.withColumn(
        "delivery", pmod(xxhash64(feed.unit), lit(deliveries))
    )
    batched_df.write.partitionBy("delivery").parquet(f"{folder.uri}/waiting")
    (folder / "inbox").make_folder()
