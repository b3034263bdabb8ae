"""Base class and helpers for starting, stopping and resuming streaming jobs."""

import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillhouse.runtime import scratch_scope

# State is never evicted, so it is kept on disk rather than on the executors' heaps.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_query_start_lock = threading.Lock()


class StreamingJob(ABC):
    """Incrementally updates a table, storing both the table and the checkpoint under ``folder``.

    A new job using the same folder resumes from that checkpoint.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def changes(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming DataFrame of changes from the job's inputs."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of ``changes``. Implementations must be idempotent."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the table as of the last committed batch."""

    def start(
        self,
        *streams: DataFrame,
        every: str | None = None,
        partitions: int | None = None,
    ) -> StreamingQuery:
        """Start the streaming query.

        ``every`` is the trigger interval, such as ``"1 minute"``. If omitted, the query processes
        all available input and stops.

        ``partitions`` is the number of state partitions and defaults to the session's shuffle
        partitions. It cannot be changed after the first start.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.changes(*streams)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(scratch_scope()(self.store))
            .trigger(**trigger)
        )
        with _temporary_query_conf(self.spark, partitions):
            return writer.start()

    def catch_up(self, *streams: DataFrame, partitions: int | None = None) -> None:
        """Process all available input, then stop."""
        self.start(*streams, partitions=partitions).awaitTermination()


def read_parquet_stream(
    spark: SparkSession,
    input_dir: str,
    schema: StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read Parquet files under ``input_dir`` recursively as a stream."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(input_dir)


@contextmanager
def _temporary_query_conf(
    spark: SparkSession, partitions: int | None
) -> Iterator[None]:
    """Override the session config while a starting query copies it, then restore it.

    The session's own state store settings take precedence over ``STATE_STORE_CONF``.
    """
    with _query_start_lock:
        query_conf = {
            key: spark.conf.get(key, default)
            for key, default in STATE_STORE_CONF.items()
        }
        if partitions:
            query_conf["spark.sql.shuffle.partitions"] = str(partitions)
        original_conf = {key: spark.conf.get(key, None) for key in query_conf}
        try:
            _apply_conf(spark, query_conf)
            yield
        finally:
            _apply_conf(spark, original_conf)


def _apply_conf(spark: SparkSession, conf: Mapping[str, str | None]) -> None:
    for key, value in conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
