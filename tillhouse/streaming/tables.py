"""Parquet tables with exactly-once micro-batch writes.

On restart, Spark retries the unfinished batch with the same ID and the same rows. Each batch
therefore overwrites a directory named after its ID, and readers skip uncommitted directories.
A batch writes only its own rows, regardless of the table's size.
"""

import json
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, pmod
from pyspark.sql.types import StructType

from tillhouse.filesystem import Location
from tillhouse.operators.columns import column
from tillhouse.operators.ordering import top_per_group
from tillhouse.runtime import create_small_df
from tillhouse.schemas import BATCH_ID, BIGINT, INT, LINEAGE_COLUMNS
from tillhouse.sources.formats import (
    writer_with_success_marker,
    write_schema_metadata,
    read_schema_metadata,
)

NUM_BUCKETS = 16
COMPACTION_INTERVAL_BATCHES = 50

_BUCKET_COLUMN = "_bucket"


@dataclass(frozen=True)
class BatchPartitionedTable:
    """A table partitioned by ``batch_id``, then by ``partition_by``.

    Methods that take ``before`` see only batches with a lower ID. A batch must pass its own ID
    when reading, or it would see its own output on retry.

    ``widens`` enables schema evolution: batch columns that are not in ``schema`` are preserved.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: Sequence[str] = ()
    widens: bool = False

    def __post_init__(self) -> None:
        """Reject a non-streaming table: Spark would ignore its files next to batch partitions."""
        first_entry = next(Location(self.spark, self.path).names(), None)
        if first_entry and not first_entry.startswith(f"{BATCH_ID}="):
            raise FileExistsError(
                f"{self.path} holds a table that was not written by a stream"
            )

    def columns(self) -> StructType:
        """Return the declared schema plus any columns added by schema evolution."""
        stored_schema = self.widens and read_schema_metadata(
            Location(self.spark, self.path)
        )
        return StructType(list(stored_schema or self.schema))

    def write(self, df: DataFrame, batch_id: int) -> None:
        schema = self.columns()
        new_fields = [
            f for f in df.schema if f.name not in (*schema.names, *LINEAGE_COLUMNS)
        ]
        if self.widens and new_fields:
            schema = StructType([*schema, *new_fields])
            write_schema_metadata(Location(self.spark, self.path), schema)
        output_cols = (column(name) for name in schema.names if name in df.columns)
        writer = writer_with_success_marker(df.select(*output_cols), "overwrite")
        writer.partitionBy(*self.partition_by).parquet(self.folder(batch_id))

    def batch_ids(self, before: int | None = None) -> list[int]:
        """Return committed batch IDs, oldest first. Only the latest batch can be uncommitted."""
        folders = Location(self.spark, self.path).names()
        ids = sorted(int(name.removeprefix(f"{BATCH_ID}=")) for name in folders)
        if ids and not Location(self.spark, self.folder(ids[-1])).is_complete():
            ids.pop()
        return [batch_id for batch_id in ids if before is None or batch_id < before]

    def read_batches(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read the given batches, including the ``batch_id`` column."""
        return self.read_folders([self.folder(batch_id) for batch_id in batch_ids])

    def read_folders(self, folders: Sequence[str]) -> DataFrame:
        schema = self.columns().add(BATCH_ID, BIGINT)
        if not folders:
            return create_small_df(self.spark, [], schema).limit(0)
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*folders)
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Read all committed batches."""
        return self.read_batches(self.batch_ids(before)).drop(BATCH_ID)

    def read_latest(self, before: int | None = None) -> DataFrame:
        """Read the latest committed batch, for tables where each batch is a full snapshot."""
        return self.read_batches(self.batch_ids(before)[-1:]).drop(BATCH_ID)

    def folder(self, batch_id: int) -> str:
        return f"{self.path}/{BATCH_ID}={batch_id}"


class UpsertTable:
    """A merge-on-read table with one row per key, into which each batch upserts rows.

    Every ``compact_every`` batches, the table is compacted into a snapshot, so a reader never
    merges more than that many batches. Directories older than the latest snapshot are no longer
    read and may be expired.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        compact_every: int = COMPACTION_INTERVAL_BATCHES,
        widens: bool = False,
    ):
        self._changes = BatchPartitionedTable(
            spark, f"{path}/changes", schema, widens=widens
        )
        self._snapshots = BatchPartitionedTable(
            spark, f"{path}/snapshots", schema, widens=widens
        )
        self._key = list(key)
        self._compact_every = compact_every

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch's inserts and updates. ``df`` must have at most one row per key."""
        self._changes.write(df, batch_id)
        should_compact = (batch_id + 1) % self._compact_every == 0
        if should_compact and batch_id not in self._snapshots.batch_ids():
            self._snapshots.write(self.read(), batch_id)

    def read(self, before: int | None = None) -> DataFrame:
        """Return the latest row for each key."""
        snapshot_ids = self._snapshots.batch_ids(before)[-1:]
        last_compacted_id = max(snapshot_ids, default=-1)
        uncompacted_ids = [
            batch_id
            for batch_id in self._changes.batch_ids(before)
            if batch_id > last_compacted_id
        ]
        versions_df = self._changes.read_batches(uncompacted_ids).unionByName(
            self._snapshots.read_batches(snapshot_ids), allowMissingColumns=True
        )
        if len(snapshot_ids) + len(uncompacted_ids) > 1:
            versions_df = top_per_group(
                versions_df, self._key, [desc(BATCH_ID)], 1, "_position"
            )
        return versions_df.drop(BATCH_ID, "_position")


class BucketedTable:
    """A table hash-bucketed by key, so a batch reads and overwrites only the buckets it needs.

    Each batch writes an index mapping every bucket to the batches that contain its rows. A bucket
    that spans ``compact_every`` batches is compacted. The number of buckets must never change.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: str,
        buckets: int = NUM_BUCKETS,
        compact_every: int = COMPACTION_INTERVAL_BATCHES,
    ):
        bucketed_schema = StructType(list(schema)).add(_BUCKET_COLUMN, INT)
        self._batches = BatchPartitionedTable(
            spark, path, bucketed_schema, [_BUCKET_COLUMN], widens=True
        )
        self._buckets = buckets
        self._bucket = self.bucket_for(col(key))
        self._index_name = f"_{buckets}-buckets.json"
        self._compact_every = compact_every

    def bucket_for(self, key: Column) -> Column:
        return pmod(F.hash(key), lit(self._buckets))

    def buckets_of(self, df: DataFrame) -> list[int]:
        return [bucket for (bucket,) in df.select(self._bucket).distinct().collect()]

    def read(
        self, buckets: Collection[int] | None = None, before: int | None = None
    ) -> DataFrame:
        """Read the given buckets, or all buckets by default."""
        folders = [
            f"{self._batches.folder(batch_id)}/{_BUCKET_COLUMN}={bucket}"
            for bucket, batch_ids in self._holders(before).items()
            for batch_id in batch_ids
            if buckets is None or bucket in buckets
        ]
        return self._batches.read_folders(folders).drop(BATCH_ID, _BUCKET_COLUMN)

    def write(
        self, df: DataFrame, batch_id: int, replacing: Collection[int] = ()
    ) -> None:
        """Clear the buckets listed in ``replacing``, then append ``df``."""
        bucket_index = {
            b: ids for b, ids in self._holders(batch_id).items() if b not in replacing
        }
        buckets_to_compact = [
            b
            for b, batch_ids in bucket_index.items()
            if len(batch_ids) >= self._compact_every
        ]
        df = self.read(buckets_to_compact, batch_id).unionByName(
            df, allowMissingColumns=True
        )
        bucketed_df = df.withColumn(_BUCKET_COLUMN, self._bucket).hint(
            "rebalance", _BUCKET_COLUMN
        )
        self._batches.write(bucketed_df, batch_id)

        folder = self._location(batch_id)
        for bucket in (
            int(name.removeprefix(f"{_BUCKET_COLUMN}=")) for name in folder.names()
        ):
            bucket_index[bucket] = [
                *([] if bucket in buckets_to_compact else bucket_index.get(bucket, [])),
                batch_id,
            ]
        (folder / self._index_name).write_bytes(
            json.dumps(list(bucket_index.items())).encode()
        )

    def _holders(self, before: int | None) -> dict[int, list[int]]:
        batch_ids = self._batches.batch_ids(before)
        if not batch_ids:
            return {}
        return dict(
            json.loads((self._location(batch_ids[-1]) / self._index_name).read_bytes())
        )

    def _location(self, batch_id: int) -> Location:
        return Location(self._batches.spark, self._batches.folder(batch_id))
