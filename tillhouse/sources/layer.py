"""A data lake layer, stored as a folder of named tables."""

import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tillhouse.filesystem import SUCCESS_MARKER, Location
from tillhouse.runtime import materialize, create_small_df
from tillhouse.schemas import SORT_COLUMN_BY_TABLE
from tillhouse.sources import formats
from tillhouse.sources.swap import HISTORY_DIR, VersionedFolder

FORMATS = ("parquet", "csv")

Transform = Callable[[DataFrame], DataFrame]


class MissingTableError(FileNotFoundError):
    """An input table does not exist, usually because the upstream stage has not run."""


@dataclass(frozen=True)
class Layer:
    """Tables stored as ``<root>/<name>.<format>`` on any Hadoop-compatible file system.

    Each name maps to one table, which is read in the format it was last written in. A failed
    write leaves the table unchanged.
    """

    spark: SparkSession
    root: str
    format: str = "parquet"

    def __post_init__(self) -> None:
        if self.format not in FORMATS:
            raise ValueError(
                f"The format must be one of {FORMATS}, not {self.format!r}"
            )

    def path(self, name: str) -> str:
        """Return the table's output path."""
        return self._folder(name).place.uri

    def has(self, name: str) -> bool:
        """Return whether the table exists and was fully written."""
        location = self._folder(name).find()
        return location is not None and location.is_complete()

    def read(self, name: str, declared_schema: StructType | None = None) -> DataFrame:
        """Read all columns of a table. For CSV, cast those in ``declared_schema`` to their types."""
        return formats.read_table(
            self.spark, self._existing_path(name), declared_schema
        )

    def read_columns(self, name: str, schema: StructType) -> DataFrame:
        """Read only the columns in ``schema``. For Parquet, this avoids a schema inference job."""
        return formats.read_columns(self.spark, self._existing_path(name), schema)

    def write(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite a table with ``rows``, which may be derived from it, and read it back."""
        self._folder(name).replace(partial(_write_files, name, rows))
        return self.read_columns(name, rows.schema.toNullable())

    def write_together(
        self, rows: DataFrame, table_column: str, schemas: Mapping[str, StructType]
    ) -> dict[str, DataFrame]:
        """Overwrite several Parquet tables in one pass. ``table_column`` names each row's table."""
        parquet_layer = replace(self, format="parquet")
        staging_dir = Location(self.spark, self.root).new_folder(
            f"{HISTORY_DIR}/{uuid.uuid4().hex}"
        )

        def promote_partition(name: str, path: str) -> None:
            partition_dir = staging_dir / f"{table_column}={name}"
            if not partition_dir.exists():
                formats.write_table(
                    create_small_df(self.spark, [], schemas[name]), partition_dir.uri
                )
            formats.write_schema_metadata(partition_dir, schemas[name])
            (partition_dir / SUCCESS_MARKER).touch()
            partition_dir.move_to(Location(self.spark, path, beside=partition_dir))

        try:
            rows.write.partitionBy(table_column).parquet(staging_dir.uri, mode="append")
            for name in schemas:
                parquet_layer._folder(name).replace(partial(promote_partition, name))
        finally:
            staging_dir.remove()
        return {
            name: self.read_columns(name, schema) for name, schema in schemas.items()
        }

    def append(self, name: str, rows: DataFrame) -> None:
        """Append ``rows`` as new files. Columns missing from either side are filled with nulls.

        A full rewrite is only needed when a CSV table gains a column.
        """
        self._folder(name).finish()
        path = self._existing_path(name)
        existing_df = self.read(name, rows.schema)
        aligned_df = existing_df.limit(0).unionByName(rows, allowMissingColumns=True)
        if aligned_df.columns != existing_df.columns:
            if formats.is_csv(path):
                self.write(
                    name, existing_df.unionByName(rows, allowMissingColumns=True)
                )
                return
            formats.write_schema_metadata(Location(self.spark, path), aligned_df.schema)
        _write_files(name, aligned_df, path, mode="append")

    def update(
        self,
        name: str,
        declared_schema: StructType,
        transform: Transform,
        notes: Sequence[str] = (),
    ) -> DataFrame:
        """Apply ``transform`` to a table and overwrite the table with the result.

        :param notes: columns added by ``transform`` that are returned but not written to the table.
        :return: the transformed rows, including the ``notes`` columns.
        """
        updated_df = transform(self.read_for_change(name, declared_schema))
        if not notes:
            return self.write(name, updated_df)
        updated_df = materialize(updated_df, name)
        self.write(name, updated_df.drop(*notes))
        return updated_df

    def patch(
        self,
        name: str,
        declared_schema: StructType,
        row_filter: Transform,
        transform: Transform,
    ) -> None:
        """Rewrite only files with rows matching ``row_filter``, transforming all of their rows."""
        existing_df = self.read_for_change(name, declared_schema)
        file_column = col("_metadata.file_name")
        matched_files_df = (
            row_filter(existing_df.withColumn("_file", file_column))
            .select("_file")
            .distinct()
        )
        outdated_files = [file_name for (file_name,) in matched_files_df.collect()]
        updated_df = transform(existing_df.filter(file_column.isin(outdated_files)))
        target_layer = replace(
            self, format=self._existing_path(name).rpartition(".")[2]
        )
        target_layer._folder(name).patch(
            partial(_write_files, name, updated_df), outdated_files
        )

    def read_for_change(self, name: str, declared_schema: StructType) -> DataFrame:
        """Complete any interrupted commit, then ``read``. Only for the table's single writer."""
        self._folder(name).finish()
        return self.read(name, declared_schema)

    def _folder(self, name: str) -> VersionedFolder:
        if not name.isidentifier():
            raise ValueError(f"{name!r} cannot name a table")
        other_names = [
            f"{name}.{format}" for format in FORMATS if format != self.format
        ]
        return VersionedFolder(
            Location(self.spark, self.root), f"{name}.{self.format}", name, other_names
        )

    def _existing_path(self, name: str) -> str:
        location = self._folder(name).find()
        if location is None:
            raise MissingTableError(f"There is no table {name} in {self.root}")
        return location.uri


def _write_files(
    name: str, rows: DataFrame, path: str, mode: str = "errorifexists"
) -> None:
    formats.write_table(rows, path, mode, SORT_COLUMN_BY_TABLE.get(name))
