"""Read and write a single table. Paths ending in ``.csv`` are CSV; all others are Parquet."""

import json

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from tillhouse.filesystem import Location
from tillhouse.operators.columns import column

# RFC 4180: quotes are escaped by doubling, backslashes are literal, and whitespace is preserved.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Multiline CSV files are not splittable, so cap their size to limit the input of each read task.
CSV_RECORDS_PER_FILE = 1_000_000
# Readers skip Parquet pages using min/max statistics, so sorted files use small pages.
SORTED_PAGE_ROWS = 1024

_SCHEMA_DIR = "_columns"


def is_csv(path: str) -> bool:
    return path.rstrip("/").endswith(".csv")


def writer_with_success_marker(df: DataFrame, mode: str) -> DataFrameWriter:
    """Return a writer that creates a ``_SUCCESS`` marker regardless of cluster defaults.

    Markers can be disabled, and a dynamic partition overwrite never creates one.
    """
    return (
        df.write.mode(mode)
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
        .option("partitionOverwriteMode", "static")
    )


def write_table(
    df: DataFrame,
    path: str,
    mode: str = "errorifexists",
    sort_column: str | None = None,
) -> None:
    """Write a folder of part files. In CSV, nulls and empty strings both become empty fields.

    Parquet output is sorted within partitions by ``sort_column``, if present, without a shuffle.
    """
    if is_csv(path):
        writer = writer_with_success_marker(df, mode).option(
            "maxRecordsPerFile", CSV_RECORDS_PER_FILE
        )
        writer.options(**_CSV_OPTIONS).csv(path, emptyValue="", lineSep="\n")
    elif sort_column in df.columns:
        writer = writer_with_success_marker(df.sortWithinPartitions(sort_column), mode)
        writer.option("parquet.page.row.count.limit", SORTED_PAGE_ROWS).parquet(path)
    else:
        writer_with_success_marker(df, mode).parquet(path)


def write_schema_metadata(folder: Location, schema: StructType) -> None:
    """Record the full schema of a Parquet table whose files may have different columns.

    This lets readers skip schema merging. Schema evolution is additive only.
    """
    schema_file = folder / f"{_SCHEMA_DIR}/{len(schema):06}.json"
    schema_file.write_bytes(schema.toNullable().json().encode())


def read_schema_metadata(folder: Location) -> StructType | None:
    latest_file = max((folder / _SCHEMA_DIR).names(), default=None)
    if latest_file is None:
        return None
    return StructType.fromJson(
        json.loads((folder / f"{_SCHEMA_DIR}/{latest_file}").read_bytes())
    )


def read_table(
    spark: SparkSession, path: str, declared_schema: StructType | None = None
) -> DataFrame:
    """Read all columns. CSV columns resolve by header and are strings unless in ``declared_schema``."""
    if not is_csv(path):
        stored_schema = read_schema_metadata(Location(spark, path))
        return (
            spark.read.schema(stored_schema) if stored_schema else spark.read
        ).parquet(path)
    raw_df = spark.read.options(**_CSV_OPTIONS).csv(
        path, multiLine=True, enforceSchema=False
    )
    fields_to_cast = (
        field for field in declared_schema or () if field.name in raw_df.columns
    )
    return raw_df.withColumns(
        {f.name: column(f.name).cast(f.dataType) for f in fields_to_cast}
    )


def read_columns(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read only the columns in ``schema``, in schema order."""
    if is_csv(path):
        return read_table(spark, path, schema).to(schema)
    return spark.read.schema(schema).parquet(path)
