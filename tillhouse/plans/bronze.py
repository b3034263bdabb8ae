"""Bronze stage: ingest source CSV files as raw text, preserving source order."""

from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count_if, lit, row_number, struct

from tillhouse.operators.csv_records import (
    to_bronze_rows,
    parse_file_headers,
    line_chunk_id,
    split_records,
)
from tillhouse.operators.ordering import with_running_sums
from tillhouse.runtime import scratch_scope
from tillhouse.schemas import (
    BRONZE_SCHEMAS,
    CUSTOMERS,
    DATASETS,
    MALFORMED_TABLE,
    PURCHASES,
    SOURCE_ORDER,
)
from tillhouse.sources.csv_folder import MissingSourceError, read_lines
from tillhouse.sources.layer import Layer

# The path to a folder of CSV files, or a DataFrame of their lines.
Source = str | DataFrame


@scratch_scope()
def run_bronze(
    source: Source, bronze: Layer, multiline: bool = False
) -> dict[str, DataFrame]:
    """Overwrite the two bronze tables and the malformed records table, and return them by name.

    Nothing is written unless both datasets have a source file. Lines are parsed once, in a single
    pass that writes all three tables.

    :param multiline: allow line breaks in quoted fields. Applies only when ``source`` is a folder.
    """
    is_folder = isinstance(source, str)
    lines = (
        read_lines(bronze.spark, source, multiline=multiline) if is_folder else source
    )
    headers = parse_file_headers(lines)
    found_datasets = {
        name for (name,) in headers.select("dataset").distinct().collect()
    }
    for name, dataset in DATASETS.items():
        if name not in found_datasets:
            raise MissingSourceError(
                f"The source has no file ending in {dataset.file_suffix}"
            )

    return bronze.write_together(
        to_bronze_rows(split_records(lines, headers)), "table", BRONZE_SCHEMAS
    )


def union_landed_records(tables: dict[str, DataFrame]) -> DataFrame:
    """Union the three bronze tables so that each record can be traced to its source file."""
    dfs = [
        tables[dataset.bronze_table].withColumns(
            {"dataset": lit(name), "malformed": lit(False)}
        )
        for name, dataset in DATASETS.items()
    ]
    dfs.append(tables[MALFORMED_TABLE].withColumn("malformed", lit(True)))
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs).select(
        col(SOURCE_ORDER).alias("line_id"),
        "file_name",
        "dataset",
        *(PURCHASES.types | CUSTOMERS.types),
        "malformed",
    )


def with_record_numbers(records: DataFrame) -> DataFrame:
    """Replace ``line_id`` in ``union_landed_records`` output with a 1-based ``record_no`` per file.

    Records are shuffled once and numbered within their chunk of lines. The per-file running sum
    covers only the chunk sizes.
    """
    chunked = records.withColumn("_stretch", line_chunk_id())
    # Use a struct as the join key so that records with a null file name still match their chunk.
    chunk_key = struct("_stretch", "file_name").alias("_place")
    chunk_sizes = chunked.groupBy("_stretch", "file_name").count()
    running_totals = with_running_sums(
        chunk_sizes, {"so_far": col("count")}, ["_stretch"], within=["file_name"]
    )
    offsets = running_totals.select(
        chunk_key, (col("so_far") - col("count")).alias("_offset")
    )
    data_cols = records.drop("line_id", "file_name").columns
    position = row_number().over(Window.partitionBy("_place").orderBy("line_id"))
    return (
        chunked.select(chunk_key, "line_id", *data_cols)
        .withColumn("_position", position)
        .join(offsets, "_place", "left")
        .withColumn("record_no", col("_offset") + col("_position"))
        .select("_place.file_name", "record_no", *data_cols)
    )


def count_records_per_file(records: DataFrame) -> DataFrame:
    """Count the well-formed and malformed records in each file."""
    return records.groupBy("file_name", "dataset").agg(
        count_if(~col("malformed")).alias("nb_rows"),
        count_if("malformed").alias("nb_malformed"),
    )
