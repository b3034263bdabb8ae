"""Parse the lines of delivered CSV files into records, using each file's own header.

The input is one row per line: ``line_id`` (source order), ``file_name`` and ``line_text``.
Empty lines are skipped, and a file's first non-empty line is its header. A record is malformed if
its quoting is invalid or it has more fields than the header; missing trailing fields are allowed.
"""

from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_join,
    array_position,
    coalesce,
    col,
    count,
    count_if,
    expr,
    get,
    lit,
    map_from_arrays,
    min_by,
    size,
    transform,
    transform_values,
    when,
)

from tillhouse.functions.csv_text import split_fields, unquote
from tillhouse.operators.columns import compute_once
from tillhouse.operators.joins import lookup
from tillhouse.runtime import materialize
from tillhouse.schemas import (
    BRONZE_SCHEMAS,
    DATASETS,
    EXTRA_FIELDS,
    MALFORMED_TABLE,
    SOURCE_ORDER,
)

LINES_PER_STRETCH = 256


def line_chunk_id() -> Column:
    """Return the ID of a line's chunk of consecutive lines. IDs increase with ``line_id``.

    Propagating state through a file per chunk takes far fewer rows than doing so per line.
    """
    return expr(f"line_id div {LINES_PER_STRETCH}")


def infer_dataset(file_name: Column) -> Column:
    """Infer ``clients`` or ``achats`` from the file name suffix, or null for any other file."""
    cases = (
        when(file_name.endswith(d.file_suffix), name) for name, d in DATASETS.items()
    )
    return coalesce(*cases)


def parse_file_headers(lines: DataFrame) -> DataFrame:
    """Return one row per file with its ``dataset``, ``header_line``, ``header`` names, and the
    indexes of the dataset's fields (``positions``) and of any extra fields (``extra_positions``).

    Files that match no dataset are excluded. ``header`` is empty if its quoting is invalid or the
    file has only empty lines. The result is materialized because every later step joins to it.
    """
    non_empty_line_id = when(col("line_text") != "", col("line_id"))
    first_lines = (
        _filter_dataset_lines(lines)
        .groupBy("file_name", "dataset")
        .agg(
            F.min(non_empty_line_id).alias("header_line"),
            min_by("line_text", non_empty_line_id).alias("header"),
        )
    )

    def get_position(name: Column) -> Column:
        return array_position("header", name).cast("int") - 1

    header_names = coalesce(transform(split_fields(col("header")), unquote), array())
    extra_names = array_except("header", _expected_field_names())
    headers = first_lines.withColumn("header", header_names).withColumns(
        {
            "positions": transform(_expected_field_names(), get_position),
            "extra_positions": map_from_arrays(
                extra_names, transform(extra_names, get_position)
            ),
        }
    )
    return materialize(headers, "headers")


def split_records(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Split each record into ``fields``, adding its file's ``header`` and a ``malformed`` flag."""
    non_empty_lines = _filter_dataset_lines(lines).filter(col("line_text") != "")
    records = lookup(
        non_empty_lines,
        headers.drop("dataset"),
        "file_name",
        spread_by="line_id",
        how="inner",
    )
    records = compute_once(
        records.filter(col("line_id") > col("header_line")),
        {"fields": split_fields(col("line_text"))},
    )
    is_malformed = col("fields").isNull() | (size("fields") > size("header"))
    return records.withColumn("malformed", is_malformed).withColumnRenamed(
        "line_id", SOURCE_ORDER
    )


def to_bronze_rows(records: DataFrame) -> DataFrame:
    """Tag each record with its target bronze ``table`` and project the columns of all three tables.

    Fields stay raw strings, or null if empty. Fields outside the dataset go into the
    ``extra_fields`` map, so each table keeps a fixed schema under schema drift, even ``Montant``
    alongside ``montant``. A malformed record has null fields but keeps its full ``line_text``.
    """
    positions = col("positions")
    is_in_table = col("table").eqNullSafe
    table_by_dataset = {
        name: dataset.bronze_table for name, dataset in DATASETS.items()
    }
    position_cases = defaultdict(list)
    for dataset in DATASETS.values():
        for index, name in enumerate(dataset.fields):
            position_cases[name].append(
                when(is_in_table(dataset.bronze_table), positions[index])
            )
    extras = transform_values(
        "extra_positions", lambda _, position: _field_at(position)
    )
    target_table = when(col("malformed"), MALFORMED_TABLE).otherwise(
        _lookup_by_dataset(table_by_dataset)
    )
    return records.withColumn("table", target_table).select(
        "table",
        SOURCE_ORDER,
        "file_name",
        "dataset",
        *(
            _field_at(coalesce(*cases)).alias(name)
            for name, cases in position_cases.items()
        ),
        when(~col("malformed"), extras).alias(EXTRA_FIELDS),
        when(col("malformed"), col("line_text")).alias("line_text"),
    )


def bronze_table(rows: DataFrame, name: str) -> DataFrame:
    """Select one of the three bronze tables from the output of ``to_bronze_rows``."""
    return rows.filter(col("table") == name).select(*BRONZE_SCHEMAS[name].names)


def audit_files(lines: DataFrame) -> DataFrame:
    """Report each file's record counts, its missing and extra columns, and whether it
    is ``usable``, which means that no required column is missing."""
    headers = parse_file_headers(lines)
    counts = (
        split_records(lines, headers)
        .groupBy("file_name")
        .agg(
            count("*").alias("nb_records"), count_if("malformed").alias("nb_malformed")
        )
    )
    expected = _expected_field_names()
    required = _lookup_by_dataset(
        {name: dataset.required for name, dataset in DATASETS.items()}
    )
    unexpected = F.filter("header", lambda name: ~array_contains(expected, name))
    return (
        headers.join(counts, "file_name", "left")
        .fillna(0, ["nb_records", "nb_malformed"])
        .select(
            "file_name",
            "dataset",
            "nb_records",
            "nb_malformed",
            array_join(array_except(expected, "header"), ",").alias("missing_columns"),
            array_join(unexpected, ",").alias("extra_columns"),
            (size(array_except(required, "header")) == 0).alias("usable"),
        )
    )


def _filter_dataset_lines(lines: DataFrame) -> DataFrame:
    with_dataset = lines.withColumn("dataset", infer_dataset(col("file_name")))
    return with_dataset.filter(col("dataset").isNotNull())


def _field_at(position: Column) -> Column:
    field = get("fields", position)
    return when(~field.isin("", '""'), unquote(field))


def _expected_field_names() -> Column:
    return _lookup_by_dataset(
        {name: list(dataset.fields) for name, dataset in DATASETS.items()}
    )


def _lookup_by_dataset(mapping: dict[str, str | list[str]]) -> Column:
    return coalesce(
        *(when(col("dataset") == key, lit(mapping[key])) for key in mapping)
    )
