"""Shared test helpers."""

import gzip
import math
import threading
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.classic.dataframe import DataFrame as LocalDataFrame
from pyspark.sql.types import StructType

from tillhouse.runtime import once, create_small_df

# Disable auto-broadcast joins and partition coalescing so small inputs execute like large ones.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
DUCKDB_TO_SPARK_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
}

_submitted_plans: ContextVar[list[str] | None] = ContextVar(
    "submitted_plans", default=None
)


def create_df(
    spark: SparkSession, schema: str | StructType, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a multi-partition DataFrame from the given tuples."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = (dict(zip(schema.names, row, strict=True)) for row in rows)
    return create_small_df(spark, records, schema).repartition(3)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, optionally selecting only the given columns."""
    return sorted(map(tuple, df.select(*columns or ["*"]).collect()), key=_sort_key)


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows match in any order, with a tolerance for float summation error."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(expected)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in the snapshot."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def assert_matches_sql(result_df: DataFrame, data_dir: str, query: str) -> None:
    """Assert that column names, types and rows match the DuckDB query result on the snapshot."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(query)
        types = [DUCKDB_TO_SPARK_TYPES[str(dtype)] for dtype in expected.types]
        assert result_df.dtypes == list(zip(expected.columns, types))
        assert_same_rows(result_df.collect(), expected.fetchall())


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


@contextmanager
def losing_shuffle_output(spark: SparkSession) -> Iterator[None]:
    """Repeatedly unregister all shuffle map output, with exponential backoff so jobs can finish."""
    tracker = spark.sparkContext._jsc.sc().env().mapOutputTracker()
    executor_id = spark.conf.get("spark.executor.id")
    stop_event = threading.Event()

    def drop_map_outputs():
        delay = 0.02
        while not stop_event.wait(delay):
            tracker.removeOutputsOnExecutor(executor_id)
            delay *= 1.05

    fault_injector = threading.Thread(target=drop_map_outputs)
    fault_injector.start()
    try:
        yield
    finally:
        stop_event.set()
        fault_injector.join()


def write_files(folder: Path, files: Mapping[str, str]) -> str:
    """Write UTF-8 text files, preserving line endings, and return the folder path."""
    for name, text in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(text.encode())
    return str(folder)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def submitted_plans() -> Iterator[list[str]]:
    """Capture physical plans of writes and other actions in this block, including parallel ones."""
    _instrument_actions()
    plans = []
    token = _submitted_plans.set(plans)
    try:
        yield plans
    finally:
        _submitted_plans.reset(token)


def count_file_scans(path: str, plans: Iterable[str]) -> int:
    return sum(
        "FileScan" in line and f"{path}]" in line
        for p in plans
        for line in p.splitlines()
    )


def count_scanned_rows(df: DataFrame) -> int:
    """Execute the DataFrame and return the total number of rows output by its file scans."""
    with session_settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        df = df.select("*")
        df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    nodes = [leaves.apply(i) for i in range(leaves.size())]
    metrics = (
        node.metrics().apply("numOutputRows")
        for node in nodes
        if "Scan" in node.nodeName()
    )
    return sum(metric.value() for metric in metrics)


def list_part_files(*folders: str) -> set[Path]:
    """Return the part files visible to readers in the given folders."""
    return {file for folder in folders for file in Path(folder).glob("*/part-*")}


def assert_compressed(store_root: str, collection: str, expected_count: int) -> None:
    """Assert that the collection has the expected document count and a gzip ratio above 3:1."""
    files = Path(store_root, "collections", f"collection={collection}").glob("part-*")
    compressed = b"".join(file.read_bytes() for file in files)
    decompressed = gzip.decompress(compressed)
    assert decompressed.count(b"\n") == expected_count
    assert 3 * len(compressed) < len(decompressed)


@once
def _instrument_actions() -> None:
    def with_plan_capture(action: Callable) -> Callable:
        @wraps(action)
        def wrapper(target, *args, **kwargs):
            if (plans := _submitted_plans.get()) is not None:
                plans.append(
                    get_physical_plan(
                        target if isinstance(target, DataFrame) else target._df
                    )
                )
            return action(target, *args, **kwargs)

        return wrapper

    actions = {
        LocalDataFrame: "collect count isEmpty",
        DataFrameWriter: "csv json parquet text",
    }
    for cls, names in actions.items():
        for name in names.split():
            setattr(cls, name, with_plan_capture(getattr(cls, name)))


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float | int):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-7)
    return got == wanted


def _sort_key(row: Sequence) -> tuple:
    """Sort on exact values before floats so floating-point error does not change the row order."""
    not_null_mask = [value is not None for value in row]
    exact_values = [
        value for value in row if value is not None and not isinstance(value, float)
    ]
    return (
        not_null_mask,
        exact_values,
        [round(value, 4) for value in row if isinstance(value, float)],
    )
