"""Helpers for running NumPy and Arrow code on executors in size-limited batches."""

import io
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from importlib import resources
from importlib.resources.abc import Traversable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, col, explode
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.filesystem import Location
from tillhouse.operators.columns import make_unique_name
from tillhouse.runtime import get_shared_dir

Columns = Sequence[Sequence]

# Intermediate arrays take about 30x a batch's text size, so Spark's 64 MB default is too large.
BATCH_BYTES = 3 << 20
_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_PACKAGE = "tillhouse"

_shipping_lock = threading.Lock()
_shipped_to: set[str] = set()


def with_batch_columns(
    df: DataFrame, func: Callable[..., Columns], inputs: Sequence[Column], schema: str
) -> DataFrame:
    """Add the columns in ``schema``, replacing any existing columns with the same names.

    ``func`` receives a batch as one Arrow array per input and returns one sequence per output
    column. The other columns of ``df`` never leave the JVM.
    """
    prepare_executors(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def compute_batch(*arrays: pa.Array) -> pa.Array:
        return to_record_batch(func(*arrays), arrow_schema).to_struct_array()

    # Wrap the UDF in a generator so it runs once: Catalyst would inline a plain projection into
    # every filter that references it.
    udf_result = explode(array(arrow_udf(compute_batch, spark_schema)(*inputs)))
    temp_col = make_unique_name("computed", [*df.columns, *spark_schema.names], "_")
    return (
        df.withColumn(temp_col, udf_result)
        .withColumns({field: col(temp_col)[field] for field in spark_schema.names})
        .drop(temp_col)
    )


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[list[pa.Array]]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Map each partition's batches, passed as lists of columns, to any number of output batches."""
    prepare_executors(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batch.columns for batch in batches):
            yield to_record_batch(columns, arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_batches(df: DataFrame, func: Callable[..., Columns], schema: str) -> DataFrame:
    """Map each batch, passed as one Arrow array per column, to an output batch of any length."""
    return map_partitions(
        df, lambda batches: (func(*batch) for batch in batches), schema
    )


def to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            values.cast(field.type)
            if isinstance(values, pa.Array)
            else pa.array(values, field.type)
        )
        for values, field in zip(columns, schema, strict=True)
    ]
    return pa.record_batch(arrays, schema=schema)


def prepare_executors(spark: SparkSession) -> None:
    """Ship this package to the executors, and cap the Arrow batch size unless it is already set."""
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, BATCH_BYTES)
    sc = spark.sparkContext
    with _shipping_lock:
        if sc.applicationId not in _shipped_to:
            sc.addPyFile(
                _stage_shared_file(spark, f"{_PACKAGE}.zip", _build_package_archive())
            )
            _shipped_to.add(sc.applicationId)


def distribute(spark: SparkSession, name: str, content: bytes) -> str:
    """Distribute a file to every executor and return its name for ``SparkFiles.get``."""
    uri = _stage_shared_file(spark, name, content)
    spark.sparkContext.addFile(uri)
    return uri.rpartition("/")[2]


def _stage_shared_file(spark: SparkSession, name: str, content: bytes) -> str:
    """Stage a file under a unique name. It is kept until exit, as new executors may fetch it."""
    file_id = uuid.uuid4().hex
    staging_dir = Location(spark, get_shared_dir(spark)).new_folder(f"file-{file_id}")
    staging_dir.remove_on_exit()
    file = staging_dir / f"{file_id}-{name}"
    file.write_bytes(content)
    return file.qualified_uri()


def _build_package_archive() -> bytes:
    def add_sources(directory: Traversable, path: str) -> None:
        for entry in directory.iterdir():
            if entry.is_dir():
                add_sources(entry, f"{path}/{entry.name}")
            elif entry.name.endswith(".py"):
                archive.writestr(f"{path}/{entry.name}", entry.read_bytes())

    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        add_sources(resources.files(_PACKAGE), _PACKAGE)
    return buffer.getvalue()
