"""Runtime utilities for jobs: scratch storage, the current time and concurrency."""

import atexit
import json
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from datetime import UTC, datetime
from functools import cache, partial
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit
from pyspark.sql.types import ArrayType, StructType

from tillhouse.filesystem import Location, OwnedFolder

Result = TypeVar("Result")

_scope: ContextVar[list[OwnedFolder] | None] = ContextVar("scratch_scope", default=None)


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, like all timestamps in the lake."""
    return datetime.now(UTC).replace(tzinfo=None)


def once(job: Callable[[], Result]) -> Callable[[], Result]:
    """Return a thread-safe wrapper that runs ``job`` on the first call and caches its result."""
    lock, cached_job = threading.Lock(), cache(job)

    def wrapper() -> Result:
        with lock:
            return cached_job()

    return wrapper


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir and not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    return checkpoint_dir or _get_local_temp_dir()


@once
def _get_local_temp_dir() -> str:
    temp_dir = tempfile.mkdtemp(prefix="tillhouse-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return f"file:{temp_dir}"


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Create a directory in shared storage. It is removed when the enclosing ``scratch_scope``
    exits, or on application exit if no scope is active."""
    scratch_dir = Location(spark, get_shared_dir(spark)).new_folder(
        f"{prefix}-{uuid.uuid4().hex}"
    )
    scope = _scope.get()
    if scope is None:
        scratch_dir.remove_on_exit()
    else:
        scope.append(scratch_dir)
    return scratch_dir.uri


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Remove the scratch directories created in this block on exit.

    DataFrames built inside may read from them, so only use persisted results outside the block.
    """
    scratch_dirs = []
    token = _scope.set(scratch_dirs)
    try:
        yield
    finally:
        _scope.reset(token)
        for scratch_dir in scratch_dirs:
            scratch_dir.remove()


def materialize(
    df: DataFrame, prefix: str, partition_by: str | None = None
) -> DataFrame:
    """Write ``df`` to shared scratch storage and read it back.

    This truncates lineage in a way that survives executor loss, freezes values that depend on
    partitioning, and lets Spark plan downstream joins using the table's actual size.
    """
    path = f"{create_scratch_dir(df.sparkSession, prefix)}/rows"
    df.write.parquet(path, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def create_small_df(
    spark: SparkSession, records: Iterable[Mapping[str, Any]], schema: StructType
) -> DataFrame:
    """Create a DataFrame from a small number of records; missing fields are null.

    Unlike ``createDataFrame``, this starts no Python worker, and Spark knows the result is small.
    """
    records_json = json.dumps(list(records), default=lambda dt: dt.isoformat())
    single_row_df = spark.range(1, numPartitions=1)
    return single_row_df.select(inline(from_json(lit(records_json), ArrayType(schema))))


def run_in_parallel(
    spark: SparkSession, jobs: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark jobs concurrently, so small jobs use capacity left idle by large ones.

    Results are returned in input order. An exception is raised only after all jobs have finished,
    so no writes are still in progress when the caller handles it.
    """
    jobs = [inheritable_thread_target(spark)(job) for job in jobs]
    with ThreadPoolExecutor(max_workers=max(len(jobs), 1)) as pool:
        futures = [pool.submit(copy_context().run, job) for job in jobs]
    return [future.result() for future in futures]


def run_parallel_by_name(
    spark: SparkSession, names: Iterable[str], job: Callable[[str], Result]
) -> dict[str, Result]:
    """Run ``job`` for each name using ``run_in_parallel`` and return the results keyed by name."""
    names = list(names)
    return dict(
        zip(names, run_in_parallel(spark, (partial(job, name) for name in names)))
    )
