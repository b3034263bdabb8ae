"""Monitor the availability and freshness of published data."""

import logging
import time
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tillhouse.functions.periods import timestamp_ntz_literal
from tillhouse.operators.freshness import (
    MONITORED_TABLES,
    summarize_ages,
    audit_collections,
    compute_data_ages,
    count_documents,
)
from tillhouse.runtime import run_parallel_by_name, utc_now, create_small_df
from tillhouse.schemas import (
    BIGINT,
    DEFAULT_PREFIX,
    DOUBLE,
    GOLD_SCHEMAS,
    STRING,
    TIMESTAMP,
    table,
)
from tillhouse.sources.serving import ServingStore, filter_table_documents

logger = logging.getLogger(__name__)

REFRESH_TIMES_SCHEMA = table(
    collection=STRING,
    full_collection_name=STRING,
    write_timestamp=TIMESTAMP,
    read_timestamp=TIMESTAMP,
    refresh_time_seconds=DOUBLE,
    read_duration_seconds=DOUBLE,
    write_duration_seconds=DOUBLE,
    record_count=BIGINT,
    error=STRING,
)


def compute_refresh_times(
    documents: DataFrame,
    log: DataFrame,
    tables: Sequence[str] = tuple(GOLD_SCHEMAS),
    read_at: datetime | None = None,
    prefix: str = DEFAULT_PREFIX,
) -> DataFrame:
    """Return each table's data age at ``read_at`` (default: now) and current document count.

    Counts come from the documents rather than the log, so data loss in a collection is visible.
    All tables are counted in one scan, whose duration is reported as ``read_duration_seconds``.
    """
    read_at, timer_start = read_at or utc_now(), time.perf_counter()
    counts = dict(
        filter_table_documents(documents, tables, prefix)
        .groupBy("collection")
        .count()
        .collect()
    )
    read_metrics = {"read_duration_seconds": time.perf_counter() - timer_start}
    rows = (
        age
        | read_metrics
        | {"record_count": counts.get(age["full_collection_name"], 0)}
        for age in _collect_ages_and_warn(log, tables, read_at, prefix)
    )
    return create_small_df(log.sparkSession, rows, REFRESH_TIMES_SCHEMA)


def summarize_refresh_times(
    log: DataFrame, read_at: datetime | None = None, prefix: str = DEFAULT_PREFIX
) -> DataFrame:
    """Return the mean, minimum and maximum data age of the monitored tables, using only the log."""
    ages = _collect_ages_and_warn(log, MONITORED_TABLES, read_at or utc_now(), prefix)
    return summarize_ages(create_small_df(log.sparkSession, ages, REFRESH_TIMES_SCHEMA))


def check_collection(
    store: ServingStore, name: str, read_at: datetime | None = None
) -> DataFrame:
    """Audit one collection under the store's prefix. Unknown collection names are allowed.

    :param read_at: the reference time for the data age; defaults to the start of the read.
    :return: the collection's ``audit_collections`` row, plus this read's ``read_start`` and
        ``read_duration_seconds``.
    """
    full_name = store.collection(name)
    read_start = utc_now()
    timer_start = time.perf_counter()
    count_query = count_documents(store.documents(name))
    counts = create_small_df(
        store.spark, (row.asDict() for row in count_query.collect()), count_query.schema
    )
    read_seconds = time.perf_counter() - timer_start
    request = create_small_df(
        store.spark, [{"collection": full_name}], table(collection=STRING)
    )
    log_entries = store.log.read().filter(col("collection") == full_name)
    return audit_collections(
        counts, log_entries, request, read_at or read_start
    ).withColumns(
        {
            "read_start": timestamp_ntz_literal(read_start),
            "read_duration_seconds": lit(read_seconds),
        }
    )


def check_freshness(store: ServingStore, read_at: datetime | None = None) -> DataFrame:
    """Report the freshness of the monitored tables as seen by a reader, and log a summary.

    Unlike ``compute_refresh_times``, this counts and times each table separately.
    """

    def measure_read(name: str) -> dict[str, float]:
        timer_start = time.perf_counter()
        metrics = {"record_count": store.documents(name).count()}
        return metrics | {"read_duration_seconds": time.perf_counter() - timer_start}

    ages = _collect_ages_and_warn(
        store.log.read(), MONITORED_TABLES, read_at or utc_now(), store.prefix
    )
    read_metrics = run_parallel_by_name(store.spark, MONITORED_TABLES, measure_read)
    rows = (age | read_metrics[age["collection"]] for age in ages)
    report = create_small_df(store.spark, rows, REFRESH_TIMES_SCHEMA)
    logger.info(
        "Age of %d collections: mean %s s, least %s s, greatest %s s",
        *summarize_ages(report).first()
    )
    return report


def _collect_ages_and_warn(
    log: DataFrame, tables: Sequence[str], read_at: datetime, prefix: str
) -> list[dict]:
    """Collect one ``compute_data_ages`` row per table, warning about any never exported."""
    ages = compute_data_ages(log, tables, read_at, prefix).collect()
    for age in ages:
        if age.error:
            logger.warning("%s: %s", age.full_collection_name, age.error)
    return [age.asDict() for age in ages]
