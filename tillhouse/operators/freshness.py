"""Data freshness metrics for published collections, computed from the export and read logs.

A collection's *refresh time* is the age of its data: the read timestamp minus the end time of
the latest export. Log entries with an unparseable ``write_end`` are ignored throughout.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    max_by,
    struct,
    when,
)

from tillhouse.functions.json_text import is_single_json_object
from tillhouse.functions.measures import percent
from tillhouse.functions.parsing import parse_log_time
from tillhouse.functions.periods import (
    elapsed_seconds,
    timestamp_ntz_literal,
    month_label,
    month_start,
)
from tillhouse.operators.columns import compute_once
from tillhouse.operators.temporal import as_of_join, interval_join
from tillhouse.runtime import create_small_df
from tillhouse.schemas import DEFAULT_PREFIX, STRING, table

# The dashboard's main source tables, which the freshness check monitors.
MONITORED_TABLES = (
    "kpis",
    "fact_achats",
    "ca_par_pays",
    "dim_clients",
    "dim_produits",
    "agg_jour",
)
NEVER_EXPORTED = "No write metadata found"
FRESHNESS_TARGET = timedelta(days=1)


def parse_log_entries(export_log: DataFrame) -> DataFrame:
    """Parse the export log's timestamps. An unparseable ``write_start`` becomes null."""
    parsed_log = compute_once(
        export_log, {"write_end": parse_log_time(col("write_end"))}
    )
    return parsed_log.filter(col("write_end").isNotNull()).withColumn(
        "write_start", parse_log_time(col("write_start"))
    )


def get_latest_exports(export_log: DataFrame) -> DataFrame:
    """Return each collection's latest log entry by ``write_end``, along with its entry count.

    Ties are broken by the highest ``log_id``. Uses an aggregation, so it also supports streaming.
    """
    entry = struct(
        "log_id", "write_start", "write_end", "duration_seconds", "record_count"
    )
    return (
        parse_log_entries(export_log)
        .groupBy("collection")
        .agg(
            max_by(entry, struct("write_end", "log_id")).alias("latest"),
            count("*").alias("nb_entries"),
        )
        .select("collection", "latest.*", "nb_entries")
    )


def compute_data_ages(
    export_log: DataFrame,
    table_names: Sequence[str],
    read_at: datetime,
    prefix: str = DEFAULT_PREFIX,
) -> DataFrame:
    """Return each table's last write and data age at ``read_at``, or an ``error`` if never exported."""
    collections = create_small_df(
        export_log.sparkSession,
        (
            {"collection": name, "full_collection_name": prefix + name}
            for name in table_names
        ),
        table(collection=STRING, full_collection_name=STRING),
    )
    entries = export_log.filter(
        col("collection").isin([prefix + name for name in table_names])
    )
    ages = get_latest_exports(entries).select(
        col("collection").alias("full_collection_name"), *_age_columns(read_at)
    )
    error = when(col("write_timestamp").isNull(), NEVER_EXPORTED).alias("error")
    collection_ages = collections.join(ages, "full_collection_name", "left")
    return collection_ages.select("collection", *ages.columns, error)


def count_documents(documents: DataFrame) -> DataFrame:
    """Count total and malformed (not a single JSON object) documents per ``collection``."""
    is_malformed = ~is_single_json_object(col("doc_json"))
    return documents.groupBy("collection").agg(
        count("*").alias("record_count"), count_if(is_malformed).alias("nb_broken")
    )


def audit_collections(
    document_counts: DataFrame,
    export_log: DataFrame,
    requests: DataFrame,
    read_at: datetime,
) -> DataFrame:
    """Report the data age at ``read_at`` and the ``count_gap`` (actual minus last logged record
    count) for every collection in ``document_counts``, ``export_log`` or ``requests``.
    """
    collections = reduce(
        DataFrame.union, (df.select("collection") for df in (export_log, requests))
    )
    latest_exports = get_latest_exports(export_log).select(
        "collection", *_age_columns(read_at), col("record_count").alias("logged_count")
    )
    return (
        document_counts.join(collections.distinct(), "collection", "full")
        .filter(col("collection").isNotNull())
        .fillna(0)
        .join(latest_exports.drop("read_timestamp"), "collection", "left")
        .withColumn("count_gap", col("record_count") - col("logged_count"))
        .withColumn("error", when(col("write_timestamp").isNull(), NEVER_EXPORTED))
    )


def summarize_ages(ages: DataFrame) -> DataFrame:
    """Summarize the non-null ages from ``compute_data_ages`` in one row: count, mean, min and max."""
    age = col("refresh_time_seconds")
    return ages.agg(
        count(age).alias("nb_collections"),
        avg(age).alias("avg_refresh"),
        F.min(age).alias("min_refresh"),
        F.max(age).alias("max_refresh"),
    )


def rank_by_freshness(ages: DataFrame) -> DataFrame:
    """Rank the exported tables from ``compute_data_ages`` from freshest to stalest.

    The unpartitioned window is safe because there is only one row per requested table.
    """
    row_number = F.row_number().over(
        Window.orderBy("refresh_time_seconds", "collection")
    )
    return ages.filter(col("error").isNull()).select(
        "collection",
        "refresh_time_seconds",
        "write_duration_seconds",
        row_number.cast("bigint").alias("rang"),
    )


def compute_age_per_read(read_log: DataFrame, export_log: DataFrame) -> DataFrame:
    """As-of join each read request to the latest completed export and compute the data age."""
    exports = parse_log_entries(export_log).select(
        "collection", "log_id", col("write_end").alias("write_timestamp")
    )
    requests = _deduplicate_requests(read_log)
    requests_with_export = as_of_join(
        requests,
        exports,
        key="collection",
        event_time="read_timestamp",
        version_time="write_timestamp",
        tie_break="log_id",
    )
    age = elapsed_seconds(col("write_timestamp"), col("read_timestamp"))
    return requests_with_export.select(
        *requests.columns,
        "log_id",
        "write_timestamp",
        age.alias("refresh_time_seconds")
    )


def compute_service_level(
    read_ages: DataFrame, target: timedelta = FRESHNESS_TARGET
) -> DataFrame:
    """Aggregate ``compute_age_per_read`` output per collection and month into age statistics and
    the percentage of reads within ``target``. Reads before the first export miss the target.
    """
    age = col("refresh_time_seconds")
    fresh_count = count_if(age <= target.total_seconds())
    return (
        read_ages.filter(col("collection").isNotNull())
        .groupBy(
            "collection", month_start(col("read_timestamp").cast("date")).alias("mois")
        )
        .agg(
            count("*").alias("nb_reads"),
            count_if(age.isNull()).alias("nb_never_exported"),
            avg(age).alias("avg_refresh"),
            F.max(age).alias("max_refresh"),
            percent(fresh_count, count("*")).alias("fresh_pct"),
        )
        .withColumn("mois", month_label(col("mois")))
    )


def find_reads_during_exports(read_log: DataFrame, export_log: DataFrame) -> DataFrame:
    """Join each read request to every export that was overwriting its collection at read time."""
    timestamps = {
        name: parse_log_time(col(name)) for name in ("write_start", "write_end")
    }
    exports = compute_once(
        export_log.select("collection", "log_id", *timestamps), timestamps
    )
    overlapping_reads = interval_join(
        _deduplicate_requests(read_log),
        exports,
        key="collection",
        event_time="read_timestamp",
        start="write_start",
        end="write_end",
    )
    seconds_left = elapsed_seconds(col("read_timestamp"), col("write_end"))
    return overlapping_reads.select(
        "read_id", "log_id", "collection", seconds_left.alias("seconds_left")
    )


def compute_export_statistics(export_log: DataFrame) -> DataFrame:
    """Compute export count, duration and throughput per collection and month.

    Entries are deduplicated on ``collection`` and ``write_end``, keeping the highest ``log_id``.
    """
    duration = col("export.duration_seconds")
    record_count = col("export.record_count")
    has_metrics = record_count.isNotNull() & (duration > 0)
    throughput = F.sum(when(has_metrics, record_count.cast("double"))) / F.sum(
        when(has_metrics, duration)
    )
    return (
        parse_log_entries(export_log)
        .groupBy("collection", "write_end")
        .agg(
            max_by(struct("duration_seconds", "record_count"), "log_id").alias("export")
        )
        .groupBy("collection", month_start(col("write_end").cast("date")).alias("mois"))
        .agg(
            count("*").alias("nb_exports"),
            avg(duration).alias("avg_duration_seconds"),
            F.max(duration).alias("max_duration_seconds"),
            throughput.alias("records_per_second"),
        )
        .withColumn("mois", month_label(col("mois")))
    )


def _age_columns(read_at: datetime) -> list[Column]:
    return [
        col("write_end").alias("write_timestamp"),
        timestamp_ntz_literal(read_at).alias("read_timestamp"),
        elapsed_seconds(col("write_end"), timestamp_ntz_literal(read_at)).alias(
            "refresh_time_seconds"
        ),
        coalesce("duration_seconds", lit(0.0)).alias("write_duration_seconds"),
    ]


def _deduplicate_requests(read_log: DataFrame) -> DataFrame:
    """Drop duplicate read requests caused by at-least-once delivery."""
    return read_log.select("read_id", "collection", "read_timestamp").distinct()
