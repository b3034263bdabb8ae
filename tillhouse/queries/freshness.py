"""Data freshness and export performance queries for published collections."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators import freshness
from tillhouse.plans import monitoring
from tillhouse.queries import snapshot
from tillhouse.queries.snapshot import AS_OF


def refresh_time(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each published table's data age, last write and current document count."""
    documents = snapshot.serving_docs(spark, data_dir)
    log = snapshot.refresh_log(spark, data_dir)
    return monitoring.compute_refresh_times(documents, log, read_at=as_of)


def refresh_summary(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the mean, minimum and maximum data age of the six monitored tables."""
    return monitoring.summarize_refresh_times(
        snapshot.refresh_log(spark, data_dir), as_of
    )


def refresh_ranking(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Rank the monitored tables from freshest to stalest."""
    log = snapshot.refresh_log(spark, data_dir)
    return freshness.rank_by_freshness(
        freshness.compute_data_ages(log, freshness.MONITORED_TABLES, as_of)
    )


def serving_store_audit(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Audit each collection's data age, malformed documents and count against its last export."""
    counts = freshness.count_documents(snapshot.serving_docs(spark, data_dir))
    reads = snapshot.refresh_reads(spark, data_dir)
    log = snapshot.refresh_log(spark, data_dir)
    return freshness.audit_collections(counts, log, reads, as_of)


def latest_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest export of each collection, across all prefixes."""
    return freshness.get_latest_exports(snapshot.refresh_log(spark, data_dir)).drop(
        "nb_entries"
    )


def refresh_time_per_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the collection's data age at the time of each read request."""
    reads = snapshot.refresh_reads(spark, data_dir)
    log = snapshot.refresh_log(spark, data_dir)
    return freshness.compute_age_per_read(reads, log)


def freshness_service_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of reads that returned data at most a day old, per collection and month."""
    return freshness.compute_service_level(refresh_time_per_read(spark, data_dir))


def reads_during_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find read requests that arrived while their collection was being overwritten."""
    reads = snapshot.refresh_reads(spark, data_dir)
    log = snapshot.refresh_log(spark, data_dir)
    return freshness.find_reads_during_exports(reads, log)


def export_duration_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute export duration and write throughput per collection and month."""
    return freshness.compute_export_statistics(snapshot.refresh_log(spark, data_dir))
