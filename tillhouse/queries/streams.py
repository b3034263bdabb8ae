"""Queries that replay full tables through the streaming jobs, restarting between batches."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.cleaning import compute_outlier_cutoff
from tillhouse.plans.bronze import count_records_per_file
from tillhouse.queries import snapshot
from tillhouse.queries.snapshot import AS_OF
from tillhouse.runtime import create_scratch_dir
from tillhouse.schemas import CUSTOMERS, PURCHASES, SOURCE_ORDER, Dataset
from tillhouse.sources.layer import Layer
from tillhouse.streaming import ingest, summaries
from tillhouse.streaming.facts import FactTable
from tillhouse.streaming.replay import ReplayFeed, replay


def stream_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest CSV files into bronze as they arrive and count the records written per file."""
    job = ingest.BronzeIngest(spark, create_scratch_dir(spark, "stream"))
    file_feed = ReplayFeed(snapshot.source_lines(spark, data_dir), unit="file_name")
    return count_records_per_file(replay(job, file_feed))


def stream_silver_clients(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Validate and deduplicate customers as they stream from bronze to silver."""
    job = ingest.SilverTable.of_customers(
        spark, create_scratch_dir(spark, "stream"), as_of
    )
    return replay(job, _bronze_feed(spark, data_dir, CUSTOMERS))


def stream_silver_achats(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Clean streaming purchases, using an outlier cutoff computed from historical data."""
    cutoff = compute_outlier_cutoff(snapshot.purchases(spark, data_dir))
    job = ingest.SilverTable.of_purchases(
        spark, create_scratch_dir(spark, "stream"), cutoff, as_of
    )
    return replay(job, _bronze_feed(spark, data_dir, PURCHASES))


def stream_fact_achats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the fact table, backfilling late-arriving customers."""
    job = FactTable(spark, create_scratch_dir(spark, "stream"))
    customer_feed = ReplayFeed(snapshot.customers(spark, data_dir), unit="id_client")
    return replay(job, _purchases_feed(spark, data_dir), customer_feed)


def stream_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the headline KPIs from the purchase stream."""
    job = summaries.HeadlineIndicators(spark, create_scratch_dir(spark, "stream"))
    return replay(job, _purchases_feed(spark, data_dir))


def stream_agg_jour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the daily rollup, correcting past days for late-arriving purchases."""
    job = summaries.DailyRollup(spark, create_scratch_dir(spark, "stream"))
    return replay(job, _purchases_feed(spark, data_dir))


def stream_ca_par_pays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update revenue per country by joining the purchase stream to the static customer table."""
    customers = snapshot.customers(spark, data_dir)
    job = summaries.CountryRevenue(
        spark, create_scratch_dir(spark, "stream"), customers
    )
    return replay(job, _purchases_feed(spark, data_dir))


def stream_latest_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the refresh log and track the latest export for each collection."""
    job = summaries.LatestExports(spark, create_scratch_dir(spark, "stream"))
    return replay(job, ReplayFeed(snapshot.refresh_log(spark, data_dir), unit="log_id"))


def _bronze_feed(spark: SparkSession, data_dir: str, dataset: Dataset) -> ReplayFeed:
    bronze_df = Layer(spark, data_dir).read_columns(
        dataset.bronze_table, dataset.raw_schema
    )
    return ReplayFeed(bronze_df, unit=SOURCE_ORDER)


def _purchases_feed(spark: SparkSession, data_dir: str) -> ReplayFeed:
    return ReplayFeed(snapshot.purchases(spark, data_dir), unit="id_achat")
