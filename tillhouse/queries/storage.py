"""Queries that run each source and sink in isolation. Sink queries read back what they write."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.cleaning import normalize_missing_values
from tillhouse.operators.csv_records import (
    to_bronze_rows,
    bronze_table,
    parse_file_headers,
    split_records,
)
from tillhouse.operators.documents import from_documents, to_documents
from tillhouse.operators.freshness import get_latest_exports
from tillhouse.plans.publish import load_published
from tillhouse.plans.silver import read_silver
from tillhouse.queries import snapshot
from tillhouse.schemas import PURCHASES
from tillhouse.sources.layer import Layer


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the purchase CSV files, mapping fields by header and setting missing values to null."""
    lines = snapshot.source_lines(spark, data_dir)
    bronze_rows = to_bronze_rows(split_records(lines, parse_file_headers(lines)))
    purchases = bronze_table(bronze_rows, PURCHASES.bronze_table)
    return normalize_missing_values(purchases, PURCHASES).select(
        *PURCHASES.raw_schema.names
    )


def parquet_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read purchases from the silver layer."""
    return read_silver(Layer(spark, data_dir), PURCHASES)


def csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the silver purchases as UTF-8 CSV with a header."""
    silver = snapshot.new_lake(spark, "csv").silver
    return silver.write(PURCHASES.silver_table, snapshot.purchases(spark, data_dir))


def json_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize the silver purchases to flat JSON documents and parse them back into typed rows."""
    purchases = snapshot.purchases(spark, data_dir)
    return from_documents(to_documents(purchases), purchases.schema)


def publish_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the customers as a collection with one document per customer."""
    store = snapshot.new_lake(spark).store
    store.publish("dim_clients", snapshot.customers(spark, data_dir))
    return store.read("dim_clients")


def read_published(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the published customer collection as typed rows, without storage IDs."""
    return load_published(snapshot.serving_docs(spark, data_dir), "dim_clients")


def refresh_log_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the customers and return the refresh log entry for that export."""
    store = snapshot.new_lake(spark).store
    store.publish("dim_clients", snapshot.customers(spark, data_dir))
    return get_latest_exports(store.log.read()).drop("log_id")
