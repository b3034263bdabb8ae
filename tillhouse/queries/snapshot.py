"""Readers for the tables in a snapshot directory, each stored as ``<name>.parquet``.

===================  ==========================================================
``source_lines``     source CSV files, one row per line
``clients_raw``      bronze customers
``achats_raw``       bronze purchases
``clientele``        silver customers
``achats``           silver purchases
``serving_docs``     a dump of the serving store
``refresh_log``      a dump of the export log
``refresh_reads``    freshness requests received by the serving store
===================  ==========================================================

Table names match those in a lake, so a snapshot can also be read as a bronze or silver layer.
"""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse import schemas
from tillhouse.plans.gold import run_gold
from tillhouse.runtime import run_in_parallel, create_scratch_dir
from tillhouse.schemas import CUSTOMERS, PURCHASES
from tillhouse.sources.lake import Lake
from tillhouse.sources.layer import Layer
from tillhouse.sources.serving import FolderStore

# Snapshot timestamp. Date and age checks are relative to it, so results are reproducible.
AS_OF = datetime(2025, 3, 15, 12)


def new_lake(spark: SparkSession, format: str = "parquet") -> Lake:
    """Create an empty temporary lake that lasts until its scratch scope or the application ends."""
    return Lake.at(spark, create_scratch_dir(spark, "lake"), format)


def build_unpublished_lake(
    spark: SparkSession, data_dir: str, tables: Iterable[str] = schemas.GOLD_SCHEMAS
) -> Lake:
    """Build gold tables in a new lake and restore the snapshot's serving store and refresh log."""
    lake = new_lake(spark)
    run_in_parallel(
        spark,
        [
            lambda: run_gold(Layer(spark, data_dir), lake.gold, tables),
            lambda: restore_store(spark, data_dir, lake.store),
        ],
    )
    return lake


def restore_store(spark: SparkSession, data_dir: str, store: FolderStore) -> None:
    """Load the snapshot's documents and log entries into an empty store."""
    store.restore(serving_docs(spark, data_dir))
    store.log.append(refresh_log(spark, data_dir))


def source_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_with_schema(
        spark, data_dir, "source_lines", schemas.SOURCE_LINES_SCHEMA
    )


def read_bronze_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return Layer(spark, data_dir).read(CUSTOMERS.bronze_table)


def read_bronze_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return Layer(spark, data_dir).read(PURCHASES.bronze_table)


def customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_with_schema(
        spark, data_dir, CUSTOMERS.silver_table, schemas.GOLD_SCHEMAS["dim_clients"]
    )


def purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_with_schema(
        spark, data_dir, PURCHASES.silver_table, PURCHASES.silver_schema
    )


def read_silver_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return the silver tables as ``(purchases, customers)``."""
    return purchases(spark, data_dir), customers(spark, data_dir)


def serving_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_with_schema(spark, data_dir, "serving_docs", schemas.STORE_DUMP_SCHEMA)


def refresh_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_with_schema(spark, data_dir, "refresh_log", schemas.REFRESH_LOG_SCHEMA)


def refresh_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_with_schema(
        spark, data_dir, "refresh_reads", schemas.REFRESH_READS_SCHEMA
    )


def _read_with_schema(
    spark: SparkSession, data_dir: str, name: str, schema: StructType
) -> DataFrame:
    return Layer(spark, data_dir).read_columns(name, schema)
