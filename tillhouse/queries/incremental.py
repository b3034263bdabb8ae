"""Incremental loads that apply the bronze tables as a new batch on top of existing silver data."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.deliveries import (
    build_customer_history,
    join_customers_point_in_time,
)
from tillhouse.plans import incremental
from tillhouse.plans.gold import read_gold, run_gold
from tillhouse.plans.publish import run_publish
from tillhouse.queries import snapshot
from tillhouse.queries.snapshot import AS_OF
from tillhouse.runtime import run_parallel_by_name
from tillhouse.schemas import CUSTOMERS, PURCHASES
from tillhouse.sources.layer import Layer


def silver_achats_merge(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Merge incoming purchases into the silver table, keeping the first record per key."""
    silver = snapshot.new_lake(spark).silver
    silver.write(PURCHASES.silver_table, snapshot.purchases(spark, data_dir))
    merged = incremental.merge_purchases(
        snapshot.read_bronze_purchases(spark, data_dir), silver, as_of
    )
    return merged.select(*PURCHASES.fields, "origine")


def dim_clients_upsert(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Upsert incoming customers into the customer dimension."""
    gold = snapshot.new_lake(spark).gold
    run_gold(Layer(spark, data_dir), gold, ["dim_clients"])
    bronze_customers = snapshot.read_bronze_customers(spark, data_dir)
    return incremental.upsert_customers(bronze_customers, gold, "dim_clients", as_of)


def dim_clients_history(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Build the SCD Type 2 customer history, starting from the existing silver records."""
    bronze_customers = snapshot.read_bronze_customers(spark, data_dir)
    return build_customer_history(
        snapshot.customers(spark, data_dir), bronze_customers, as_of
    )


def fact_point_in_time(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Join each purchase to its customer's email and country as of the purchase date."""
    history = dim_clients_history(spark, data_dir, as_of)
    return join_customers_point_in_time(snapshot.purchases(spark, data_dir), history)


def agg_jour_incremental(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Update the stored daily rollup, recomputing only the days with new purchases."""
    gold = snapshot.new_lake(spark).gold
    run_gold(Layer(spark, data_dir), gold, ["agg_jour"])
    existing = snapshot.purchases(spark, data_dir)
    new_purchases = incremental.find_new_purchases(
        existing, snapshot.read_bronze_purchases(spark, data_dir), as_of
    )
    return incremental.update_rollup(gold, existing, new_purchases)


def incremental_run(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Seed and publish a lake from the silver tables, run an incremental load, and return the
    fact table with the action applied to each row."""
    lake = snapshot.new_lake(spark)
    source = Layer(spark, data_dir)
    table_names = (PURCHASES.silver_table, CUSTOMERS.silver_table)
    run_parallel_by_name(
        spark, table_names, lambda name: lake.silver.write(name, source.read(name))
    )
    run_gold(lake.silver, lake.gold)
    run_publish(lake.gold, lake.store)
    bronze_dfs = snapshot.read_bronze_purchases(
        spark, data_dir
    ), snapshot.read_bronze_customers(spark, data_dir)
    changes = incremental.run_increment(*bronze_dfs, lake, as_of)
    return incremental.with_fact_actions(read_gold(lake.gold, "fact_achats"), changes)
