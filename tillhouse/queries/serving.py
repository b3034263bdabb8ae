"""Queries that publish gold tables to the serving store as documents and read them back."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, nullif

from tillhouse.functions.json_text import extract_integer_field
from tillhouse.operators.paging import paginate_published_facts
from tillhouse.operators.star import build_fact_table
from tillhouse.plans import publish
from tillhouse.plans.dashboard import store_panels
from tillhouse.plans.end_to_end import run_all
from tillhouse.plans.export import export_panels, unpivot_exported_tables
from tillhouse.plans.gold import run_gold
from tillhouse.plans.monitoring import check_freshness
from tillhouse.queries import snapshot
from tillhouse.queries.snapshot import AS_OF
from tillhouse.runtime import create_scratch_dir
from tillhouse.sources.layer import Layer
from tillhouse.sources.serving import FolderStore, filter_table_documents


def publish_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the nine gold tables, overwriting existing documents and logging each export."""
    lake = snapshot.build_unpublished_lake(spark, data_dir)
    report = publish.with_store_counts(
        publish.run_publish(lake.gold, lake.store), lake.store
    )
    return report.select(
        "table_name",
        "collection",
        "status",
        "record_count",
        "nb_log_entries",
        "duration_seconds",
    )


def publish_fact_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the fact table as flat JSON documents and read them back."""
    store = snapshot.new_lake(spark).store
    store.publish(
        "fact_achats", build_fact_table(*snapshot.read_silver_tables(spark, data_dir))
    )
    purchase_id = extract_integer_field(col("doc_json"), "id_achat").alias("id_achat")
    return store.documents("fact_achats").select(purchase_id, "collection", "doc_json")


def publish_client_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the published customers with the customer dimension and return the changes."""
    store = snapshot.new_lake(spark).store
    store.restore(
        filter_table_documents(snapshot.serving_docs(spark, data_dir), ["dim_clients"])
    )
    return publish.publish_customer_changes(snapshot.customers(spark, data_dir), store)


def publish_and_check_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the gold tables, then query the store to check their availability and freshness."""
    lake = snapshot.new_lake(spark)
    run_gold(Layer(spark, data_dir), lake.gold)
    publish.run_publish(lake.gold, lake.store)
    return check_freshness(lake.store).select(
        "collection",
        "record_count",
        "write_timestamp",
        "read_timestamp",
        "refresh_time_seconds",
    )


def read_published_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the published fact collection into typed rows and log the row count."""
    return publish.load_published(snapshot.serving_docs(spark, data_dir), "fact_achats")


def published_fact_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paginate the published facts so that each complete document appears exactly once."""
    return paginate_published_facts(
        filter_table_documents(snapshot.serving_docs(spark, data_dir), ["fact_achats"])
    )


def refresh_log_in_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the refresh log into a new store, publish the customers there, and read the log back.
    The new entry is returned with a null ``log_id``, as it has no ID from the original log.
    """
    store = FolderStore(spark, create_scratch_dir(spark, "store"))
    store.log.append(snapshot.refresh_log(spark, data_dir))
    export = store.publish("dim_clients", snapshot.customers(spark, data_dir))
    entries = store.log.read().withColumnRenamed("logged_at", "timestamp")
    return entries.withColumn("log_id", nullif("log_id", lit(export.log_id)))


def dashboard_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the gold tables, export the six dashboard tables from the store, and return their
    metrics in long format."""
    lake = snapshot.new_lake(spark)
    run_gold(Layer(spark, data_dir), lake.gold)
    publish.run_publish(lake.gold, lake.store)
    export_layer = Layer(spark, create_scratch_dir(spark, "exports"))
    return unpivot_exported_tables(export_panels(lake.store, export_layer))


def dashboard_from_published(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the four dashboard panels from all published facts and return the product panel."""
    facts = publish.load_published(
        snapshot.serving_docs(spark, data_dir), "fact_achats"
    )
    return store_panels(facts, snapshot.new_lake(spark).gold)["products"]


def end_to_end_run(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Run the full pipeline from the source files and return totals per published collection."""
    lake = snapshot.new_lake(spark)
    run_all(snapshot.source_lines(spark, data_dir), lake, as_of)
    return publish.published_totals(lake.store)
