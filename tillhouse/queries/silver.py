"""Queries that clean the bronze tables and report on the rejected rows."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators import cleaning, quality
from tillhouse.plans.replay import replay_bad_dates
from tillhouse.plans.silver import run_silver, store_cleaned, store_quarantine
from tillhouse.queries import snapshot
from tillhouse.queries.snapshot import AS_OF
from tillhouse.runtime import run_parallel_by_name
from tillhouse.schemas import CUSTOMERS, DATASETS, PURCHASES, Dataset
from tillhouse.sources.layer import Layer

SLASH_DATE_FORMATS = ("dd/MM/yyyy", "yyyy/MM/dd")


def silver_clients(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Write valid, typed customers to silver, keeping the first row per key."""
    return _read_silver_table(spark, data_dir, CUSTOMERS, as_of)


def silver_achats(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Write valid, typed purchases to silver, without outliers, keeping the first row per key."""
    return _read_silver_table(spark, data_dir, PURCHASES, as_of)


def silver_layer(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Run the silver stage and report the number of rows dropped per table."""
    return run_silver(Layer(spark, data_dir), snapshot.new_lake(spark).silver, as_of)


def cleaning_report(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Report how many rows the silver stage would drop, without writing any tables."""
    customer_report = quality.build_cleaning_report(
        snapshot.read_bronze_customers(spark, data_dir), CUSTOMERS, as_of
    )
    purchase_report = quality.build_cleaning_report(
        snapshot.read_bronze_purchases(spark, data_dir), PURCHASES, as_of
    )
    return customer_report.unionByName(purchase_report)


def clients_quarantine(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Quarantine every customer row dropped during cleaning, with its rejection reason."""
    silver = snapshot.new_lake(spark).silver
    return store_quarantine(Layer(spark, data_dir), silver, CUSTOMERS, as_of)


def achats_quarantine(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Quarantine every purchase row dropped during cleaning, with its rejection reason."""
    silver = snapshot.new_lake(spark).silver
    return store_quarantine(Layer(spark, data_dir), silver, PURCHASES, as_of)


def quarantine_replay(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Write the silver and quarantine tables, then reprocess rows with invalid dates using two
    additional date formats and return the outcome for each row."""
    bronze = Layer(spark, data_dir)
    silver = snapshot.new_lake(spark).silver
    run_silver(bronze, silver, as_of)

    def replay_dataset(name: str) -> DataFrame:
        store_quarantine(bronze, silver, DATASETS[name], as_of)
        return replay_bad_dates(
            bronze, silver, DATASETS[name], SLASH_DATE_FORMATS, as_of
        )

    return DataFrame.union(
        *run_parallel_by_name(spark, DATASETS, replay_dataset).values()
    )


def duplicate_purchase_keys(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """List duplicate purchase keys and flag those with conflicting rows."""
    validated = cleaning.validate_rows(
        snapshot.read_bronze_purchases(spark, data_dir), PURCHASES, as_of
    )
    return quality.find_duplicate_purchase_keys(cleaning.filter_valid_rows(validated))


def suspected_duplicate_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """List silver purchases that appear to be the same sale recorded under different keys."""
    return quality.find_duplicate_sales(snapshot.purchases(spark, data_dir))


def delivery_quality(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Report valid and rejected row counts and arrival lag for each delivery."""
    customer_report = quality.summarize_delivery_quality(
        snapshot.read_bronze_customers(spark, data_dir), CUSTOMERS, as_of
    )
    purchase_report = quality.summarize_delivery_quality(
        snapshot.read_bronze_purchases(spark, data_dir), PURCHASES, as_of
    )
    return customer_report.unionByName(purchase_report)


def _read_silver_table(
    spark: SparkSession, data_dir: str, dataset: Dataset, as_of: datetime
) -> DataFrame:
    silver = snapshot.new_lake(spark).silver
    store_cleaned(
        Layer(spark, data_dir).read(dataset.bronze_table), dataset, silver, as_of
    )
    return silver.read_columns(dataset.silver_table, dataset.silver_schema)
