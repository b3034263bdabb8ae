"""Ingest and inspect source CSV files."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.csv_records import audit_files
from tillhouse.operators.quality import profile_columns
from tillhouse.plans.bronze import union_landed_records, run_bronze
from tillhouse.queries import snapshot


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the customer and purchase files into bronze and return all stored records."""
    lines = snapshot.source_lines(spark, data_dir)
    return union_landed_records(run_bronze(lines, snapshot.new_lake(spark).bronze))


def source_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each file's header and records before it is loaded."""
    return audit_files(snapshot.source_lines(spark, data_dir))


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing, unparseable and distinct values in each bronze column."""
    return profile_columns(
        {
            "clients": snapshot.read_bronze_customers(spark, data_dir),
            "achats": snapshot.read_bronze_purchases(spark, data_dir),
        }
    )
