"""Approximate queries with known error bounds, for inputs where exact results are too expensive."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators import estimates
from tillhouse.plans.silver import store_within_estimated_cutoff
from tillhouse.queries import snapshot


def approx_buyers_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and merge daily sketches to estimate buyers per day, week, month and overall."""
    sketches = estimates.daily_buyer_sketches(snapshot.purchases(spark, data_dir))
    stored_sketches = snapshot.new_lake(spark).gold.write(
        "daily_buyer_sketches", sketches
    )
    return estimates.estimate_buyers_by_period(stored_sketches)


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each product's amount quartiles and 99th percentile, within 0.1% rank error."""
    return estimates.estimate_amount_quantiles(snapshot.purchases(spark, data_dir))


def approx_outlier_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and count bronze purchases with amounts up to twice the approximate 99th percentile."""
    raw_df = snapshot.read_bronze_purchases(spark, data_dir)
    return store_within_estimated_cutoff(raw_df, snapshot.new_lake(spark).silver)


def approx_frequent_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: buyers that each account for at least 0.5% of all purchases."""
    return estimates.find_frequent_buyers(snapshot.purchases(spark, data_dir))
