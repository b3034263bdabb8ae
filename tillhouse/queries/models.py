"""Model queries. Training cutoffs hold out part of the snapshot for evaluation."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tillhouse.models import forecast, segments
from tillhouse.models.recommendations import recommend_products
from tillhouse.models.repeat_purchase import predict_repeat_purchases
from tillhouse.queries import snapshot
from tillhouse.queries.snapshot import AS_OF

# Holdout periods: days between the training cutoff and the end of the last complete month.
CUSTOMER_TEST_DAYS = 90
FORECAST_TEST_DAYS = 28


def customer_segments(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Group buyers into five segments by recency, frequency and monetary value (RFM)."""
    return segments.segment_customers(snapshot.purchases(spark, data_dir), as_of.date())


def repeat_purchase_model(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each buyer's 90-day repeat purchase probability and the actual outcome."""
    cutoff = _training_cutoff(as_of, CUSTOMER_TEST_DAYS)
    return predict_repeat_purchases(snapshot.purchases(spark, data_dir), cutoff)


def revenue_forecast(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return a 28-day forecast of daily revenue per country, with actuals."""
    cutoff = _training_cutoff(as_of, FORECAST_TEST_DAYS)
    return forecast.forecast_revenue(
        *snapshot.read_silver_tables(spark, data_dir), cutoff
    )


def product_recommendations(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Recommend five products per buyer, excluding those already purchased."""
    cutoff = _training_cutoff(as_of, CUSTOMER_TEST_DAYS)
    return recommend_products(snapshot.purchases(spark, data_dir), cutoff)


def _training_cutoff(as_of: datetime, test_days: int) -> date:
    return as_of.date().replace(day=1) - timedelta(days=test_days + 1)
