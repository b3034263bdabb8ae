"""Customer analytics: value, retention and market basket analysis."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators import baskets, customers, rankings
from tillhouse.queries import snapshot
from tillhouse.queries.snapshot import AS_OF


def customer_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spending and activity per customer, including buyers with no customer record."""
    return customers.compute_customer_revenue(
        *snapshot.read_silver_tables(spark, data_dir)
    )


def top_customers_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers in each country, with their share of its revenue."""
    return rankings.top_customers(*snapshot.read_silver_tables(spark, data_dir))


def revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all buyers by revenue and compute their cumulative revenue share."""
    return rankings.compute_revenue_concentration(snapshot.purchases(spark, data_dir))


def rfm_scores(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value."""
    return customers.rfm_scores(snapshot.purchases(spark, data_dir), as_of.date())


def signup_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and revenue for each monthly sign-up cohort."""
    return customers.build_signup_cohorts(*snapshot.read_silver_tables(spark, data_dir))


def new_and_returning_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each month's buyers and revenue into new, retained and returning segments."""
    return customers.new_and_returning_buyers(snapshot.purchases(spark, data_dir))


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customer keys linked directly or transitively by shared email addresses."""
    return customers.resolve_identities(snapshot.read_bronze_customers(spark, data_dir))


def product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that have at least five buyers in common, with their lift."""
    return baskets.find_product_pairs(snapshot.purchases(spark, data_dir))
