"""Queries for dashboard charts and analyst reports."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators import (
    distribution,
    paging,
    rankings,
    rollups,
    trends,
    trimming,
)
from tillhouse.operators.indicators import compute_country_kpis
from tillhouse.operators.spellings import harmonize_labels, summarize_label_usage
from tillhouse.queries import snapshot


def revenue_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily, weekly and monthly time series of revenue and purchase counts."""
    return trends.build_revenue_series(snapshot.purchases(spark, data_dir))


def rolling_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling revenue and active buyers over a gap-filled daily series."""
    return trends.compute_rolling_revenue(snapshot.purchases(spark, data_dir))


def monthly_growth_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's monthly revenue and growth since its previous month with sales."""
    return trends.compute_product_growth(snapshot.purchases(spark, data_dir))


def ca_par_produit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by revenue, with purchase count and average order value."""
    products = rollups.product_rollup(snapshot.purchases(spark, data_dir))
    return rankings.rank_by_revenue(products, "produit")


def revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of revenue for each product and each country."""
    return rankings.compute_revenue_shares(
        *snapshot.read_silver_tables(spark, data_dir)
    )


def country_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank countries by revenue and export the table as CSV with display column names."""
    ranked = rankings.rank_countries(*snapshot.read_silver_tables(spark, data_dir))
    export_layer = snapshot.new_lake(spark, "csv").gold
    export_layer.write("country_report", rankings.format_country_table(ranked))
    return ranked


def kpis_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ten headline KPIs for each country."""
    return compute_country_kpis(*snapshot.read_silver_tables(spark, data_dir))


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of revenue and distinct buyers by country, product and month."""
    return rollups.build_revenue_cube(*snapshot.read_silver_tables(spark, data_dir))


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the monthly revenue excluded from the country and product reports."""
    return rollups.reconcile_revenue(*snapshot.read_silver_tables(spark, data_dir))


def harmonize_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map product and country spellings to canonical labels, with their combined revenue."""
    return harmonize_labels(
        summarize_label_usage(*snapshot.read_silver_tables(spark, data_dir))
    )


def top_products_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five best-selling products per country and quarter."""
    return rankings.top_products(*snapshot.read_silver_tables(spark, data_dir))


def amount_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of purchase amounts with 50 equal-width bins."""
    return distribution.amount_histogram(snapshot.purchases(spark, data_dir))


def amount_boxplot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the quartiles, whiskers and outlier count of purchase amounts."""
    return distribution.amount_boxplot(snapshot.purchases(spark, data_dir))


def outlier_filter_until_stable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Iteratively filter outliers within each product until no more rows are removed."""
    return trimming.trim_until_stable(snapshot.purchases(spark, data_dir))


def fact_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the second page of the fact table, with its row count."""
    return paging.fact_page(
        *snapshot.read_silver_tables(spark, data_dir), skip=paging.PAGE_SIZE
    )


def fact_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 100 fact rows, with the size of the full table."""
    return paging.fact_preview(*snapshot.read_silver_tables(spark, data_dir))
