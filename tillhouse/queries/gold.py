"""Gold layer queries: the star schema and revenue summaries."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.functions.csv_text import format_record
from tillhouse.operators import cleaning, rollups, star
from tillhouse.plans.gold import query_gold, compute_control_totals, run_gold
from tillhouse.queries import snapshot
from tillhouse.queries.snapshot import AS_OF
from tillhouse.schemas import CUSTOMERS, PURCHASES
from tillhouse.sources.layer import Layer

QUARTERLY_BUSINESS_SQL = """
    SELECT d.annee, d.trimestre,
           sum(f.montant) AS ca_total,
           count(*) AS nb_achats,
           count(DISTINCT f.produit) AS nb_produits,
           sum(CASE WHEN d.jour_semaine IN ('Saturday', 'Sunday') THEN f.montant ELSE 0 END)
               AS ca_weekend,
           100 * sum(f.montant) / nullif((SELECT ca_total FROM kpis), 0) AS share_pct
    FROM fact_achats f JOIN dim_dates d ON d.date = f.date_achat
    GROUP BY d.annee, d.trimestre
"""


def gold_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the gold stage and report the row count and revenue of each of its nine tables."""
    return compute_control_totals(
        run_gold(Layer(spark, data_dir), snapshot.new_lake(spark).gold)
    )


def fact_achats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the purchase fact table, enriched with customer attributes, month and week."""
    return _build_gold_table(spark, data_dir, "fact_achats")


def kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ten headline KPIs as a single row."""
    return _build_gold_table(spark, data_dir, "kpis")


def dim_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the customer dimension, including customers with no purchases."""
    return _build_gold_table(spark, data_dir, "dim_clients")


def dim_clients_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the customer dimension as CSV, read it back and return each customer's CSV record."""
    dimension = _build_gold_table(spark, data_dir, "dim_clients", format="csv")
    record = format_record(*map(col, CUSTOMERS.fields))
    return dimension.select("id_client", record.alias("csv_record"))


def dim_produits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the product dimension, with surrogate keys assigned in order of first appearance."""
    return _build_gold_table(spark, data_dir, "dim_produits")


def dim_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the date dimension, with calendar attributes for each distinct purchase date."""
    return _build_gold_table(spark, data_dir, "dim_dates")


def agg_jour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write revenue, average order value, purchase count and distinct buyers per day."""
    return _build_gold_table(spark, data_dir, "agg_jour")


def agg_semaine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write revenue, average order value, purchase count and distinct buyers per week (Mon-Sun)."""
    return _build_gold_table(spark, data_dir, "agg_semaine")


def agg_mois(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write revenue, average order value, purchase count and distinct buyers per month."""
    return _build_gold_table(spark, data_dir, "agg_mois")


def ca_par_pays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write revenue, average order value, purchase and buyer counts per country, highest first."""
    return _build_gold_table(spark, data_dir, "ca_par_pays")


def ca_par_pays_from_raw(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Clean both bronze tables and report revenue per country, without writing any tables."""
    purchases = cleaning.clean(
        snapshot.read_bronze_purchases(spark, data_dir), PURCHASES, as_of
    )
    customers = cleaning.clean(
        snapshot.read_bronze_customers(spark, data_dir), CUSTOMERS, as_of
    )
    return rollups.country_rollup(rollups.aggregate_by_buyer(purchases), customers)


def fact_with_dimension_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the product and date dimension surrogate keys for each purchase."""
    purchases = snapshot.purchases(spark, data_dir)
    return star.with_dimension_keys(
        purchases,
        star.build_product_dimension(purchases),
        star.build_date_dimension(purchases),
    )


def adhoc_gold_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the nine gold tables as SQL views and query a quarterly business summary."""
    gold = snapshot.new_lake(spark).gold
    run_gold(Layer(spark, data_dir), gold)
    return query_gold(gold, QUARTERLY_BUSINESS_SQL)


def _build_gold_table(
    spark: SparkSession, data_dir: str, name: str, format: str = "parquet"
) -> DataFrame:
    return run_gold(
        Layer(spark, data_dir), snapshot.new_lake(spark, format).gold, [name]
    )[name]
