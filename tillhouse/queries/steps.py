"""Individual silver and gold transformations, each applied in isolation to a full table.

Use them to inspect a single rule or metric without the cost and side effects of running the
whole stage.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.functions import periods, rules
from tillhouse.functions.parsing import parse_moment
from tillhouse.operators import cleaning, indicators, quality, rankings
from tillhouse.operators.freshness import parse_log_entries
from tillhouse.operators.star import join_customers
from tillhouse.queries import snapshot
from tillhouse.queries.snapshot import AS_OF
from tillhouse.schemas import CUSTOMERS, PURCHASES, SOURCE_ORDER


def normalize_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast bronze purchases to their silver types; missing or unparseable values become null."""
    return cleaning.with_typed_fields(
        snapshot.read_bronze_purchases(spark, data_dir), PURCHASES
    )


def parse_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw purchase date with its parsed timestamp."""
    parsed_ts = parse_moment(col("date_achat")).alias("moment")
    return snapshot.read_bronze_purchases(spark, data_dir).select(
        SOURCE_ORDER, "date_achat", parsed_ts
    )


def standardize_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw sign-up date with its standardized ``yyyy-MM-dd`` value."""
    iso_date = periods.day_label(
        parse_moment(col("date_inscription")).cast("date")
    ).alias("jour")
    return snapshot.read_bronze_customers(spark, data_dir).select(
        SOURCE_ORDER, "date_inscription", iso_date
    )


def drop_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop bronze customers with a missing value in any required field."""
    customers = cleaning.normalize_missing_values(
        snapshot.read_bronze_customers(spark, data_dir), CUSTOMERS
    )
    return customers.filter(rules.all_not_null(CUSTOMERS.required))


def filter_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bronze customers whose email address contains an ``@``."""
    return snapshot.read_bronze_customers(spark, data_dir).filter(
        rules.is_email(col("email"))
    )


def filter_non_negative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed bronze purchases with a non-negative amount."""
    return normalize_types(spark, data_dir).filter(
        rules.is_non_negative(col("montant"))
    )


def filter_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bronze purchases with a valid amount of at most twice the exact 99th percentile."""
    bronze_purchases = snapshot.read_bronze_purchases(spark, data_dir)
    within_cutoff = rules.is_within_cutoff(
        col("montant"), cleaning.compute_delivery_cutoff(bronze_purchases)
    )
    return cleaning.get_outlier_rule_input(bronze_purchases).filter(within_cutoff)


def filter_not_future(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return typed bronze purchases dated on or before ``as_of``."""
    return normalize_types(spark, data_dir).filter(
        rules.is_not_future(col("date_achat"), as_of)
    )


def filter_max_age(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return typed bronze purchases dated at most 3,650 days before ``as_of``."""
    return normalize_types(spark, data_dir).filter(
        rules.is_recent(col("date_achat"), as_of)
    )


def dedup_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate typed bronze purchases, keeping the first row per non-null key, valid or not."""
    keyed_purchases = normalize_types(spark, data_dir).filter(
        rules.all_not_null([PURCHASES.key])
    )
    return cleaning.deduplicate_keep_first(keyed_purchases, PURCHASES.key)


def duplicate_count(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Count valid bronze purchases that duplicate the key of an earlier one."""
    report = quality.build_cleaning_report(
        snapshot.read_bronze_purchases(spark, data_dir), PURCHASES, as_of
    )
    return report.select("dataset", "nb_duplicates")


def join_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join purchases to customers; customer columns are null when there is no match."""
    return join_customers(*snapshot.read_silver_tables(spark, data_dir))


def calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the day, month, year, weekday, ISO week and quarter from each purchase date."""
    purchase_dates = snapshot.purchases(spark, data_dir).select(
        "id_achat", "date_achat"
    )
    return purchase_dates.withColumns(periods.calendar_parts(col("date_achat")))


def period_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the day, week and month labels for each purchase."""
    labels = (
        grain.label(col("date_achat")).alias(grain.name) for grain in periods.GRAINS
    )
    return snapshot.purchases(spark, data_dir).select("id_achat", *labels)


def elapsed_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged export's start-to-end elapsed time and its reported duration."""
    elapsed = periods.elapsed_seconds(col("write_start"), col("write_end"))
    entries = parse_log_entries(snapshot.refresh_log(spark, data_dir))
    return entries.select(
        "log_id", "duration_seconds", elapsed.alias("elapsed_seconds")
    )


def kpi_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total revenue, purchase count and average order value."""
    totals = indicators.aggregate_totals(snapshot.purchases(spark, data_dir))
    return totals.select("ca_total", "nb_achats_total", "panier_moyen")


def kpi_unique_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact distinct buyer count, including buyers missing from the customer table."""
    return indicators.aggregate_totals(snapshot.purchases(spark, data_dir)).select(
        "nb_clients_uniques"
    )


def kpi_revenue_per_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average revenue per buyer."""
    return indicators.aggregate_totals(snapshot.purchases(spark, data_dir)).select(
        "montant_moyen_par_client"
    )


def kpi_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue growth between the two latest months with purchases."""
    return indicators.compute_monthly_growth(snapshot.purchases(spark, data_dir))


def kpi_amount_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median, sample standard deviation, min and max of purchase amounts."""
    kpis = indicators.compute_kpis(snapshot.purchases(spark, data_dir))
    return kpis.select("montant_median", "montant_std", "montant_min", "montant_max")


def revenue_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank countries by revenue in descending order."""
    ranked = rankings.rank_countries(*snapshot.read_silver_tables(spark, data_dir))
    return ranked.select("rang", "pays", "ca_total").orderBy("rang")


def project_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the country ranking with display column names."""
    ranked = rankings.rank_countries(*snapshot.read_silver_tables(spark, data_dir))
    return rankings.format_country_table(ranked)
