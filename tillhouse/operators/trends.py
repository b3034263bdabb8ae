"""Revenue time series, growth rates and rolling metrics.

Windows in this module run over daily or monthly aggregates, never over individual purchases, so
the size of each window partition is bounded by the date range.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    datediff,
    explode,
    floor,
    inline,
    lag,
    lead,
    least,
    lit,
    row_number,
    sequence,
    stack,
    unix_date,
    when,
    year,
)

from tillhouse.functions.measures import (
    rollup_revenue_and_count,
    growth_percent,
    revenue_and_count,
    to_cents,
)
from tillhouse.functions.periods import (
    GRAINS,
    Grain,
    month_label,
    month_start,
    period_labels,
)

ACTIVE_DAYS = 30


def build_revenue_series(
    purchases: DataFrame, grains: tuple[Grain, ...] = GRAINS
) -> DataFrame:
    """Compute revenue and purchase count per grain and period, numbered chronologically in ``rang``."""
    period_number = row_number().over(Window.partitionBy("grain").orderBy("first_day"))
    return (
        purchases.groupBy("date_achat")
        .agg(*revenue_and_count())
        .select("*", inline(period_labels(col("date_achat"), grains)))
        .groupBy("grain", "periode")
        .agg(F.min("date_achat").alias("first_day"), *rollup_revenue_and_count())
        .select(
            "grain",
            "periode",
            period_number.cast("bigint").alias("rang"),
            "ca_total",
            "nb_achats",
        )
    )


def compute_product_growth(purchases: DataFrame) -> DataFrame:
    """Compare each product's monthly revenue, rounded to cents, with its previous month with sales."""
    product_window = Window.partitionBy("produit").orderBy("month")
    month, revenue = col("month"), col("ca_total")
    return (
        purchases.filter(col("produit").isNotNull())
        .groupBy("produit", month_start(col("date_achat")).alias("month"))
        .agg(to_cents(F.sum("montant")).alias("ca_total"))
        .select(
            "produit",
            month_label(month).alias("mois"),
            revenue,
            month_label(lag(month).over(product_window)).alias("mois_precedent"),
            lag(revenue).over(product_window).alias("ca_precedent"),
        )
        .withColumn("taux_croissance", growth_percent(revenue, col("ca_precedent")))
    )


def compute_rolling_revenue(purchases: DataFrame) -> DataFrame:
    """Compute daily, trailing 7-day, trailing 30-day and year-to-date revenue, plus 30-day distinct
    buyers, for every date from the first purchase to the last."""
    date = col("date")
    next_sale_date = lead(date).over(Window.orderBy(date))
    daily_revenue = (
        purchases.groupBy(col("date_achat").alias("date"))
        .agg(F.sum("montant").alias("revenue"))
        .select(
            date.alias("sold"),
            "revenue",
            coalesce(next_sale_date - 1, date).alias("until"),
        )
        .withColumn("gap", explode(sequence(lit(0), datediff("until", "sold"))))
        .select(
            date_add("sold", "gap").alias("date"),
            when(col("gap") == 0, col("revenue")).otherwise(0.0).alias("ca_jour"),
        )
    )
    date_window = Window.orderBy(date)
    ytd_window = Window.partitionBy(year(date)).orderBy(date)
    return daily_revenue.join(_active_buyer_deltas(purchases), "date", "left").select(
        date,
        "ca_jour",
        F.sum("ca_jour").over(date_window.rowsBetween(-6, 0)).alias("ca_7j"),
        F.sum("ca_jour")
        .over(date_window.rowsBetween(1 - ACTIVE_DAYS, 0))
        .alias("ca_30j"),
        F.sum("ca_jour").over(ytd_window).alias("ca_annee"),
        F.sum("change").over(date_window).alias("nb_clients_30j"),
    )


def _active_buyer_deltas(purchases: DataFrame) -> DataFrame:
    """Compute the net change in active buyers on each ``date``.

    A buyer is active for 30 days from each purchase. To avoid exploding purchases into 30 rows,
    activity is split into non-overlapping intervals that each emit +1 on their first day and -1
    the day after their last. A buyer's purchases in one 30-day bucket always share an interval.
    """
    bucket = floor(unix_date("date_achat") / ACTIVE_DAYS)
    next_start = lead("first_day").over(
        Window.partitionBy("id_client").orderBy("first_day")
    )
    active_intervals = (
        purchases.groupBy("id_client", bucket)
        .agg(
            F.min("date_achat").alias("first_day"),
            F.max("date_achat").alias("last_day"),
        )
        .withColumn("over_on", least(date_add("last_day", ACTIVE_DAYS), next_start))
    )
    deltas = stack(lit(2), "first_day", lit(1), "over_on", lit(-1)).alias(
        "date", "change"
    )
    return (
        active_intervals.select(deltas)
        .groupBy("date")
        .agg(F.sum("change").alias("change"))
    )
