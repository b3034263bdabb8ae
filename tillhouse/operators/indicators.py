"""Sales KPIs, overall and per country."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    get,
    lit,
    sort_array,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
)

from tillhouse.functions.measures import growth_percent, to_cents, total
from tillhouse.functions.periods import month_start
from tillhouse.operators.quantiles import (
    OrderStatistics,
    ranked_quantile,
    value_counts,
    value_ranks,
)
from tillhouse.operators.rollups import Subtotals, with_country
from tillhouse.runtime import materialize
from tillhouse.schemas import GOLD_SCHEMAS


def compute_kpis(purchases: DataFrame) -> DataFrame:
    """Build the single-row ``kpis`` table. Empty input yields zero totals and nulls elsewhere."""
    return compute_kpis_from_subtotals(Subtotals.in_one_scan(purchases))


def compute_kpis_from_subtotals(subtotals: Subtotals) -> DataFrame:
    """Build the same table as ``compute_kpis`` from subtotals, without rescanning purchases."""
    amounts = subtotals.amounts
    amount = col("montant")
    purchase_count = col("nb_achats")
    stats = OrderStatistics(amounts, "montant", weight="nb_achats")
    (median,) = stats.quantiles([0.5])
    # Center on the median to keep the squared terms small and avoid catastrophic cancellation.
    deviation = amount - (median or 0.0)
    sum_of_squares = F.sum(purchase_count * deviation * deviation) - F.pow(
        F.sum(purchase_count * deviation), 2
    ) / max(stats.count, 1)
    growth = compute_monthly_growth(
        subtotals.days.withColumnRenamed("ca_total", "montant")
    )
    return (
        amounts.agg(
            total("ca_total").alias("ca_total"),
            lit(stats.count).cast("bigint").alias("nb_achats_total"),
            lit(median).cast("double").alias("montant_median"),
            sqrt(try_divide(sum_of_squares, lit(stats.count - 1))).alias("montant_std"),
            F.min(amount).alias("montant_min"),
            F.max(amount).alias("montant_max"),
        )
        .withColumn(
            "nb_clients_uniques", subtotals.buyers.agg(count("id_client")).scalar()
        )
        .withColumns(
            average_kpi_columns() | {"taux_croissance_mensuel": growth.scalar()}
        )
        .select(*GOLD_SCHEMAS["kpis"].names)
    )


def compute_country_kpis(purchases: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute the KPIs for each country. Growth is calculated on revenue in whole cents."""
    sales = with_country(purchases, customers).select(
        "pays", "id_client", "date_achat", "montant"
    )
    sales = materialize(sales, "sales")
    medians = (
        value_ranks(value_counts(sales, ["pays"], "montant"), ["pays"], "montant")
        .groupBy("pays")
        .agg(ranked_quantile("montant", 0.5).alias("montant_median"))
    )
    return (
        aggregate_totals(sales, "pays")
        .join(compute_monthly_growth(sales, "pays", in_cents=True), "pays")
        .join(medians, "pays")
        .select("pays", *GOLD_SCHEMAS["kpis"].names)
    )


def aggregate_totals(purchases: DataFrame, *group_cols: str) -> DataFrame:
    """Compute all KPIs except growth and median in a single aggregation."""
    return (
        purchases.groupBy(*group_cols)
        .agg(
            total("montant").alias("ca_total"),
            count("*").alias("nb_achats_total"),
            count_distinct("id_client").alias("nb_clients_uniques"),
            stddev_samp("montant").alias("montant_std"),
            F.min("montant").alias("montant_min"),
            F.max("montant").alias("montant_max"),
        )
        .withColumns(average_kpi_columns())
    )


def compute_monthly_growth(
    purchases: DataFrame, *group_cols: str, in_cents: bool = False
) -> DataFrame:
    """Compute ``taux_croissance_mensuel`` by applying ``latest_growth`` to monthly revenue."""
    revenue = to_cents("revenue") if in_cents else col("revenue")
    return (
        purchases.groupBy(*group_cols, month_start(col("date_achat")).alias("month"))
        .agg(F.sum("montant").alias("revenue"))
        .groupBy(*group_cols)
        .agg(latest_growth(col("month"), revenue).alias("taux_croissance_mensuel"))
    )


def average_kpi_columns() -> dict[str, Column]:
    """Return expressions for revenue per purchase and per customer, based on the KPI totals."""
    return {
        "panier_moyen": try_divide("ca_total", "nb_achats_total"),
        "montant_moyen_par_client": try_divide("ca_total", "nb_clients_uniques"),
    }


def latest_growth(month: Column, revenue: Column) -> Column:
    """Return an aggregate expression for the percentage growth between the two latest months.

    Expects one row per month. The months need not be consecutive or complete. The collected list
    stays small because it is bounded by the number of months.
    """
    monthly_revenues = collect_list(struct(month, revenue.alias("revenue")))
    revenues_latest_first = sort_array(monthly_revenues, asc=False)["revenue"]
    return growth_percent(get(revenues_latest_first, 0), get(revenues_latest_first, 1))
