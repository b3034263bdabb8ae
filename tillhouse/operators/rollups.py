"""Revenue, average order value, purchase count and distinct buyers by period, country and product.

Country rollups first aggregate purchases to one row per buyer. The join with customers is then
one-to-one, which avoids skew even if a single account has a third of all purchases.
"""

from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    grouping,
    grouping_id,
    when,
)

from tillhouse.functions.measures import (
    rollup_revenue_and_count,
    average_order_value,
    revenue_and_count,
    total,
)
from tillhouse.functions.periods import DAY, Grain, month_label, month_start
from tillhouse.operators.joins import lookup
from tillhouse.runtime import materialize

_SUBTOTAL_KEYS = ("id_client", "montant", "date_achat")


class Subtotals(NamedTuple):
    """``ca_total`` and ``nb_achats`` per ``id_client``, per ``montant`` and per ``date_achat``."""

    buyers: DataFrame
    amounts: DataFrame
    days: DataFrame

    @classmethod
    def on_demand(cls, purchases: DataFrame) -> Self:
        """Build lazy subtotals, each of which rescans the purchases whenever it is evaluated."""
        return cls(
            *(
                purchases.groupBy(key).agg(*revenue_and_count())
                for key in _SUBTOTAL_KEYS
            )
        )

    @classmethod
    def in_one_scan(cls, purchases: DataFrame) -> Self:
        """Compute and materialize all three subtotals in a single scan using grouping sets."""
        keys = _SUBTOTAL_KEYS
        grouping_key = coalesce(*(when(grouping(key) == 0, key) for key in keys)).alias(
            "per"
        )
        grouped = purchases.groupingSets([[key] for key in keys], *keys)
        subtotals = materialize(
            grouped.agg(*revenue_and_count(), grouping_key), "subtotals", "per"
        )
        parts = ((subtotals.filter(col("per") == key), key) for key in keys)
        return cls(*(part.select(key, "ca_total", "nb_achats") for part, key in parts))


def rollup_measures() -> list[Column | str]:
    """Return the four rollup measures in the column order of the gold tables."""
    return ["ca_total", average_order_value(), "nb_achats", "nb_clients"]


def period_rollup(purchases: DataFrame, grain: Grain) -> DataFrame:
    """Aggregate purchases by period. Days are keyed by ``date``, weeks and months by label.

    Periods without purchases are omitted. Buyer counts are exact distinct counts, so weeks and
    months cannot be summed from daily rows.
    """
    start = col("start")
    period = (
        start.alias("date") if grain is DAY else grain.label(start).alias(grain.name)
    )
    return (
        purchases.groupBy(grain.start(col("date_achat")).alias("start"))
        .agg(*revenue_and_count(), count_distinct("id_client").alias("nb_clients"))
        .select(period, *rollup_measures())
    )


def aggregate_by_buyer(purchases: DataFrame) -> DataFrame:
    """Compute ``ca_total`` and ``nb_achats`` per ``id_client``."""
    return purchases.groupBy("id_client").agg(*revenue_and_count())


def get_customer_countries(customers: DataFrame) -> DataFrame:
    """Return ``id_client`` and ``pays`` for customers with a non-null country."""
    return customers.select("id_client", "pays").filter(col("pays").isNotNull())


def with_country(purchases: DataFrame, customers: DataFrame) -> DataFrame:
    """Add the buyer's country (``pays``), dropping purchases for which it is unknown."""
    countries = get_customer_countries(customers)
    return lookup(purchases, countries, "id_client", spread_by="id_achat", how="inner")


def country_rollup(buyer_totals: DataFrame, customers: DataFrame) -> DataFrame:
    """Roll up ``aggregate_by_buyer`` output by country, excluding buyers with no known country."""
    return (
        buyer_totals.join(get_customer_countries(customers), "id_client")
        .groupBy("pays")
        .agg(*rollup_revenue_and_count(), count("*").alias("nb_clients"))
        .select("pays", *rollup_measures())
    )


def product_rollup(purchases: DataFrame) -> DataFrame:
    """Compute revenue, purchase count and average order value per product.

    Purchases with a null product or amount are excluded.
    """
    return (
        purchases.filter(col("produit").isNotNull() & col("montant").isNotNull())
        .groupBy("produit")
        .agg(*revenue_and_count())
        .select("*", average_order_value())
    )


def build_revenue_cube(purchases: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute the rollup measures for every grouping set of country, product and month.

    ``niveau`` is a grouping ID that distinguishes subtotals from null values: it adds 4 if the row
    covers all countries, 2 for all products and 1 for all months.

    Each buyer has one country, so distinct buyer counts are additive across countries. Only the
    four grouping sets that include country are computed from purchases; the rest roll up from them.
    """
    countries = customers.select("id_client", "pays")
    sales = lookup(purchases, countries, "id_client", spread_by="id_achat").withColumn(
        "month", month_start(col("date_achat"))
    )
    per_country = sales.groupingSets(
        [
            ["pays", "produit", "month"],
            ["pays", "produit"],
            ["pays", "month"],
            ["pays"],
        ],
        "pays",
        "produit",
        "month",
    ).agg(
        grouping_id().alias("level"),
        *revenue_and_count(),
        count_distinct("id_client").alias("nb_clients"),
    )
    group_cols = ["level", "produit", "month"]
    return (
        per_country.groupingSets(
            [["pays", *group_cols], group_cols], "pays", *group_cols
        )
        .agg(
            grouping("pays").alias("all_countries"),
            *rollup_revenue_and_count(),
            F.sum("nb_clients").alias("nb_clients"),
        )
        .select(
            (col("level") + 4 * col("all_countries")).cast("int").alias("niveau"),
            "pays",
            "produit",
            month_label(col("month")).alias("mois"),
            *rollup_measures(),
        )
    )


def reconcile_revenue(purchases: DataFrame, customers: DataFrame) -> DataFrame:
    """Report the monthly revenue that cannot be attributed to a country or product.

    ``ca_total`` is broken down into buyers with a country, buyers without one, and buyers missing
    from ``customers``. ``ca_sans_produit`` is the revenue with a null product, across all buyers.
    """
    buyer_months = purchases.groupBy(
        "id_client", month_start(col("date_achat")).alias("month")
    ).agg(
        F.sum("montant").alias("revenue"),
        F.sum(when(col("produit").isNull(), col("montant"))).alias("unnamed_revenue"),
    )
    has_country = col("has_country")
    revenue = col("revenue")
    known_customers = customers.select(
        "id_client", col("pays").isNotNull().alias("has_country")
    )
    return (
        buyer_months.join(known_customers, "id_client", "left")
        .groupBy(col("month").alias("mois"))
        .agg(
            total(revenue).alias("ca_total"),
            total(when(has_country, revenue)).alias("ca_avec_pays"),
            total(when(~has_country, revenue)).alias("ca_sans_pays"),
            total(when(has_country.isNull(), revenue)).alias("ca_sans_client"),
            count_if(has_country.isNull()).alias("nb_clients_inconnus"),
            total("unnamed_revenue").alias("ca_sans_produit"),
        )
        .withColumn("mois", month_label(col("mois")))
    )
