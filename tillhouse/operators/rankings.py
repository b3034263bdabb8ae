"""Revenue rankings and revenue shares by customer, product and country."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit, quarter, year

from tillhouse.functions.measures import revenue_desc_order, percent, revenue_and_count
from tillhouse.operators.columns import select_and_rename
from tillhouse.operators.ordering import (
    with_row_number,
    with_running_sums,
    top_per_group,
)
from tillhouse.operators.rollups import (
    aggregate_by_buyer,
    country_rollup,
    product_rollup,
    with_country,
)
from tillhouse.runtime import materialize

# Display headings for the country report.
COUNTRY_HEADINGS = {
    "pays": "Pays",
    "ca_total": "CA Total (€)",
    "panier_moyen": "Panier Moyen (€)",
    "nb_achats": "Nombre d'achats",
    "nb_clients": "Nombre de clients",
}


def rank_by_revenue(rollup: DataFrame, label_col: str) -> DataFrame:
    """Add ``rang``, the 1-based rank by descending ``ca_total``, breaking ties by ``label_col``."""
    return with_row_number(rollup, revenue_desc_order(label_col))


def with_revenue_share(rollup: DataFrame) -> DataFrame:
    """Add ``share_pct``, each row's ``ca_total`` as a percentage of the grand total."""
    total_revenue = rollup.agg(F.sum("ca_total")).scalar()
    return rollup.withColumn("share_pct", percent(col("ca_total"), total_revenue))


def compute_revenue_shares(purchases: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute each product's and country's share of the revenue attributed to its dimension (``axe``)."""

    def compute_shares(rollup: DataFrame, dimension: str) -> DataFrame:
        return with_revenue_share(rollup).select(
            lit(dimension).alias("axe"),
            col(dimension).alias("label"),
            "ca_total",
            "share_pct",
        )

    countries = country_rollup(aggregate_by_buyer(purchases), customers)
    return compute_shares(product_rollup(purchases), "produit").unionByName(
        compute_shares(countries, "pays")
    )


def rank_countries(purchases: DataFrame, customers: DataFrame) -> DataFrame:
    """Return the country rollup with the revenue rank (``rang``) as its first column."""
    countries = country_rollup(aggregate_by_buyer(purchases), customers)
    return rank_by_revenue(countries, "pays").select("rang", *countries.columns)


def format_country_table(countries: DataFrame) -> DataFrame:
    """Sort the output of ``rank_countries`` by rank and apply the display headings."""
    return select_and_rename(countries.orderBy("rang"), COUNTRY_HEADINGS)


def top_customers(
    purchases: DataFrame, customers: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each country's top customers by revenue, with their share of the country's total."""
    customers_with_country = customers.select("id_client", "nom", "pays").filter(
        col("pays").isNotNull()
    )
    buyers = materialize(
        aggregate_by_buyer(purchases).join(customers_with_country, "id_client"),
        "buyers",
    )
    country_totals = buyers.groupBy("pays").agg(
        F.sum("ca_total").alias("country_revenue")
    )
    share = percent(col("ca_total"), col("country_revenue")).alias("share_pct")
    return (
        top_per_group(buyers, ["pays"], revenue_desc_order("id_client"), top_n)
        .join(country_totals, "pays")
        .select("pays", "rang", "id_client", "nom", "ca_total", "nb_achats", share)
    )


def top_products(
    purchases: DataFrame, customers: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the top products by revenue for each country and calendar quarter."""
    group_cols = ["pays", "annee", "trimestre"]
    sales = (
        with_country(purchases.filter(col("produit").isNotNull()), customers)
        .withColumns({"annee": year("date_achat"), "trimestre": quarter("date_achat")})
        .groupBy(*group_cols, "produit")
        .agg(*revenue_and_count(), count_distinct("id_client").alias("nb_clients"))
    )
    return top_per_group(
        sales, group_cols, revenue_desc_order("produit"), top_n
    ).select(*group_cols, "rang", "produit", "ca_total", "nb_achats", "nb_clients")


def compute_revenue_concentration(purchases: DataFrame) -> DataFrame:
    """Rank all buyers by descending revenue and add cumulative revenue and cumulative share."""
    ranked = with_running_sums(
        aggregate_by_buyer(purchases).select("id_client", "ca_total"),
        {"rang": lit(1), "ca_cumule": col("ca_total")},
        revenue_desc_order("id_client"),
    )
    cumulative_share = percent(col("ca_cumule"), col("ca_cumule_overall")).alias(
        "share_cumule_pct"
    )
    return ranked.select("id_client", "rang", "ca_total", "ca_cumule", cumulative_share)
