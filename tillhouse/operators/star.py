"""The star schema: one fact table and its customer, product and date dimensions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, row_number

from tillhouse.functions.periods import calendar_parts, month_label, week_label
from tillhouse.operators.columns import make_unique_name
from tillhouse.operators.joins import HotKeys, lookup
from tillhouse.operators.ordering import with_row_number
from tillhouse.runtime import materialize
from tillhouse.schemas import LINEAGE_COLUMNS, SOURCE_ORDER


def customer_dimension(customers: DataFrame) -> DataFrame:
    """Return all silver customers, including those with no purchases, without lineage columns."""
    return customers.drop(*LINEAGE_COLUMNS)


def join_customers(
    purchases: DataFrame, customers: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Left join purchases to customers. Customer columns are null for unmatched purchases.

    A customer column whose name collides with a purchase column gets the suffix ``_client``.

    :param hot_keys: skewed buyer keys from ``detect_hot_keys``, if already computed.
    """
    purchases = purchases.drop(*LINEAGE_COLUMNS)
    customers = customer_dimension(customers)
    output_names = []
    for name in customers.columns:
        reserved_names = (
            [] if name == "id_client" else [*purchases.columns, *output_names]
        )
        output_names.append(make_unique_name(name, reserved_names, "_client"))
    renamed = customers.toDF(*output_names)
    return lookup(
        purchases,
        renamed,
        "id_client",
        spread_by="id_achat",
        clustered=True,
        hot=hot_keys,
    )


def build_fact_table(
    purchases: DataFrame, customers: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Enrich each purchase with its customer's columns and its month and week labels."""
    purchase_date = col("date_achat")
    return join_customers(purchases, customers, hot_keys).withColumns(
        {
            "annee_mois": month_label(purchase_date),
            "annee_semaine": week_label(purchase_date),
        }
    )


def build_product_dimension(purchases: DataFrame) -> DataFrame:
    """Assign surrogate keys from 1 to the distinct products, including null, by first appearance.

    The order is ``src_ord``, then ``id_achat``. A minimum over both would make Spark sort all
    purchases, so ``id_achat`` is only read if two products tie. Tills generate one-off product
    names, so cardinality grows with the data and keys are assigned in parallel.
    """
    first_seen = purchases.groupBy("produit").agg(
        F.min(SOURCE_ORDER).alias("first_ord")
    )
    products = materialize(first_seen, "products")
    order_by = ["first_ord"]
    if not products.groupBy("first_ord").count().filter(col("count") > 1).isEmpty():
        order_by.append("first_id")
        products = (
            lookup(
                purchases, products, "produit", spread_by="id_achat", match_nulls=True
            )
            .filter(col(SOURCE_ORDER).eqNullSafe(col("first_ord")))
            .groupBy("produit", "first_ord")
            .agg(F.min("id_achat").alias("first_id"))
        )
    return with_row_number(products, order_by, "id_produit").select(
        "id_produit", "produit"
    )


def with_new_products(products: DataFrame, purchases: DataFrame) -> DataFrame:
    """Append new products from ``purchases`` to the dimension, preserving existing surrogate keys."""
    unmatched = lookup(
        purchases.select("id_achat", "produit", SOURCE_ORDER),
        products,
        "produit",
        spread_by="id_achat",
        how="left_anti",
        match_nulls=True,
    )
    new_key = col("id_produit") + products.count()
    return products.unionByName(
        build_product_dimension(unmatched).withColumn("id_produit", new_key)
    )


def with_new_dates(dates: DataFrame, purchases: DataFrame) -> DataFrame:
    """Add new dates from ``purchases`` to the dimension, reassigning all keys in date order."""
    return build_date_dimension(
        purchases.select("date_achat").union(dates.select("date"))
    )


def build_date_dimension(purchases: DataFrame) -> DataFrame:
    """Return the distinct purchase dates with calendar attributes, keyed from 1 in date order.

    The number of distinct dates is bounded, so an unpartitioned window is safe.
    """
    date_key = row_number().over(Window.orderBy("date")).cast("bigint")
    return (
        purchases.select(col("date_achat").alias("date"))
        .distinct()
        .withColumns(calendar_parts(col("date")) | {"id_date": date_key})
    )


def with_dimension_keys(
    purchases: DataFrame, products: DataFrame, dates: DataFrame
) -> DataFrame:
    """Replace each purchase's product and date with the keys ``id_produit`` and ``id_date``."""
    # The date dimension has at most one row per day, so it is always small enough to broadcast.
    date_keys = dates.select(col("date").alias("date_achat"), "id_date")
    return (
        lookup(purchases, products, "produit", spread_by="id_achat", match_nulls=True)
        .join(broadcast(date_keys), "date_achat", "left")
        .select("id_achat", "id_client", "id_produit", "id_date", "montant")
    )
