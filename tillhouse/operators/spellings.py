"""Map spelling variants of product and country labels to a canonical label."""

import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, udf

from tillhouse.functions.measures import total
from tillhouse.operators.joins import lookup
from tillhouse.operators.rollups import (
    aggregate_by_buyer,
    get_customer_countries,
    product_rollup,
)
from tillhouse.runtime import materialize


def summarize_label_usage(purchases: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute the row count and revenue per dimension (``axe``) and ``label``.

    ``nb_rows`` counts purchases for product labels and customers for country labels.
    """
    products = product_rollup(purchases).select(
        lit("produit").alias("axe"), "produit", "nb_achats", "ca_total"
    )
    countries = (
        get_customer_countries(customers)
        .join(aggregate_by_buyer(purchases), "id_client", "left")
        .groupBy(lit("pays").alias("axe"), "pays")
        .agg(count("*"), total("ca_total"))
    )
    return products.union(countries).toDF("axe", "label", "nb_rows", "ca_total")


def harmonize_labels(labels: DataFrame) -> DataFrame:
    """Add the canonical label and its combined revenue to ``summarize_label_usage`` output.

    Variants differ only in leading or trailing spaces, case or Unicode form. The most frequent
    variant is canonical, with ties broken by ascending label.
    """
    normalized = materialize(
        labels.withColumn("name", _normalize_label(col("label"))), "labels"
    )
    canonical_labels = normalized.groupBy("axe", "name").agg(
        F.min(struct(-col("nb_rows"), "label"))["label"].alias("canonical"),
        F.sum("ca_total").alias("ca_canonical"),
    )
    return lookup(
        normalized, canonical_labels, ["axe", "name"], spread_by="label"
    ).select("axe", "label", "canonical", "nb_rows", "ca_total", "ca_canonical")


def _normalize_label(label: Column) -> Column:
    """Trim, lowercase and NFC-normalize a label.

    Spark has no Unicode normalization, so this uses a Python UDF, applied to distinct labels only.
    """

    @udf("string", useArrow=True)
    def normalize_text(text: str) -> str:
        return unicodedata.normalize("NFC", text.strip(" ").lower())

    return normalize_text(label)
