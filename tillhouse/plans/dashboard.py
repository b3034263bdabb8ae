"""Build the tables for the dashboard's product and amount panels."""

from pyspark.sql import DataFrame

from tillhouse.operators.distribution import amount_boxplot, amount_histogram
from tillhouse.operators.paging import preview
from tillhouse.operators.rankings import rank_by_revenue, with_revenue_share
from tillhouse.operators.rollups import product_rollup
from tillhouse.runtime import run_parallel_by_name
from tillhouse.sources.layer import Layer


def product_panel(facts: DataFrame) -> DataFrame:
    """Compute each product's revenue, purchase count, average order value, revenue share and rank."""
    ranked = with_revenue_share(rank_by_revenue(product_rollup(facts), "produit"))
    return ranked.select(
        "produit", "ca_total", "nb_achats", "panier_moyen", "share_pct", "rang"
    )


PANELS = {
    "products": product_panel,
    "amount_histogram": amount_histogram,
    "amount_boxplot": amount_boxplot,
    "preview": preview,
}


def store_panels(facts: DataFrame, layer: Layer) -> dict[str, DataFrame]:
    """Compute all panels over the full fact table, write them to ``layer`` and return them by name.

    ``facts`` is scanned several times, so pass a materialized table, e.g. from ``load_published``.
    """
    return run_parallel_by_name(
        layer.spark, PANELS, lambda name: layer.write(name, PANELS[name](facts))
    )
