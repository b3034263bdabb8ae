"""Export dashboard tables from the published collections, with display headings."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from tillhouse.functions.measures import revenue_desc_order
from tillhouse.operators.columns import column, select_and_rename
from tillhouse.operators.ordering import with_row_number
from tillhouse.operators.rankings import COUNTRY_HEADINGS
from tillhouse.operators.rollups import product_rollup
from tillhouse.runtime import run_parallel_by_name
from tillhouse.sources.layer import Layer
from tillhouse.sources.serving import ServingStore

# Display headings for the exported columns.
PRODUCT_HEADINGS = {
    "produit": "Produit",
    "ca_total": "CA Total (€)",
    "nb_achats": "Nombre d'achats",
    "panier_moyen": "Panier moyen (€)",
}
TREND_HEADINGS = {"ca_total": "CA Total (€)", "nb_achats": "Nombre d'achats"}
INDICATOR_HEADINGS = {
    "ca_total": "CA Total",
    "nb_achats_total": "Nombre d'achats",
    "panier_moyen": "Panier moyen",
    "nb_clients_uniques": "Clients uniques",
    "montant_moyen_par_client": "Montant moyen par client",
    "taux_croissance_mensuel": "Croissance mensuelle",
    "montant_median": "Montant médian",
}


@dataclass(frozen=True)
class Panel:
    """Display configuration for one published table. Rows are sorted by ``label``, or by descending
    revenue if ``ranked`` is set. A panel without a label has a single row."""

    table: str
    headings: Mapping[str, str]
    label: str | None = None
    ranked: bool = False
    summarize: Callable[[DataFrame], DataFrame] | None = None

    @property
    def order(self) -> list[Column]:
        if self.ranked:
            return revenue_desc_order(self.label)
        return [col(self.label or "ca_total")]


PANELS = {
    "produits": Panel("fact_achats", PRODUCT_HEADINGS, "produit", True, product_rollup),
    "pays": Panel("ca_par_pays", COUNTRY_HEADINGS, "pays", ranked=True),
    "jour": Panel("agg_jour", {"date": "Date"} | TREND_HEADINGS, "date"),
    "semaine": Panel("agg_semaine", {"semaine": "Semaine"} | TREND_HEADINGS, "semaine"),
    "mois": Panel("agg_mois", {"mois": "Mois"} | TREND_HEADINGS, "mois"),
    "kpis": Panel("kpis", INDICATOR_HEADINGS),
}


def export_panels(store: ServingStore, layer: Layer) -> dict[str, DataFrame]:
    """Overwrite each panel's export table in display order and return the tables by name."""

    def export_panel(name: str) -> DataFrame:
        panel = PANELS[name]
        df = store.read(panel.table)
        if panel.summarize:
            df = panel.summarize(df)
        return layer.write(
            name, select_and_rename(df.orderBy(*panel.order), panel.headings)
        )

    return run_parallel_by_name(store.spark, PANELS, export_panel)


def unpivot_exported_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Unpivot the exported tables to long format (``panel``, ``rang``, ``label``, ``heading``,
    ``value``) for validating an export or loading it into another tool."""

    def unpivot_panel(name: str) -> DataFrame:
        panel = PANELS[name]
        value_headings = {
            key: heading
            for key, heading in panel.headings.items()
            if key != panel.label
        }
        ranked = with_row_number(
            tables[name].toDF(*panel.headings), panel.order
        ).select(
            lit(name).alias("panel"),
            "rang",
            (col(panel.label) if panel.label else lit(None))
            .cast("string")
            .alias("label"),
            *(
                col(key).cast("double").alias(heading)
                for key, heading in value_headings.items()
            ),
        )
        value_cols = list(map(column, value_headings.values()))
        return ranked.unpivot(
            ["panel", "rang", "label"], value_cols, "heading", "value"
        )

    spark = next(iter(tables.values())).sparkSession
    return reduce(
        DataFrame.union, run_parallel_by_name(spark, tables, unpivot_panel).values()
    )
