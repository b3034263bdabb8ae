"""Tests for report edge cases on tiny or constant inputs, and for report query plans."""

import csv
from datetime import date
from pathlib import Path

import pytest

from tests import small_shop
from tests.support import create_df, get_physical_plan, collect_sorted_rows
from tillhouse.functions.periods import MONTH, WEEK
from tillhouse.operators.distribution import amount_boxplot, amount_histogram
from tillhouse.operators.indicators import compute_kpis, compute_monthly_growth
from tillhouse.operators.paging import get_page
from tillhouse.operators.rankings import (
    rank_by_revenue,
    compute_revenue_concentration,
    with_revenue_share,
)
from tillhouse.operators.rollups import period_rollup, product_rollup
from tillhouse.operators.trends import build_revenue_series, compute_rolling_revenue
from tillhouse.plans.end_to_end import run_all
from tillhouse.plans.export import export_panels
from tillhouse.queries import snapshot
from tillhouse.queries.reports import country_report
from tillhouse.schemas import PURCHASES
from tillhouse.sources.lake import Lake
from tillhouse.sources.layer import Layer

JANUARY = date(2025, 1, 1)
MARCH = date(2025, 3, 1)


def purchases(spark, *sales):
    """Create a purchases DataFrame for one customer from (date, amount, product) tuples."""
    rows = [(key, 1, *sale, key) for key, sale in enumerate(sales)]
    return create_df(spark, PURCHASES.silver_schema, rows)


def test_kpis_and_distributions_handle_single_purchase(spark):
    sales = purchases(spark, (JANUARY, 8.0, "Pen"))
    assert collect_sorted_rows(compute_kpis(sales)) == [
        (8.0, 1, 8.0, 1, 8.0, None, 8.0, None, 8.0, 8.0)
    ]
    assert collect_sorted_rows(amount_histogram(sales)) == [(1, 8.0, 8.0, 1)]
    assert collect_sorted_rows(amount_boxplot(sales)) == [(8.0, 8.0, 8.0, 8.0, 8.0, 0)]


def test_growth_and_shares_are_null_when_denominator_is_zero(spark):
    zero_amount_sale = (JANUARY, 0.0, "Pen")
    assert collect_sorted_rows(
        compute_monthly_growth(purchases(spark, zero_amount_sale, (MARCH, 5.0, "Pen")))
    ) == [(None,)]
    sales = purchases(spark, zero_amount_sale)
    assert collect_sorted_rows(
        with_revenue_share(product_rollup(sales)), "share_pct"
    ) == [(None,)]
    assert collect_sorted_rows(
        compute_revenue_concentration(sales), "share_cumule_pct"
    ) == [(None,)]


def test_revenues_that_differ_by_less_than_a_cent_rank_by_name(spark):
    sales = purchases(
        spark, (JANUARY, 0.1, "b"), (JANUARY, 0.2, "b"), (JANUARY, 0.3, "a")
    )
    ranked = rank_by_revenue(product_rollup(sales), "produit")
    assert collect_sorted_rows(ranked, "rang", "produit") == [(1, "a"), (2, "b")]


def test_revenue_series_with_single_grain(spark):
    sales = purchases(spark, (MARCH, 5.0, None), (JANUARY, 1.0, None))
    assert collect_sorted_rows(build_revenue_series(sales, (WEEK,))) == [
        ("semaine", "2024-12-30/2025-01-05", 1, 1.0, 1),
        ("semaine", "2025-02-24/2025-03-02", 2, 5.0, 1),
    ]


def test_customer_is_active_for_exactly_thirty_days(spark):
    rolling_revenue = compute_rolling_revenue(
        purchases(spark, (JANUARY, 1.0, None), (MARCH, 5.0, None))
    )
    active_counts = [
        count
        for _, count in collect_sorted_rows(rolling_revenue, "date", "nb_clients_30j")
    ]
    assert active_counts == [1] * 30 + [0] * 29 + [1]


@pytest.fixture
def stored(spark, sample_dir):
    return snapshot.purchases(spark, sample_dir)


def test_rollup_prunes_columns_and_aggregates_before_shuffle(stored):
    plan = get_physical_plan(period_rollup(stored, MONTH))
    assert "ReadSchema: struct<id_client:bigint,date_achat:date,montant:double>" in plan
    assert plan.rindex("partial_sum") > plan.rindex("Exchange")


def test_get_page_pushes_down_range_filter_without_shuffle(stored):
    plan = get_physical_plan(get_page(stored, "id_achat", skip=20_000).rows)
    assert "GreaterThanOrEqual(id_achat," in plan and "Exchange" not in plan


def read_exported_records(layer, name):
    """Return a CSV table's header and the first field of each record, in part file order."""
    parts = [
        list(csv.reader(part.read_text(encoding="utf-8").splitlines()))
        for part in sorted(Path(layer.path(name)).glob("part-*"))
    ]
    return parts[0][0], [record[0] for part in parts for record in part[1:]]


def test_country_report_is_exported_in_rank_order(
    spark, sample_dir, tmp_path, monkeypatch
):
    lake = Lake.at(spark, str(tmp_path), "csv")
    monkeypatch.setattr(snapshot, "new_lake", lambda *_: lake)
    countries = [
        row.pays for row in country_report(spark, sample_dir).orderBy("rang").collect()
    ]
    header = [
        "Pays",
        "CA Total (€)",
        "Panier Moyen (€)",
        "Nombre d'achats",
        "Nombre de clients",
    ]
    assert read_exported_records(lake.gold, "country_report") == (header, countries)


def test_panels_are_exported_in_display_order_and_overwritten_on_rerun(
    spark, lake, tmp_path
):
    small_shop.write_silver(lake.silver)
    run_all(None, lake, start_at="gold")
    exports = Layer(spark, str(tmp_path / "exports"), "csv")
    for _ in range(2):
        export_panels(lake.store, exports)
    assert read_exported_records(exports, "produits") == (
        ["Produit", "CA Total (€)", "Nombre d'achats", "Panier moyen (€)"],
        ["Laptop", "Phone", "Charger"],
    )
    assert read_exported_records(exports, "mois") == (
        ["Mois", "CA Total (€)", "Nombre d'achats"],
        ["2024-12", "2025-01", "2025-03"],
    )
