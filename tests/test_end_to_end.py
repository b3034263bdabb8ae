"""End-to-end pipeline tests on real files, checked against hand-calculated results."""

from dataclasses import replace
from datetime import date

import pytest

from tests import small_shop
from tests.support import assert_same_rows, collect_sorted_rows, write_files
from tillhouse.plans.dashboard import store_panels
from tillhouse.plans.end_to_end import StageError, run_all
from tillhouse.plans.gold import query_gold, read_gold
from tillhouse.plans.silver import read_silver
from tillhouse.schemas import CUSTOMERS, GOLD_SCHEMAS, PURCHASES
from tillhouse.sources.lake import Lake
from tillhouse.sources.layer import Layer

EXPECTED_GOLD_ROWS = {
    "kpis": [(200.0, 5, 40.0, 4, 50.0, -50.0, 30.0, 1450**0.5, 0.0, 100.0)],
    "dim_produits": [(1, "Phone"), (2, "Laptop"), (3, None), (4, "Charger")],
    "agg_semaine": [
        ("2024-12-30/2025-01-05", 150.0, 75.0, 2, 2),
        ("2025-01-06/2025-01-12", 0.0, 0.0, 1, 1),
        ("2025-02-24/2025-03-02", 30.0, 30.0, 1, 1),
        ("2025-03-10/2025-03-16", 20.0, 20.0, 1, 1),
    ],
    "agg_mois": [
        ("2024-12", 50.0, 50.0, 1, 1),
        ("2025-01", 100.0, 50.0, 2, 2),
        ("2025-03", 50.0, 25.0, 2, 2),
    ],
    "ca_par_pays": [("Spain", 100.0, 100.0, 1, 1), ("France", 50.0, 25.0, 2, 1)],
}


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    return write_files(tmp_path_factory.mktemp("source"), small_shop.FILES)


@pytest.fixture(scope="module", params=["parquet", "csv"])
def finished(request, spark, source, tmp_path_factory):
    lake = Lake.at(spark, str(tmp_path_factory.mktemp("lake")), request.param)
    assert set(
        collect_sorted_rows(run_all(source, lake, small_shop.AS_OF), "status")
    ) == {("ok",)}
    return lake


@pytest.mark.parametrize(
    ("dataset", "expected"),
    [
        (CUSTOMERS, small_shop.SILVER_CUSTOMERS),
        (PURCHASES, small_shop.SILVER_PURCHASES),
    ],
)
def test_silver_tables_match_expected_rows(finished, dataset, expected):
    silver_df = read_silver(finished.silver, dataset)
    assert_same_rows(
        collect_sorted_rows(silver_df, *dataset.silver_schema.names), expected
    )


@pytest.mark.parametrize("name", GOLD_SCHEMAS)
def test_gold_tables_match_schema_and_are_fully_published(finished, name):
    gold_df = read_gold(finished.gold, name)
    assert gold_df.schema == GOLD_SCHEMAS[name]
    rows = gold_df.collect()
    assert len(rows) == small_shop.GOLD_ROW_COUNTS[name]
    assert_same_rows(finished.store.read(name).collect(), rows)


@pytest.mark.parametrize("name", EXPECTED_GOLD_ROWS)
def test_gold_tables_match_expected_rows(finished, name):
    assert_same_rows(read_gold(finished.gold, name).collect(), EXPECTED_GOLD_ROWS[name])


def test_countries_are_stored_in_descending_revenue_order(finished):
    assert [row.pays for row in read_gold(finished.gold, "ca_par_pays").collect()] == [
        "Spain",
        "France",
    ]


def test_query_gold_supports_named_parameters(finished):
    query = """SELECT d.* FROM dim_dates d JOIN fact_achats ON date = date_achat
                  WHERE id_achat = :id"""
    assert collect_sorted_rows(query_gold(finished.gold, query, id=1)) == [
        (date(2024, 12, 30), 30, 12, 2024, "Monday", 1, 4, 1)
    ]


def test_dashboard_panels(spark, finished, tmp_path):
    panels = store_panels(
        finished.store.read("fact_achats"), Layer(spark, str(tmp_path))
    )
    assert collect_sorted_rows(panels["products"], "rang", "produit", "share_pct") == [
        (1, "Laptop", 50.0),
        (2, "Phone", 40.0),
        (3, "Charger", 10.0),
    ]
    assert collect_sorted_rows(panels["amount_boxplot"]) == [
        (20.0, 30.0, 50.0, 0.0, 50.0, 1)
    ]
    assert collect_sorted_rows(panels["amount_histogram"], "bin") == [
        (1,),
        (11,),
        (16,),
        (26,),
        (50,),
    ]
    assert collect_sorted_rows(panels["preview"], "id_achat", "nb_total") == [
        (key, 5) for key in range(1, 6)
    ]


class DiskFullGoldLayer(Layer):
    def write(self, name, df):
        if name == "agg_mois":
            raise OSError("No space left")
        return super().write(name, df.limit(1))


@pytest.mark.parametrize("stage", ["silver", "gold"])
def test_stage_fails_when_upstream_layer_is_missing(lake, stage):
    with pytest.raises(StageError, match="There is no table") as exc_info:
        run_all(None, lake, start_at=stage)
    assert exc_info.value.stage == stage
