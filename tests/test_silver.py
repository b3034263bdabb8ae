"""Tests for cleaning rule edge cases. The customer records and invalid values are synthetic."""

import pytest

from tests.small_shop import AS_OF
from tests.support import create_df, collect_sorted_rows
from tillhouse.operators import cleaning
from tillhouse.operators.columns import MissingColumnError
from tillhouse.operators.quality import build_quarantine
from tillhouse.plans.gold import run_gold
from tillhouse.plans.silver import run_silver
from tillhouse.queries import snapshot
from tillhouse.schemas import CUSTOMERS, GOLD_SCHEMAS, PURCHASES


def create_raw_purchases_df(spark, amounts, dates=()):
    dates = [*dates, *["2025-01-01"] * len(amounts)]
    rows = [
        (key, str(key), "1", dates[key], str(amount), "Pen")
        for key, amount in enumerate(amounts)
    ]
    return create_df(spark, PURCHASES.raw_schema, rows)


@pytest.mark.parametrize(("ones", "kept"), [(50, 51), (51, 51)])
def test_single_outlier_is_removed_only_with_sufficient_sample_size(spark, ones, kept):
    raw_df = create_raw_purchases_df(spark, [1e6] + [1] * ones)
    assert cleaning.clean(raw_df, PURCHASES, AS_OF).count() == kept


@pytest.mark.parametrize(("day", "outliers"), [("unreadable", 1), ("NA", 0)])
def test_percentile_includes_rows_with_invalid_but_not_missing_dates(
    spark, day, outliers
):
    raw_df = create_raw_purchases_df(spark, [1] * 51 + [1e6], [day])
    assert (
        build_quarantine(raw_df, PURCHASES, AS_OF).filter("reason = 'outlier'").count()
        == outliers
    )


def test_date_range_is_validated_with_second_precision(spark):
    timestamps = [
        "2015-03-18 11:59:59",
        "2015-03-18 12:00:00",
        "2025-03-15 12:00:00",
        "2025-03-15 12:00:01",
    ]
    quarantined = build_quarantine(
        create_raw_purchases_df(spark, [1] * 4, timestamps), PURCHASES, AS_OF
    )
    assert collect_sorted_rows(quarantined, "src_ord", "reason") == [
        (0, "too_old"),
        (3, "future"),
    ]


def test_every_row_is_in_silver_or_in_quarantine(spark, awkward_dir):
    raw_df = snapshot.read_bronze_purchases(spark, awkward_dir)
    valid_rows = collect_sorted_rows(
        cleaning.clean(raw_df, PURCHASES, AS_OF), "src_ord"
    )
    quarantined_rows = collect_sorted_rows(
        build_quarantine(raw_df, PURCHASES, AS_OF), "src_ord"
    )
    assert sorted(valid_rows + quarantined_rows) == collect_sorted_rows(
        raw_df, "src_ord"
    )


def test_only_optional_columns_may_be_missing(spark):
    raw_df = create_raw_purchases_df(spark, [5])
    assert collect_sorted_rows(
        cleaning.clean(raw_df.drop("produit"), PURCHASES, AS_OF), "produit"
    ) == [(None,)]
    with pytest.raises(MissingColumnError, match="montant"):
        cleaning.clean(raw_df.drop("montant"), PURCHASES, AS_OF)


def test_unknown_dataset_passes_through_unchanged(spark, lake):
    opening_hours = [("lundi", "NA"), ("lundi", "NA")]
    lake.bronze.write(
        "horaires", create_df(spark, "jour string, ouverture string", opening_hours)
    )
    report = run_silver(lake.bronze, lake.silver, kinds=["horaires"])
    assert collect_sorted_rows(report) == [("horaires", 2, 0, 2, 0, 2)]
    assert collect_sorted_rows(lake.silver.read("horaires")) == opening_hours


def test_extra_fields_propagate_to_fact_table_as_columns(spark, lake):
    extra_fields = {"note": "gift", "Montant": "ten", "a.b": "dotted", "": "unnamed"}
    purchase = (1, "1", "7", "2025-01-01", "10", "Pen", "achats.csv", extra_fields)
    customer = (
        2,
        "7",
        "Ada",
        "ada@example.com",
        "2024-01-01",
        "UK",
        "clients.csv",
        {"note": "vip"},
    )
    lake.bronze.write(
        "achats_raw", create_df(spark, PURCHASES.landed_schema, [purchase])
    )
    lake.bronze.write(
        "clients_raw", create_df(spark, CUSTOMERS.landed_schema, [customer])
    )
    run_silver(lake.bronze, lake.silver, AS_OF)
    facts = run_gold(lake.silver, lake.gold, ["fact_achats"])["fact_achats"]
    assert facts.drop(*GOLD_SCHEMAS["fact_achats"].names).first().asDict() == {
        "note": "gift",
        "Montant_extra": "ten",
        "a.b": "dotted",
        "_extra": "unnamed",
        "note_client": "vip",
    }


def test_any_number_of_extra_fields_become_fact_columns(spark, lake):
    many_fields = {f"field{index}": str(index) for index in range(150)}
    rows = [
        (key, str(key), "7", "2025-01-01", "10", "Pen", "achats.csv", extra_fields)
        for key, extra_fields in enumerate([many_fields, {"note": "gift"}])
    ]
    lake.bronze.write("achats_raw", create_df(spark, PURCHASES.landed_schema, rows))
    lake.bronze.write("clients_raw", create_df(spark, CUSTOMERS.landed_schema, []))
    run_silver(lake.bronze, lake.silver, AS_OF)
    facts = run_gold(lake.silver, lake.gold, ["fact_achats"])["fact_achats"].orderBy(
        "id_achat"
    )
    assert [
        row.asDict() for row in facts.drop(*GOLD_SCHEMAS["fact_achats"].names).collect()
    ] == [many_fields | {"note": None}, dict.fromkeys(many_fields) | {"note": "gift"}]
