"""Tests for additional date formats and quarantine replay. The invalid dates are synthetic."""

from datetime import date

import pytest
from pyspark.sql.functions import col

from tests.small_shop import AS_OF
from tests.support import create_df, collect_sorted_rows
from tillhouse.functions.parsing import to_iso
from tillhouse.plans.replay import replay_bad_dates
from tillhouse.plans.silver import run_silver, store_quarantine
from tillhouse.queries.silver import SLASH_DATE_FORMATS
from tillhouse.schemas import CUSTOMERS, PURCHASES
from tillhouse.sources.layer import Layer

# (key, raw date, expected replay outcome), in source order.
RAW_RECORDS = [
    (1, "31/01/2025", "replaced"),
    (1, "2025/01/30", "duplicate"),
    (1, "2025-01-29", None),
    (1, "2025-01-28", None),
    (2, "2025-01-27", None),
    (2, "26/01/2025", "duplicate"),
    (3, "16/03/2025", "future"),
    (3, "18/03/2015", "too_old"),
    (3, "30/02/2025", "bad_date"),
    (3, "2025/01/25", "inserted"),
]


def build_silver_layer(bronze, root, dataset, date_formats=()):
    silver = Layer(bronze.spark, str(root))
    run_silver(bronze, silver, AS_OF, [dataset.name], date_formats)
    store_quarantine(bronze, silver, dataset, AS_OF, date_formats)
    return silver


def content(silver, dataset):
    return [
        collect_sorted_rows(silver.read(name))
        for name in (dataset.silver_table, dataset.quarantine_table)
    ]


@pytest.fixture
def bronze(spark, lake):
    rows = [
        (src_ord, f"00{key}", "7", raw_date, "5", "NA")
        for src_ord, (key, raw_date, _) in enumerate(RAW_RECORDS)
    ]
    raw_df = create_df(spark, PURCHASES.raw_schema, rows).withColumn(
        "note", col("src_ord") + 100
    )
    lake.bronze.write(PURCHASES.bronze_table, raw_df)
    return lake.bronze


def test_to_iso_uses_first_format_that_yields_valid_date(spark):
    expected = {
        "01/02/2025": "2025-02-01 00:00:00",
        "12/31/2025": "2025-12-31 00:00:00",
        "31.12.2025 (23h59)": "2025-12-31 23:59:00",
        **{
            text: text
            for text in ["2025-01-02", "1/2/2025", " 01/02/2025", "01/02/0000", None]
        },
    }
    df = create_df(spark, "text string", [(text,) for text in expected])
    iso_col = to_iso(col("text"), ["dd/MM/yyyy", "MM/dd/yyyy", "dd.MM.yyyy (HHhmm)"])
    assert dict(df.select("text", iso_col).collect()) == expected
    with pytest.raises(ValueError, match="exactly once"):
        to_iso(col("text"), ["dd/MM/yy"])


def test_replay_matches_full_rebuild_and_is_idempotent(bronze, tmp_path):
    silver = build_silver_layer(bronze, tmp_path / "replayed", PURCHASES)
    report = replay_bad_dates(bronze, silver, PURCHASES, SLASH_DATE_FORMATS, AS_OF)
    assert collect_sorted_rows(report, "src_ord", "row_key", "outcome") == [
        (src_ord, key, outcome)
        for src_ord, (key, _, outcome) in enumerate(RAW_RECORDS)
        if outcome
    ]
    assert collect_sorted_rows(report.filter("outcome = 'replaced'"), "date") == [
        (date(2025, 1, 31),)
    ]
    expected = content(
        build_silver_layer(bronze, tmp_path / "anew", PURCHASES, SLASH_DATE_FORMATS),
        PURCHASES,
    )
    assert content(silver, PURCHASES) == expected

    rerun_report = replay_bad_dates(
        bronze, silver, PURCHASES, SLASH_DATE_FORMATS, AS_OF
    )
    assert (
        collect_sorted_rows(rerun_report, "outcome") == [("bad_date",)]
        and content(silver, PURCHASES) == expected
    )


@pytest.mark.parametrize(
    "failing_table", [PURCHASES.silver_table, PURCHASES.quarantine_table]
)
def test_retrying_interrupted_replay_does_not_lose_or_duplicate_rows(
    bronze, tmp_path, failing_table
):
    class FailingLayer(Layer):
        def write(self, name, rows):
            if name == failing_table:
                raise OSError("Connection lost")
            return super().write(name, rows)

    silver = build_silver_layer(bronze, tmp_path / "replayed", PURCHASES)
    failing_layer = FailingLayer(silver.spark, silver.root)
    with pytest.raises(OSError, match="Connection lost"):
        replay_bad_dates(bronze, failing_layer, PURCHASES, SLASH_DATE_FORMATS, AS_OF)
    replay_bad_dates(bronze, silver, PURCHASES, SLASH_DATE_FORMATS, AS_OF)
    rebuilt_silver = build_silver_layer(
        bronze, tmp_path / "anew", PURCHASES, SLASH_DATE_FORMATS
    )
    assert content(silver, PURCHASES) == content(rebuilt_silver, PURCHASES)


def test_replay_of_sample_customers_matches_full_rebuild(spark, sample_dir, tmp_path):
    bronze = Layer(spark, sample_dir)
    silver = build_silver_layer(bronze, tmp_path / "replayed", CUSTOMERS)
    replay_bad_dates(bronze, silver, CUSTOMERS, SLASH_DATE_FORMATS, AS_OF)
    rebuilt_silver = build_silver_layer(
        bronze, tmp_path / "anew", CUSTOMERS, SLASH_DATE_FORMATS
    )
    assert content(silver, CUSTOMERS) == content(rebuilt_silver, CUSTOMERS)
