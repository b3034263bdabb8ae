"""Tests for how many times each job scans its largest input, based on its submitted plans."""

import pytest

from tests.support import count_file_scans, submitted_plans
from tillhouse.queries.catalog import QUERIES


@pytest.mark.parametrize(
    ("name", "table", "most"),
    [
        ("gold_layer", "achats", 7),
        ("kpis", "achats", 1),
        ("fact_page", "achats", 3),
        ("fact_preview", "achats", 2),
        ("bronze_ingest", "source_lines", 3),
    ],
)
def test_large_table_scan_count_is_within_limit(
    spark, sample_dir, as_if_large, name, table, most
):
    with submitted_plans() as plans:
        QUERIES[name](spark, sample_dir).collect()
    assert 1 <= count_file_scans(f"{sample_dir}/{table}.parquet", plans) <= most
