"""Tests that approximate results stay within their stated error bounds."""

import math
from datetime import date

import pytest

from tests.support import connect_duckdb, collect_sorted_rows
from tillhouse.operators.estimates import estimate_buyers_between, daily_buyer_sketches
from tillhouse.queries import estimates, snapshot
from tillhouse.queries.catalog import expand_sql_includes


@pytest.fixture(params=["large", "awkward", "empty"])
def data_dir(request, snapshots, awkward_dir, empty_dir):
    data_dirs = {
        "large": str(snapshots / "sf0.1"),
        "awkward": awkward_dir,
        "empty": empty_dir,
    }
    return data_dirs[request.param]


def run_exact_query(data_dir, query):
    with connect_duckdb(data_dir) as conn:
        return conn.sql(expand_sql_includes(query)).fetchall()


def is_within_rank_tolerance(estimate, probability, sorted_values):
    count = len(sorted_values)
    min_rank = max(math.floor((probability - 0.001) * count), 1)
    max_rank = min(math.ceil((probability + 0.001) * count) + 1, count)
    return sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]


def test_distinct_buyers_per_period(spark, data_dir):
    expected = run_exact_query(
        data_dir,
        """SELECT grain, periode, count(*), count(DISTINCT id_client)
           FROM (SELECT id_client, unnest(['jour', 'semaine', 'mois', 'total']) AS grain,
                        unnest([jour, semaine, mois, 'total']) AS periode
                 FROM {{shared/labelled_purchases}})
           GROUP BY ALL ORDER BY ALL""",
    )
    actual = collect_sorted_rows(estimates.approx_buyers_by_period(spark, data_dir))
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    for (*_, estimate), (*_, buyer_count) in zip(actual, expected):
        assert abs(estimate - buyer_count) <= max(0.05 * buyer_count, 2)


def test_daily_sketches_estimate_buyers_for_date_range(spark, data_dir):
    sketches_df = daily_buyer_sketches(snapshot.purchases(spark, data_dir))
    actual = estimate_buyers_between(
        sketches_df, date(2024, 2, 10), date(2024, 9, 3)
    ).first()
    ((purchase_count, buyer_count),) = run_exact_query(
        data_dir,
        """SELECT count(*), count(DISTINCT id_client) FROM achats
           WHERE date_achat BETWEEN '2024-02-10' AND '2024-09-03'""",
    )
    assert tuple(actual) == (purchase_count, pytest.approx(buyer_count, rel=0.05))


def test_quantiles_per_product(spark, data_dir):
    query = (
        "SELECT produit, list(montant ORDER BY montant) FROM achats GROUP BY produit"
    )
    amounts_by_product = {
        product: values
        for product, values in run_exact_query(data_dir, query)
        if product is not None
    }
    actual = estimates.approx_amount_quantiles(spark, data_dir).collect()
    assert sorted(row.produit for row in actual) == sorted(amounts_by_product)
    for product, count, min_amount, *quantiles, max_amount in actual:
        amounts = amounts_by_product[product]
        assert (count, min_amount, max_amount) == (
            len(amounts),
            amounts[0],
            amounts[-1],
        )
        assert quantiles == sorted(quantiles)
        for probability, estimate in zip(
            [0.25, 0.5, 0.75, 0.99], quantiles, strict=True
        ):
            assert is_within_rank_tolerance(estimate, probability, amounts)


def test_outlier_filter_applies_reported_cutoff(spark, data_dir):
    query = """SELECT amount FROM {{shared/screened_purchases}}
                   WHERE coalesce(broken, '') NOT IN ('missing', 'negative') ORDER BY amount"""
    amounts = [amount for (amount,) in run_exact_query(data_dir, query)]
    (actual,) = estimates.approx_outlier_filter(spark, data_dir).collect()
    retained_count = sum(amount <= actual.cutoff for amount in amounts)
    assert (actual.nb_rows, actual.nb_kept, actual.nb_dropped) == (
        len(amounts),
        retained_count,
        len(amounts) - retained_count,
    )
    if amounts:
        assert (
            is_within_rank_tolerance(actual.p99, 0.99, amounts)
            and actual.cutoff == 2 * actual.p99
        )
    else:
        assert actual.p99 is actual.cutoff is None


def test_frequent_buyers(spark, data_dir):
    counts = dict(
        run_exact_query(
            data_dir, "SELECT id_client, count(*) FROM achats GROUP BY id_client"
        )
    )
    total = sum(counts.values())
    actual = estimates.approx_frequent_buyers(spark, data_dir).collect()
    assert {buyer_id for buyer_id in counts if counts[buyer_id] >= 0.005 * total} <= {
        row.id_client for row in actual
    }
    for buyer_id, estimate, reported_total in actual:
        assert reported_total == total and counts[buyer_id] >= 0.004 * total
        assert abs(estimate - counts[buyer_id]) <= 0.001 * total
