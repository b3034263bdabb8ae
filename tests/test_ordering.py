"""Tests for row numbers, running sums and exact quantiles against single-node references."""

import random
from itertools import accumulate, groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, spark_partition_id

from tests.support import (
    assert_same_rows,
    create_df,
    get_physical_plan,
    collect_sorted_rows,
)
from tillhouse.operators.ordering import (
    with_row_number,
    with_running_sums,
    top_per_group,
)
from tillhouse.operators.quantiles import (
    OrderStatistics,
    ranked_quantile,
    value_counts,
    value_ranks,
)
from tillhouse.operators.trimming import trim_until_stable
from tillhouse.queries.catalog import sql_statements

FEW_EXAMPLES = settings(max_examples=8, deadline=None, derandomize=True, database=None)


@pytest.fixture(params=["one slice", "many slices"])
def any_slicing(request):
    if request.param == "many slices":
        request.getfixturevalue("as_if_large")


@pytest.fixture(scope="module")
def scores():
    """Return rows with a skewed group, a null group key and tied values."""
    rng = random.Random(1)
    groups = ["hot"] * 40 + [None] * 10 + list("abcdefghij")
    return [(row_id, rng.choice(groups), rng.randrange(40)) for row_id in range(900)]


def test_row_numbers_follow_sort_order(spark, scores, any_slicing):
    numbered = with_row_number(
        create_df(spark, "id int, team string, score int", scores),
        [desc("score"), "id"],
    )
    sorted_rows = sorted(scores, key=lambda row: (-row[2], row[0]))
    assert_same_rows(
        numbered.collect(), [(*row, rank) for rank, row in enumerate(sorted_rows, 1)]
    )


def test_running_sums_restart_in_each_group(spark, scores, any_slicing):
    expected = []
    for _, team_rows in groupby(
        sorted(scores, key=lambda row: (str(row[1]), row[0])), lambda row: row[1]
    ):
        team_rows = list(team_rows)
        sums = list(accumulate(row[2] for row in team_rows))
        expected += [
            (*row, running_sum, sums[-1]) for row, running_sum in zip(team_rows, sums)
        ]
    df = create_df(spark, "id int, team string, score int", scores)
    assert_same_rows(
        with_running_sums(df, {"sum": col("score")}, ["id"], ["team"]).collect(),
        expected,
    )


def test_running_sums_balance_skewed_group_across_partitions(spark, as_if_large):
    df = spark.range(80_000).withColumn("team", lit("hot"))
    summed = with_running_sums(df, {"sum": lit(1)}, ["id"], ["team"])
    partition_stats = (
        summed.groupBy(spark_partition_id()).agg(count("*"), F.max("sum")).collect()
    )
    assert max(row_count for _, row_count, _ in partition_stats) < 80_000 / 5
    assert max(max_sum for _, _, max_sum in partition_stats) == 80_000


def test_top_per_group_applies_limit_before_shuffle(spark, scores):
    top = top_per_group(
        create_df(spark, "id int, team string, score int", scores), ["team"], ["id"], 2
    )
    assert "row_number(), 2, Partial" in get_physical_plan(top)
    assert top.count() == 2 * 12


@FEW_EXAMPLES
@given(st.lists(st.floats(allow_nan=False), min_size=5, max_size=40))
def test_at_ranks_handles_arbitrary_doubles(spark, values):
    ranks = [0, len(values) // 2, len(values) - 1]
    statistics = OrderStatistics(
        create_df(spark, "x double", [(x,) for x in values]), "x"
    )
    assert statistics.at_ranks(ranks) == {rank: sorted(values)[rank] for rank in ranks}


def test_at_ranks_handles_bigints_beyond_double_precision(spark):
    keys = [-(2**63), 0, *range(2**63 - 50, 2**63)]
    statistics = OrderStatistics(
        create_df(spark, "x bigint", [(key,) for key in [None, *keys]]), "x"
    )
    assert statistics.at_ranks([0, 20, 51]) == {
        rank: keys[rank] for rank in (0, 20, 51)
    }
    with pytest.raises(IndexError):
        statistics.at_ranks([52])


def test_quantiles_of_tightly_clustered_values(spark):
    values = (100 + np.random.default_rng(1).random(5000) * 1e-7).tolist() + [
        100.5,
        1e300,
    ]
    statistics = OrderStatistics(
        create_df(spark, "x double", [(x,) for x in values]), "x"
    )
    probabilities = [0, 0.25, 0.5, 0.99, 1]
    expected = np.quantile(values, probabilities)
    assert statistics.quantiles(probabilities) == pytest.approx(expected, rel=1e-15)
    (estimate,) = statistics.quantiles([0.5], rank_error=0.01)
    assert (
        abs(sorted(values).index(min(x for x in values if x >= estimate)) - 2500) <= 52
    )


def test_quantiles_treat_weights_as_frequencies(spark):
    counts = create_df(spark, "x double, n bigint", [(1.0, 3), (2.0, 1), (1000.0, 1)])
    assert OrderStatistics(counts, "x", weight="n").quantiles([0.5, 0.875]) == [
        1.0,
        501.0,
    ]


def test_quantiles_per_group(spark, scores, any_slicing):
    df = create_df(spark, "id int, team string, score double", scores)
    ranks = value_ranks(value_counts(df, ["team"], "score"), ["team"], "score")
    for team, quantile in collect_sorted_rows(
        ranks.groupBy("team").agg(ranked_quantile("score", 0.9))
    ):
        assert quantile == pytest.approx(
            np.quantile([s for _, t, s in scores if t == team], 0.9)
        )


def reference_trim_outliers(amounts):
    inliers, iterations = np.array(amounts), 0
    while (inliers > (cutoff := 2 * np.quantile(inliers, 0.99))).any():
        inliers = inliers[inliers <= cutoff]
        iterations = iterations + 1
    return (
        iterations,
        float(cutoff),
        len(inliers),
        len(amounts) - len(inliers),
        float(inliers.sum()),
    )


@pytest.mark.parametrize(
    ("max_listed", "steps"), [(1000, 60), (3, 3)], ids=["listed", "spread"]
)
def test_outlier_trimming_iterates_until_convergence(
    spark, as_if_large, max_listed, steps
):
    amounts = {
        "staircase": [1.0] * 70 + [1000.0**step for step in range(1, steps + 1)],
        "long tail": np.random.default_rng(4).pareto(1.2, 500).round(2).tolist(),
        "free": [0.0] * 200 + [5.0],
        "single": [9.5],
    }
    rows = [(product, amount) for product in amounts for amount in amounts[product]]
    purchases = create_df(spark, "produit string, montant double", [*rows, (None, 1.0)])
    assert_same_rows(
        trim_until_stable(purchases, max_listed).collect(),
        [(product, *reference_trim_outliers(amounts[product])) for product in amounts],
    )
