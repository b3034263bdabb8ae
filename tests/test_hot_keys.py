"""Tests that partitions stay balanced when one key has a third of the rows.

Spark's own skew join handling is disabled, so the operators must mitigate the skew themselves.
"""

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import col, lit, make_dt_interval, spark_partition_id, when

from tests.support import (
    LARGE_DATA_CONF,
    assert_same_rows,
    create_df,
    collect_sorted_rows,
    session_settings,
)
from tillhouse.models import recommendations
from tillhouse.operators import estimates
from tillhouse.operators.baskets import build_basket_tiles
from tillhouse.operators.joins import lookup
from tillhouse.operators.temporal import interval_join

NUM_TASKS = 16
NO_SKEW_JOIN_CONF = LARGE_DATA_CONF | {
    "spark.sql.adaptive.skewJoin.enabled": "false",
    "spark.sql.shuffle.partitions": str(NUM_TASKS),
}
NOON = datetime(2025, 1, 1, 12)


@pytest.fixture
def unaided(spark):
    with session_settings(spark, NO_SKEW_JOIN_CONF):
        yield


def max_partition_share(df):
    """Return the fraction of rows in the largest partition."""
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_interval_join_spreads_hot_time_bucket_across_partitions(spark, unaided):
    offset = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    event_time = lit(NOON.isoformat()).cast("timestamp_ntz") + make_dt_interval(
        secs=offset
    )
    events_df = spark.range(60_000).select(
        "id", lit("a").alias("key"), event_time.alias("at")
    )
    boundaries = [NOON + timedelta(minutes=minute) for minute in range(1001)]
    schema = "key string, start timestamp_ntz, end timestamp_ntz"
    intervals_df = create_df(
        spark, schema, [("a", *pair) for pair in zip(boundaries, boundaries[1:])]
    )
    joined_df = interval_join(events_df, intervals_df, "key", "at", "start", "end")
    assert collect_sorted_rows(joined_df, "id") == [
        (event_id,) for event_id in range(60_000)
    ]
    assert max_partition_share(joined_df) < 0.2


def test_identical_recommendations_do_not_skew_joins(spark, monkeypatch):
    product = when(col("id") % 3 == 0, "bread").otherwise(
        (col("id") % 600).cast("string")
    )
    sales_df = spark.range(45_000).select("id", product, lit(NOON.date()))
    purchases_df = sales_df.toDF("id_client", "produit", "date_achat")
    expected = recommendations.recommend_products(
        purchases_df, date.max, count=1
    ).collect()
    partition_shares = []

    def lookup_spy(df, lookup_df, join_key, **kwargs):
        joined_df = lookup(df, lookup_df, join_key, **kwargs)
        if "taste" in join_key:
            partition_shares.append(max_partition_share(joined_df))
        return joined_df

    monkeypatch.setattr(recommendations, "lookup", lookup_spy)
    with session_settings(spark, NO_SKEW_JOIN_CONF):
        actual = recommendations.recommend_products(
            purchases_df, date.max, count=1
        ).collect()
    assert_same_rows(actual, expected)
    assert len(partition_shares) == 2 and max(partition_shares) < 0.2


def test_large_basket_tiles_are_spread_across_partitions(spark, unaided):
    basket_df = spark.range(1000).select(
        lit(7).alias("id_client"), col("id").alias("code")
    )
    tiles_df = build_basket_tiles(basket_df, tile_size=10)
    assert tiles_df.distinct().count() == tiles_df.count() == 100 * 101 / 2
    assert max_partition_share(tiles_df) < 0.2


def test_two_level_sketch_merge_finds_heavy_hitter(spark, unaided, monkeypatch):
    monkeypatch.setattr(estimates, "TASKS_PER_MERGE", 4)
    buyer_id = when(col("id") % 3 == 0, -1).otherwise(col("id")).alias("id_client")
    (actual,) = estimates.find_frequent_buyers(
        spark.range(0, 300_000, 1, 24).select(buyer_id)
    ).collect()
    assert (actual.id_client, actual.nb_achats_total) == (-1, 300_000)
    assert actual.nb_achats_approx == pytest.approx(100_000, abs=300)
