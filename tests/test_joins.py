"""Tests for the skew-aware lookup join and the temporal joins."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import col, spark_partition_id, when, xxhash64

from tests.support import (
    assert_same_rows,
    create_df,
    get_physical_plan,
    collect_sorted_rows,
)
from tillhouse.operators.joins import detect_hot_keys, lookup
from tillhouse.operators.temporal import as_of_join, interval_join


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows have key 7 and a third have a null key."""
    row_id = col("id")
    key = when(row_id % 3 == 0, 7).when(row_id % 3 == 1, row_id % 997)
    return spark.range(60_000).select(row_id, key.alias("key"))


@pytest.fixture
def names(spark):
    return create_df(
        spark,
        "key bigint, name string",
        [(key, f"n{key}") for key in [None, *range(500)]],
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(skewed, names, as_if_large, how):
    salted_df = lookup(skewed, names, "key", spread_by="id", how=how)
    assert "_salt" in get_physical_plan(salted_df)
    assert collect_sorted_rows(salted_df) == collect_sorted_rows(
        skewed.join(names, "key", how), *salted_df.columns
    )


def test_lookup_matches_null_keys_when_enabled(skewed, names, as_if_large):
    joined_df = lookup(skewed, names, "key", spread_by="id", match_nulls=True)
    assert joined_df.filter("name = 'nNone'").count() == 20_000
    assert joined_df.count() == 60_000


def test_hot_keys_are_spread_across_partitions(skewed, names, as_if_large):
    joined_df = lookup(skewed, names, "key", spread_by="id")
    sizes = [
        size for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(sizes) < 60_000 / 4


def test_small_lookup_table_is_broadcast_without_sampling(skewed, names):
    plan = get_physical_plan(lookup(skewed, names, "key", spread_by="id"))
    assert "BroadcastHashJoin" in plan and "_salt" not in plan


def test_small_input_prefilters_large_lookup_table_with_semi_join(spark):
    df = spark.range(6).select("id", (col("id") % 3 - 1).alias("key"))
    lookup_df = spark.range(5_000_000).select(
        col("id").alias("key"), (col("id") * 2).alias("twice")
    )
    joined_df = lookup(df, lookup_df, "key", spread_by="id")
    assert "LeftSemi, BuildRight" in get_physical_plan(joined_df)
    assert dict(collect_sorted_rows(joined_df, "id", "twice")) == {
        0: None,
        1: 0,
        2: 2,
        3: None,
        4: 0,
        5: 2,
    }


def test_uniform_keys_are_not_salted(spark):
    assert detect_hot_keys(spark.range(60_000), "id", partitions=8) == {}
    assert detect_hot_keys(spark.range(0), "id", partitions=8) == {}


def random_timestamp(rng):
    """Return a random timestamp from microseconds to centuries before or after the Unix epoch."""
    offset = timedelta(
        microseconds=int(10 ** rng.choice(range(17)) * rng.randint(-3, 3))
    )
    return datetime(1970, 1, 1) + offset


def random_events(rng):
    return [
        (event_id, rng.choice(["a", "a", "b", "c", None]), random_timestamp(rng))
        for event_id in range(400)
    ]


def test_as_of_join_matches_brute_force(spark, as_if_large):
    rng = random.Random(1)
    events = random_events(rng)
    versions = [
        (version, rng.choice(["a", "b", None]), random_timestamp(rng))
        for version in range(90)
    ]

    def get_latest_version(key, event_time):
        candidates = [
            (ts, version)
            for version, k, ts in versions
            if key and k == key and ts <= event_time
        ]
        return max(candidates, default=(None, None))

    joined_df = as_of_join(
        create_df(spark, "event int, key string, at timestamp_ntz", events),
        create_df(spark, "version int, key string, since timestamp_ntz", versions),
        key="key",
        event_time="at",
        version_time="since",
        tie_break="version",
    )
    assert_same_rows(
        joined_df.collect(),
        [(*event, *get_latest_version(*event[1:])) for event in events],
    )


def test_interval_join_matches_brute_force(spark, as_if_large):
    rng = random.Random(2)
    events = random_events(rng)
    intervals = [
        (n, rng.choice(["a", "b", None]), random_timestamp(rng), random_timestamp(rng))
        for n in range(150)
    ]
    intervals.append((999, "c", datetime.min, datetime.max))
    joined_df = interval_join(
        create_df(spark, "event int, key string, at timestamp_ntz", events),
        create_df(
            spark,
            "span int, key string, start timestamp_ntz, end timestamp_ntz",
            intervals,
        ),
        key="key",
        event_time="at",
        start="start",
        end="end",
    )
    assert collect_sorted_rows(joined_df, "event", "span") == [
        (event_id, interval_id)
        for event_id, key, event_time in events
        for interval_id, interval_key, start, end in intervals
        if key and key == interval_key and start <= event_time < end
    ]


def test_detects_hot_keys_in_preaggregated_counts(spark):
    counts_df = spark.range(60_001).selectExpr(
        "nullif(id, 0) AS key", "if(id = 0, 30000, 1) AS size"
    )
    (null_hash,) = counts_df.filter("key IS NULL").select(xxhash64("key")).first()
    hot_keys = detect_hot_keys(counts_df, "key", partitions=8, weight="size")
    assert hot_keys == {null_hash: pytest.approx(8 * 4 / 3, abs=1.5)}
    assert (
        detect_hot_keys(
            counts_df.filter("size = 1"), "key", partitions=8, weight="size"
        )
        == {}
    )
    assert detect_hot_keys(counts_df.limit(0), "key", partitions=8, weight="size") == {}
