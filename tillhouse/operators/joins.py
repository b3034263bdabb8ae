"""Skew-aware joins using broadcasting and hot key salting."""

import math
import re
from collections.abc import Sequence
from functools import reduce
from operator import and_, eq

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    broadcast,
    coalesce,
    col,
    desc,
    equal_null,
    explode,
    floor,
    from_json,
    lit,
    map_from_arrays,
    pmod,
    rand,
    sequence,
    try_element_at,
    xxhash64,
)

SAMPLE_FRACTION = 0.01
MAX_HOT_KEYS = 1024
# Keys with fewer sampled rows than this are too small to cause a straggler task.
MIN_SAMPLED_ROWS = 10
# Hot keys are split into salt buckets of about a quarter of an average shuffle partition.
SPLITS_PER_PARTITION = 4
# Maximum table size per shuffle partition for choosing a shuffle hash join over a sort-merge join.
MAX_HASHED_BYTES = 16 << 20
# Broadcasting this many numeric keys takes about 64 MB.
MAX_BROADCAST_KEYS = 2_000_000
SALT_COL = "_salt"

JoinKey = str | Sequence[str]
HotKeys = dict[int, int]


def estimate_size_bytes(table: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file sizes and ignores filters."""
    return int(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(table: DataFrame) -> bool:
    return estimate_size_bytes(table) <= _broadcast_threshold(table.sparkSession)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def detect_hot_keys(
    rows: DataFrame, key: JoinKey, partitions: int, weight: str | None = None
) -> HotKeys:
    """Return a mapping from each hot key's hash to its number of salt buckets.

    The result is estimated from a sample. It affects only partitioning, never join results,
    and adaptive query execution still splits any skewed key that the sample misses.

    :param weight: if ``rows`` is pre-aggregated, the column holding the source row count.
    """
    if weight:
        # Use stochastic rounding so that low-frequency keys keep their combined share of the sample.
        sampled_weight = floor(col(weight) * SAMPLE_FRACTION + rand(seed=0))
        sample = rows.withColumn(weight, sampled_weight).filter(col(weight) > 0)
        row_count = F.sum(weight)
    else:
        sample = rows.sample(SAMPLE_FRACTION, seed=0)
        row_count = F.count("*")
    top_counts = (
        sample.withColumn("key_hash", xxhash64(*_key_columns(key)))
        .rollup("key_hash")
        .agg(row_count.alias("sampled"))
        .orderBy(desc("sampled"), asc_nulls_first("key_hash"))
        .take(MAX_HOT_KEYS + 1)
    )
    if not top_counts:
        return {}
    grand_total, *key_counts = top_counts
    bucket_size = max(
        grand_total.sampled / (partitions * SPLITS_PER_PARTITION), MIN_SAMPLED_ROWS
    )
    return {
        row.key_hash: math.ceil(row.sampled / bucket_size)
        for row in key_counts
        if row.sampled > bucket_size
    }


def salt_join_inputs(
    rows: DataFrame,
    table: DataFrame,
    key: JoinKey,
    spread_by: str,
    sample_from: DataFrame | None = None,
    hot: HotKeys | None = None,
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Salt the hot keys of ``rows`` and return both join inputs along with the join columns.

    Rows with a hot key are spread across salts, and matching ``table`` rows are replicated per salt.

    :param spread_by: a column of ``rows`` that varies within a key. The salt is its hash rather
        than a random number, so partitioning is deterministic across task retries.
    :param sample_from: a DataFrame with the same keys that is cheaper to scan than ``rows``.
    :param hot: a precomputed ``detect_hot_keys`` result for ``rows``, which skips sampling.
    """
    sample_source = rows if sample_from is None else sample_from
    key_cols = _key_columns(key)
    hot_keys = (
        detect_hot_keys(
            sample_source, key_cols, get_shuffle_partitions(rows.sparkSession)
        )
        if hot is None
        else hot
    )
    if not hot_keys:
        return rows, table, key_cols
    schema = sample_source.schema.toNullable()
    salt_counts_by_hash = map_from_arrays(
        from_json(lit(str(list(hot_keys))), "array<bigint>"),
        from_json(lit(str(list(hot_keys.values()))), "array<int>"),
    )
    key_hash = xxhash64(*(col(name).cast(schema[name].dataType) for name in key_cols))
    salt_count = coalesce(try_element_at(salt_counts_by_hash, key_hash), lit(1))
    return (
        rows.withColumn(SALT_COL, pmod(F.hash(spread_by), salt_count)),
        table.withColumn(SALT_COL, explode(sequence(lit(0), salt_count - 1))),
        [*key_cols, SALT_COL],
    )


def lookup(
    rows: DataFrame,
    table: DataFrame,
    key: JoinKey,
    *,
    spread_by: str,
    how: str = "left",
    match_nulls: bool = False,
    clustered: bool = False,
    sample_from: DataFrame | None = None,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join ``rows`` to a lookup ``table`` that has at most one row per ``key``.

    A table within ``spark.sql.autoBroadcastJoinThreshold`` is broadcast. Otherwise both sides
    are salted with ``salt_join_inputs`` and shuffled. If ``rows`` is within the threshold, as a
    micro-batch may be, the table is filtered to the matching keys before the shuffle.

    :param how: ``left``, ``inner``, ``left_semi`` or ``left_anti``.
    :param match_nulls: use null-safe equality, so that null keys match each other.
    :param clustered: use a sort-merge join when shuffling, so that the output is clustered by key
        and the columns of ``table`` compress well on write.
    :return: the columns of ``rows``, followed by the non-key columns of ``table``.
    """

    def join_on_keys(
        left: DataFrame, right: DataFrame, key_cols: list[str], how: str
    ) -> DataFrame:
        key_aliases = {name: f"_table_{name}" for name in key_cols}
        equals = equal_null if match_nulls else eq
        condition = reduce(
            and_, (equals(col(a), col(b)) for a, b in key_aliases.items())
        )
        return left.join(right.withColumnsRenamed(key_aliases), condition, how).drop(
            *key_aliases.values()
        )

    spark, key_cols, table_bytes = (
        rows.sparkSession,
        _key_columns(key),
        estimate_size_bytes(table),
    )
    if table_bytes <= _broadcast_threshold(spark):
        return join_on_keys(rows, broadcast(table), key_cols, how)
    if estimate_size_bytes(rows) <= _broadcast_threshold(spark):
        table = join_on_keys(
            table, broadcast(rows.select(*key_cols).distinct()), key_cols, "left_semi"
        )
    rows, table, key_cols = salt_join_inputs(
        rows, table, key_cols, spread_by, sample_from, hot
    )
    if (
        table_bytes <= MAX_HASHED_BYTES * get_shuffle_partitions(spark)
        and not clustered
    ):
        table = table.hint("shuffle_hash")
    return join_on_keys(rows, table, key_cols, how).drop(SALT_COL)


def filter_by_keys(
    rows: DataFrame,
    filter_keys: DataFrame,
    key: str,
    how: str = "left_semi",
    count: int | None = None,
) -> DataFrame:
    """Keep the ``rows`` whose numeric ``key`` is in ``filter_keys``, or drop them with ``left_anti``.

    ``filter_keys`` should be materialized, as it is counted first unless ``count`` is given. Up to
    ``MAX_BROADCAST_KEYS`` keys are broadcast to avoid shuffling ``rows``. Larger key sets use a
    shuffle join.
    """
    keys = filter_keys.select(col(key).alias("_wanted"))
    if (keys.count() if count is None else count) <= MAX_BROADCAST_KEYS:
        keys = broadcast(keys)
    return rows.join(keys, col(key) == keys["_wanted"], how)


def _key_columns(key: JoinKey) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def _broadcast_threshold(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** " kmgtp".index(unit)
