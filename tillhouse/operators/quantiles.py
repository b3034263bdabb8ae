"""Exact quantiles computed without collecting all values on a single node.

Spark's ``percentile`` merges every distinct value of a group into one task's memory. For a whole
table, ``OrderStatistics`` iteratively refines histograms instead. For grouped data,
``value_ranks`` computes cumulative counts and ``ranked_quantile`` derives the quantile from them.

The quantile ``p`` of ``n`` values is the value at 0-based position ``p * (n - 1)``, with linear
interpolation.
"""

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    floor,
    isnan,
    lit,
    log1p,
    signum,
    when,
)

from tillhouse.operators.ordering import with_running_sums

# Buckets per factor of e in the initial histogram, making each under 1% wide. This gives about
# 1,000 buckets for retail prices, and fewer than 200,000 for the full range of a double.
LOG_BUCKETS = 128
# Each refinement pass splits a target bucket into this many equal-width sub-buckets.
SUB_BUCKETS = 4096


@dataclass(frozen=True)
class _Bucket:
    low: float
    high: float
    first_rank: int
    size: int

    def holds(self, rank: int) -> bool:
        return self.first_rank <= rank < self.first_rank + self.size


class OrderStatistics:
    """Finds the values at given ranks of a numeric column without sorting it.

    The constructor builds a log-scale histogram. Rank lookups refine the buckets containing the
    requested ranks until each has a single value, which for prices takes one more pass. Every
    pass is a hash aggregation with a bounded number of groups, so very little data is shuffled,
    and refinement passes push their range filter down to the scan.

    Nulls and NaNs are excluded from ``count`` and counted in ``missing``. ``weight`` names a
    column holding the frequency of each value.
    """

    def __init__(self, rows: DataFrame, column: str, weight: str | None = None):
        value = col("value")
        self._values = rows.select(
            col(column).alias("value"),
            (col(weight) if weight else lit(1)).alias("weight"),
        )
        log_bucket = floor(
            signum(value) * log1p(F.abs(value.cast("double"))) * LOG_BUCKETS
        )
        self._buckets, self.missing = _histogram(
            self._values, first_rank=lit(0), bucket=when(~isnan(value), log_bucket)
        )
        self.count = sum(bucket.size for bucket in self._buckets)

    def around(
        self, first_rank: int, last_rank: int, margin: int
    ) -> tuple[float, float, int]:
        """Return the bounds of a value range covering the ranks, and the count of values below it.

        The range has fewer than ``margin`` extra values at each end, excluding ties with the bound.
        """
        buckets = self._buckets
        while True:
            first_bucket, last_bucket = (
                next(b for b in buckets if b.holds(rank))
                for rank in (first_rank, last_rank)
            )
            buckets_to_split = {
                b
                for b in (first_bucket, last_bucket)
                if b.size > margin and b.low != b.high
            }
            if not buckets_to_split:
                return first_bucket.low, last_bucket.high, first_bucket.first_rank
            buckets = [*self._split(buckets_to_split), first_bucket, last_bucket]

    def at_ranks(self, ranks: Iterable[int], tolerance: int = 0) -> dict[int, float]:
        """Return the value at each 0-based rank, accurate to within ``tolerance`` ranks."""
        pending = set(ranks)
        if not all(0 <= rank < self.count for rank in pending):
            raise IndexError(
                f"Ranks {sorted(pending)} are not all among {self.count} values"
            )
        values_by_rank = {}
        buckets = self._buckets
        while True:
            buckets_to_split = set()
            for rank in pending:
                bucket = next(bucket for bucket in buckets if bucket.holds(rank))
                if bucket.low == bucket.high or rank - bucket.first_rank <= tolerance:
                    values_by_rank[rank] = bucket.low
                elif bucket.first_rank + bucket.size - 1 - rank <= tolerance:
                    values_by_rank[rank] = bucket.high
                else:
                    buckets_to_split.add(bucket)
            if not buckets_to_split:
                return values_by_rank
            pending -= values_by_rank.keys()
            buckets = self._split(buckets_to_split)

    def quantiles(
        self, probabilities: Sequence[float], rank_error: float = 0.0
    ) -> list[float | None]:
        """Return the quantile for each probability, or None for each if there are no values.

        ``rank_error`` is the allowed rank error as a fraction of the value count. Setting it
        usually avoids the second pass, and the approximate result is still deterministic.
        """
        if self.count == 0:
            return [None] * len(probabilities)
        positions = [probability * (self.count - 1) for probability in probabilities]
        values_by_rank = self.at_ranks(
            [
                round_func(position)
                for position in positions
                for round_func in (math.floor, math.ceil)
            ],
            tolerance=math.floor(rank_error * self.count),
        )

        def interpolate(position: float) -> float:
            lower = values_by_rank[math.floor(position)]
            upper = values_by_rank[math.ceil(position)]
            return lower if lower == upper else lower + (upper - lower) * (position % 1)

        return [interpolate(position) for position in positions]

    def _split(self, buckets: Iterable[_Bucket]) -> list[_Bucket]:
        value = col("value")
        range_filters = []
        first_ranks = []
        sub_bucket_ids = []
        for bucket in buckets:
            in_bucket = value.between(bucket.low, bucket.high)
            normalized_value = (value - bucket.low) / (bucket.high - bucket.low)
            range_filters.append(in_bucket)
            first_ranks.append(when(in_bucket, bucket.first_rank))
            sub_bucket_ids.append(
                when(in_bucket, floor(normalized_value * SUB_BUCKETS))
            )
        filtered_values = self._values.filter(reduce(or_, range_filters))
        return _histogram(
            filtered_values, coalesce(*first_ranks), coalesce(*sub_bucket_ids)
        )[0]


def _histogram(
    values: DataFrame, first_rank: Column, bucket: Column
) -> tuple[list[_Bucket], int]:
    """Count ``values`` per ``bucket`` within each range, identified by its ``first_rank``.
    Return the buckets and the count of values whose bucket is null."""
    counts = values.groupBy(first_rank.alias("range"), bucket.alias("bucket")).agg(
        F.min("value"), F.max("value"), F.sum("weight")
    )
    buckets = []
    next_rank = {}
    rows = counts.collect()
    for range_start, _, low, high, size in sorted(
        row for row in rows if row.bucket is not None
    ):
        rank = next_rank.get(range_start, range_start)
        buckets.append(_Bucket(low, high, rank, size))
        next_rank[range_start] = rank + size
    return buckets, sum(row[-1] or 0 for row in rows if row.bucket is None)


def value_counts(rows: DataFrame, group_cols: Sequence[str], column: str) -> DataFrame:
    """Count the ``occurrences`` of each distinct value of ``column`` per group."""
    return rows.groupBy(*group_cols, column).agg(count("*").alias("occurrences"))


def value_ranks(counts: DataFrame, group_cols: Sequence[str], column: str) -> DataFrame:
    """Add the cumulative count ``at_or_below`` and the ``group_size`` to ``value_counts`` output."""
    ranks = with_running_sums(
        counts, {"at_or_below": col("occurrences")}, [column], group_cols
    )
    return ranks.withColumnRenamed("at_or_below_overall", "group_size")


def ranked_quantile(column: str, probability: float) -> Column:
    """Return an aggregate expression over ``value_ranks`` output for the quantile of each group's
    ``group_size`` smallest values."""
    position = probability * (col("group_size") - 1)
    lower, upper = (
        F.min(when(col("at_or_below") > round_func(position), col(column)))
        for round_func in (floor, ceil)
    )
    return lower + (upper - lower) * (F.max(position) % 1)
