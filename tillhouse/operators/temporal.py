"""As-of and interval joins that avoid Spark's default all-pairs comparison within each join key."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    lit,
    sequence,
    struct,
    when,
)

from tillhouse.functions.periods import EPOCH, timestamp_ntz_literal
from tillhouse.operators.joins import SALT_COL, salt_join_inputs
from tillhouse.operators.ordering import with_running_max

BINS_PER_INTERVAL = 64
# Bin widths in seconds, from 4 seconds up to a width that covers any timestamp range.
BIN_WIDTHS = tuple(4 * BINS_PER_INTERVAL**level for level in range(7))


def as_of_join(
    events: DataFrame,
    versions: DataFrame,
    key: str,
    event_time: str,
    version_time: str,
    tie_break: str,
) -> DataFrame:
    """Join each event to the latest version of its key at or before the event time.

    Ties on version time are resolved by the greatest ``tie_break``. Version columns are null for
    events with no matching version or a null key.

    Events and versions are unioned into one timeline per key, and the latest version is
    forward-filled. This takes one sort, evenly partitioned even if keys or timestamps are skewed.
    """
    version_cols = [version_time, tie_break]
    version_cols += [
        name for name in versions.columns if name not in (key, *version_cols)
    ]
    version_rows = versions.dropna(subset=[key, version_time]).select(
        key, col(version_time).alias("_time"), struct(*version_cols).alias("_version")
    )
    # The hash lets events with the same timestamp be split across partitions. It is null for
    # versions, so they sort before events with the same timestamp.
    event_rows = events.withColumns({"_time": col(event_time), "_event": F.hash("*")})
    timeline = event_rows.unionByName(version_rows, allowMissingColumns=True)
    return (
        with_running_max(
            timeline, "_latest", col("_version"), ["_time", "_event"], within=[key]
        )
        .filter(col("_event").isNotNull())
        .select(*events.columns, "_latest.*")
    )


def interval_join(
    events: DataFrame,
    intervals: DataFrame,
    key: str,
    event_time: str,
    start: str,
    end: str,
) -> DataFrame:
    """Join each event to every interval with the same key where ``start <= event_time < end``.

    Time is divided into bins, and only events and intervals in the same bin are compared. Each
    interval uses the smallest bin width at which it spans at most 65 bins, and each event is
    replicated once per width in use. A year-long interval, such as a hung write, therefore costs
    about as much as one lasting minutes, and a hot key is distributed across its bins. Bursts of
    events within one bin are salted.
    """
    duration = _epoch_second(end) - _epoch_second(start)
    bin_width = coalesce(
        *(when(duration <= width * BINS_PER_INTERVAL, width) for width in BIN_WIDTHS)
    )
    with_width = intervals.filter(col(start) < col(end)).withColumn("_width", bin_width)
    widths_in_use = [
        width for (width,) in with_width.select("_width").distinct().collect()
    ]

    binned_intervals = with_width.withColumn(
        "_cell", explode(sequence(_time_bin(start), _time_bin(end)))
    )
    binned_events = events.withColumn(
        "_width", explode(lit(widths_in_use).cast("array<bigint>"))
    ).withColumn("_cell", _time_bin(event_time))
    binned_events, binned_intervals, join_keys = salt_join_inputs(
        binned_events, binned_intervals, ["_cell", "_width", key], spread_by="*"
    )
    # Force a sort-merge join: Spark's size estimate ignores the explode, so it might broadcast.
    return (
        binned_events.join(binned_intervals.hint("merge"), join_keys)
        .filter((col(start) <= col(event_time)) & (col(event_time) < col(end)))
        .drop("_width", "_cell", SALT_COL)
    )


def _epoch_second(time_col: str) -> Column:
    return (col(time_col) - timestamp_ntz_literal(EPOCH)).cast("bigint")


def _time_bin(time_col: str) -> Column:
    return floor(_epoch_second(time_col) / col("_width"))
