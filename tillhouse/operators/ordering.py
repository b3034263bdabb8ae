"""Distributed row numbers and running aggregates for data too large to sort in one task.

A window function processes each window partition in a single task, or the whole table if there
is no ``partitionBy``. These operators instead range-partition the data into similarly sized
partitions, process each independently, and then apply an offset (the carry) aggregated from the
preceding partitions. The carry table has at most two rows per shuffle partition, so it is always
safe to broadcast.

The partitions are materialized to shared storage first, because range boundaries are sampled and
both consumers of a partition must see the same boundaries.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from tillhouse.runtime import materialize

Order = Sequence[Column | str]

_PARTITION_ID_COL = "_slice"
# monotonically_increasing_id() stores the row index within a partition in its lower 33 bits.
_POSITION_MASK = (1 << 33) - 1


def with_row_number(rows: DataFrame, order_by: Order, name: str = "rang") -> DataFrame:
    """Add a consecutive, 1-based bigint row number. ``order_by`` must not have ties."""
    local_row_number = monotonically_increasing_id().bitwiseAND(_POSITION_MASK) + 1
    sorted_rows = rows.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    partitioned = materialize(
        sorted_rows.withColumns(
            {_PARTITION_ID_COL: spark_partition_id(), name: local_row_number}
        ),
        "numbered",
    )
    if _count_partitions(partitioned) <= 1:
        return partitioned.drop(_PARTITION_ID_COL)
    preceding_window = Window.orderBy(_PARTITION_ID_COL).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        partitioned.groupBy(_PARTITION_ID_COL)
        .count()
        .select(
            _PARTITION_ID_COL,
            coalesce(F.sum("count").over(preceding_window), lit(0)).alias("_offset"),
        )
    )
    return (
        partitioned.join(broadcast(offsets), _PARTITION_ID_COL)
        .withColumn(name, col(name) + col("_offset"))
        .drop(_PARTITION_ID_COL, "_offset")
    )


def with_running_sums(
    rows: DataFrame,
    values: Mapping[str, Column],
    order_by: Order,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add a running sum ``<name>`` and a group total ``<name>_overall`` for each value.

    Sums include the current row and reset for each ``within`` group. Values must not be null.
    """
    return _with_running_aggregate(
        rows, values, order_by, within, F.sum, lambda a, b: a + coalesce(b, lit(0))
    )


def with_running_max(
    rows: DataFrame,
    name: str,
    value: Column,
    order_by: Order,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add the running maximum of ``value`` for each ``within`` group, ignoring nulls."""
    result = _with_running_aggregate(
        rows, {name: value}, order_by, within, F.max, greatest
    )
    return result.drop(f"{name}_overall")


def top_per_group(
    rows: DataFrame,
    within: Sequence[str],
    order_by: Order,
    limit: int,
    name: str = "rang",
) -> DataFrame:
    """Return the top ``limit`` rows of each group, with a 1-based row number.

    Spark also applies the limit in each task before the shuffle, so a large group costs no more
    than a small one, as long as ``limit`` is below ``windowGroupLimitThreshold`` (1,000).
    """
    row_number = F.row_number().over(Window.partitionBy(*within).orderBy(*order_by))
    top_rows = rows.withColumn(name, row_number).filter(col(name) <= limit)
    return top_rows.withColumn(name, col(name).cast("bigint"))


def _count_partitions(partitioned: DataFrame) -> int:
    """Count materialized partitions by their files, since each task writes exactly one file."""
    return len(partitioned.inputFiles())


def _with_running_aggregate(
    rows: DataFrame,
    values: Mapping[str, Column],
    order_by: Order,
    within: Sequence[str],
    agg_func: Callable[[Column | str], Column],
    merge_carry: Callable[[Column, Column], Column],
) -> DataFrame:
    range_partitioned = rows.repartitionByRange(*within, *order_by)
    partitioned = materialize(
        range_partitioned.withColumn(_PARTITION_ID_COL, spark_partition_id()), "slices"
    )

    local_window = Window.partitionBy(_PARTITION_ID_COL, *within).orderBy(*order_by)
    running_window = local_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    unbounded_window = local_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    local_aggs = {}
    for name, value in values.items():
        local_aggs[name] = agg_func(value).over(running_window)
        local_aggs[f"{name}_overall"] = agg_func(value).over(unbounded_window)
    partition_count = _count_partitions(partitioned)
    if partition_count <= 1:
        return partitioned.withColumns(local_aggs).drop(_PARTITION_ID_COL)

    carry = col("_carry")
    global_aggs = {}
    for name in values:
        overall_col = f"{name}_overall"
        global_aggs[name] = merge_carry(col(name), carry[name])
        global_aggs[overall_col] = coalesce(carry[overall_col], overall_col)
    # Repartition by ID, as the window's hash shuffle could send several partitions to one task.
    return (
        partitioned.repartitionById(partition_count, _PARTITION_ID_COL)
        .withColumns(local_aggs)
        .withColumn("_piece", struct(_PARTITION_ID_COL, *within))
        .join(
            broadcast(
                _compute_partition_carries(partitioned, values, within, agg_func)
            ),
            "_piece",
            "left",
        )
        .withColumns(global_aggs)
        .drop(_PARTITION_ID_COL, "_piece", "_carry")
    )


def _compute_partition_carries(
    partitioned: DataFrame,
    values: Mapping[str, Column],
    within: Sequence[str],
    agg_func: Callable[[Column | str], Column],
) -> DataFrame:
    """For groups that span multiple partitions, return one row per group and partition with the
    aggregates over the preceding partitions and over the whole group."""
    group_window = Window.partitionBy(*within).orderBy(_PARTITION_ID_COL)
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    unbounded_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    carry = struct(
        *(agg_func(name).over(preceding_window).alias(name) for name in values),
        *(
            agg_func(name).over(unbounded_window).alias(f"{name}_overall")
            for name in values
        ),
    )
    return (
        partitioned.groupBy(_PARTITION_ID_COL, *within)
        .agg(*(agg_func(value).alias(name) for name, value in values.items()))
        .select(
            struct(_PARTITION_ID_COL, *within).alias("_piece"),
            carry.alias("_carry"),
            count("*").over(unbounded_window).alias("_pieces"),
        )
        .filter(col("_pieces") > 1)
        .drop("_pieces")
    )
