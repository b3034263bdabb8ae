"""Single-pass estimates from bounded-size sketches, for when exact results are too expensive."""

import math
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    call_function,
    col,
    count,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    pmod,
    spark_partition_id,
    struct,
)

from tillhouse.functions.periods import period_labels

# 2^14 HyperLogLog registers: at most 16 KB per day, for a standard error of 0.8%.
SKETCH_PRECISION = 14
# Buyers are hashed into this many frequent-item sketches, so no single task merges them all.
BUYER_SKETCHES = 16
# Two-level merge: sketches from this many scan tasks are merged first, then the partial results.
TASKS_PER_MERGE = 256
BOX_QUANTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75, "p99": 0.99}


def daily_buyer_sketches(purchases: DataFrame) -> DataFrame:
    """Compute the purchase count and a mergeable HyperLogLog sketch of ``buyers`` per ``date``."""
    return purchases.groupBy(col("date_achat").alias("date")).agg(
        count("*").alias("nb_achats"),
        hll_sketch_agg("id_client", SKETCH_PRECISION).alias("buyers"),
    )


def estimate_buyers_by_period(sketches: DataFrame) -> DataFrame:
    """Estimate distinct buyers per day, week and month, and in ``total``."""
    total_period = struct(lit("total").alias("grain"), lit("total").alias("periode"))
    periods = array_append(period_labels(col("date")), total_period)
    return (
        sketches.select("*", inline(periods))
        .groupBy("grain", "periode")
        .agg(*_sketch_merge_aggregates())
    )


def estimate_buyers_between(
    sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return one row with the estimated distinct buyers in an inclusive date range."""
    return (
        sketches.filter(col("date").between(start_date, end_date))
        .agg(*_sketch_merge_aggregates())
        .fillna(0)
    )


def _sketch_merge_aggregates() -> list[Column]:
    return [
        F.sum("nb_achats").alias("nb_achats"),
        hll_sketch_estimate(hll_union_agg("buyers")).alias("nb_clients_approx"),
    ]


def estimate_amount_quantiles(
    purchases: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate quartiles and p99 per product within ``rank_error``, with exact min and max."""
    # The summaries use a quarter of the error budget, which leaves room for merge error.
    accuracy = math.ceil(4 / rank_error)
    estimates = percentile_approx("montant", list(BOX_QUANTILES.values()), accuracy)
    return (
        purchases.filter(col("produit").isNotNull())
        .groupBy("produit")
        .agg(
            count("*").alias("nb_achats"),
            F.min("montant").alias("montant_min"),
            *(estimates[index].alias(name) for index, name in enumerate(BOX_QUANTILES)),
            F.max("montant").alias("montant_max"),
        )
    )


def find_frequent_buyers(
    purchases: DataFrame, min_share: float = 0.005, error: float = 0.001
) -> DataFrame:
    """Find all buyers with at least ``min_share`` of purchases, none below ``min_share - error``.

    Counts are off by at most ``error`` times the total purchase count. Only sketches are shuffled,
    never a row per buyer, and each sketch yields a bounded number of heavy-hitter candidates.
    """
    # A sketch tracking k items is off by at most 3.5 / k of its rows; choose k for ``error / 2``.
    max_items_tracked = math.ceil(7 / error)
    max_candidates = math.ceil(1 / (min_share - error / 2))
    sketch = call_function(
        "approx_top_k_accumulate", "id_client", lit(max_items_tracked)
    )
    merged_sketch = call_function(
        "approx_top_k_combine", "sketch", lit(max_items_tracked)
    )
    top_buyers = call_function(
        "approx_top_k_estimate", merged_sketch, lit(max_candidates)
    )
    total_purchases = (
        F.sum("purchases").over(Window.partitionBy()).alias("nb_achats_total")
    )
    return (
        purchases.withColumn("part", pmod(F.hash("id_client"), lit(BUYER_SKETCHES)))
        .withColumn("tasks", floor(spark_partition_id() / TASKS_PER_MERGE))
        .groupBy("part", "tasks")
        .agg(count("*").alias("purchases"), sketch.alias("sketch"))
        .groupBy("part")
        .agg(F.sum("purchases").alias("purchases"), top_buyers.alias("leaders"))
        .select("leaders", total_purchases)
        .select(
            inline("leaders").alias("id_client", "nb_achats_approx"), "nb_achats_total"
        )
        .filter(
            col("nb_achats_approx") >= (min_share - error / 2) * col("nb_achats_total")
        )
    )
