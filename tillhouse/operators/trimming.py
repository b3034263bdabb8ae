"""Iteratively trim outliers within each product until convergence.

An iteration only removes a product's highest amounts, so the remaining ranks stay valid. All
iterations therefore reuse one sorted list of the product's distinct amounts with cumulative counts.
"""

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    col,
    collect_list,
    element_at,
    floor,
    inline,
    lit,
    sort_array,
    struct,
    when,
)

from tillhouse.functions.rules import OUTLIER_FACTOR, OUTLIER_QUANTILE
from tillhouse.operators.joins import lookup
from tillhouse.operators.quantiles import ranked_quantile, value_counts, value_ranks
from tillhouse.runtime import materialize

# An array of this many distinct amounts takes about 10 MB.
MAX_COLLECTED_AMOUNTS = 250_000
_RESULT_COLUMNS = ["produit", "nb_rounds", "cutoff", "nb_kept", "nb_dropped", "ca_kept"]


def trim_until_stable(
    purchases: DataFrame, max_collected: int = MAX_COLLECTED_AMOUNTS
) -> DataFrame:
    """Trim outliers until convergence and return one summary row per product.

    Each row has the number of iterations that removed purchases (``nb_rounds``), the final
    ``cutoff``, and the kept and dropped totals. Purchases at or below the cutoff are kept.

    Products with at most ``max_collected`` distinct amounts run all iterations in one expression.
    Higher-cardinality products stay distributed, at the cost of one job per iteration.
    """
    with_product = purchases.filter(col("produit").isNotNull())
    counts = materialize(value_counts(with_product, ["produit"], "montant"), "amounts")
    high_cardinality = (
        counts.groupBy("produit")
        .count()
        .filter(col("count") > max_collected)
        .select("produit")
    )
    if high_cardinality.isEmpty():
        return _trim_collected(counts)
    high_cardinality = materialize(high_cardinality, "varied-products")
    small_groups, large_groups = (
        lookup(counts, high_cardinality, "produit", spread_by="montant", how=how)
        for how in ("left_anti", "left_semi")
    )
    return _trim_collected(small_groups).unionByName(_trim_distributed(large_groups))


def _trim_collected(counts: DataFrame) -> DataFrame:
    """Trim outliers by folding over an array of each product's amounts in descending order.

    The first amount at or below the cutoff becomes the new maximum and starts the next iteration.
    Trimming converges once the maximum does not exceed its own cutoff.
    """
    cumulative_window = Window.partitionBy("produit").orderBy("montant")
    levels = col("levels")

    def get_amount_at_rank(rank: Column) -> Column:
        return element_at(F.filter(levels, lambda level: level["size"] > rank), -1)[
            "amount"
        ]

    def start_iteration(max_level: Column, iteration: Column) -> Column:
        position = OUTLIER_QUANTILE * (max_level["size"] - 1)
        lower = get_amount_at_rank(floor(position))
        upper = get_amount_at_rank(ceil(position))
        cutoff = OUTLIER_FACTOR * (lower + (upper - lower) * (position % 1))
        return struct(
            max_level.alias("top"), cutoff.alias("cutoff"), iteration.alias("number")
        )

    def update_state(state: Column, level: Column) -> Column:
        cutoff = state["cutoff"]
        is_new_max = (state["top"]["amount"] > cutoff) & (level["amount"] <= cutoff)
        return when(is_new_max, start_iteration(level, state["number"] + 1)).otherwise(
            state
        )

    level = struct(
        col("montant").alias("amount"),
        F.sum("occurrences").over(cumulative_window).alias("size"),
        F.sum(col("montant") * col("occurrences"))
        .over(cumulative_window)
        .alias("revenue"),
    )
    final_state = aggregate(levels, start_iteration(levels[0], lit(0)), update_state)
    return (
        counts.withColumn("level", level)
        .groupBy("produit")
        .agg(sort_array(collect_list("level"), asc=False).alias("levels"))
        .select(
            "produit", levels[0]["size"].alias("initial"), inline(array(final_state))
        )
        .withColumn("dropped", col("initial") - col("top.size"))
        .select("produit", "number", "cutoff", "top.size", "dropped", "top.revenue")
        .toDF(*_RESULT_COLUMNS)
    )


def _trim_distributed(counts: DataFrame) -> DataFrame:
    """Trim outliers one iteration at a time, reprocessing only products that have not converged."""
    amount = col("montant")
    occurrences = col("occurrences")
    cutoff = col("cutoff")
    ranks = value_ranks(counts, ["produit"], "montant").withColumn(
        "initial", col("group_size")
    )
    converged = []
    for iteration in count():
        product_stats = ranks.groupBy("produit").agg(
            lit(iteration).alias("nb_rounds"),
            (OUTLIER_FACTOR * ranked_quantile("montant", OUTLIER_QUANTILE)).alias(
                "cutoff"
            ),
            F.max(amount).alias("top"),
            F.sum(occurrences).alias("nb_kept"),
            (F.max("initial") - F.sum(occurrences)).alias("nb_dropped"),
            F.sum(amount * occurrences).alias("ca_kept"),
        )
        product_stats = materialize(product_stats, "cutoffs")
        converged.append(
            product_stats.filter(col("top") <= cutoff).select(*_RESULT_COLUMNS)
        )
        cutoffs = product_stats.filter(col("top") > cutoff).select("produit", "cutoff")
        if cutoffs.isEmpty():
            break
        with_cutoff = lookup(
            ranks, cutoffs, "produit", spread_by="montant", how="inner"
        )
        trimmed = materialize(
            with_cutoff.filter(amount <= cutoff).drop("cutoff", "group_size"), "kept"
        )
        group_sizes = trimmed.groupBy("produit").agg(
            F.max("at_or_below").alias("group_size")
        )
        ranks = lookup(
            trimmed, group_sizes, "produit", spread_by="montant", how="inner"
        )
    return reduce(DataFrame.unionByName, converged)
