"""Histogram and box plot statistics for purchase amounts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, floor, least, lit, when

from tillhouse.operators.quantiles import OrderStatistics

# Box plot fences lie this many interquartile ranges below Q1 and above Q3.
IQR_MULTIPLIER = 1.5


def amount_histogram(purchases: DataFrame, bins: int = 50) -> DataFrame:
    """Count purchases in equal-width bins between the minimum and maximum amount.

    Bins include their lower bound, and the last also includes its upper bound. Empty bins are
    omitted. If all amounts are equal they fall in bin 1.
    """
    amounts = purchases.select("montant").dropna()
    min_amount, max_amount = (
        amounts.agg(F.min("montant"), F.max("montant")).fillna(0.0).first()
    )
    span = max_amount - min_amount
    bin_index = floor(bins * (col("montant") - min_amount) / span) if span else lit(0)
    bin_number = col("bin")
    return (
        amounts.groupBy((least(bin_index, lit(bins - 1)) + 1).cast("int").alias("bin"))
        .agg(count("*").alias("nb_achats"))
        .select(
            bin_number,
            (min_amount + (bin_number - 1) * span / bins).alias("bin_start"),
            (min_amount + bin_number * span / bins).alias("bin_end"),
            "nb_achats",
        )
    )


def amount_boxplot(purchases: DataFrame) -> DataFrame:
    """Return one row: exact quartiles, whiskers (extremes within the fences) and outlier count."""
    quartiles = OrderStatistics(purchases, "montant").quantiles([0.25, 0.5, 0.75])
    q1, median, q3 = (lit(value).cast("double") for value in quartiles)
    amount = col("montant")
    fence_offset = IQR_MULTIPLIER * (q3 - q1)
    within_fences = amount.between(q1 - fence_offset, q3 + fence_offset)
    return purchases.agg(
        q1.alias("q1"),
        median.alias("median"),
        q3.alias("q3"),
        F.min(when(within_fences, amount)).alias("whisker_low"),
        F.max(when(within_fences, amount)).alias("whisker_high"),
        count_if(~within_fences).alias("nb_outliers"),
    )
