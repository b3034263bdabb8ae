"""A daily revenue forecast per country.

Each day's forecast is the product of four factors, each estimated at a grain with enough data:

* the chain's average weekly revenue over the last four weeks,
* a seasonal factor: how chain revenue changed from those weeks to the forecast weeks last year,
* the country's share of chain revenue, with exponential decay on older weeks, and
* the weekday's share of the country's week, shrunk towards the chain's for small countries.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    datediff,
    explode,
    floor,
    get,
    least,
    lit,
    sequence,
    struct,
    try_divide,
    weekday,
    when,
)

from tillhouse.functions.measures import revenue_and_count, total
from tillhouse.operators.rollups import with_country
from tillhouse.runtime import materialize

LEVEL_WEEKS = 4
YEAR_WEEKS = 52
SHARE_HALF_LIFE_WEEKS = 26
# The number of purchases at which an observed estimate and its prior get equal weight.
PRIOR_PURCHASES = 1000


def forecast_revenue(
    purchases: DataFrame, customers: DataFrame, cutoff: date, weeks: int = 4
) -> DataFrame:
    """Return forecast (``ca_prevu``) and actual (``ca_reel``) daily revenue for the ``weeks`` after
    ``cutoff``, for each country that had sales by then."""
    first_day = cutoff + timedelta(days=1)
    last_day = cutoff + timedelta(weeks=weeks)
    daily_revenue = materialize(
        with_country(purchases.filter(col("date_achat") <= last_day), customers)
        .groupBy("pays", col("date_achat").alias("date"))
        .agg(*revenue_and_count()),
        "daily-revenue",
    )
    history = daily_revenue.filter(col("date") <= cutoff).withColumn(
        "weeks_ago", floor(datediff(lit(cutoff), "date") / 7)
    )
    chain_weekly_revenue = history.agg(_expected_weekly_revenue(weeks)).scalar()
    return (
        _compute_daily_shares(history, sequence(lit(first_day), lit(last_day)))
        .join(daily_revenue.filter(col("date") > cutoff), ["pays", "date"], "left")
        .select(
            "pays",
            "date",
            coalesce(chain_weekly_revenue * col("share"), lit(0.0)).alias("ca_prevu"),
            coalesce("ca_total", lit(0.0)).alias("ca_reel"),
        )
    )


def _expected_weekly_revenue(weeks: int) -> Column:
    """Return an aggregate: the chain's recent weekly revenue times last year's seasonal factor."""

    def sum_over_weeks(measure: str, min_weeks_ago: int, num_weeks: int) -> Column:
        in_range = col("weeks_ago").between(
            min_weeks_ago, min_weeks_ago + num_weeks - 1
        )
        return total(when(in_range, col(measure)))

    history_weeks = F.max("weeks_ago") + 1
    level = sum_over_weeks("ca_total", 0, LEVEL_WEEKS) / least(
        history_weeks, lit(LEVEL_WEEKS)
    )
    level_last_year = sum_over_weeks("ca_total", YEAR_WEEKS, LEVEL_WEEKS) / LEVEL_WEEKS
    horizon_level_last_year = (
        sum_over_weeks("ca_total", YEAR_WEEKS - weeks, weeks) / weeks
    )
    has_last_year = history_weeks > YEAR_WEEKS + LEVEL_WEEKS
    seasonality = when(
        has_last_year, try_divide(horizon_level_last_year, level_last_year)
    )
    return level * _shrink_to_prior(
        seasonality, lit(1.0), sum_over_weeks("nb_achats", YEAR_WEEKS, LEVEL_WEEKS)
    )


def _compute_daily_shares(history: DataFrame, dates: Column) -> DataFrame:
    """Compute each country's ``share`` of weekly chain revenue per day in the ``dates`` array."""
    weight = F.pow(0.5, col("weeks_ago") / SHARE_HALF_LIFE_WEEKS)
    revenue = weight * col("ca_total")
    by_weekday = (total(when(weekday("date") == day, revenue)) for day in range(7))
    weekly_profile = struct(
        total(revenue).alias("whole"), array(*by_weekday).alias("days")
    )

    def weekday_share(scope: str) -> Column:
        return try_divide(get(f"{scope}.days", weekday("date")), f"{scope}.whole")

    share = try_divide("country.whole", "chain.whole") * _shrink_to_prior(
        weekday_share("country"), weekday_share("chain"), col("evidence")
    )
    return (
        history.groupBy("pays")
        .agg(
            weekly_profile.alias("country"),
            F.sum(weight * col("nb_achats")).alias("evidence"),
        )
        .withColumn("chain", history.agg(weekly_profile).scalar())
        .withColumn("date", explode(dates))
        .select("pays", "date", share.alias("share"))
    )


def _shrink_to_prior(observed: Column, prior: Column, purchases: Column) -> Column:
    weight = purchases / (purchases + PRIOR_PURCHASES)
    return coalesce(weight * observed + (1 - weight) * prior, prior)
