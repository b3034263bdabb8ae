"""Revenue measures shared by all reports. Amounts are unrounded doubles."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, try_divide


def total(amount: Column | str) -> Column:
    """Sum ``amount``, returning 0 instead of null for empty input."""
    return coalesce(F.sum(amount), lit(0.0))


def revenue_and_count() -> list[Column]:
    """Aggregate purchases into revenue (``ca_total``) and purchase count (``nb_achats``)."""
    return [F.sum("montant").alias("ca_total"), count("*").alias("nb_achats")]


def rollup_revenue_and_count() -> list[Column]:
    """Roll up ``ca_total`` and ``nb_achats`` from pre-aggregated rows."""
    return [F.sum("ca_total").alias("ca_total"), F.sum("nb_achats").alias("nb_achats")]


def average_order_value() -> Column:
    """Compute average order value (``panier_moyen``) from ``ca_total`` and ``nb_achats``."""
    return try_divide("ca_total", "nb_achats").alias("panier_moyen")


def percent(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, or null if the latter is 0."""
    return try_divide(100.0 * numerator, denominator)


def growth_percent(latest: Column, previous: Column) -> Column:
    """Return the percent change from ``previous`` to ``latest``, or null if ``previous`` is 0."""
    return percent(latest - previous, previous)


def to_cents(amount: Column | str) -> Column:
    """Round a euro amount to two decimal places using half-up rounding."""
    return F.round(amount, 2)


def revenue_desc_order(tiebreaker_col: str) -> list[Column]:
    """Return the sort order for all rankings: revenue descending, then ``tiebreaker_col``.

    Revenue is rounded to the cent because the low-order bits of a floating-point sum depend on
    the order in which partial aggregates are merged.
    """
    return [to_cents("ca_total").desc(), col(tiebreaker_col)]
