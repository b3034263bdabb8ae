"""Silver layer validation rules, expressed as predicates that are true for valid rows."""

from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when

from tillhouse.functions.periods import as_of_timestamp

MAX_PURCHASE_AGE = timedelta(days=3650)
# An amount is an outlier if it exceeds OUTLIER_FACTOR times the OUTLIER_QUANTILE of all amounts.
OUTLIER_QUANTILE = 0.99
OUTLIER_FACTOR = 2


def all_not_null(column_names: Iterable[str]) -> Column:
    """Check that none of the given columns is null."""
    return reduce(and_, (col(name).isNotNull() for name in column_names))


def is_email(text: Column) -> Column:
    """Check that the text contains ``@``. A stricter check would reject real addresses."""
    return text.contains("@")


def is_non_negative(amount: Column) -> Column:
    """Check that the amount is not negative. Zero is valid for gift and voucher purchases."""
    return amount >= 0


def is_within_cutoff(amount: Column, cutoff: float | None) -> Column:
    """Check that the amount is at most ``cutoff``. Always true if ``cutoff`` is None."""
    return lit(True) if cutoff is None else amount <= cutoff


def is_not_future(timestamp: Column, as_of: datetime | None) -> Column:
    """Check that the timestamp is at or before ``as_of`` (default: now)."""
    return timestamp <= as_of_timestamp(as_of)


def is_recent(timestamp: Column, as_of: datetime | None) -> Column:
    """Check that the timestamp is at most ``MAX_PURCHASE_AGE`` before ``as_of`` (default: now)."""
    return timestamp >= as_of_timestamp(as_of) - lit(MAX_PURCHASE_AGE)


def first_failed_rule(rules: Mapping[str, Column]) -> Column:
    """Return the name of the first rule that is false or null for a row, or null if all pass."""
    return coalesce(
        *(when(~rule.eqNullSafe(True), name) for name, rule in rules.items())
    )
