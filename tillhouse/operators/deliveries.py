"""Incremental updates to stored tables from a new delivery."""

from collections.abc import Sequence
from datetime import date, datetime, timedelta
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    asc_nulls_first,
    coalesce,
    col,
    collect_list,
    date_add,
    desc,
    explode,
    get,
    lag,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from tillhouse.functions.periods import Grain
from tillhouse.operators.cleaning import clean, screen_customers, filter_valid_rows
from tillhouse.operators.columns import column
from tillhouse.operators.joins import filter_by_keys, lookup
from tillhouse.operators.ordering import top_per_group
from tillhouse.operators.rollups import period_rollup
from tillhouse.runtime import materialize
from tillhouse.schemas import CUSTOMERS, LINEAGE_COLUMNS, PURCHASES, SOURCE_ORDER

# Maximum number of date ranges in a scan filter. Beyond this, the closest ranges are merged.
MAX_DAY_RANGES = 32
_MAX_PERIOD_DAYS = 31


def get_new_purchases(
    stored: DataFrame, delivery: DataFrame, as_of: datetime
) -> DataFrame:
    """Clean a bronze delivery and return the purchases whose key is not stored yet.

    The delivery is cleaned in isolation: stored amounts do not affect its outlier cutoff. Stored
    keys are shuffled only if they also appear in the delivery.
    """
    cleaned = materialize(clean(delivery, PURCHASES, as_of), "delivery")
    return exclude_existing_keys(stored, cleaned)


def exclude_existing_keys(
    stored: DataFrame, purchases: DataFrame, count: int | None = None
) -> DataFrame:
    """Return the ``purchases`` whose key is not in ``stored``.

    The overlapping keys are materialized first so Spark knows their size. If it is small, Spark
    broadcasts them for the anti-join instead of shuffling the purchases.

    :param count: the row count of ``purchases``, if known.
    """
    existing_keys = filter_by_keys(
        stored.select("id_achat"), purchases, "id_achat", count=count
    )
    return purchases.join(
        materialize(existing_keys, "repeated"), "id_achat", "left_anti"
    )


def refreshed_rollup(
    rollup: DataFrame,
    stored: DataFrame,
    new: DataFrame,
    grain: Grain,
    new_days: DataFrame | None = None,
) -> DataFrame:
    """Incrementally refresh the ``rollup`` of the ``stored`` purchases with the ``new`` ones.

    Only periods with a new purchase are recomputed and flagged as ``refreshed``. Their stored
    purchases must be reread because distinct buyer counts are not additive. The number of periods
    is bounded by the calendar, so they are pushed down to the scan as a filter.

    :param new_days: every ``date_achat`` in ``new``, if already known, to avoid a scan.
    """
    columns = ["date_achat", "id_client", "montant"]
    period_col = rollup.columns[0]
    days = _get_affected_period_days(new if new_days is None else new_days, grain)
    affected = stored.select(*columns).filter(_date_range_predicate(days))
    recomputed = period_rollup(affected.unionByName(new.select(*columns)), grain)
    versions = rollup.withColumn("refreshed", lit(False)).unionByName(
        recomputed.withColumn("refreshed", lit(True))
    )
    return top_per_group(versions, [period_col], [desc("refreshed")], 1).drop("rang")


def get_latest_customer_versions(deliveries: DataFrame, as_of: datetime) -> DataFrame:
    """Return each customer's first valid row from the latest delivery that has one.

    Extra columns are kept. ``received_on`` identifies a delivery; without it all rows form one.
    """
    valid = filter_valid_rows(screen_customers(deliveries, as_of))
    newest_first = [desc("received_on")] if "received_on" in valid.columns else []
    latest = top_per_group(
        valid, ["id_client"], [*newest_first, SOURCE_ORDER], 1, "_position"
    )
    return latest.drop("_position", *LINEAGE_COLUMNS)


def build_customer_history(
    initial_customers: DataFrame, deliveries: DataFrame, as_of: datetime
) -> DataFrame:
    """Build the customer history as a slowly changing dimension (SCD Type 2).

    ``initial_customers`` provides a first ``version`` with a null ``valid_from``. Each delivery
    contributes its first valid row per key, which opens a new version only if an attribute has
    changed. ``valid_to`` is the start date of the next version, or null for the current one. The
    window functions see at most one row per customer per day.
    """
    attribute_struct = struct(*CUSTOMERS.attributes)
    window = Window.partitionBy("id_client").orderBy(asc_nulls_first("received_on"))
    valid = filter_valid_rows(screen_customers(deliveries, as_of))
    return (
        top_per_group(valid, ["id_client", "received_on"], [SOURCE_ORDER], 1)
        .select(*CUSTOMERS.fields, "received_on")
        .unionByName(
            initial_customers.select(*CUSTOMERS.fields), allowMissingColumns=True
        )
        .withColumn(
            "changed", ~attribute_struct.eqNullSafe(lag(attribute_struct).over(window))
        )
        .filter("changed")
        .select(
            *CUSTOMERS.fields,
            row_number().over(window).alias("version"),
            col("received_on").alias("valid_from"),
            lead("received_on").over(window).alias("valid_to"),
        )
    )


def join_customers_point_in_time(purchases: DataFrame, history: DataFrame) -> DataFrame:
    """Join each purchase to the ``build_customer_history`` version in effect on its date, if any,
    and add the customer's current country as ``pays_actuel``.

    A customer's versions, at most one per delivery day, are collected into one row, so the join has
    one match per purchase and the largest accounts are salted like any other hot key.
    """
    version = struct("version", "valid_from", "valid_to", "email", "pays")
    versions = history.groupBy("id_client").agg(collect_list(version).alias("versions"))
    purchase_date = col("date_achat")

    def is_effective(candidate: Column) -> Column:
        started = candidate["valid_from"] <= purchase_date
        ended = candidate["valid_to"] <= purchase_date
        return coalesce(started, lit(True)) & ~coalesce(ended, lit(False))

    return (
        lookup(
            purchases,
            materialize(versions, "versions"),
            "id_client",
            spread_by="id_achat",
        )
        .withColumn("then", get(F.filter("versions", is_effective), 0))
        .select(
            *("id_achat", "id_client", "date_achat", "montant"),
            *("then.version", "then.email", "then.pays"),
            array_max("versions")["pays"].alias("pays_actuel"),
        )
    )


def merge_customer_versions(dimension: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into the dimension, recording in ``_action`` whether each customer was
    ``inserted``, ``updated`` or ``unchanged``.

    An update overwrites every column it contains, even with null, and may add new columns. Other
    dimension columns are preserved.
    """
    dimension = dimension.unionByName(updates.limit(0), allowMissingColumns=True)
    update_columns = {name.lower() for name in updates.columns} - {"id_client"}
    attributes = [name for name in dimension.columns if name.lower() in update_columns]
    attribute_struct = struct(*(column(name).alias(name) for name in attributes))
    old, new = col("_old"), col("_new")
    action = (
        when(old.isNull(), "inserted")
        .when(new.isNotNull() & (new != old), "updated")
        .otherwise("unchanged")
    )
    return (
        dimension.withColumn("_old", attribute_struct)
        .join(
            updates.select("id_client", attribute_struct.alias("_new")),
            "id_client",
            "full",
        )
        .withColumns({name: coalesce(new, old)[name] for name in attributes})
        .select(*map(column, dimension.columns), action.alias("_action"))
    )


def _get_affected_period_days(purchases: DataFrame, grain: Grain) -> list[date]:
    """Return all dates, sorted, of the periods that contain any of these purchases."""
    start, day = col("start"), col("day")
    period_starts = purchases.select(
        grain.start(col("date_achat")).alias("start")
    ).distinct()
    offsets = period_starts.withColumn(
        "step", explode(lit(list(range(_MAX_PERIOD_DAYS))))
    )
    days = offsets.withColumn("day", date_add(start, "step")).filter(
        grain.start(day) == start
    )
    return sorted(row.day for row in days.collect())


def _date_range_predicate(days: Sequence[date]) -> Column:
    """Match purchases on the sorted ``days``, using date ranges to allow Parquet data skipping."""
    if not days:
        return lit(False)
    gaps = [i for i in range(1, len(days)) if days[i] - days[i - 1] > timedelta(days=1)]
    widest_gaps = sorted(gaps, key=lambda i: days[i - 1] - days[i])[
        : MAX_DAY_RANGES - 1
    ]
    boundaries = [0, *sorted(widest_gaps), len(days)]
    day = col("date_achat")
    in_ranges = reduce(
        or_, (day.between(days[lo], days[hi - 1]) for lo, hi in pairwise(boundaries))
    )
    return in_ranges if len(widest_gaps) == len(gaps) else in_ranges & day.isin(*days)
