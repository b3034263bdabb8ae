"""Calendar periods, period labels and ``timestamp_ntz`` arithmetic."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    current_timestamp,
    date_add,
    dayofmonth,
    get,
    lit,
    make_dt_interval,
    month,
    quarter,
    struct,
    substring_index,
    trunc,
    unix_seconds,
    weekday,
    weekofyear,
    year,
)

EPOCH = datetime(1970, 1, 1)
WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal. A plain one would shift with the session time zone."""
    if timestamp.tzinfo is not None:
        raise ValueError(
            f"Times in the lake have no zone, but got {timestamp.isoformat()}"
        )
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def as_of_timestamp(as_of: datetime | None) -> Column:
    """Return ``as_of``, defaulting to the UTC start time of the query or micro-batch."""
    if as_of:
        return timestamp_ntz_literal(as_of)
    return timestamp_ntz_literal(EPOCH) + make_dt_interval(
        secs=unix_seconds(current_timestamp())
    )


def elapsed_seconds(start: Column, end: Column) -> Column:
    """Return the signed difference ``end - start`` in seconds, with microsecond precision."""
    return (end - start).cast("decimal(18,6)").cast("double")


def week_start(day: Column) -> Column:
    """Truncate a date to the Monday of its week."""
    return trunc(day, "week")


def month_start(day: Column) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(day, "month")


def month_number(day: Column) -> Column:
    """Return the number of months since year 0, so consecutive months differ by one."""
    return year(day) * 12 + month(day) - 1


def day_label(day: Column) -> Column:
    """Format a date as a day label, e.g. ``2025-01-05``."""
    return day.cast("string")


def week_label(day: Column) -> Column:
    """``2024-12-30/2025-01-05``: the Monday and the Sunday of the day's week."""
    monday = week_start(day)
    return concat(day_label(monday), lit("/"), day_label(date_add(monday, 6)))


def month_label(day: Column) -> Column:
    """Format a date as a month label, e.g. ``2025-01``."""
    return substring_index(day_label(day), "-", 2)


def calendar_parts(day: Column) -> dict[str, Column]:
    """Return day of month, month, calendar year, English weekday, ISO week and quarter by name."""
    return {
        "jour": dayofmonth(day),
        "mois": month(day),
        "annee": year(day),
        "jour_semaine": get(lit(list(WEEKDAYS)), weekday(day)),
        "semaine": weekofyear(day),
        "trimestre": quarter(day),
    }


@dataclass(frozen=True)
class Grain:
    """A time grain. Group by ``start``, which is cheap, then apply ``label`` to the result."""

    name: str
    start: Callable[[Column], Column]
    label: Callable[[Column], Column]


DAY = Grain("jour", lambda day: day, day_label)
WEEK = Grain("semaine", week_start, week_label)
MONTH = Grain("mois", month_start, month_label)
GRAINS = (DAY, WEEK, MONTH)


def period_labels(day: Column, grains: tuple[Grain, ...] = GRAINS) -> Column:
    """Return an array of (``grain``, ``periode``) structs, one per period containing the date."""
    return array(
        *(
            struct(lit(grain.name).alias("grain"), grain.label(day).alias("periode"))
            for grain in grains
        )
    )
