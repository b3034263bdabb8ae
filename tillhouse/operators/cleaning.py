"""Clean bronze strings into silver rows: parse, validate, and deduplicate by key.

``validate_rows`` parses the rows and sets ``REJECTION_COL`` to the first failed rule, or null.
The silver table, the quarantine and the cleaning report are all derived from that column, so
they stay consistent. Deduplication runs last, so an invalid row never displaces a later valid one.
"""

from collections.abc import Iterable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    map_keys,
    min_by,
    struct,
    try_element_at,
)

from tillhouse.functions import rules
from tillhouse.functions.parsing import is_key, null_if_missing, parse_field, to_iso
from tillhouse.operators.columns import compute_once, require_columns, make_unique_name
from tillhouse.operators.ordering import top_per_group
from tillhouse.operators.quantiles import OrderStatistics, value_counts
from tillhouse.runtime import materialize, scratch_scope
from tillhouse.schemas import (
    CUSTOMERS,
    EXTRA_FIELDS,
    LINEAGE_COLUMNS,
    PURCHASES,
    SOURCE_ORDER,
    Dataset,
)

REJECTION_COL = "_rejection"


def with_all_fields(raw: DataFrame, dataset: Dataset) -> DataFrame:
    """Cast every dataset field to string. Only optional fields may be absent; they become null."""
    require_columns(raw, [SOURCE_ORDER, *dataset.required], dataset.bronze_table)
    return raw.withColumns(
        {
            name: (col(name) if name in raw.columns else lit(None)).cast("string")
            for name in dataset.fields
        }
    )


def with_extra_columns(raw: DataFrame, dataset: Dataset) -> DataFrame:
    """Flatten the ``extra_fields`` map of a bronze table into one column per key.

    A conflicting name gets the suffix ``_extra``. Names come only from rows that have every
    required field, since a file without a header has its first record read as column names.
    """
    if EXTRA_FIELDS not in raw.columns:
        return raw
    complete_rows = raw.filter(rules.all_not_null(dataset.required))
    extra_names = complete_rows.select(explode(map_keys(EXTRA_FIELDS)))
    extras = {}
    for (name,) in sorted(extra_names.distinct().collect()):
        reserved = ["", *raw.columns, *LINEAGE_COLUMNS, *extras]
        extras[make_unique_name(name, reserved, "_extra")] = try_element_at(
            EXTRA_FIELDS, lit(name)
        )
    return raw.withColumns(extras).drop(EXTRA_FIELDS)


def with_iso_dates(
    raw: DataFrame, dataset: Dataset, formats: Sequence[str]
) -> DataFrame:
    """Convert dates that match one of the additional ``formats`` to ISO strings."""
    if not formats:
        return raw
    iso_columns = {dataset.day: to_iso(col(dataset.day), formats)}
    return compute_once(with_all_fields(raw, dataset), iso_columns)


def parse_fields(
    dataset: Dataset, names: Iterable[str] | None = None
) -> dict[str, Column]:
    """Build a parse expression per named field (default: all), null if missing or unparseable."""
    return {
        name: parse_field(col(name), dataset.fields[name])
        for name in names or dataset.fields
    }


def with_typed_fields(raw: DataFrame, dataset: Dataset) -> DataFrame:
    """Apply ``parse_fields`` to every dataset field without dropping any rows."""
    return compute_once(with_all_fields(raw, dataset), parse_fields(dataset))


def normalize_missing_values(raw: DataFrame, dataset: Dataset) -> DataFrame:
    """Replace missing-value tokens with null, leaving the fields as strings."""
    return raw.withColumns(
        {name: null_if_missing(col(name)) for name in dataset.fields}
    )


def validate_rows(raw: DataFrame, dataset: Dataset, as_of: datetime) -> DataFrame:
    """Parse and validate a bronze table. Purchases use an outlier cutoff computed from ``raw``."""
    if dataset is CUSTOMERS:
        return screen_customers(raw, as_of)
    return screen_purchases(raw, as_of, compute_delivery_cutoff(raw))


def screen_customers(raw: DataFrame, as_of: datetime | None) -> DataFrame:
    """Parse customers; flag rejects as ``missing``, ``bad_email``, ``bad_date`` or ``future``."""
    signup_time = col("date_inscription")
    checks = {
        "missing": rules.all_not_null(["id_client", "nom", "email", "_day_text"]),
        "bad_email": rules.is_email(col("email")),
        "bad_date": signup_time.isNotNull(),
        "future": rules.is_not_future(signup_time, as_of),
    }
    return _screen(raw, CUSTOMERS, checks)


def screen_purchases(
    raw: DataFrame, as_of: datetime | None, cutoff: float | None
) -> DataFrame:
    """Parse purchases; flag rejects as ``missing``, ``negative``, ``outlier``, ``bad_date``,
    ``future`` or ``too_old``. Date rules run on the timestamp before it is cast to a date.
    """
    amount = col("montant")
    purchase_time = col("date_achat")
    checks = {
        "missing": rules.all_not_null(
            ["id_achat", "id_client", "montant", "_day_text"]
        ),
        "negative": rules.is_non_negative(amount),
        "outlier": rules.is_within_cutoff(amount, cutoff),
        "bad_date": purchase_time.isNotNull(),
        "future": rules.is_not_future(purchase_time, as_of),
        "too_old": rules.is_recent(purchase_time, as_of),
    }
    return _screen(raw, PURCHASES, checks)


def get_outlier_rule_input(raw: DataFrame) -> DataFrame:
    """Return the bronze purchases that reach the outlier rule, with keys and amount parsed.

    Includes rows with a duplicate key or an invalid date, since those are only dropped later.
    """
    numeric_columns = parse_fields(PURCHASES, ["id_achat", "id_client", "montant"])
    return compute_once(_filter_with_keys_and_date(raw), numeric_columns).filter(
        rules.is_non_negative(col("montant"))
    )


def compute_delivery_cutoff(raw: DataFrame) -> float | None:
    """Compute the outlier cutoff of a bronze table over its ``get_outlier_rule_input`` rows.

    Amounts are counted as strings, so only the distinct values have to be parsed.
    """
    counts = value_counts(_filter_with_keys_and_date(raw), [], "montant")
    parsed_counts = compute_once(counts, parse_fields(PURCHASES, ["montant"]))
    return _cutoff_from_counts(
        parsed_counts.filter(rules.is_non_negative(col("montant")))
    )


def compute_outlier_cutoff(purchases: DataFrame) -> float | None:
    """Return twice the 99th percentile of the parsed amounts, or None if there are no purchases."""
    return _cutoff_from_counts(value_counts(purchases, [], "montant"))


def filter_valid_rows(validated: DataFrame) -> DataFrame:
    """Keep the rows that passed every validation rule and drop the rejection column."""
    return validated.filter(col(REJECTION_COL).isNull()).drop(REJECTION_COL)


def deduplicate_keep_first(df: DataFrame, key: str) -> DataFrame:
    """Keep the first row per key in source order. ``dropDuplicates`` keeps an arbitrary one."""
    return top_per_group(df, [key], [SOURCE_ORDER], 1, "_position").drop("_position")


def deduplicate_with_counts(df: DataFrame, key: str) -> DataFrame:
    """Aggregate each key to its ``first`` row, as a struct, and its row count, as ``copies``.

    Slightly slower than ``deduplicate_keep_first``, but counts duplicates and supports streaming.
    """
    return df.groupBy(key).agg(
        min_by(struct("*"), SOURCE_ORDER).alias("first"), count("*").alias("copies")
    )


def clean(raw: DataFrame, dataset: Dataset, as_of: datetime) -> DataFrame:
    """Validate and deduplicate a bronze table into silver rows. Extra columns pass through."""
    return deduplicate_keep_first(
        filter_valid_rows(validate_rows(raw, dataset, as_of)), dataset.key
    )


def _filter_with_keys_and_date(raw: DataFrame) -> DataFrame:
    """Keep the bronze purchases with both keys parseable and a non-missing date string."""
    has_valid_keys = is_key(col("id_achat")) & is_key(col("id_client"))
    return with_all_fields(raw, PURCHASES).filter(
        has_valid_keys & _raw_date_column(PURCHASES).isNotNull()
    )


@scratch_scope()
def _cutoff_from_counts(counts: DataFrame) -> float | None:
    """Compute the cutoff, materializing ``counts`` so quantile passes do not rescan purchases."""
    amount_stats = OrderStatistics(
        materialize(counts, "amounts"), "montant", weight="occurrences"
    )
    (quantile,) = amount_stats.quantiles([rules.OUTLIER_QUANTILE])
    return None if quantile is None else rules.OUTLIER_FACTOR * quantile


def _raw_date_column(dataset: Dataset) -> Column:
    return null_if_missing(col(dataset.day))


def _screen(raw: DataFrame, dataset: Dataset, checks: dict[str, Column]) -> DataFrame:
    parsed = compute_once(
        with_all_fields(raw, dataset),
        parse_fields(dataset) | {"_day_text": _raw_date_column(dataset)},
    )
    return parsed.withColumns(
        {
            REJECTION_COL: rules.first_failed_rule(checks),
            dataset.day: col(dataset.day).cast("date"),
        }
    ).drop("_day_text")
