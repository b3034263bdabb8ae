"""Strict parsers for raw string fields. Each returns null for unparseable input.

Spark's casts are too lenient for point-of-sale exports (``2024`` is a valid date, ``1d`` a valid
number), so every cast is guarded by a regex.
"""

import math
import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, regexp_replace, substring_index, when

from tillhouse.schemas import FieldKind

# Null markers written by spreadsheets, databases and dataframe libraries.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_KEY = r" *+[+-]?[0-9]{1,18}(?:\.[0-9]{0,18})? *+"
_AMOUNT = r" *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+"
_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = r"[0-9]{2}:[0-9]{2}:[0-9]{2}"
_ISO_FORMAT = "yyyy-MM-dd HH:mm:ss"
_FORMAT_FIELD = re.compile("(yyyy|MM|dd|HH|mm|ss)")


def _matches(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def null_if_missing(text: Column) -> Column:
    """Replace values that exactly match one of ``MISSING_TOKENS`` with null."""
    return when(~text.isin(*MISSING_TOKENS), text)


def is_key(text: Column) -> Column:
    """Return whether ``parse_key`` can parse the text."""
    return _matches(text, _KEY)


def parse_key(text: Column) -> Column:
    """Parse an integer key of up to 18 digits: ``7``, ``007`` and ``7.0`` all become 7.

    The fraction is truncated on the string, because a double would corrupt keys above 2^53.
    """
    return when(is_key(text), substring_index(text, ".", 1).try_cast("bigint"))


def parse_amount(text: Column) -> Column:
    """Parse a finite number such as ``12``, ``-.5`` or ``1.2e+01`` as a double."""
    amount = text.try_cast("double")
    return when(_matches(text, _AMOUNT) & (F.abs(amount) < math.inf), amount)


def parse_moment(text: Column) -> Column:
    """Parse ``yyyy-MM-dd`` with an optional ``HH:mm:ss`` as ``timestamp_ntz``."""
    return when(
        _matches(text, f"{_DATE}(?:[ T]{_TIME})?"), text.try_cast("timestamp_ntz")
    )


def validate_date_format(date_format: str) -> str:
    """Check that a format has ``yyyy``, ``MM`` and ``dd`` exactly once, and ``HH``, ``mm`` and
    ``ss`` at most once. All other characters are treated as literals."""
    fields = _FORMAT_FIELD.findall(date_format)
    if len(fields) != len(set(fields)) or not {"yyyy", "MM", "dd"} <= set(fields):
        raise ValueError(
            f"The date format {date_format!r} needs each of yyyy, MM and dd exactly once"
        )
    return date_format


def to_iso(text: Column, formats: Sequence[str]) -> Column:
    """Normalize a date string to ISO using the first format that yields a valid date.

    Text that ``parse_moment`` already accepts, or that no format can parse, is unchanged. A format
    must match the entire string, with every field zero-padded.
    """

    def reformat(date_format: str) -> Column:
        parts = _FORMAT_FIELD.split(validate_date_format(date_format))
        pattern = "".join(
            f"(?<{part}>[0-9]{{{len(part)}}})" if index % 2 else re.escape(part)
            for index, part in enumerate(parts)
        )
        replacement = _FORMAT_FIELD.sub(
            lambda m: f"${{{m[0]}}}" if m[0] in parts else "00", _ISO_FORMAT
        )
        return regexp_replace(text, rf"\A{pattern}\z", replacement)

    candidates = [text, *map(reformat, formats)]
    return coalesce(
        *(when(parse_moment(iso).isNotNull(), iso) for iso in candidates), text
    )


def parse_date(text: Column) -> Column:
    """Parse a strict ``yyyy-MM-dd`` string as a date."""
    return when(_matches(text, _DATE), text.try_cast("date"))


def parse_log_time(text: Column) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ss`` with up to six fractional digits as ``timestamp_ntz``."""
    pattern = rf"{_DATE}T{_TIME}(?:\.[0-9]{{1,6}})?"
    return when(_matches(text, pattern), text.try_cast("timestamp_ntz"))


_FIELD_PARSERS = {
    FieldKind.KEY: parse_key,
    FieldKind.AMOUNT: parse_amount,
    FieldKind.DAY: parse_moment,
    FieldKind.TEXT: null_if_missing,
}


def parse_field(text: Column, kind: FieldKind) -> Column:
    """Parse a raw field by its kind. Dates keep their time component for date validation."""
    return _FIELD_PARSERS[kind](text)
