"""Column expressions for serializing and parsing flat JSON documents."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    lit,
    regexp_extract,
    struct,
    to_json,
    translate,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from tillhouse.schemas import BIGINT

_SENTINEL_FIELD = "_seal"
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def to_json_document(*columns: str) -> Column:
    """Serialize the columns as a JSON object, including null fields."""
    return to_json(struct(*columns), {"ignoreNullFields": "false"})


def parse_document(text: Column, schema: StructType) -> Column:
    """Parse a document into an array's first element. Valid only if ``is_single_json_object``.

    ``from_json`` does not distinguish a type mismatch from a truncated document, and ignores text
    after the closing brace. The document is therefore wrapped in an array ending with a sentinel,
    which the parser reaches only if everything before it is well formed. The sentinel is a hash
    of the text, so the input cannot spoof it. A field with the wrong type is parsed as null.
    """
    sentinel = xxhash64(text).cast("string")
    wrapped_json = concat(
        lit("["), text, lit(f',{{"{_SENTINEL_FIELD}":'), sentinel, lit("}]")
    )
    return from_json(
        wrapped_json,
        ArrayType(StructType(list(schema)).add(_SENTINEL_FIELD, BIGINT)),
        _STRICT_JSON,
    )


def is_single_json_object(text: Column, parsed: Column | None = None) -> Column:
    """Return whether the text is exactly one object in standard JSON; false for null.

    Pass the result of ``parse_document`` as ``parsed`` to avoid parsing twice. Text with escapes
    is still reparsed, because the parser continues past an invalid escape in a field it reads.
    """

    def has_sentinel(elements: Column) -> Column:
        return F.slice(elements[_SENTINEL_FIELD], 2, 2).eqNullSafe(
            array(xxhash64(text))
        )

    is_well_formed = has_sentinel(parse_document(text, StructType()))
    if parsed is not None:
        is_well_formed = has_sentinel(parsed) & (~text.contains("\\") | is_well_formed)
    return is_well_formed & text.rlike(r"\A[ \t\r\n]*\{")


def extract_integer_field(text: Column, field_name: str) -> Column:
    """Extract an integer field from ``to_json_document`` output without parsing other fields.

    The document is flat and quotes in its strings are escaped, so only that field can match.
    """
    return regexp_extract(text, f'[{{,]"{field_name}":(-?[0-9]+)', 1).try_cast("bigint")


def replace_line_breaks(text: Column) -> Column:
    """Replace line breaks with tabs. JSON treats both the same, so parsing is unaffected."""
    return translate(text, "\r\n", "\t\t")
