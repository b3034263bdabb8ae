"""Column expressions for parsing and formatting CSV lines.

Spark's CSV reader applies one header to every file and silently repairs malformed quoting. Each
source file has its own header, and malformed records must be quarantined rather than repaired,
so source lines are split with these expressions instead.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    when,
)

# Match a quoted field with doubled inner quotes, or an unquoted field up to the next comma.
# Possessive quantifiers give linear time and constant stack depth for fields of any length.
_UNCLOSED_QUOTED_FIELD = r'"[^"]*+(?:""[^"]*+)*+'
_FIELD = rf'(?:{_UNCLOSED_QUOTED_FIELD}"|(?!")[^,]*+)'
_VALID_CSV_LINE = rf"\A{_FIELD}(?:,{_FIELD})*+\z"


def split_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes. Return null if the quoting is malformed."""
    quoted_fields = regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD}),"))
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(_VALID_CSV_LINE), quoted_fields
    )


def ends_inside_quotes(line: Column) -> Column:
    """Return whether the line ends with an unterminated quoted field."""
    return line.contains('"') & line.rlike(
        rf"\A(?:{_FIELD},)*+{_UNCLOSED_QUOTED_FIELD}\z"
    )


def unquote(field: Column) -> Column:
    """Strip enclosing quotes and unescape inner quotes in a field from ``split_fields``."""
    inner_text = substring(field, 2, length(field) - 2)
    unescaped = replace(inner_text, lit('""'), lit('"'))
    return when(field.startswith('"'), unescaped).otherwise(field)


def format_record(*values: Column) -> Column:
    """Format values as a record matching the lake's CSV writer, without the line terminator."""
    return concat_ws(",", *(_format_field(value) for value in values))


def _format_field(value: Column) -> Column:
    text = coalesce(value.cast("string"), lit(""))
    quoted = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
    return when(text.rlike('[,"\r\n]'), quoted).otherwise(text)
