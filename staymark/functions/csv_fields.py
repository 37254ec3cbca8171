"""Strict parsing of individual CSV lines and fields.

Spark's CSV reader silently repairs malformed quoting and does not report which field is invalid, so
deliveries that need a quarantine reason are validated with these expressions instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    IntegerType,
    LongType,
    TimestampNTZType,
)

# Strings that represent a missing value in exports.
NULL_TOKENS = ("", "NA", "N/A", "NaN", "NULL", "null")

# One RFC 4180 field. Possessive quantifiers avoid a regex stack overflow on long fields.
_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"

# Accepted formats for member ids, 0/1 flags, dates and timestamps.
_TYPE_PATTERNS = {
    LongType(): r"[0-9]{1,18}",
    IntegerType(): r"[01]",
    DateType(): _DATE,
    TimestampNTZType(): _DATE + r" (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]",
}


def split_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes. Return null if its quoting violates RFC 4180."""
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(rf"\A{_FIELD}(?:,{_FIELD})*+\z"),
        F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(f",({_FIELD})")),
    )


def unquote(field: Column) -> Column:
    """Strip a quoted field's outer quotes and unescape inner ones. Unquoted fields are unchanged."""
    content = field.substr(F.lit(2), F.length(field) - 2)
    unescaped = F.replace(content, F.lit('""'), F.lit('"'))
    return F.when(field.startswith('"'), unescaped).otherwise(field)


def null_if_missing(text: Column) -> Column:
    """Replace values listed in ``NULL_TOKENS`` with null."""
    return F.when(~text.isin(*NULL_TOKENS), text)


def try_parse(text: Column, data_type: DataType) -> Column:
    """Parse text as ``data_type``, returning null for an invalid format or nonexistent date."""
    if data_type not in _TYPE_PATTERNS:
        return text
    return F.when(
        text.rlike(rf"\A{_TYPE_PATTERNS[data_type]}\z"), text.try_cast(data_type)
    )


def cast_or_fail(text: Column, data_type: DataType, column_name: str) -> Column:
    """Cast text in any format Spark accepts, failing the job if a non-null value cannot be cast."""
    error_msg = F.concat(
        F.lit(f"{column_name} is not a valid {data_type.simpleString()}: "), text
    )
    return F.when(
        text.isNotNull(), F.coalesce(text.try_cast(data_type), F.raise_error(error_msg))
    )
