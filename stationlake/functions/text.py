"""Parse fields, numbers, dates and timestamps from raw CSV text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches one field and its leading comma. The group captures the content: from an opening quote to
# the closing quote or end of line, or everything up to the next comma if the field is unquoted.
_CSV_FIELD_PATTERN = r', *+"?+((?<=")[^"]*+(?:""[^"]*+)*+|[^,]*+)[^,]*+'

_PLAIN_DECIMAL_PATTERN = r"\A *+[+-]?\d++(?:\.\d++)? *+\z"
_ISO_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d\z"
_ISO_TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:Z|[+-]\d\d:?\d\d)\z"
)


def split_fields(line: Column) -> Column:
    """Split a CSV line into fields, to be read with :func:`field_value`."""
    quote_aware_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(_CSV_FIELD_PATTERN), 1
    )
    return F.when(line.contains('"'), quote_aware_fields).otherwise(F.split(line, ","))


def field_value(field: Column) -> Column:
    """Trim a field and unescape its doubled quotes."""
    return F.replace(F.trim(field), F.lit('""'), F.lit('"'))


def trim_to_null(value: Column) -> Column:
    """Trim a value, returning null if the result is empty."""
    return F.nullif(F.trim(value), F.lit(""))


def parse_text(field: Column) -> Column:
    """Return the :func:`field_value`, or null if it is blank."""
    return trim_to_null(field_value(field))


def is_plain_decimal(value: Column) -> Column:
    """Return whether a value is digits with an optional sign and fraction, ignoring padding."""
    return value.rlike(_PLAIN_DECIMAL_PATTERN)


def parse_number(value: Column) -> Column:
    """Parse a plain decimal as a double. Markers such as ``M``, ``N/A`` or ``NaN`` become null."""
    return F.when(is_plain_decimal(value), value).cast("double")


def parse_date(value: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` date, returning null if invalid."""
    return F.when(value.rlike(_ISO_DATE_PATTERN), value.try_cast("date"))


def parse_instant(value: Column) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ss`` with ``Z`` or a UTC offset, returning null if invalid."""
    return F.when(value.rlike(_ISO_TIMESTAMP_PATTERN), value.try_cast("timestamp"))
