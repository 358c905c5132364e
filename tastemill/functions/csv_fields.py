"""Strict parsing of a single CSV line.

Spark's CSV reader repairs malformed quoting and accepts numbers such as "1e3" or "NaN". Deliveries
containing these must be rejected, so their lines are validated with these expressions instead.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    substring,
    when,
)

# A field is either fully quoted with inner quotes doubled, or contains no quotes. Possessive
# quantifiers prevent backtracking and stack overflows on long malformed input.
_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'


def split_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes. Return null if the quoting is malformed."""
    quoted_fields = regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD}),"))
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(rf"^{_FIELD}(?:,{_FIELD})*+\z"), quoted_fields
    )


def text_field(field: Column) -> Column:
    """Unquote a field, leaving its text otherwise unchanged."""
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unquoted).otherwise(field)


def integer_field(field: Column) -> Column:
    """Parse optionally signed ASCII digits as a bigint. Return null if invalid or out of range."""
    return _extract_number(field, r"[+-]?[0-9]++").try_cast("bigint")


def decimal_field(field: Column) -> Column:
    """Parse a field of the form `[sign]digits[.digits]` as a double. Return null if invalid."""
    return _extract_number(field, r"[+-]?[0-9]++(?:\.[0-9]++)?").try_cast("double")


def _extract_number(field: Column, pattern: str) -> Column:
    return regexp_extract(field, rf'^"? *+({pattern}) *+"?\z', 1)
