"""Parsers for raw CSV strings. Malformed input returns null, regardless of ANSI mode."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lapledger.functions import ColumnOrName, as_column

NULL_MARKER = r"\N"

# Source value formats. Each pattern must match the entire string. The most common time formats,
# 23.456 and 1:23.456, come first as a fast path, which nearly halves the cost of matching.
INTEGER_PATTERN = r"\d{1,9}"
DECIMAL_PATTERN = r"\d\d\.\d\d\d| *[+-]?\d+(?:\.\d+)? *"
CLOCK_TIME_PATTERN = (
    r"\d\d\.\d\d\d|\d:\d\d\.\d\d\d| *(?:\d{1,3}:)?\d{1,4}(?:\.\d{1,3})? *"
)
ISO_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"


def matches(text: ColumnOrName, pattern: str) -> Column:
    """Return true where the entire string matches. A trailing newline is not ignored."""
    return as_column(text).rlike(rf"\A(?:{pattern})\z")


def present(text: ColumnOrName) -> Column:
    """Convert empty strings and the null marker to null, leaving other values unchanged."""
    text = as_column(text)
    return F.when(~text.isin("", NULL_MARKER), text)


def whole_number(text: ColumnOrName) -> Column:
    """Parse up to nine digits as an int, such as a finishing position or win count."""
    return F.when(matches(text, INTEGER_PATTERN), as_column(text).try_cast("int"))


def parse_decimal(text: ColumnOrName) -> Column:
    """Parse a plain decimal as a double. Scientific notation and clock times return null."""
    return F.when(matches(text, DECIMAL_PATTERN), as_column(text).try_cast("double"))


def parse_clock_millis(text: ColumnOrName) -> Column:
    """Parse ``[minutes:]seconds`` as integer milliseconds, for exact sums and comparisons."""
    return F.when(matches(text, CLOCK_TIME_PATTERN), parse_validated_clock_millis(text))


def parse_validated_clock_millis(text: ColumnOrName) -> Column:
    """Like ``parse_clock_millis``, but assume the input matches ``CLOCK_TIME_PATTERN``."""
    text = as_column(text)
    minutes = F.substring_index(text, ":", 1).try_cast("int")
    seconds = F.substring_index(text, ":", -1).try_cast("double")
    total_seconds = F.when(text.contains(":"), minutes * 60 + seconds).otherwise(
        text.try_cast("double")
    )
    return F.rint(total_seconds * 1000).try_cast("bigint")


def iso_date(text: ColumnOrName) -> Column:
    """Parse a valid calendar date in strict yyyy-MM-dd format."""
    return F.when(matches(text, ISO_DATE_PATTERN), as_column(text).try_cast("date"))


def lexicographic_sort_key(number: ColumnOrName) -> Column:
    """Return a key that sorts numbers lexicographically, like untyped CSV values: 1, 10, 2."""
    return as_column(number).cast("string")
