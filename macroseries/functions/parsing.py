"""Parsers for the source's date and number strings. Invalid input becomes null and never raises."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from macroseries.functions.columns import ColumnOrName, as_column

# Matches any string, but captures the three groups only for day/month/year.
_DAY_MONTH_YEAR_PATTERN = r"(?s)\A(?:([0-9]{1,2})/([0-9]{1,2})/(?!0000)([0-9]{4})|.*)\z"
# Spark's cast also accepts "1d", "0x1p3", "NaN" and tabs. Restricted to these characters, it
# accepts exactly the decimal numbers, with an optional exponent and surrounding spaces.
_NUMERIC_CHARS_PATTERN = r"\A[0-9.eE+\- ]++\z"


def parse_date(text: ColumnOrName) -> Column:
    """Parse a day/month/year string, with optional zero padding; null for any other input."""
    return F.regexp_replace(text, _DAY_MONTH_YEAR_PATTERN, "$3-$2-$1").try_cast("date")


def parse_number(text: ColumnOrName) -> Column:
    """Parse a finite number with "." as the decimal separator; null for any other input."""
    text = as_column(text)
    number = text.try_cast("double")
    return F.when(
        text.rlike(_NUMERIC_CHARS_PATTERN) & (F.abs(number) < math.inf), number
    )


def format_date(day: ColumnOrName) -> Column:
    """Format `day` as a zero-padded day/month/year string."""
    return F.date_format(day, "dd/MM/yyyy")


def is_missing(text: ColumnOrName) -> Column:
    """Return whether `text` is null or empty."""
    text = as_column(text)
    return text.isNull() | (text == "")


def is_malformed(text: ColumnOrName, parsed: ColumnOrName) -> Column:
    """Return whether `text` is non-empty but its `parsed` value is null."""
    return as_column(parsed).isNull() & ~is_missing(text)
