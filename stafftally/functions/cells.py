"""Column expressions that parse spreadsheet cell text into typed values.

Every parser returns null for invalid input, so callers can detect invalid cells as those that
are non-null before parsing and null afterwards.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    date_add,
    datediff,
    floor,
    lit,
    regexp_replace,
    substring_index,
    when,
)

from stafftally.functions.text import matches_fully

# Cell values that are treated as null.
NULL_TOKENS = ("", "N/A", "NA", "n/a", "#N/A", "NULL", "null", "NaN", "nan")

_YEAR = "(?<year>(?!0000)[0-9]{4})"
_HOUR_MINUTE = "(?:[01][0-9]|2[0-3]):[0-5][0-9]"

# Supported date formats, as regexes with the named groups `year`, `month` and `day`:
# 2022-05-03 with an optional time and UTC offset, and 5/3/2022 with an optional time.
DATE_FORMATS = (
    _YEAR + "-(?<month>[0-9]{2})-(?<day>[0-9]{2})"
    f"(?:[ T]{_HOUR_MINUTE}:[0-5][0-9](?:Z|[+-]{_HOUR_MINUTE})?)?",
    "(?<month>[0-9]{1,2})/(?<day>[0-9]{1,2})/"
    + _YEAR
    + "(?: (?:[01]?[0-9]|2[0-3]):[0-5][0-9])?",
)

# Day 0 of spreadsheet serial dates.
SERIAL_EPOCH = date(1899, 12, 30)


def null_if_token(text: Column, tokens: Sequence[str] = NULL_TOKENS) -> Column:
    """Replace values that exactly match one of `tokens` with null."""
    return when(~text.isin(list(tokens)), text)


def parse_id(text: Column, pattern: str = "[0-9]+") -> Column:
    """Parse the integer part as a bigint if the text fully matches `pattern`."""
    integer_part = substring_index(text, ".", 1)
    return when(matches_fully(text, pattern), integer_part.try_cast("bigint"))


def parse_day(text: Column, formats: Sequence[str] = DATE_FORMATS) -> Column:
    """Parse a date using the first matching format, ignoring any UTC offset."""
    # Non-matching text hits the catch-all branch, which leaves the groups empty and casts to null.
    date_strings = (
        regexp_replace(text, rf"\A(?:{pattern}|(?s:.*))\z", "${year}-${month}-${day}")
        for pattern in formats
    )
    return coalesce(*(date_string.try_cast("date") for date_string in date_strings))


def parse_serial_day(text: Column, epoch: Column) -> Column:
    """Parse a serial date (days since `epoch`), returning null outside the years 1 to 9999."""
    serial = text.try_cast("double")
    min_serial, max_serial = (
        datediff(lit(str(day)), epoch) for day in (date.min, date.max)
    )
    in_range = (serial >= min_serial) & (serial < max_serial + 1)
    return when(in_range, date_add(epoch, floor(serial).cast("int")))
