"""Column expressions for normalizing and comparing names and addresses."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    btrim,
    coalesce,
    length,
    lit,
    lower,
    pandas_udf,
    regexp_replace,
    sort_array,
    split,
    transform,
    when,
)

# Unicode whitespace as code point ranges. Spark's `trim` only removes ASCII spaces, and the
# regex whitespace class does not match non-breaking spaces.
WHITE_SPACE_RANGES = (
    (0x0009, 0x000D),
    (0x001C, 0x0020),
    (0x0085, 0x0085),
    (0x00A0, 0x00A0),
    (0x1680, 0x1680),
    (0x2000, 0x200A),
    (0x2028, 0x2029),
    (0x202F, 0x202F),
    (0x205F, 0x205F),
    (0x3000, 0x3000),
)
WHITE_SPACE = "".join(
    chr(c) for first, last in WHITE_SPACE_RANGES for c in range(first, last + 1)
)


def strip(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def strip_and_lower(text: Column | str) -> Column:
    """Strip surrounding whitespace and convert to lowercase."""
    return lower(strip(text))


def normalize_nfc(text: Column | str) -> Column:
    """Normalize to Unicode NFC. Uses a pandas UDF (Spark has no built-in), so aggregate first."""

    @pandas_udf("string")
    def nfc(values: pd.Series) -> pd.Series:
        return values.str.normalize("NFC")

    return nfc(text)


def lenient_form(text: Column | str) -> Column:
    """Normalize case, whitespace and Unicode form for lenient matching."""
    return regexp_replace(
        strip_and_lower(normalize_nfc(text)), f"[{WHITE_SPACE}]+", " "
    )


def name_words(name: Column | str) -> Column:
    """Split a name into sorted lowercase tokens, so 'Last, First' matches 'First Last'."""
    return sort_array(array_remove(split(lower(name), f"[,{WHITE_SPACE}]+"), ""))


def split_comma_list(text: Column | str) -> Column:
    """Split on commas into stripped, non-empty items. Null returns an empty array."""
    items = split(coalesce(text, lit("")), ",")
    return array_remove(transform(items, strip), "")


def matches_fully(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches a regular expression."""
    return text.rlike(rf"\A(?:{pattern})\z")


def numeric_first_sort_keys(text: Column) -> list[Column]:
    """Build sort keys that order all-digit strings first, numerically, then the rest by code point.

    Numbers are compared by digit count and then lexicographically, which is exact at any length.
    """
    digits = when(matches_fully(text, "[0-9]+"), regexp_replace(text, "^0+", ""))
    return [digits.isNull(), length(digits), digits, text]
