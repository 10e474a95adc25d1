"""Tests for column expressions. The malformed strings are synthetic."""

import sys
from datetime import date

import pytest
from pyspark.sql.functions import col, lit

from stafftally import ReportingPeriod
from stafftally.functions import cells, dates, text
from tests.tables import (
    ACUTE,
    EMOJI,
    NO_BREAK_SPACE,
    WIDE_LETTER,
    parse_timestamp,
    make_df,
)


def assert_maps(spark, column_fn, expected, data_type="string"):
    df = make_df(spark, f"value {data_type}", [(value,) for value in expected])
    assert dict(df.select("value", column_fn(col("value"))).collect()) == expected


def test_whitespace_matches_python_isspace():
    assert set(text.WHITE_SPACE) == {
        c for c in map(chr, range(sys.maxunicode)) if c.isspace()
    }


def test_strip_preserves_inner_whitespace_and_zero_width_characters(spark):
    padded = f"{text.WHITE_SPACE}a \t b{text.WHITE_SPACE}"
    zero_width = chr(0x200B)
    assert_maps(
        spark,
        text.strip,
        {padded: "a \t b", " ": "", None: None, zero_width: zero_width},
    )


def test_lenient_form_ignores_case_spacing_and_unicode_form(spark):
    raw_name = f" ZOE{ACUTE}{NO_BREAK_SPACE}\tLund\n"
    assert_maps(spark, text.lenient_form, {raw_name: "zoé lund", None: None})


def test_name_words_ignore_order_and_commas(spark):
    words = ["ames", "ana"]
    assert_maps(
        spark, text.name_words, {"Ames,Ana": words, " ana  AMES ": words, ",": []}
    )


def test_digits_sort_numerically_before_other_text(spark):
    expected = ["0", "00", "2", "007", "7", "10", "9" * 40, "1" + "0" * 40]
    expected += ["", "-1", "12A", "7\n", "North", "east", WIDE_LETTER, EMOJI]
    units = make_df(spark, "unit string", [(unit,) for unit in sorted(expected)])
    ordered = units.orderBy(*text.numeric_first_sort_keys(col("unit")))
    assert [row.unit for row in ordered.collect()] == expected


def test_window_includes_full_start_and_end_days(spark):
    expected = {
        parse_timestamp("2022-04-30 23:59:59.999999"): False,
        parse_timestamp("2022-05-01"): True,
        parse_timestamp("2022-06-10 23:59:59.999999"): True,
        parse_timestamp("2022-06-11"): False,
        None: False,
    }
    may = ReportingPeriod(2022, 5)
    assert_maps(spark, lambda ts: dates.in_window(ts, may), expected, "timestamp_ntz")


@pytest.mark.parametrize("grace_days", [0, 10, 45])
def test_report_months_returns_all_periods_containing_date(spark, grace_days):
    periods = ReportingPeriod(2023, 9, grace_days).through(ReportingPeriod(2024, 4))
    days = map(
        date.fromordinal,
        range(date(2023, 12, 1).toordinal(), date(2024, 4, 1).toordinal()),
    )
    expected = {
        day: [p.index for p in periods if p.start <= day <= p.end] for day in days
    }
    assert_maps(
        spark,
        lambda d: dates.report_months(d, grace_days),
        expected | {None: []},
        "date",
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_day_ignores_time_zone_and_returns_null_if_invalid(
    spark, configure, ansi
):
    configure({"spark.sql.ansi.enabled": ansi})
    valid = [
        "2022-06-10",
        "2022-06-10 23:59:59",
        "2022-06-10T00:00:00Z",
        "06/10/2022 09:07",
    ]
    valid += [
        "2022-06-10T23:30:00-05:00",
        "2022-06-10T00:30:00+14:00",
        "6/10/2022 9:07",
    ]
    invalid = [
        "2022-02-29",
        "2022-13-01",
        "0000-01-01",
        "2022-06",
        "2022-6-10",
        "6/10/22",
        "",
    ]
    invalid += [
        "2022-06-10 24:00:00",
        "2022-06-10 12:60:00",
        "2022-06-10 tbd",
        "2022-06-10\n",
    ]
    invalid += ["2022-06-10Z", "6/31/2022", "6/10/2022 9:07:00", "12022-06-10"]
    expected = dict.fromkeys(valid, date(2022, 6, 10)) | dict.fromkeys(invalid)
    assert_maps(spark, cells.parse_day, expected | {"9999-12-31": date.max})


def test_parse_day_supports_custom_formats(spark):
    formats = [r"(?<day>\d+)\.(?<month>\d+)\.(?<year>\d{4})"]
    expected = {"10.6.2022": date(2022, 6, 10), "2022-06-10": None}
    assert_maps(spark, lambda value: cells.parse_day(value, formats), expected)


def test_parse_serial_day_truncates_to_date(spark):
    epoch = lit(cells.SERIAL_EPOCH)
    expected = {
        "44722.99999": date(2022, 6, 10),
        "0": cells.SERIAL_EPOCH,
        "2958465.5": date.max,
    }
    expected |= dict.fromkeys(["2958466", "1e300", "NaN"])
    assert_maps(spark, lambda value: cells.parse_serial_day(value, epoch), expected)


def test_parse_id_requires_ascii_digits_in_bigint_range(spark):
    expected = {str(2**63 - 1): 2**63 - 1, "0" * 30 + "7": 7}
    assert_maps(
        spark,
        cells.parse_id,
        expected | dict.fromkeys([str(2**63), "+7", "7.0", "٧", ""]),
    )
