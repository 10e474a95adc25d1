from datetime import date

import pytest

from stafftally import ReportingPeriod


@pytest.mark.parametrize(
    ("run_date", "label", "key", "start", "end"),
    [
        ("2022-06-15", "May-2022", "2022-05", "2022-05-01", "2022-06-10"),
        ("2022-06-03", "May-2022", "2022-05", "2022-05-01", "2022-06-10"),
        ("2022-01-12", "Dec-2021", "2021-12", "2021-12-01", "2022-01-10"),
        ("2024-03-31", "Feb-2024", "2024-02", "2024-02-01", "2024-03-10"),
    ],
)
def test_period_covers_previous_month_through_tenth_of_run_month(
    run_date, label, key, start, end
):
    period = ReportingPeriod.for_run(date.fromisoformat(run_date))
    assert (period.label, period.key) == (label, key)
    assert (str(period.start), str(period.end)) == (start, end)
    assert ReportingPeriod.of(key) == period


def test_run_date_defaults_to_today():
    assert ReportingPeriod.for_run() == ReportingPeriod.for_run(date.today())


def test_window_is_calendar_month_without_grace_days():
    assert ReportingPeriod(2024, 2, grace_days=0).end == date(2024, 2, 29)


def test_period_range_crosses_year_boundary():
    months = ReportingPeriod.of("2021-11").through(ReportingPeriod.of("2022-01"))
    assert [period.key for period in months] == ["2021-11", "2021-12", "2022-01"]


@pytest.mark.parametrize(
    "attempt",
    [
        lambda: ReportingPeriod(2022, 13),
        lambda: ReportingPeriod(2022, 5, grace_days=-1),
        lambda: ReportingPeriod.of("May-2022"),
        lambda: ReportingPeriod(2022, 5).through(ReportingPeriod(2022, 4)),
    ],
)
def test_invalid_periods_raise_value_error(attempt):
    with pytest.raises(ValueError):
        attempt()
