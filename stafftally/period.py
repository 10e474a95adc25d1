"""Monthly reporting periods and their date windows."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date, timedelta

# Staff have until the 10th of the following month to enter a month's work.
GRACE_DAYS = 10

# Locale-independent month names for report headers.
MONTH_NAMES = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)


@dataclass(frozen=True)
class ReportingPeriod:
    """A report month. Its window runs from the 1st until `grace_days` after the month's end."""

    year: int
    month: int
    grace_days: int = GRACE_DAYS

    def __post_init__(self) -> None:
        if not 1 <= self.month <= 12:
            raise ValueError(f"month must be from 1 to 12, not {self.month}")
        if self.grace_days < 0:
            raise ValueError(f"grace_days must not be negative, got {self.grace_days}")

    @classmethod
    def for_run(
        cls, run_date: date | None = None, grace_days: int = GRACE_DAYS
    ) -> ReportingPeriod:
        """Return the period a run reports on: the month before `run_date` (default: today)."""
        run_date = run_date or date.today()
        return cls(run_date.year, run_date.month, grace_days).shifted(-1)

    @classmethod
    def of(cls, key: str, grace_days: int = GRACE_DAYS) -> ReportingPeriod:
        """Parse a period from a YYYY-MM key, such as '2022-05'."""
        first_day = date.fromisoformat(f"{key}-01")
        return cls(first_day.year, first_day.month, grace_days)

    @property
    def index(self) -> int:
        """Months since year 0, so that consecutive months differ by one."""
        return self.year * 12 + self.month - 1

    @property
    def key(self) -> str:
        """The month formatted for directory and file names, such as '2022-05'."""
        return f"{self.year:04d}-{self.month:02d}"

    @property
    def label(self) -> str:
        """The month formatted for report headers, such as 'May-2022'."""
        return f"{MONTH_NAMES[self.month - 1]}-{self.year:04d}"

    @property
    def start(self) -> date:
        """The first day of the month and of its reporting window."""
        return date(self.year, self.month, 1)

    @property
    def month_end(self) -> date:
        """The last day of the calendar month."""
        return self.shifted(1).start - timedelta(days=1)

    @property
    def end(self) -> date:
        """The last day of the reporting window."""
        return self.month_end + timedelta(days=self.grace_days)

    def shifted(self, months: int) -> ReportingPeriod:
        """Return the period shifted forward by `months`, or backward if negative."""
        year, month = divmod(self.index + months, 12)
        return replace(self, year=year, month=month + 1)

    def through(self, last_period: ReportingPeriod) -> list[ReportingPeriod]:
        """Return all periods from this one to `last_period`, inclusive."""
        if last_period.index < self.index:
            raise ValueError(
                f"last month {last_period.key} lies before first month {self.key}"
            )
        return [
            self.shifted(offset) for offset in range(last_period.index - self.index + 1)
        ]
