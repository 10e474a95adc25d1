"""Backfill totals for multiple report months in a single pass over one export."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, posexplode

from stafftally.functions.dates import earliest_report_month, month_index
from stafftally.operators.counts import with_zero_flag
from stafftally.operators.credits import Exports, aggregate_credits_by
from stafftally.operators.relational import lookup_join
from stafftally.period import ReportingPeriod
from stafftally.specs import MEASURES, TOTAL_COLUMNS, Measure


def _aggregate_credits_by_span(exports: Exports, grace_days: int) -> DataFrame:
    """Aggregate credits by the report month ranges that cover their created and modified dates."""
    spans = {}
    for event in ("created", "modified"):
        spans[f"{event}_from"] = earliest_report_month(event, grace_days)
        spans[f"{event}_to"] = month_index(event)
    return aggregate_credits_by(exports, spans)


def _build_total_sql(measure: Measure, period: ReportingPeriod) -> str:
    condition = f"credit_role = '{measure.role}'"
    if measure.windowed:
        condition += (
            f" AND {period.index} BETWEEN {measure.event}_from AND {measure.event}_to"
        )
    return f"sum(if({condition}, credits, 0L))"


def staff_totals_by_month(
    staff: DataFrame, exports: Exports, periods: Sequence[ReportingPeriod]
) -> DataFrame:
    """Return each staff row once per `report_month`, with that month's totals and zero flag.

    All months use the same export, so their year-to-date totals are identical. Each person's
    monthly totals are stored in arrays and exploded into rows only after the last shuffle.
    """
    if len({period.grace_days for period in periods}) != 1:
        raise ValueError("a backfill needs periods that all have the same grace days")
    agg_exprs = [
        expr(
            f"array({', '.join(_build_total_sql(measure, period) for period in periods)}) AS {column}"
        )
        for measure, column in zip(MEASURES, TOTAL_COLUMNS, strict=True)
    ]
    totals_by_email = (
        _aggregate_credits_by_span(exports, periods[0].grace_days)
        .groupBy("email")
        .agg(*agg_exprs)
    )
    months = posexplode(lit([period.key for period in periods])).alias(
        "place", "report_month"
    )
    total_exprs = [
        f"coalesce({column}[place], 0) AS {column}" for column in TOTAL_COLUMNS
    ]
    staff_months = lookup_join(staff, totals_by_email, ["email"]).select("*", months)
    return with_zero_flag(
        staff_months.selectExpr("report_month", *staff.columns, *total_exprs)
    )
