"""The six activity measures per person, and their totals for rostered staff."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from stafftally.functions.counting import row_sum, sum_aggregates
from stafftally.functions.dates import in_window, created_or_modified_in_window
from stafftally.operators.credits import Exports, credit_subtotals
from stafftally.operators.relational import lookup_join
from stafftally.period import ReportingPeriod
from stafftally.specs import (
    MEASURE_NAMES,
    MEASURES,
    TOTAL_COLUMNS,
    WINDOW_TOTAL_COLUMNS,
)


def window_conditions(period: ReportingPeriod) -> dict[str, Column]:
    """Return the record conditions for the credit counts that `pivot_to_measures` expects."""
    return {
        "created_credits": in_window("created", period),
        "modified_credits": in_window("modified", period),
    }


def pivot_to_measures(subtotals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pivot each row's credits into the three measure columns for its credit_role."""
    measure_exprs = []
    for measure in MEASURES:
        source_col = f"{measure.event}_credits" if measure.windowed else "credits"
        measure_exprs.append(
            f"if(credit_role = '{measure.role}', {source_col}, 0L) AS {measure.name}"
        )
    return subtotals.selectExpr(*keys, *measure_exprs)


def partial_activity_counts(exports: Exports, period: ReportingPeriod) -> DataFrame:
    """Return `activity_counts` without the final aggregation, for callers that regroup anyway."""
    subtotals = credit_subtotals(exports, window_conditions(period))
    return pivot_to_measures(subtotals, [*exports.scope, "email", "module_no"])


def activity_counts(exports: Exports, period: ReportingPeriod) -> DataFrame:
    """Compute the six measures for every email and module with at least one credit."""
    per_person = partial_activity_counts(exports, period).groupBy(
        *exports.scope, "email", "module_no"
    )
    return per_person.agg(*sum_aggregates(MEASURE_NAMES))


def window_credits(
    exports: Exports, period: ReportingPeriod, *group_cols: str
) -> DataFrame:
    """Sum credits for records created or modified in the window, by email and `group_cols`."""
    subtotals = credit_subtotals(
        exports, {"window_credits": created_or_modified_in_window(period)}
    )
    active = subtotals.filter("window_credits > 0")
    return active.groupBy(*exports.scope, "email", *group_cols).agg(
        *sum_aggregates(["window_credits"])
    )


def with_zero_flag(totals: DataFrame) -> DataFrame:
    """Add zero_entries, true if nothing was created or modified in the window in either role."""
    return totals.withColumn("zero_entries", row_sum(WINDOW_TOTAL_COLUMNS) == 0)


def staff_totals(staff: DataFrame, counts: DataFrame) -> DataFrame:
    """Add the six totals across modules (0 if no credits) and zero_entries to each staff row."""
    totals = (
        counts.groupBy("email")
        .agg(*sum_aggregates(MEASURE_NAMES))
        .toDF("email", *TOTAL_COLUMNS)
    )
    return with_zero_flag(
        lookup_join(staff, totals, ["email"]).fillna(0, list(TOTAL_COLUMNS))
    )
