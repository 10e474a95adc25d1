"""Scorecards: one row per roster row, with a zero flag, six totals and six counts per module."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, get, lit, posexplode, when

from stafftally.functions.counting import quoted
from stafftally.functions.text import numeric_first_sort_keys
from stafftally.operators.counts import partial_activity_counts, with_zero_flag
from stafftally.operators.credits import Exports
from stafftally.operators.relational import lookup_join, with_row_number
from stafftally.period import ReportingPeriod
from stafftally.specs import (
    MEASURE_NAMES,
    MEASURES,
    TOTAL_LABEL,
    TOTAL_COLUMNS,
    ModuleSpec,
    RosterLayout,
)
from stafftally.workspace import materialize

# Scorecards have no blank cells: a null unit or job class is displayed as zero, like a null count.
MISSING_ATTRIBUTE = "0"


def detail_columns(modules: Sequence[ModuleSpec]) -> list[str]:
    """Return the per-module count column names in report order."""
    return [f"{module.prefix}_{name}" for module in modules for name in MEASURE_NAMES]


def aggregate_counts_per_person(
    exports: Exports,
    modules: Sequence[ModuleSpec],
    period: ReportingPeriod,
    total_all: bool = False,
) -> DataFrame:
    """Aggregate totals and `detail_columns` per credited email, for reuse across rosters.

    Totals cover the selected `modules`, or every module in the exports if `total_all` is set.
    """
    include_in_total = lit(total_all) | col("module_no").isin(
        [module.module_no for module in modules]
    )
    total_aggs = [
        F.sum(when(include_in_total, col(name)).otherwise(0)).alias(total_col)
        for name, total_col in zip(MEASURE_NAMES, TOTAL_COLUMNS, strict=True)
    ]
    detail_aggs = [
        expr(
            f"sum(if(module_no = {module.module_no}, {name}, 0L)) AS {module.prefix}_{name}"
        )
        for module in modules
        for name in MEASURE_NAMES
    ]
    return (
        partial_activity_counts(exports, period)
        .groupBy(*exports.scope, "email")
        .agg(*total_aggs, *detail_aggs)
    )


def fill_missing_attributes(roster: DataFrame, layout: RosterLayout) -> DataFrame:
    """Cast the layout's attributes to strings and fill nulls with `MISSING_ATTRIBUTE`."""
    fill_value = lit(MISSING_ATTRIBUTE)
    return roster.withColumns(
        {
            name: coalesce(col(name).cast("string"), fill_value)
            for name in layout.attributes
        }
    )


def build_scorecard(
    roster: DataFrame,
    person_counts: DataFrame,
    layout: RosterLayout,
    modules: Sequence[ModuleSpec],
    scope: Sequence[str] = (),
) -> DataFrame:
    """Join a cleaned roster to `aggregate_counts_per_person` output, with columns in report order.

    Roster columns that the layout does not display, such as agency_id and row_no, come first.
    """
    detail_cols = detail_columns(modules)
    joined = lookup_join(
        fill_missing_attributes(roster, layout), person_counts, [*scope, "email"]
    )
    flagged = with_zero_flag(joined.fillna(0, [*TOTAL_COLUMNS, *detail_cols]))
    hidden_cols = [name for name in roster.columns if name not in layout.headers]
    return flagged.selectExpr(
        *hidden_cols, *layout.headers, *TOTAL_COLUMNS, *detail_cols
    )


def build_scorecards(
    rosters: Mapping[RosterLayout, DataFrame],
    exports: Exports,
    modules: Sequence[ModuleSpec],
    period: ReportingPeriod,
) -> dict[RosterLayout, DataFrame]:
    """Build a scorecard for each cleaned roster, aggregating the exports only once."""
    person_counts = materialize(
        aggregate_counts_per_person(exports, modules, period, total_all=True), "counts"
    )
    return {
        layout: build_scorecard(roster, person_counts, layout, modules, exports.scope)
        for layout, roster in rosters.items()
    }


def report_sort_keys(layout: RosterLayout) -> list[Column]:
    """Return the sort keys for scorecard rows. Rows that tie on all keys are identical."""
    leading_keys = (
        numeric_first_sort_keys(col(layout.lead_sort)) if layout.lead_sort else []
    )
    other_cols = [name for name in layout.attributes if name != layout.lead_sort]
    return [*leading_keys, *map(col, ["staff_name", "email", *other_cols])]


def with_row_numbers(
    roster: DataFrame, layout: RosterLayout, owner_col: str = "agency_id"
) -> DataFrame:
    """Add row_no to a cleaned roster, in report order and partitioned by `owner_col`.

    The order does not depend on counts, so the narrow roster is sorted instead of the scorecard.
    """
    return with_row_number(
        fill_missing_attributes(roster, layout),
        [owner_col],
        report_sort_keys(layout),
        "row_no",
    )


def display_headers(
    layout: RosterLayout, modules: Sequence[ModuleSpec], period: ReportingPeriod
) -> dict[str, str]:
    """Map scorecard columns to headers. Headers include the month; stored column names never do."""
    column_groups = [
        ("total", TOTAL_LABEL),
        *((module.prefix, module.label) for module in modules),
    ]
    return dict(layout.headers) | {
        f"{prefix}_{measure.name}": measure.header(label, period)
        for prefix, label in column_groups
        for measure in MEASURES
    }


def format_for_display(
    scorecard: DataFrame,
    layout: RosterLayout,
    modules: Sequence[ModuleSpec],
    period: ReportingPeriod,
) -> DataFrame:
    """Sort the scorecard in report order and rename its columns to their display headers."""
    headers = display_headers(layout, modules, period)
    hidden_cols = [name for name in scorecard.columns if name not in headers]
    ordered = scorecard.orderBy(*hidden_cols, *report_sort_keys(layout))
    return ordered.toDF(*(headers.get(name, name) for name in scorecard.columns))


def column_widths_agg(headers: Mapping[str, str]) -> Column:
    """Return an aggregate for each column's width: its longest value or header length, plus one."""
    width_exprs = (
        f"greatest(max(length(CAST({quoted(name)} AS string))), {len(header)}) + 1"
        for name, header in headers.items()
    )
    return expr(f"array({', '.join(width_exprs)})")


def compute_column_widths(
    scorecard: DataFrame, headers: Mapping[str, str], group: Sequence[str]
) -> DataFrame:
    """Return column_no, header_text and a column_width that fits all rows, per group and column."""
    group_widths = scorecard.groupBy(*group).agg(
        column_widths_agg(headers).alias("widths")
    )
    return group_widths.select(*group, posexplode("widths")).select(
        *group,
        (col("pos") + 1).alias("column_no"),
        get(lit(list(headers.values())), "pos").alias("header_text"),
        col("col").alias("column_width"),
    )
