"""Counts in long format, with module, measure and month as values instead of column headers."""

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, expr, get, inline, lit, struct

from stafftally.functions.counting import quoted
from stafftally.operators.relational import lookup_join
from stafftally.operators.scorecards import detail_columns
from stafftally.period import MONTH_NAMES, ReportingPeriod
from stafftally.specs import MEASURES, TOTAL_LABEL, Measure, ModuleSpec

_MONTH_SUFFIX_RE = re.compile(rf" ({'|'.join(MONTH_NAMES)})-([0-9]{{4}})\Z")


def labelled_coverage(
    staff: DataFrame,
    person_counts: DataFrame,
    modules: Sequence[ModuleSpec],
    period: ReportingPeriod,
) -> DataFrame:
    """Return one labelled row per staff row, module and measure, with missing counts set to 0."""
    exploded_counts = expr(
        f"posexplode(array({', '.join(detail_columns(modules))})) AS (cell, entries)"
    )
    module_numbers = [module.module_no for module in modules for _ in MEASURES]
    labels = [
        measure.header(module.label, period)
        for module in modules
        for measure in MEASURES
    ]
    return (
        lookup_join(staff, person_counts, ["email"])
        .select(*staff.columns, exploded_counts)
        .select(
            *staff.columns,
            get(lit(module_numbers), "cell").cast("bigint").alias("module_no"),
            (col("cell") % len(MEASURES) + 1).alias("measure_no"),
            get(lit(labels), "cell").alias("measure_label"),
            coalesce("entries", lit(0)).alias("entry_count"),
        )
    )


def _parse_period(headers: Iterable[str]) -> ReportingPeriod:
    months = {
        match.groups() for match in map(_MONTH_SUFFIX_RE.search, headers) if match
    }
    if len(months) != 1:
        raise ValueError(
            f"a report's headers must name exactly one month, found {sorted(months)}"
        )
    month_name, year = months.pop()
    return ReportingPeriod(int(year), MONTH_NAMES.index(month_name) + 1)


def _split_header(header: str, period: ReportingPeriod) -> tuple[str, Measure]:
    """Split a header into its module label and measure, using the longest matching suffix."""
    for measure in sorted(MEASURES, key=lambda measure: -len(measure.suffix)):
        suffix = measure.header("", period)
        if header.endswith(suffix):
            return header.removesuffix(suffix), measure
    raise ValueError(f"header {header!r} is neither a key nor a count")


def unpivot_issued_report(report: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Unpivot an issued report into one row per non-zero module count.

    The month, module and measure are parsed from the column headers.
    """
    headers = [name for name in report.columns if name not in keys]
    period = _parse_period(headers)
    count_structs = []
    for header in headers:
        label, measure = _split_header(header, period)
        if label != TOTAL_LABEL:
            count_structs.append(
                struct(
                    lit(label).alias("module_label"),
                    lit(measure.role).alias("credit_role"),
                    lit(measure.event).alias("measure_name"),
                    expr(f"CAST({quoted(header)} AS bigint) AS entry_count"),
                )
            )
    report_month = lit(period.key).alias("report_month")
    unpivoted = report.select(
        report_month, *map(quoted, keys), inline(array(*count_structs))
    )
    return unpivoted.filter("entry_count != 0")
