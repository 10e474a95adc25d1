"""Roster cleaning, which determines the staff included in a scorecard."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, count, count_if, lit, when

from stafftally.functions.text import strip
from stafftally.operators.relational import union_all
from stafftally.specs import POSITION, RosterLayout


def _staff_name_expr(layout: RosterLayout) -> Column:
    """Strip a single name column, or concatenate multiple name columns without stripping."""
    if len(layout.name_columns) == 1:
        return strip(layout.name_columns[0])
    fill_value = lit(layout.missing_name_part)
    parts = [
        coalesce(col(part).cast("string"), fill_value) for part in layout.name_columns
    ]
    return concat_ws(" ", *parts)


def _is_vacant(layout: RosterLayout) -> Column:
    name = _staff_name_expr(layout)
    return name.isNull() | name.isin(list(layout.vacancy_names))


def clean_roster(
    roster: DataFrame, layout: RosterLayout, owner_col: str = "agency_id"
) -> DataFrame:
    """Drop vacant positions and rows with a null email, preserving duplicates.

    Returns `owner_col` (the roster's owner), the layout's attributes, staff_name and stripped email.
    """
    return roster.filter(col("email").isNotNull() & ~_is_vacant(layout)).select(
        owner_col,
        *layout.attributes,
        _staff_name_expr(layout).alias("staff_name"),
        strip("email").alias("email"),
    )


def directory_roster(accounts: DataFrame) -> DataFrame:
    """Build a roster from active accounts, for organisations that do not maintain one."""
    return accounts.filter("is_active = 1 AND email IS NOT NULL").select(
        "agency_id", col("full_name").alias("staff_name"), strip("email").alias("email")
    )


def union_rosters(
    rosters: Mapping[RosterLayout, DataFrame],
    owner_col: str = "agency_id",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Union cleaned rosters or scorecards, selecting owner, layout, name, email and `keep`."""
    return union_all(
        roster.select(
            owner_col, lit(layout.name).alias("layout"), "staff_name", "email", *keep
        )
        for layout, roster in rosters.items()
    )


def staff_emails(staff: DataFrame) -> DataFrame:
    """Return distinct (agency_id, email) pairs, deduplicating staff with multiple positions."""
    return staff.select("agency_id", "email").distinct()


def with_drop_reason(roster: DataFrame, layout: RosterLayout = POSITION) -> DataFrame:
    """Add drop_reason to a raw roster: 'vacant', 'no_email', or null if the row passes cleaning."""
    reason = when(_is_vacant(layout), "vacant").when(col("email").isNull(), "no_email")
    return roster.withColumn("drop_reason", reason)


def vacancy_rates(position_roster: DataFrame) -> DataFrame:
    """Compute the vacancy rate and vacant, missing-email and kept row counts per agency and unit."""
    return (
        with_drop_reason(position_roster)
        .groupBy("agency_id", "unit")
        .agg(
            count("*").alias("position_rows"),
            count_if(col("drop_reason") == "vacant").alias("vacant_rows"),
            count_if(col("drop_reason") == "no_email").alias("no_email_rows"),
            count_if(col("drop_reason").isNull()).alias("kept_rows"),
        )
        .withColumn("vacancy_rate", col("vacant_rows") / col("position_rows"))
    )
