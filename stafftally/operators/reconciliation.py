"""Control totals that reconcile the exports, staff rosters and scorecards.

`staff` is always a DataFrame of cleaned roster rows with `agency_id` and `email` columns.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    when,
)

from stafftally.functions.counting import sum_aggregates
from stafftally.functions.dates import created_or_modified_in_window
from stafftally.functions.text import strip_and_lower
from stafftally.operators import credits
from stafftally.operators.credits import Exports
from stafftally.operators.relational import lookup_join, union_all
from stafftally.period import ReportingPeriod
from stafftally.specs import COLLAB, OWN, RECORD_KEY


def credit_reconciliation(staff: DataFrame, exports: Exports) -> DataFrame:
    """Reconcile source row counts with total and rostered credits, per module and role.

    Both roles are aggregated to a common schema: `source_rows`, the credits they earn per account
    (`weight`), and the number of credited accounts (`holders` and `rostered_holders`).
    """
    roster_emails = staff.select("email", lit(1).alias("rostered_holders")).distinct()
    has_id = col("record_id").isNotNull().alias("has_id")

    by_owner = exports.records.groupBy(
        "module_no", has_id, col("reported_by_email").alias("email")
    )
    by_owner = by_owner.agg(count("*").alias("source_rows"), count("*").alias("weight"))
    owner_totals = lookup_join(by_owner, roster_emails, ["email"]).withColumns(
        {"credit_role": lit(OWN), "holders": col("email").isNotNull().cast("int")}
    )

    by_name = credits.weighted_collaborators(exports, {}).groupBy(
        "module_no", has_id, "user_name"
    )
    by_name = by_name.agg(
        count("*").alias("source_rows"), F.sum("credits").alias("weight")
    )
    account_counts = (
        lookup_join(
            credits.get_active_names(exports.accounts), roster_emails, ["email"]
        )
        .groupBy("user_name")
        .agg(count("*").alias("holders"), *sum_aggregates(["rostered_holders"]))
    )
    null_id_groups = exports.collaborators.filter("record_id IS NULL").groupBy(
        "module_no", has_id
    )
    collab_totals = union_all(
        [
            lookup_join(by_name, account_counts, ["user_name"]),
            null_id_groups.agg(count("*").alias("source_rows")),
        ]
    )
    return (
        union_all([owner_totals, collab_totals.withColumn("credit_role", lit(COLLAB))])
        .fillna(0, ["holders", "rostered_holders"])
        .groupBy("module_no", "credit_role")
        .agg(
            *sum_aggregates(["source_rows"]),
            expr("sum(if(has_id, 0, source_rows)) AS null_id_rows"),
            expr("sum(if(has_id AND holders = 0, source_rows, 0)) AS no_email_rows"),
            expr("sum(if(has_id AND holders > 0, source_rows, 0)) AS credited_rows"),
            expr("sum(if(has_id, weight * holders, 0)) AS credits"),
            expr("sum(if(has_id, weight * rostered_holders, 0)) AS rostered_credits"),
        )
    )


def off_roster_activity(
    staff: DataFrame, exports: Exports, period: ReportingPeriod
) -> DataFrame:
    """Return credit totals for emails that are not on any roster.

    `near_match` flags emails that differ from a roster email only by case or surrounding whitespace.
    """
    credit_totals = (
        credits.credit_subtotals(
            exports, {"window_credits": created_or_modified_in_window(period)}
        )
        .groupBy("email")
        .agg(
            expr(f"sum(if(credit_role = '{OWN}', credits, 0)) AS own_credits"),
            expr(f"sum(if(credit_role = '{COLLAB}', credits, 0)) AS collab_credits"),
            *sum_aggregates(["window_credits"]),
        )
    )
    roster_emails = staff.select("email", lit(True).alias("listed")).distinct()
    normalized_emails = staff.select(
        strip_and_lower("email").alias("folded"), lit(True).alias("near_match")
    ).distinct()
    return (
        credit_totals.join(roster_emails, "email", "left")
        .filter("listed IS NULL")
        .withColumn("folded", strip_and_lower("email"))
        .join(normalized_emails, "folded", "left")
        .select(
            *credit_totals.columns, col("near_match").isNotNull().alias("near_match")
        )
    )


def roster_directory_findings(staff: DataFrame, accounts: DataFrame) -> DataFrame:
    """Count roster and account rows per trimmed, lowercased email and classify the result."""
    email_key = strip_and_lower("email").alias("email_key")
    roster_rows = staff.select(email_key, "agency_id", lit(True).alias("on_roster"))
    account_rows = accounts.select(
        email_key, "is_active", lit(False).alias("on_roster")
    )
    is_on_roster = col("staff_rows") > 0
    is_active = col("active_rows") > 0
    finding = (
        when(is_on_roster & is_active, "ok")
        .when(is_on_roster & (col("account_rows") > 0), "inactive_account")
        .when(is_on_roster, "no_account")
        .when(is_active, "not_on_roster")
        .otherwise("closed")
    )
    return (
        union_all([roster_rows, account_rows])
        .filter("email_key != ''")
        .groupBy("email_key")
        .agg(
            count_if("on_roster").alias("staff_rows"),
            count_distinct("agency_id").alias("agency_count"),
            count_if(~col("on_roster")).alias("account_rows"),
            count_if(col("is_active") == 1).alias("active_rows"),
        )
        .withColumn("finding", finding)
    )


def distinct_record_counts(exports: Exports, period: ReportingPeriod) -> DataFrame:
    """Return raw credit totals and distinct record counts per email."""
    return (
        credits.record_credits(
            exports, {"touched": created_or_modified_in_window(period)}
        )
        .groupBy("email", *RECORD_KEY)
        .agg(
            *sum_aggregates(["credits", "touched"]),
            bool_or(col("credit_role") == OWN).alias("owns"),
            bool_or(col("credit_role") == COLLAB).alias("collaborates"),
        )
        .groupBy("email")
        .agg(
            *sum_aggregates(["credits"]),
            count_if("owns").alias("owned_records"),
            count_if("collaborates").alias("collab_records"),
            count_if(col("owns") & col("collaborates")).alias("both_records"),
            count("*").alias("all_records"),
            count_if(col("touched") > 0).alias("window_records"),
        )
    )
