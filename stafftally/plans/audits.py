"""Audit jobs that identify data the scorecards miss, drop or double-count."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stafftally.operators import (
    delivery,
    name_matching,
    reconciliation,
    record_quality,
    rosters,
)
from stafftally.period import ReportingPeriod
from stafftally.plans.defaults import RUN_DATE, resolve_output_dir
from stafftally.sources.tables import InputTables
from stafftally.workspace import write_table


def record_row_validation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the invalid rows that a report would miss or miscount, with all their rule violations."""
    read = InputTables(spark, data_dir).read
    invalid_records = record_quality.find_invalid_records(
        read("module_records"), read("user_accounts")
    )
    return write_table(
        invalid_records, f"{resolve_output_dir(spark, out_dir)}/faulty_records"
    )


def export_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, distinct values, padding and ranges for each column of each module's export."""
    records = InputTables(spark, data_dir).read("module_records", "title", "notes")
    return record_quality.column_profile(records, group=["module_no"])


def repeated_record_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate record keys, whether their rows conflict, and how much they inflate counts."""
    read = InputTables(spark, data_dir).read
    return record_quality.find_duplicate_keys(
        read("module_records"), read("record_collaborators")
    )


def double_entered_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate activities entered by the same person on the same day under different IDs."""
    records = InputTables(spark, data_dir).read("module_records", "title")
    return record_quality.find_duplicate_entries(records)


def orphan_collaborators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records that have collaborators but are missing from the export, flagging late arrivals."""
    read = InputTables(spark, data_dir).read
    return record_quality.find_orphan_collaborators(
        read("record_collaborators"), read("module_records"), read("nightly_records")
    )


def roster_vacancies(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the positions dropped by roster cleaning and return the vacancy rate per unit."""
    roster = InputTables(spark, data_dir).read("position_roster")
    dropped_positions = rosters.with_drop_reason(roster).filter(
        "drop_reason IS NOT NULL"
    )
    write_table(
        dropped_positions, f"{resolve_output_dir(spark, out_dir)}/dropped_positions"
    )
    return rosters.vacancy_rates(roster)


def roster_directory_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staff without an active account, accounts without a position, and duplicate listings."""
    tables = InputTables(spark, data_dir)
    return reconciliation.roster_directory_findings(
        tables.staff(), tables.read("user_accounts")
    )


def credit_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile every exported row to a reported credit or the reason it was excluded."""
    tables = InputTables(spark, data_dir)
    return reconciliation.credit_reconciliation(tables.staff(), tables.exports())


def off_roster_activity(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Find activity excluded from all scorecards because its email is not on any roster."""
    tables = InputTables(spark, data_dir)
    period = ReportingPeriod.for_run(run_date)
    return reconciliation.off_roster_activity(tables.staff(), tables.exports(), period)


def distinct_record_counts(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compare each person's distinct record count with the raw count used in scorecards."""
    exports = InputTables(spark, data_dir).exports()
    return reconciliation.distinct_record_counts(
        exports, ReportingPeriod.for_run(run_date)
    )


def unmatched_collaborator_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find collaborator names that are not credited to anyone, with the reason for each."""
    read = InputTables(spark, data_dir).read
    return name_matching.find_unmatched_names(
        read("record_collaborators"), read("user_accounts")
    )


def namesake_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report display names shared by active accounts and the resulting collaboration overcount."""
    read = InputTables(spark, data_dir).read
    return name_matching.find_ambiguous_names(
        read("record_collaborators"), read("user_accounts")
    )


def lenient_match_gain(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute each person's extra credits if matching ignored case, whitespace and Unicode form."""
    tables = InputTables(spark, data_dir)
    period = ReportingPeriod.for_run(run_date)
    return name_matching.lenient_match_gain(
        tables.staff_emails(), tables.exports(), period
    )


def collaborator_name_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest active account name for each collaborator name that matches no account."""
    read = InputTables(spark, data_dir).read
    return name_matching.suggest_names(
        read("record_collaborators"), read("user_accounts")
    )


def roster_email_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a likely correction for each staff email that matches no account."""
    tables = InputTables(spark, data_dir)
    return name_matching.suggest_emails(
        tables.staff_emails(), tables.read("user_accounts")
    )


def delivery_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find agencies with a report but no recipients, or a delivery route but no report."""
    tables = InputTables(spark, data_dir)
    return delivery.find_delivery_gaps(tables.staff(), tables.read("report_routes"))


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster addresses that likely belong to the same person across email and name changes."""
    read = InputTables(spark, data_dir).read
    return name_matching.cluster_identities(
        read("user_accounts", "agency_id"),
        read("position_roster"),
        read("person_roster"),
    )
