"""Check that every job with a reference SQL query returns the same result as that query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from stafftally.cli import get_batch_jobs
from stafftally.plans import (
    audits,
    audits_sql,
    drills,
    ingest,
    ingest_sql,
    insights,
    insights_sql,
    network,
    network_sql,
    nightly,
    nightly_sql,
    publishing,
    publishing_sql,
    reports,
    reports_sql,
)
from tests.comparing import assert_matches_sql

SQL_BY_JOB = {
    publishing.monthly_run: publishing_sql.MONTHLY_RUN,
    publishing.delivery_manifest: publishing_sql.DELIVERY_MANIFEST,
    publishing.scorecard_backfill: publishing_sql.SCORECARD_BACKFILL,
    drills.publication_with_restart: publishing_sql.PUBLISH_RECENT_MONTHS,
    publishing.scorecard_csv_export: publishing_sql.SCORECARD_CSV_EXPORT,
    publishing.scorecard_workbook_export: publishing_sql.SCORECARD_WORKBOOK_EXPORT,
    publishing.multi_month_workbook_export: publishing_sql.MULTI_MONTH_WORKBOOK_EXPORT,
    ingest.untyped_records_load: ingest_sql.UNTYPED_RECORDS_LOAD,
    reports.clean_position_roster: reports_sql.CLEAN_POSITION_ROSTER,
    reports.clean_person_roster: reports_sql.CLEAN_PERSON_ROSTER,
    reports.resolve_collaborators: reports_sql.RESOLVE_COLLABORATORS,
    reports.activity_counts: reports_sql.ACTIVITY_COUNTS,
    reports.position_scorecard: reports_sql.POSITION_SCORECARD,
    reports.person_scorecard: reports_sql.PERSON_SCORECARD,
    reports.directory_scorecard: reports_sql.DIRECTORY_SCORECARD,
    reports.roster_coverage: reports_sql.ROSTER_COVERAGE,
    reports.column_widths: reports_sql.COLUMN_WIDTHS,
    reports.reporting_periods: reports_sql.REPORTING_PERIODS,
    reports.module_tables_side_by_side: reports_sql.MODULE_TABLES_SIDE_BY_SIDE,
    audits.record_row_validation: audits_sql.RECORD_ROW_VALIDATION,
    audits.export_column_profile: audits_sql.EXPORT_COLUMN_PROFILE,
    audits.repeated_record_keys: audits_sql.REPEATED_RECORD_KEYS,
    audits.double_entered_records: audits_sql.DOUBLE_ENTERED_RECORDS,
    audits.orphan_collaborators: audits_sql.ORPHAN_COLLABORATORS,
    audits.roster_vacancies: audits_sql.ROSTER_VACANCIES,
    audits.roster_directory_reconciliation: audits_sql.ROSTER_DIRECTORY_RECONCILIATION,
    audits.credit_reconciliation: audits_sql.CREDIT_RECONCILIATION,
    audits.off_roster_activity: audits_sql.OFF_ROSTER_ACTIVITY,
    audits.distinct_record_counts: audits_sql.DISTINCT_RECORD_COUNTS,
    audits.unmatched_collaborator_names: audits_sql.UNMATCHED_COLLABORATOR_NAMES,
    audits.namesake_credits: audits_sql.NAMESAKE_CREDITS,
    audits.lenient_match_gain: audits_sql.LENIENT_MATCH_GAIN,
    audits.delivery_gaps: audits_sql.DELIVERY_GAPS,
    audits.identity_clusters: audits_sql.IDENTITY_CLUSTERS,
    insights.zero_entry_staff: insights_sql.ZERO_ENTRY_STAFF,
    insights.zero_entry_streaks: insights_sql.ZERO_ENTRY_STREAKS,
    insights.grace_day_sensitivity: insights_sql.GRACE_DAY_SENSITIVITY,
    insights.window_credit_detail: insights_sql.WINDOW_CREDIT_DETAIL,
    insights.unit_rollup: insights_sql.UNIT_ROLLUP,
    insights.top_contributors: insights_sql.TOP_CONTRIBUTORS,
    insights.job_class_standing: insights_sql.JOB_CLASS_STANDING,
    insights.running_year_to_date: insights_sql.RUNNING_YEAR_TO_DATE,
    insights.starter_cohort_retention: insights_sql.STARTER_COHORT_RETENTION,
    insights.agency_volume_forecast: insights_sql.AGENCY_VOLUME_FORECAST,
    insights.heavy_collaborators: insights_sql.HEAVY_COLLABORATORS,
    network.cross_agency_collaboration: network_sql.CROSS_AGENCY_COLLABORATION,
    network.collaboration_pairs: network_sql.COLLABORATION_PAIRS,
    network.collaboration_groups: network_sql.COLLABORATION_GROUPS,
    network.collaboration_influence: network_sql.COLLABORATION_INFLUENCE,
    drills.upsert_with_replay: nightly_sql.RECORDS_UPSERT,
    drills.refresh_with_replay: nightly_sql.COUNTS_INCREMENTAL_REFRESH,
    nightly.record_version_history: nightly_sql.RECORD_VERSION_HISTORY,
    nightly.counts_as_issued: nightly_sql.COUNTS_AS_ISSUED,
    nightly.report_restatement: nightly_sql.REPORT_RESTATEMENT,
}
SALTING_JOBS = [
    reports.resolve_collaborators,
    audits.record_row_validation,
    audits.distinct_record_counts,
    audits.unmatched_collaborator_names,
    insights.window_credit_detail,
    network.cross_agency_collaboration,
    network.collaboration_pairs,
]


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield futures for the selected jobs, run concurrently as each uses one core on tiny data."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]

    def run_job(job, input_dir):
        return job(spark, input_dir).checkpoint()

    pool = ThreadPoolExecutor(5)
    runs = [(case["job"], request.getfixturevalue(case["tables"])) for case in cases]
    yield {args: pool.submit(run_job, *args) for args in runs}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", SQL_BY_JOB)
@pytest.mark.parametrize("tables", ["awkward_dir", "sample_dir"])
def test_job_matches_reference_sql(request, results, tables, job):
    input_dir = request.getfixturevalue(tables)
    assert_matches_sql(results[job, input_dir].result(), SQL_BY_JOB[job], input_dir)


@pytest.mark.parametrize("job", SALTING_JOBS)
@pytest.mark.parametrize("tables", ["skewed_dir"])
def test_salted_job_matches_reference_sql_on_skewed_data(request, results, tables, job):
    input_dir = request.getfixturevalue(tables)
    assert_matches_sql(results[job, input_dir].result(), SQL_BY_JOB[job], input_dir)


@pytest.mark.parametrize("job", get_batch_jobs().values())
@pytest.mark.parametrize("tables", ["empty_dir"])
def test_empty_input_returns_no_rows(request, results, tables, job):
    assert results[job, request.getfixturevalue(tables)].result().collect() == []
