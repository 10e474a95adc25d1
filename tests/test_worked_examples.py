"""Test audit and insight jobs on a small synthetic dataset against hand-calculated results.

The report window is 1 May through 10 June 2022. The data covers nulls, duplicates and window bounds.
"""

from datetime import date

import pytest

from stafftally.plans import audits, insights, network, nightly
from tests.comparing import assert_same_rows, collect_sorted
from tests.tables import parse_timestamp, write_tables

BEFORE = parse_timestamp("2022-04-30 23:59:59")
FIRST = parse_timestamp("2022-05-01")
INSIDE = parse_timestamp("2022-05-20")
LAST = parse_timestamp("2022-06-10 23:59:59")
AFTER = parse_timestamp("2022-06-11")
JUNE_15 = parse_timestamp("2022-06-15")
JUNE_20 = parse_timestamp("2022-06-20")
JUNE_30 = parse_timestamp("2022-06-30")
JULY_1 = parse_timestamp("2022-07-01")

TABLES = {
    "user_accounts": [
        ("Ana", "a", 1, 1),
        *[("Bo", "b", 1, 2)] * 2,
        ("Bo", "b2", 1, None),
        ("Cy", "c", 0, 1),
        ("Di", None, 1, 1),
        ("Ed", "e", 0, 1),
        (None, "n", 1, 1),
    ],
    "position_roster": [
        *[(1, "7", "X", "Ana", " a")] * 2,
        (1, None, "X", "Cy", "c"),
        (1, "7", "X", "OPEN", "n"),
        (2, "7", None, "Bo", "b"),
    ],
    "person_roster": [(2, "Zed", None, "z"), (2, "No", "Mail", None)],
    "module_records": [
        *[(0, 1, "a", FIRST, LAST, "Fair")] * 2,
        (0, 2, "a", FIRST, AFTER, " fair "),
        (0, 3, "c", BEFORE, AFTER),
        (0, None, "a", INSIDE, BEFORE, "Fair"),
        (1, 1, "Z", None, LAST),
        (1, 1, None, AFTER, None),
    ],
    "record_collaborators": [
        *[(0, 1, "Bo"), (0, None, "Bo"), (0, 2, "Cy"), (0, None, "Cy"), (0, 2, "Di")],
        *[
            (0, 2, " ana"),
            (0, 3, None),
            (0, 9, None),
            (0, 9, "Ana"),
            (0, 9, "Ana"),
            (1, 2, "Ana"),
        ],
    ],
    "nightly_records": [
        (0, 3, "c", BEFORE, LAST, JUNE_30, 1, parse_timestamp("2022-06-30 23:59:59")),
        (0, 3, "c", BEFORE, LAST, JULY_1, 2, JULY_1),
        (0, 3, "late", None, None, JUNE_20, 3, parse_timestamp("2022-07-09")),
        (0, 9, "b", LAST, None, JUNE_30, 4, JULY_1),
        (0, None, "b", LAST, LAST, JUNE_30, 5, JUNE_30),
    ],
}


@pytest.fixture
def run(spark, tmp_path):
    """Run a job on `TABLES` plus extra rows, or on only the extra rows if `extra_only` is set."""

    def run_job(job, extra_only=False, **extra_rows):
        base = {} if extra_only else TABLES
        tables = {
            name: base.get(name, []) + extra_rows.get(name, [])
            for name in base | extra_rows
        }
        return job(spark, write_tables(tmp_path, **tables))

    return run_job


def test_record_row_validation(run):
    invalid_df = run(audits.record_row_validation)
    assert collect_sorted(invalid_df) == [
        (0, None, "a", INSIDE, BEFORE, ["no_id", "modified_before_created"]),
        *[(0, 1, "a", FIRST, LAST, ["repeated_key"])] * 2,
        (1, 1, None, AFTER, None, ["repeated_key", "no_owner", "no_modified"]),
        (1, 1, "Z", None, LAST, ["repeated_key", "unknown_owner", "no_created"]),
    ]


def test_export_column_profile(run):
    assert collect_sorted(
        run(audits.export_column_profile).filter("module_no = 0")
    ) == [
        (0, "created", 5, 0, 3, None, None, BEFORE, INSIDE),
        (0, "modified", 5, 0, 3, None, None, BEFORE, AFTER),
        (0, "notes", 5, 5, 0, 0, None, None, None),
        (0, "record_id", 5, 1, 3, None, None, None, None),
        (0, "reported_by_email", 5, 0, 2, 0, 1, None, None),
        (0, "title", 5, 1, 2, 1, 6, None, None),
    ]


def test_repeated_record_keys(run):
    assert collect_sorted(run(audits.repeated_record_keys)) == [
        (0, 1, 2, 1, 1, 1, 2),
        (1, 1, 2, 2, 1, 0, 1),
    ]


def test_double_entered_records(run):
    other_day_records = [(0, 7, "a", BEFORE, None, "Fair")] * 2
    assert collect_sorted(
        run(audits.double_entered_records, module_records=other_day_records)
    ) == [(0, "a", date(2022, 5, 1), "fair", 2, [1, 2])]


def test_orphan_collaborators(run):
    assert collect_sorted(run(audits.orphan_collaborators)) == [
        (0, 9, 3, 1, JULY_1),
        (1, 2, 1, 1, None),
    ]


def test_roster_directory_reconciliation(run):
    extra_staff = [(2, "Ames", "Ana", "A"), (2, "Blank", "Mail", " ")]
    assert collect_sorted(
        run(audits.roster_directory_reconciliation, person_roster=extra_staff)
    ) == [
        ("a", 3, 2, 1, 1, "ok"),
        ("b", 1, 1, 2, 2, "ok"),
        ("b2", 0, 0, 1, 1, "not_on_roster"),
        ("c", 1, 1, 1, 0, "inactive_account"),
        ("e", 0, 0, 1, 0, "closed"),
        ("n", 0, 0, 1, 1, "not_on_roster"),
        ("z", 1, 1, 0, 0, "no_account"),
    ]


def test_credit_reconciliation(run):
    assert collect_sorted(run(audits.credit_reconciliation)) == [
        (0, "collab", 10, 2, 3, 5, 10, 6),
        (0, "own", 5, 1, 0, 4, 4, 4),
        (1, "collab", 1, 0, 0, 1, 1, 1),
        (1, "own", 2, 0, 1, 1, 1, 0),
    ]


def test_off_roster_activity(run):
    assert collect_sorted(run(audits.off_roster_activity)) == [
        ("Z", 1, 0, 1, True),
        ("b2", 0, 2, 2, False),
        ("n", 0, 2, 0, False),
    ]


def test_distinct_record_counts(run):
    assert collect_sorted(
        run(audits.distinct_record_counts, record_collaborators=[(0, 2, "Ana")])
    ) == [
        ("Z", 1, 1, 0, 0, 1, 1),
        ("a", 7, 2, 3, 1, 4, 2),
        ("b", 4, 0, 1, 0, 1, 1),
        ("b2", 2, 0, 1, 0, 1, 1),
        ("c", 1, 1, 0, 0, 1, 0),
        ("n", 2, 0, 2, 0, 2, 0),
    ]


def test_unmatched_collaborator_names(run):
    assert collect_sorted(run(audits.unmatched_collaborator_names)) == [
        (" ana", "unknown", 1, 1),
        ("Cy", "inactive", 2, 1),
        ("Di", "no_email", 1, 1),
    ]


def test_namesake_credits(run):
    assert collect_sorted(
        run(audits.namesake_credits, user_accounts=[(None, "m", 1)])
    ) == [
        (None, 2, ["m", "n"], 2, 2),
        ("Bo", 3, ["b", "b2"], 1, 2),
    ]


def test_lenient_match_gain(run):
    assert collect_sorted(run(audits.lenient_match_gain)) == [
        (1, "a", 3, 4, False),
        (1, "c", 0, 0, False),
        (2, "b", 4, 4, False),
        (2, "z", 0, 1, True),
    ]


def test_delivery_gaps(run):
    routes = [(1, "One", " ", "t", None), (3, "Three", "f", "t", None)]
    routes += [(4, "Four", None, " , ", None), (5, "Five", "f", None, "c")]
    extra_staff = [(4, "L", "F", "x"), (5, "L", "F", "y")]
    assert collect_sorted(
        run(audits.delivery_gaps, report_routes=routes, person_roster=extra_staff)
    ) == [
        (1, "One", 3, "no_sender"),
        (2, None, 2, "no_route"),
        (3, "Three", 0, "no_report"),
        (4, "Four", 1, "no_recipient"),
    ]


def test_identity_clusters(run):
    clusters_df = run(
        audits.identity_clusters,
        extra_only=True,
        user_accounts=[
            ("Ana Ames", "Old ", 0, 1),
            ("Ana Ames", "stray", 1, None),
            ("Ana", "one", 1, 1),
        ],
        position_roster=[
            (1, None, None, "AMES,  Ana", "mid"),
            (2, None, None, "Ames, Ana", "far"),
        ],
        person_roster=[
            (1, "Bell", "Ana", "mid"),
            *[(1, "Bell", "Ana", "new")] * 2,
            (1, None, "Ana", "two"),
        ],
    )
    assert collect_sorted(clusters_df) == [
        ("far", "far", 1),
        *((email, "mid", 3) for email in ("mid", "new", "old")),
        *((email, email, 1) for email in ("one", "stray", "two")),
    ]


def test_zero_entry_staff(run):
    assert collect_sorted(run(insights.zero_entry_staff)) == [
        (1, "c", 1, date(2022, 4, 30), 46),
        (2, "z", 0, None, None),
    ]


def test_zero_entry_streaks(run):
    window_overlap_records = [(0, 7, "c", parse_timestamp("2021-09-10 23:59:59"))]
    assert collect_sorted(
        run(insights.zero_entry_streaks, module_records=window_overlap_records)
    ) == [
        (1, "a", "2021-06", "2022-03", 10, False),
        (1, "c", "2021-10", "2022-03", 6, False),
        (2, "b", "2021-06", "2022-03", 10, False),
        (2, "z", "2021-06", "2022-05", 12, True),
    ]


def test_grace_day_sensitivity(run):
    assert collect_sorted(run(insights.grace_day_sensitivity)) == [
        *((1, days, 2, 3, 1) for days in range(11)),
        *((1, days, 2, 4, 0) for days in range(11, 15)),
        *((2, days, 2, 4, 1) for days in range(15)),
    ]


def test_window_credit_detail(run):
    assert collect_sorted(
        run(insights.window_credit_detail, person_roster=[(3, "L", "F", "Z")])
    ) == [
        *[(1, "a", "own", 0, 1, "Fair", True, True)] * 2,
        (1, "a", "own", 0, 2, " fair ", True, False),
        *[(2, "b", "collab", 0, 1, "Fair", True, True)] * 4,
        (3, "Z", "own", 1, 1, None, False, True),
    ]


def test_unit_rollup(run):
    ana = (2, 0, 6, 4, 6, 0, 0, 6)
    bo = (1, 0, 0, 0, 0, 4, 4, 4)
    cy = (1, 1, 0, 0, 1, 0, 0, 0)
    assert collect_sorted(run(insights.unit_rollup)) == [
        (0, None, None, None, 4, 1, 6, 4, 7, 4, 4, 10),
        (1, 1, None, None, 3, 1, 6, 4, 7, 0, 0, 6),
        (1, 2, None, None, *bo),
        (2, 1, "0", None, *cy),
        (2, 1, "7", None, *ana),
        (2, 2, "7", None, *bo),
        (3, 1, "0", "X", *cy),
        (3, 1, "7", "X", *ana),
        (3, 2, "7", "0", *bo),
    ]


def test_top_contributors(run):
    extra_staff = [(2, "L", "F", email) for email in ("a", "b2", "Z")]
    tie_records = [(0, 7, "Z", FIRST)] * 2
    assert collect_sorted(
        run(
            insights.top_contributors,
            person_roster=extra_staff,
            module_records=tie_records,
        )
    ) == [
        (1, 0, 1, "a", 3),
        (2, 0, 1, "b", 4),
        (2, 0, 2, "a", 3),
        (2, 0, 3, "Z", 2),
        (2, 1, 1, "Z", 1),
    ]


def test_job_class_standing(run):
    assert collect_sorted(run(insights.job_class_standing)) == [
        ("0", 2, "b", 4, 1, 4.0, 0.0),
        ("X", 1, "a", 3, 2, 1.5, 0.5),
        ("X", 1, "c", 0, 2, 1.5, 0.0),
    ]


def test_running_year_to_date(run):
    timestamps = ["2020-12-31", "2021-05-31 23:59", "2021-05-31", "2021-06-01"]
    timestamps += ["2022-01-01", "2022-06-01"]
    records = [
        *((0, 1, "a", parse_timestamp(ts)) for ts in timestamps),
        (0, None, "a", FIRST),
        (0, 2, "b", None),
    ]
    assert collect_sorted(
        run(insights.running_year_to_date, extra_only=True, module_records=records)
    ) == [
        ("a", date(2021, 6, 1), 1, -1, 3),
        ("a", date(2021, 7, 1), 0, -1, 3),
        *(("a", date(2021, month, 1), 0, 0, 3) for month in range(8, 13)),
        ("a", date(2022, 1, 1), 1, 1, 1),
        ("a", date(2022, 2, 1), 0, -1, 1),
        *(("a", date(2022, month, 1), 0, 0, 1) for month in range(3, 6)),
    ]


def test_starter_cohort_retention(run):
    accounts = [
        ("A", "a", 0, 1, BEFORE),
        ("A", "a", 1, 1, FIRST),
        *[("C", "c", 1, 1, BEFORE)] * 2,
    ]
    accounts += [
        ("B", "b", 1, 1, FIRST),
        ("E", "e", 1, 1, LAST),
        ("D", None, 1, 1, FIRST),
    ]
    assert collect_sorted(
        run(insights.starter_cohort_retention, user_accounts=accounts)
    ) == [
        (date(2022, 4, 1), 0, 2, 1, 0.5),
        (date(2022, 4, 1), 1, 2, 1, 0.5),
        (date(2022, 5, 1), 0, 1, 0, 0.0),
    ]


def test_agency_volume_forecast(run):
    records = [(0, 7, "a", BEFORE)] * 10 + [
        (0, 8, "b", parse_timestamp("2021-06-01"))
    ] * 11
    records += [
        (0, 8, "b", parse_timestamp("2021-05-31 23:59:59")),
        (0, 8, "b2", BEFORE),
    ]
    forecast_df = run(insights.agency_volume_forecast, module_records=records)
    assert_same_rows(
        forecast_df.collect(), [(1, 11, 0.5, -1.5, 4.0, 3), (2, 11, -0.5, 3.5, 0.0, 0)]
    )


def test_heavy_collaborators(run):
    rows = (
        [(0, None, "Desk")] * 2996
        + [(0, 1, "Edge")] * 3
        + [(0, 1, "Rare"), (1, 1, "Rare")]
    )
    rows += [(0, 1, None)] * 50
    assert collect_sorted(
        run(insights.heavy_collaborators, extra_only=True, record_collaborators=rows)
    ) == [
        (0, "Desk", 3000, 2996),
        (0, "Edge", 3000, 3),
        (1, "Rare", 1, 1),
    ]


def test_cross_agency_collaboration(run):
    extra_collaborators = [(0, 2, "Bo"), (0, 3, "Ana")]
    result_df = run(
        network.cross_agency_collaboration, record_collaborators=extra_collaborators
    )
    assert collect_sorted(result_df) == [(1, 1, 2, 1, 2), (1, 2, 6, 2, 1)]


def test_record_version_history(run):
    assert collect_sorted(run(nightly.record_version_history)) == [
        (0, 1, 1, "a", FIRST, LAST, JUNE_15, None),
        (0, 2, 1, "a", FIRST, AFTER, JUNE_15, None),
        (0, 3, 1, "c", BEFORE, AFTER, JUNE_15, JUNE_20),
        (0, 3, 2, "late", None, None, JUNE_20, JUNE_30),
        (0, 3, 3, "c", BEFORE, LAST, JUNE_30, None),
        (0, 9, 1, "b", LAST, None, JUNE_30, None),
        (1, 1, 1, "Z", None, LAST, JUNE_15, None),
    ]


def test_counts_as_issued(run):
    baseline_rows = [("Z", 0, 1, 1), ("a", 0, 3, 3), ("c", 0, 1, 1)]
    new_row = ("b", 1, 0, 1)
    rows_by_day = {
        1: baseline_rows,
        8: [*baseline_rows, new_row],
        15: [*baseline_rows, new_row],
    }
    expected = [
        (date(2022, 7, day), *row) for day, rows in rows_by_day.items() for row in rows
    ]
    assert collect_sorted(run(nightly.counts_as_issued)) == sorted(expected)


def test_report_restatement(run):
    assert collect_sorted(run(nightly.report_restatement)) == [
        (1, "a", 0, 0, 0, 2, 0, 0, False, False),
        (1, "c", 0, 1, 0, 0, 0, 0, True, False),
        (2, "b", 1, 0, 1, 0, 0, 0, False, False),
    ]
