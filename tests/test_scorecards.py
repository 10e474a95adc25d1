"""Scorecard tests against a small report with hand-calculated results. All names are fictional."""

from dataclasses import replace
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stafftally import PERSON, POSITION, STANDARD_MODULES, ModuleSpec, ReportingPeriod
from stafftally.operators import scorecards
from stafftally.operators.backfill import staff_totals_by_month
from stafftally.operators.counts import activity_counts, staff_totals
from stafftally.operators.credits import Exports
from stafftally.operators.labels import unpivot_issued_report
from stafftally.operators.rosters import clean_roster
from stafftally.plans import reports
from stafftally.sources.tables import InputTables, declared_schema
from stafftally.specs import TOTAL_COLUMNS
from tests.comparing import sort_rows, collect_sorted
from tests.tables import parse_timestamp, make_df, write_tables

MAY = ReportingPeriod(2022, 5)
IN_WINDOW_TIMESTAMP = parse_timestamp("2022-05-05 08:00")


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    input_dir = write_tables(
        tmp_path_factory.mktemp("worked"),
        position_roster=[
            (1, "10", "Educator", " Ames, Ana ", " ana@e.org\t"),
            (1, "2", "Worker", "Bell, Bo", "bo@e.org"),
            (1, "2", "Worker", "Bell, Bo", "bo@e.org"),
            (1, "2", None, "Cruz, Cy", "cy@e.org"),
            (1, None, "Worker", "Diaz, Di", "di@e.org"),
            (1, "3", "Worker", " OPEN ", "open@e.org"),
            (1, "3", "Worker", None, "x@e.org"),
            (1, "3", "Worker", "Eng, Ed", None),
        ],
        person_roster=[
            (2, "Lee", "Sam", "sam2@e.org "),
            (2, "Lee", "Sam", "sam1@e.org"),
            (2, "Fox", None, "fox@e.org"),
            (2, "Gray", "Gil", None),
        ],
        user_accounts=[
            ("Ana Ames", "ana@e.org", 1),
            ("Bo Bell", "bo@e.org", 0),
            ("Cy Cruz", "cy@e.org", 1),
            ("Di Diaz", "di@e.org", 1, 1, IN_WINDOW_TIMESTAMP),
            ("Sam Lee", "sam1@e.org", 1),
            ("Sam Lee", "sam2@e.org", 1),
        ],
        module_records=[
            (
                0,
                1,
                "ana@e.org",
                parse_timestamp("2022-05-01"),
                parse_timestamp("2022-05-01"),
            ),
            (
                0,
                2,
                "ana@e.org",
                parse_timestamp("2022-04-30 23:59:59"),
                parse_timestamp("2022-06-10 23:59:59"),
            ),
            (
                0,
                3,
                "bo@e.org",
                parse_timestamp("2022-06-10 23:59:59"),
                parse_timestamp("2022-06-11"),
            ),
            (
                0,
                4,
                "di@e.org",
                parse_timestamp("2019-01-01"),
                parse_timestamp("2019-01-01"),
            ),
            (0, None, "ana@e.org", IN_WINDOW_TIMESTAMP, IN_WINDOW_TIMESTAMP),
            (0, 5, None, IN_WINDOW_TIMESTAMP, IN_WINDOW_TIMESTAMP),
            (0, 6, "ANA@e.org", IN_WINDOW_TIMESTAMP, IN_WINDOW_TIMESTAMP),
            (
                2,
                1,
                "ana@e.org",
                parse_timestamp("2022-01-15"),
                parse_timestamp("2022-01-15"),
            ),
        ],
        record_collaborators=[
            *((0, 1, name) for name in ("Cy Cruz", "Cy Cruz", "Bo Bell", "Ana Ames")),
            (0, 2, "Sam Lee"),
            (0, 3, "No One"),
            (0, 5, "Cy Cruz"),
            (0, 99, "Di Diaz"),
            (2, 1, "Cy Cruz"),
        ],
    )
    return InputTables(spark, input_dir)


def build_display_scorecard(tables, layout, modules=STANDARD_MODULES):
    person_counts_df = scorecards.aggregate_counts_per_person(
        tables.exports(), modules, MAY
    )
    scorecard_df = scorecards.build_scorecard(
        tables.roster(layout), person_counts_df, layout, modules
    )
    return scorecards.format_for_display(
        scorecard_df.drop("agency_id"), layout, modules, MAY
    )


def test_position_scorecard(spark, tables):
    scorecard_df = reports.position_scorecard(spark, tables.folder)
    assert collect_sorted(
        scorecard_df, "row_no", *POSITION.headers, *TOTAL_COLUMNS
    ) == [
        (1, "0", "Worker", True, "Diaz, Di", "di@e.org", 0, 0, 1, 0, 0, 1),
        (2, "2", "Worker", False, "Bell, Bo", "bo@e.org", 1, 0, 1, 0, 0, 0),
        (3, "2", "Worker", False, "Bell, Bo", "bo@e.org", 1, 0, 1, 0, 0, 0),
        (4, "2", "0", False, "Cruz, Cy", "cy@e.org", 0, 0, 0, 3, 3, 4),
        (5, "10", "Educator", False, "Ames, Ana", "ana@e.org", 1, 2, 3, 1, 1, 1),
    ]
    detail_columns = (
        "coalition_own_created_ytd",
        "coalition_collab_created_ytd",
        "story_own_created",
    )
    assert collect_sorted(scorecard_df, "row_no", *detail_columns)[3:] == [
        (4, 0, 1, 0),
        (5, 1, 0, 0),
    ]


def test_person_scorecard(spark, tables):
    scorecard_df = reports.person_scorecard(spark, tables.folder)
    assert collect_sorted(scorecard_df, "row_no", *PERSON.headers, *TOTAL_COLUMNS) == [
        (1, False, "Sam Lee", "sam1@e.org", 0, 0, 0, 0, 1, 1),
        (2, False, "Sam Lee", "sam2@e.org", 0, 0, 0, 0, 1, 1),
        (3, True, "nan Fox", "fox@e.org", 0, 0, 0, 0, 0, 0),
    ]


def test_run_date_determines_reporting_window(spark, tables):
    counts_df = reports.activity_counts(
        spark, tables.folder, run_date=date(2022, 2, 20)
    )
    assert collect_sorted(counts_df.filter("own_created > 0")) == [
        ("ana@e.org", 2, 1, 1, 1, 0, 0, 0)
    ]


def test_display_headers_and_order(tables):
    display_df = build_display_scorecard(tables, POSITION)
    assert len(display_df.columns) == 47
    assert display_df.columns[:12] == [
        *("Unit #", "Job Class", "0 Entries", "Name", "email"),
        "Total Entries Created May-2022",
        "Total Entries Modified May-2022",
        "Total Entries Created YTD",
        "Total Entries Collaborated Created May-2022",
        "Total Entries Collaborated Modified May-2022",
        "Total Entries Collaborated Created YTD",
        "Program Activities Created May-2022",
    ]
    assert display_df.columns[-1] == "Success Stories Collaborated Created YTD"
    assert [row["Unit #"] for row in display_df.collect()] == ["0", "2", "2", "2", "10"]


def test_ambiguous_module_label_does_not_break_totals_or_header_parsing(tables):
    label = "Collaborated v1.2 `Created` Work"
    display_df = build_display_scorecard(
        tables, POSITION, [ModuleSpec(2, "joint", label, "J.xlsx", "J", "id")]
    )
    assert collect_sorted(display_df, "email", "Total Entries Created YTD")[0] == (
        "ana@e.org",
        1,
    )
    keys = list(POSITION.headers.values())
    unpivoted_df = unpivot_issued_report(display_df, keys).drop(*keys[:-1])
    assert collect_sorted(unpivoted_df) == [
        ("2022-05", "ana@e.org", label, "own", "created_ytd", 1),
        ("2022-05", "cy@e.org", label, "collab", "created_ytd", 1),
    ]


@pytest.mark.parametrize(
    ("headers", "complaint"),
    [
        (["PSE Created YTD"], "exactly one month"),
        (["PSE Created Apr-2022", "PSE Modified May-2022"], "exactly one month"),
        (["PSE Created May-2022", "Remarks"], "'Remarks' is neither"),
    ],
)
def test_unpivot_rejects_invalid_headers(spark, headers, complaint):
    report_df = spark.range(1).selectExpr(*(f"id AS `{header}`" for header in headers))
    with pytest.raises(ValueError, match=complaint):
        unpivot_issued_report(report_df, keys=[])


def test_missing_name_placeholder_is_configurable(tables):
    roster_df = clean_roster(
        tables.read("person_roster"), replace(PERSON, missing_name_part="?")
    )
    assert ("? Fox",) in collect_sorted(roster_df, "staff_name")


@pytest.mark.parametrize("grace_days", [0, 40])
def test_backfill_matches_single_month_runs(spark, awkward_dir, grace_days):
    input_tables = InputTables(spark, awkward_dir)
    staff_df = input_tables.staff()
    exports = input_tables.exports()
    periods = [
        ReportingPeriod(2021, 12, grace_days),
        ReportingPeriod(2022, 4, grace_days),
    ]
    expected_rows = [
        (period.key, *row)
        for period in periods
        for row in staff_totals(staff_df, activity_counts(exports, period)).collect()
    ]
    assert collect_sorted(
        staff_totals_by_month(staff_df, exports, periods)
    ) == sort_rows(expected_rows)


def reference_credits(records, collaborators, accounts):
    for module_no, record_id, owner, *timestamps in records:
        yield owner, module_no, record_id, 0, timestamps
    for module_no, record_id, name in collaborators:
        parent_timestamps = [
            row[3:] for row in records if row[:2] == (module_no, record_id)
        ]
        for full_name, email, is_active in accounts:
            if full_name == name and is_active == 1:
                for timestamps in parent_timestamps or [(None, None)]:
                    yield email, module_no, record_id, 3, timestamps


def rows_strategy(*column_values):
    return st.lists(
        st.tuples(*map(st.sampled_from, column_values)), min_size=4, max_size=12
    )


KEYS = ([0, 1], [1, 2, None])
EMAILS = ["a", "b", None]
NAMES = ["A", "B", None]
TIMESTAMPS = [IN_WINDOW_TIMESTAMP, parse_timestamp("2022-06-11"), None]


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(
    records=rows_strategy(*KEYS, EMAILS, TIMESTAMPS, TIMESTAMPS),
    collaborators=rows_strategy(*KEYS, NAMES),
    accounts=rows_strategy(NAMES, EMAILS, [1, 0, None]),
)
def test_activity_counts_match_reference_implementation(
    spark, records, collaborators, accounts
):
    expected = {}
    for email, module_no, record_id, role_offset, timestamps in reference_credits(
        records, collaborators, accounts
    ):
        if email is not None and record_id is not None:
            counts = expected.setdefault((email, module_no), [0] * 6)
            for measure_index, is_counted in enumerate(
                [
                    timestamps[0] == IN_WINDOW_TIMESTAMP,
                    timestamps[1] == IN_WINDOW_TIMESTAMP,
                    True,
                ]
            ):
                counts[role_offset + measure_index] += is_counted
    exports = Exports(
        make_df(spark, declared_schema("module_records"), records),
        make_df(spark, declared_schema("record_collaborators"), collaborators),
        make_df(spark, declared_schema("user_accounts"), accounts),
    )
    actual = collect_sorted(activity_counts(exports, MAY))
    assert actual == sort_rows((*key, *counts) for key, counts in expected.items())
