"""Tests for workbook ingestion. All files, people and deliberate corruption are synthetic."""

import re
from collections import defaultdict
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from stafftally import STANDARD_MODULES
from stafftally.plans import ingest, tenants
from stafftally.plans.publishing_sql import MONTHLY_RUN
from stafftally.sources import sheets, workbooks
from tests.comparing import sort_rows, collect_sorted, run_sql
from tests.tables import parse_timestamp, write_tables
from tests.workbook_files import build_workbook, build_workbook_set, read_workbook

RECEIVED_AT = parse_timestamp("2022-06-15 06:00")
PROGRAMS = "Program_Activities_Export.xlsx"
PROGRAM_DATA = "Program Activity Data"
RECORD_HEADERS = ["program_id", "reported_by_email", "created", "modified"]
REQUIRED_TABLES = sheets.required_sheet_tables(STANDARD_MODULES)
NULL_TOKENS = ("", "N/A", "NA", "n/a", "#N/A", "NULL", "null", "NaN", "nan")


def write_input_workbooks(tmp_path, *files, header_row=1):
    rows = [
        (file_id, tenant_id, name, header_row, RECEIVED_AT, content)
        for file_id, (tenant_id, name, content) in enumerate(files, 1)
    ]
    return write_tables(tmp_path / "in", export_workbooks=rows)


def build_tenant_files(tenant_id, rows_by_sheet):
    return [(tenant_id, *file) for file in build_workbook_set(rows_by_sheet)]


def test_parses_record_types_regardless_of_column_order(spark, tmp_path):
    rows = [
        ["A title above the headers"],
        ["modified", "extra", "created", "program_id", "reported_by_email", "created"],
        [44722.999, "x", "2022-06-10T23:30:00-05:00", 7.0, " a@e.org ", "ignored"],
        ["nan", "only an unwanted cell", "", "#N/A"],
        [],
        ["6/1/2022 9:07", None, None, str(2**63 - 1)],
        [None, None, None, 2**53 + 1, "NULL"],
    ]
    workbook = build_workbook({"Collaborators": "<row><broken", PROGRAM_DATA: rows})
    input_dir = write_input_workbooks(tmp_path, (5, PROGRAMS, workbook), header_row=2)
    assert collect_sorted(ingest.workbook_records_ingest(spark, input_dir)) == [
        (1, 3, 5, 0, 7, " a@e.org ", date(2022, 6, 10), date(2022, 6, 10)),
        (1, 6, 5, 0, 2**63 - 1, None, None, date(2022, 6, 1)),
        (1, 7, 5, 0, 2**53 + 1, None, None, None),
    ]


def test_supports_1904_date_system(spark, tmp_path):
    rows_by_sheet = {PROGRAM_DATA: [RECORD_HEADERS, [1, None, 44722 - 1462]]}
    workbook = build_workbook(rows_by_sheet, properties='<workbookPr date1904="1"/>')
    records_df = ingest.workbook_records_ingest(
        spark, write_input_workbooks(tmp_path, (5, PROGRAMS, workbook))
    )
    assert collect_sorted(records_df, "record_id", "created_date") == [
        (1, date(2022, 6, 10))
    ]


def test_reads_shared_inline_and_formula_strings(spark, tmp_path):
    shared_strings = "<si><t>user</t></si>"
    shared_strings += (
        "<si><r><t>An</t></r><r><rPr/><t>a </t></r><rPh><t>x</t></rPh></si>"
    )
    rows_xml = (
        '<row><c t="str"><f>"program_id"</f><v>program_id</v></c><c t="s"><v>0</v></c></row>'
        '<row><c><v>1.2E3</v></c><c t="s"><v>1</v></c></row>'
        '<row r="9"><c r="A9"/><c r="B9" t="inlineStr"><is><t>B_x000D_&amp;o</t></is></c></row>'
    )
    input_dir = write_input_workbooks(
        tmp_path,
        (5, PROGRAMS, build_workbook({"Collaborators": rows_xml}, shared_strings)),
    )
    collaborators_df = ingest.workbook_collaborators_ingest(spark, input_dir)
    assert collect_sorted(collaborators_df) == [
        (1, 2, 5, 0, 1200, "Ana "),
        (1, 9, 5, 0, None, "B\r&o"),
    ]


def test_only_one_and_true_are_active(spark, tmp_path):
    flags = [1, 1.0, "1", True, 0, False, "True", " 1", 2, "NA", None]
    rows = [["is_active", "full_name", "email"], *([flag, "Ana"] for flag in flags)]
    input_dir = write_input_workbooks(
        tmp_path, (5, sheets.USER_WORKBOOK, build_workbook({"User Data": rows}))
    )
    accounts_df = ingest.workbook_accounts_ingest(spark, input_dir)
    assert [row[-1] for row in collect_sorted(accounts_df)] == [
        1,
        1,
        1,
        1,
        0,
        0,
        0,
        0,
        0,
        None,
        None,
    ]


def test_invalid_file_is_quarantined_and_yields_no_rows(spark, tmp_path):
    valid_rows = [RECORD_HEADERS, [1, "a@e.org", 44700, 44700]]
    contents = [
        build_workbook({PROGRAM_DATA: valid_rows}),
        build_workbook({PROGRAM_DATA: valid_rows})[:-30],
        build_workbook({PROGRAM_DATA.upper(): valid_rows}),
        build_workbook(
            {PROGRAM_DATA: [[*RECORD_HEADERS[:3], "modified "], valid_rows[1]]}
        ),
        build_workbook(
            {PROGRAM_DATA: [*valid_rows, [2, None, "2022-02-30"], [3, None, "soon"]]}
        ),
        build_workbook({PROGRAM_DATA: [*valid_rows, [2.5]]}),
    ]
    input_dir = write_input_workbooks(
        tmp_path,
        *((5, PROGRAMS, content) for content in contents),
        (5, "Other.xlsx", b""),
    )
    records_df = ingest.workbook_records_ingest(spark, input_dir, str(tmp_path))
    assert collect_sorted(records_df, "file_id", "record_id") == [(1, 1)]
    assert (tmp_path / "records" / "module_no=0").is_dir()
    quarantine_df = spark.read.parquet(str(tmp_path / "records_quarantine"))
    assert collect_sorted(
        quarantine_df, "file_id", "problem", "column_name", "detail"
    ) == [
        (2, "unreadable", None, "BadZipFile: File is not a zip file"),
        (3, "missing_sheet", None, None),
        (4, "missing_column", "modified", None),
        (5, "invalid_value", "created", "row 3: 2022-02-30"),
        (6, "invalid_value", "program_id", "row 3: 2.5"),
    ]


def test_layout_check_reports_all_problems(spark, tmp_path):
    staff_workbook = build_workbook(
        {"Position Staff List": [["NAME", "unit #", "E-MAIL"]]}
    )
    input_dir = write_input_workbooks(
        tmp_path,
        (5, sheets.STAFF_WORKBOOK, staff_workbook),
        (6, PROGRAMS, b""),
        (6, "x", b""),
    )
    assert [
        row[:4]
        for row in collect_sorted(ingest.workbook_layout_check(spark, input_dir))
    ] == [
        (1, "missing_column", "Position Staff List", "JOB CLASS"),
        (1, "missing_column", "Position Staff List", "UNIT #"),
        (1, "missing_sheet", "Person Staff List", None),
        (2, "unreadable", None, None),
    ]


def test_header_drift_counts_each_header_once_per_file(spark, tmp_path):
    contents = [
        build_workbook({"S": rows}) for rows in ([["a", 7, "", None, "a"]], [["A"]], [])
    ]
    input_dir = write_input_workbooks(
        tmp_path, *((5, "F.xlsx", content) for content in [*contents, b"cut off"])
    )
    assert [
        row[2:7]
        for row in collect_sorted(ingest.workbook_header_drift(spark, input_dir))
    ] == [
        ("A", 1, 3, 1, 1),
        ("a", 1, 3, 1, 5),
    ]


def test_reads_workbooks_from_tenant_folders(spark, tmp_path):
    tenant_dir = tmp_path / "tenant_id=5"
    tenant_dir.mkdir()
    for _, name, content in build_tenant_files(
        5, {"User Data": [["Ana", "a@e.org", 1]]}
    ):
        (tenant_dir / name).write_bytes(content)
    result = workbooks.ingest(
        workbooks.read_workbook_folder(spark, str(tmp_path)), REQUIRED_TABLES
    )
    assert collect_sorted(result.tables["accounts"].drop("file_id")) == [
        (2, 5, "Ana", "a@e.org", 1)
    ]
    assert result.rejections.isEmpty()


def test_file_listing_avoids_one_task_per_tenant_folder(spark, tmp_path):
    sc = spark.sparkContext
    num_tenants = 20 * spark.sparkContext.defaultParallelism + 40
    header_rows_jsonl = (
        '{"file_name": "A.xlsx", "header_row": 3}\n\n{"file_name": "A.xlsx"}'
    )
    contents = dict.fromkeys(
        ["A.xlsx", "B.xlsx", "C %.xlsx", "_A.xlsx", ".A.xlsx", "A.csv"], "xy"
    )
    for tenant_id in range(num_tenants):
        (tenant_dir := tmp_path / f"tenant_id={tenant_id}").mkdir()
        for name, text in (
            contents | {"E.xlsx": "", workbooks.HEADER_ROWS_FILE: header_rows_jsonl}
        ).items():
            (tenant_dir / name).write_text(text)
    sc.setLocalProperty("spark.jobGroup.id", str(tmp_path))
    try:
        files_df = workbooks.read_workbook_folder(
            spark, str(tmp_path), {"A.xlsx": 2, "B.xlsx": 2}
        )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(str(tmp_path)))
    stages = filter(
        None,
        (tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds),
    )
    assert 0 < sum(stage.numCompletedTasks for stage in stages) < num_tenants / 2
    assert collect_sorted(files_df, "tenant_id", "file_name", "header_row", "size") == [
        (tenant_id, name, header_row, 2)
        for tenant_id in range(num_tenants)
        for name, header_row in [("A.xlsx", 3), ("B.xlsx", 2), ("C %.xlsx", 1)]
    ]


def test_isolates_data_and_failures_per_tenant(spark, tmp_path):
    people_sheets = {
        "Position Staff List": [
            [7, None, "Ames, Ana", "a@e.org"],
            [7, None, " N/A", "v@e.org"],
        ],
        "User Data": [["Ana", "a@e.org", True]],
    }
    record_sheets = {PROGRAM_DATA: [[1, "a@e.org", "2022-05-02", "2022-07-01"]]}
    input_dir = write_input_workbooks(
        tmp_path,
        (1, PROGRAMS, b"superseded by a sound file"),
        *build_tenant_files(1, people_sheets | record_sheets),
        *build_tenant_files(2, people_sheets | {"Collaborators": [[1, "Ana"]]}),
        *build_tenant_files(3, people_sheets)[:-1],
        *build_tenant_files(4, people_sheets),
        (4, PROGRAMS, b"supersedes a sound file"),
    )
    output_dir = tmp_path / "out"
    assert collect_sorted(
        tenants.monthly_run_from_workbooks(spark, input_dir, str(output_dir))
    ) == [
        (1, "position", "Ames, Ana", "a@e.org", 1, 0, 1, 0, 0, 0, False),
        (2, "position", "Ames, Ana", "a@e.org", 0, 0, 0, 0, 0, 1, True),
    ]
    failed_tenants_df = spark.read.parquet(str(output_dir / "failed_tenants"))
    assert collect_sorted(failed_tenants_df, "tenant_id", "problem") == [
        (3, "missing_file"),
        (4, "unreadable"),
    ]
    report_sheets = [
        read_workbook(path.read_bytes()).popitem()[1]
        for path in output_dir.rglob("*.xlsx")
    ]
    assert (
        sorted((len(rows[1]), len(rows)) for rows in report_sheets)
        == [(45, 1)] * 2 + [(47, 2)] * 2
    )


def test_single_tenant_runs_from_unpartitioned_folder_with_custom_names(
    spark, tmp_path
):
    for name, content in build_workbook_set(
        {PROGRAM_DATA: [[1, "a@e.org", "5/2/2022"]]}
    ):
        (tmp_path / name).write_bytes(content)
    person_headers = ["Last Name", "First Name", "Email Address"]
    staff_sheets = {
        "Field Staff": [["Title"], ["UNIT #", "JOB CLASS", "NAME", "E-MAIL"]],
        "City Staff": [["Title"], person_headers, ["Ames", "Ana", "a@e.org"]],
    }
    (tmp_path / "Our Staff 100%.xlsx").write_bytes(build_workbook(staff_sheets))
    run_summary_df = tenants.monthly_run_from_folder(
        spark,
        str(tmp_path),
        str(tmp_path / "out"),
        header_row=2,
        staff_workbook="Our Staff 100%.xlsx",
        position_sheet="Field Staff",
        person_sheet="City Staff",
        person_report="City Entries",
    )
    assert collect_sorted(run_summary_df.drop("input_bytes")) == [
        (0, [], [], True, 0, 1, 0, 4)
    ]
    (report_path,) = tmp_path.rglob("City Entries 2022-05.xlsx")
    cells = list(read_workbook(report_path.read_bytes())["City Entries"][2].values())
    assert cells[:9] == [False, "Ana Ames", "a@e.org", 1, 0, 1, 0, 0, 0]


@pytest.fixture(scope="module")
def sample_files(sample_dir):
    files = pq.read_table(Path(sample_dir, "export_workbooks.parquet")).to_pylist()
    return [file | {"book": read_workbook(file["file_bytes"])} for file in files]


def plain_value(cell, cell_type):
    if cell is None or cell in NULL_TOKENS:
        return None
    if cell_type is sheets.CellType.ID:
        return int(cell)
    if cell_type is sheets.CellType.FLAG:
        return int(cell in (1, "1"))
    if cell_type is sheets.CellType.TEXT:
        return cell if isinstance(cell, str) else str(int(cell))
    if isinstance(cell, float):
        return date(1899, 12, 30) + timedelta(days=int(cell))
    date_part = re.split("[ T]", cell)[0]
    parsed = (
        datetime.strptime(date_part, "%m/%d/%Y")
        if "/" in date_part
        else datetime.fromisoformat(cell)
    )
    return parsed.date()


def parse_expected_rows(file, tables):
    """Parse a file cell by cell into rows keyed by table name, or None if it should be rejected."""
    rows_by_table = defaultdict(list)
    try:
        for table in tables:
            for sheet in (s for s in table.sheets if s.file_name == file["file_name"]):
                rows = file["book"][sheet.name]
                column_by_header = {
                    header: column_no
                    for column_no, header in rows[file["header_row"]].items()
                }
                required_columns = [
                    column_by_header[header] for header in sheet.headers
                ]
                module_fields = [] if sheet.module_no is None else [sheet.module_no]
                for row_no in (
                    number for number in rows if number > file["header_row"]
                ):
                    cells = map(rows[row_no].get, required_columns)
                    values = list(map(plain_value, cells, table.columns.values()))
                    if any(value is not None for value in values):
                        lineage = (file["file_id"], row_no, file["tenant_id"])
                        rows_by_table[table.name].append(
                            (*lineage, *module_fields, *values)
                        )
    except (TypeError, KeyError, ValueError):
        return None
    return rows_by_table


@pytest.mark.parametrize(
    "tables",
    [
        REQUIRED_TABLES[:2],
        REQUIRED_TABLES[2:3],
        REQUIRED_TABLES[3:4],
        REQUIRED_TABLES[4:],
    ],
)
def test_sample_ingest_matches_reference_parser(
    spark, sample_dir, sample_files, tables
):
    result = workbooks.ingest(
        spark.read.parquet(f"{sample_dir}/export_workbooks.parquet"), tables
    )
    expected = list(
        filter(None, (parse_expected_rows(file, tables) for file in sample_files))
    )
    assert expected
    for name, df in result.tables.items():
        assert collect_sorted(df) == sort_rows(
            row for file in expected for row in file[name]
        )


def test_sample_multi_tenant_run_matches_per_tenant_sql(
    spark, sample_dir, sample_files, tmp_path
):
    latest_files_by_tenant = defaultdict(dict)
    for file in sorted(sample_files, key=lambda file: file["file_id"]):
        latest_files_by_tenant[file["tenant_id"]][file["file_name"]] = (
            parse_expected_rows(file, REQUIRED_TABLES)
        )
    expected = []
    for tenant_id, files in latest_files_by_tenant.items():
        if len(files) == 8 and None not in files.values():
            rows_by_table = {
                t.name: [row for file in files.values() for row in file[t.name]]
                for t in REQUIRED_TABLES
            }
            records = [
                (*r[3:6], *(day and parse_timestamp(str(day)) for day in r[6:]))
                for r in rows_by_table["records"]
            ]
            tenant_dir = write_tables(
                tmp_path / str(tenant_id),
                position_roster=[row[2:] for row in rows_by_table["position"]],
                person_roster=[row[2:] for row in rows_by_table["person"]],
                user_accounts=[row[3:] for row in rows_by_table["accounts"]],
                record_collaborators=[
                    row[3:] for row in rows_by_table["collaborators"]
                ],
                module_records=records,
            )
            expected += [row[1:] for row in run_sql(MONTHLY_RUN, tenant_dir).fetchall()]
    assert expected
    assert collect_sorted(
        tenants.monthly_run_from_workbooks(spark, sample_dir)
    ) == sort_rows(expected)


def test_sample_header_drift_matches_reference_aggregation(
    spark, sample_dir, sample_files
):
    occurrences_by_header = defaultdict(list)
    file_counts = defaultdict(int)
    for file in sample_files:
        for sheet, rows in (file["book"] or {}).items():
            file_counts[file["file_name"], sheet] += 1
            for column_no, header in rows.get(file["header_row"], {}).items():
                occurrence = (file["file_id"], column_no, file["received_at"])
                occurrences_by_header[file["file_name"], sheet, header].append(
                    occurrence
                )
    expected = []
    for key, occurrences in occurrences_by_header.items():
        file_ids, positions, timestamps = zip(*occurrences, strict=True)
        ranges = (min(positions), max(positions), min(timestamps), max(timestamps))
        expected.append((*key, len(set(file_ids)), file_counts[key[:2]], *ranges))
    assert collect_sorted(ingest.workbook_header_drift(spark, sample_dir)) == sort_rows(
        expected
    )
