"""Tests for workbook export, verified with an independent test-only reader."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from stafftally.files import read_file, replace_file
from stafftally.plans import publishing, reports_sql
from stafftally.sinks.sheet_xml import SheetFormat
from stafftally.sinks.workbooks import (
    MAX_SHEET_ROWS,
    summarize_workbooks,
    write_workbooks,
)
from stafftally.sinks.xlsx import sanitize_sheet_name
from tests.comparing import sort_rows, collect_sorted, run_sql
from tests.tables import EMOJI, make_df
from tests.workbook_files import get_xml_elements, read_workbook

SHEET_XML_PATH = "xl/worksheets/sheet1.xml"
SHEETS_SCHEMA = "team string, file_name string, sheet_no int, sheet_name string"


@pytest.fixture(scope="module")
def exported(spark, awkward_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("workbooks out")
    publishing.scorecard_workbook_export(spark, awkward_dir, str(output_dir))

    def read_workbook_bytes(layout, agency_id):
        (path,) = output_dir.rglob(f"layout={layout}/**/agency_id={agency_id}/*.xlsx")
        return path.read_bytes()

    return read_workbook_bytes


def get_attribute_values(content, part, tag, attribute):
    return [
        element.getAttribute(attribute)
        for element in get_xml_elements(content, part, tag)
    ]


@pytest.mark.parametrize(
    ("layout", "statement"),
    [
        ("position", reports_sql.POSITION_SCORECARD),
        ("person", reports_sql.PERSON_SCORECARD),
    ],
    ids=["position", "person"],
)
def test_cells_headers_and_widths_match_scorecard(
    awkward_dir, exported, layout, statement
):
    scorecard_rows = sort_rows(run_sql(statement, awkward_dir).fetchall())
    columns = sort_rows(run_sql(reports_sql.COLUMN_WIDTHS, awkward_dir).fetchall())
    for agency_id in (1, 2, 2**33):
        content = exported(layout, agency_id)
        (sheet,) = read_workbook(content).values()
        sheet_columns = [
            column[3:] for column in columns if column[:2] == (agency_id, layout)
        ]
        headers, widths = zip(*sheet_columns, strict=True)
        expected = [
            headers,
            *(row[2:] for row in scorecard_rows if row[0] == agency_id),
        ]
        assert [tuple(cells.values()) for cells in sheet.values()] == expected
        assert list(sheet) == list(range(1, len(expected) + 1))
        assert get_attribute_values(content, SHEET_XML_PATH, "col", "width") == [
            str(min(w, 255)) for w in widths
        ]
        assert isinstance(sheet[2][headers.index("0 Entries") + 1], bool)
        assert not get_xml_elements(content, SHEET_XML_PATH, "f")


@pytest.mark.parametrize(
    ("layout", "corner", "filtered", "name_column", "rule"),
    [
        ("position", "F2", "A1:AU1", "D", "$C1=TRUE"),
        ("person", "D2", "A1:AS1", "B", "$A1=TRUE"),
    ],
)
def test_sheets_have_freeze_panes_autofilter_and_conditional_formatting(
    exported, layout, corner, filtered, name_column, rule
):
    content = exported(layout, 2)
    rows = read_workbook(content)["Twin Staff Entries"]
    assert get_attribute_values(content, SHEET_XML_PATH, "pane", "topLeftCell") == [
        corner
    ]
    assert get_attribute_values(content, SHEET_XML_PATH, "autoFilter", "ref") == [
        filtered
    ]
    (named_range,) = get_xml_elements(content, "xl/workbook.xml", "definedName")
    assert (
        named_range.firstChild.data.replace("$", "")
        == f"'Twin Staff Entries'!{filtered}"
    )
    highlighted_ranges = get_attribute_values(
        content, SHEET_XML_PATH, "conditionalFormatting", "sqref"
    )
    assert highlighted_ranges == [f"{name_column}1:{name_column}{len(rows)}"]
    assert (
        get_xml_elements(content, SHEET_XML_PATH, "formula")[0].firstChild.data == rule
    )
    assert get_attribute_values(content, "xl/styles.xml", "bgColor", "rgb") == [
        "FFFFC7CE"
    ]
    assert get_attribute_values(content, "xl/styles.xml", "color", "rgb") == [
        "FF9C0006"
    ]


@pytest.mark.parametrize(
    ("name", "legal"),
    [
        ("'a/b: [c]?'", "a b   c"),
        ("x" * 40, "x" * 31),
        (EMOJI * 20, EMOJI * 15),
        ("*", "Sheet"),
    ],
)
def test_sheet_names_are_sanitized_for_xlsx(name, legal):
    assert sanitize_sheet_name(name) == legal


def write_numeric_workbooks(spark, output_dir, rows_df, sheets):
    sheets = make_df(spark, SHEETS_SCHEMA, sheets)
    sheet_format = SheetFormat({"n": "N"})
    return write_workbooks(
        rows_df, sheets, ["team"], ["n"], sheet_format, str(output_dir)
    )


def test_rerun_replaces_workbooks_and_index(spark, tmp_path):
    schema = "team string, sheet_no int, n int"
    sheets = [("../a", "r.xlsx", 2, "Second"), ("../a", "r.xlsx", 1, "First")]
    initial_df = make_df(spark, schema, [("../a", 1, 1)])
    write_numeric_workbooks(
        spark, tmp_path, initial_df, [*sheets, ("b", "é" * 200 + ".xlsx", 1, "Only")]
    )
    rerun_df = make_df(
        spark, schema, [("../a", 2, 9), ("../a", 2, None), ("../a", 2, 8)]
    )
    ((team, path),) = collect_sorted(
        write_numeric_workbooks(spark, tmp_path, rerun_df, sheets), "team", "path"
    )
    file = Path(path.removeprefix("file:")).resolve()
    assert team == "../a" and file.parent.parent == tmp_path / "run=2"
    assert list(file.parent.parent.rglob("*")) == [file.parent, file]
    assert list(read_workbook(file.read_bytes()).items()) == [
        ("First", {1: {1: "N"}}),
        ("Second", {1: {1: "N"}, 3: {1: 8}, 4: {1: 9}}),
    ]


def test_file_names_are_sanitized_on_disk_and_preserved_in_summary(spark, tmp_path):
    file_names = ["A/B: C+D 100%2F\n.xlsx", f"Zoé {EMOJI}.xlsx", "é" * 200 + ".xlsx"]
    sheets = [(str(team), name, 1, "Only") for team, name in enumerate(file_names)]
    empty_df = make_df(spark, "team string, sheet_no int, n int", [])
    index_df = write_numeric_workbooks(spark, tmp_path, empty_df, sheets)
    stored_names = [path.name for path in sorted(tmp_path.rglob("*.xlsx"))]
    assert stored_names == [
        "A%2FB%3A C+D 100%252F%0A.xlsx",
        file_names[1],
        "workbook.xlsx",
    ]
    assert collect_sorted(summarize_workbooks(index_df), "file_name") == list(
        zip(file_names)
    )


def test_failed_write_preserves_existing_file(tmp_path):
    path = f"file:{tmp_path}/new folder/100%20.xlsx"
    with replace_file(path) as stream:
        stream.write(b"complete")
    with pytest.raises(ConnectionError), replace_file(path) as stream:
        stream.write(b"half")
        raise ConnectionError
    assert (
        read_file(path)
        == (tmp_path / "new folder" / "100%20.xlsx").read_bytes()
        == b"complete"
    )


def test_sheet_exceeding_row_limit_fails_before_any_file_is_written(spark, tmp_path):
    rows_df = spark.range(MAX_SHEET_ROWS).selectExpr("'big' team", "1 sheet_no", "id n")
    sheets = [("big", "big.xlsx", 1, "Big"), ("small", "small.xlsx", 1, "Small")]
    with pytest.raises(PySparkException, match="'big.xlsx' needs 1048577 rows"):
        write_numeric_workbooks(spark, tmp_path, rows_df, sheets)
    assert not list(tmp_path.rglob("*.xlsx"))
