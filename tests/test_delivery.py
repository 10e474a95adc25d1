"""Tests for queuing reports as emails. All people, addresses and corrupt files are synthetic."""

from pathlib import Path

import pytest

from stafftally.plans import publishing, publishing_sql, tenants
from stafftally.sources import sheets, workbooks
from tests.comparing import assert_matches_sql, collect_sorted
from tests.tables import parse_timestamp, write_tables
from tests.workbook_files import build_workbook, build_workbook_set, read_workbook

LONG_NAME = "Á/B: " + "é" * 200
STAFF = {
    "Position Staff List": [
        [7, "X", "Ames, Ana", "a@e.org"],
        [7, "X", "Idle, Ida", "i@e.org"],
    ],
    "Program Activity Data": [[1, "a@e.org", "2022-05-02"]],
}


def write_tenant_tables(data_dir, files, routes=()):
    received_at = parse_timestamp("2022-06-15")
    rows = [
        (n, tenant, name, 1, received_at, content)
        for n, (tenant, name, content) in enumerate(files)
    ]
    return write_tables(data_dir, export_workbooks=rows, tenant_routes=routes)


def make_valid_files(*tenant_ids):
    return [
        (tenant_id, *file)
        for tenant_id in tenant_ids
        for file in build_workbook_set(STAFF)
    ]


def read_output_table(spark, out_dir, table):
    return spark.read.parquet(str(out_dir / table))


def test_each_report_is_queued_or_skipped_with_first_failure_reason(spark, tmp_path):
    routes = [
        (1, 1, "position", "Outdated", "old@e.org", "old@e.org", None),
        (2, 1, "position", LONG_NAME, "f@e.org", " t@e.org,,t@e.org", "c@e.org"),
        (3, 1, "person", "100% A/B", "f@e.org", None, "c@e.org"),
        (4, 2, "position", "Two", None, " , ", None),
        (5, 2, "person", "Two", " ", "t@e.org", None),
        (6, 3, "Person", "Wrong layout", "f@e.org", "t@e.org", None),
        (7, 4, "person", "Four", "f@e.org", "t@e.org", None),
        (8, 5, "person", "Sent nothing", "f@e.org", "t@e.org", None),
    ]
    data_dir = write_tenant_tables(tmp_path, make_valid_files(1, 2, 3, 4)[:-1], routes)
    out_dir = tmp_path / "o ut"
    delivery_df = tenants.tenant_report_delivery(spark, data_dir, str(out_dir))
    metric_columns = ("data_rows", "flagged_rows", "count_sum")
    assert collect_sorted(
        delivery_df, "tenant_id", "layout", "status", "recipients", *metric_columns
    ) == [
        (1, "person", "queued", ["c@e.org"], 0, 0, 0),
        (1, "position", "queued", ["t@e.org", "t@e.org", "c@e.org"], 2, 1, 4),
        (2, "person", "no_sender", ["t@e.org"], 0, 0, 0),
        (2, "position", "no_recipient", [], 2, 1, 4),
        (3, "person", "no_route", [], 0, 0, 0),
        (3, "position", "no_route", [], 2, 1, 4),
        (4, "person", "not_served", ["t@e.org"], None, None, None),
        (4, "position", "not_served", [], None, None, None),
    ]
    paths = {path for (path,) in collect_sorted(delivery_df, "workbook_path")} - {None}
    assert {out_dir / path for path in paths} == set(out_dir.rglob("*.xlsx")) and len(
        paths
    ) == 6
    emails = collect_sorted(
        read_output_table(spark, out_dir, "tenant_outbox"),
        "attachment_name",
        "attachment_path",
    )
    assert [
        (name, *read_workbook((out_dir / path).read_bytes())) for name, path in emails
    ] == [
        ("100% A/B Staff Entries 2022-05.xlsx", "100% A B Staff Entries"),
        (f"{LONG_NAME} Staff Entries 2022-05.xlsx", "Á B  " + "é" * 26),
    ]


def test_rerun_excludes_stale_workbooks_and_emails_from_current_output(spark, tmp_path):
    def make_routes(name):
        return [(n, n, "person", name, "f@e.org", "t@e.org", None) for n in (1, 2, 3)]

    out_dir = tmp_path / "out"
    corrupt_file = (2, sheets.USER_WORKBOOK, b"cut off")
    first_dir = write_tenant_tables(
        tmp_path / "first", make_valid_files(1, 2, 3), make_routes("Old")
    )
    second_dir = write_tenant_tables(
        tmp_path / "second", [*make_valid_files(1, 2), corrupt_file], make_routes("New")
    )
    for data_dir in (first_dir, second_dir):
        tenants.tenant_report_delivery(spark, data_dir, str(out_dir))
    ((attachment_path,),) = collect_sorted(
        read_output_table(spark, out_dir, "tenant_outbox"), "attachment_path"
    )
    partition_dir = (
        out_dir / "tenant_workbooks" / "report_month=2022-05" / "layout=person"
    )
    ((indexed_path,),) = collect_sorted(
        read_output_table(spark, partition_dir, "index"), "path"
    )
    current_files = [
        path for path in (partition_dir / "run=2").rglob("*") if path.is_file()
    ]
    assert (
        current_files
        == [out_dir / attachment_path]
        == [Path(indexed_path.removeprefix("file:"))]
    )
    assert attachment_path.endswith("tenant_id=1/New Staff Entries 2022-05.xlsx")


def test_run_summary_covers_every_tenant_with_recognized_workbooks(spark, tmp_path):
    titled_workbook = build_workbook(
        {"User Data": [["Title"], ["full_name", "email", "is_active"]]}
    )
    header_config = (
        f'{{"file_name": "{sheets.USER_WORKBOOK}", "header_row": 2}}'.encode()
    )
    files = {
        (tenant, name): workbook for tenant, name, workbook in make_valid_files(1, 2)
    }
    del files[2, sheets.STAFF_WORKBOOK]
    files |= {(tenant, sheets.USER_WORKBOOK): titled_workbook for tenant in (1, 2)}
    sizes = [
        sum(len(workbook) for key, workbook in files.items() if key[0] == n)
        for n in (1, 2)
    ]
    files |= {
        (1, workbooks.HEADER_ROWS_FILE): header_config,
        (1, "x.xlsx"): b"x",
        (3, "x.xlsx"): b"x",
    }
    for (tenant, name), content in files.items():
        (tmp_path / "in" / f"tenant_id={tenant}").mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / f"tenant_id={tenant}" / name).write_bytes(content)
    assert collect_sorted(
        tenants.monthly_run_from_folder(spark, str(tmp_path / "in"))
    ) == [
        (1, sizes[0], [], [], True, 2, 0, 1, 4),
        (
            2,
            sizes[1],
            [sheets.STAFF_WORKBOOK],
            [sheets.USER_WORKBOOK],
            False,
            *[None] * 4,
        ),
    ]


@pytest.mark.parametrize("tables", ["awkward_dir", "sample_dir"])
def test_each_queued_agency_email_attaches_its_own_workbook(
    request, spark, tmp_path, tables
):
    data_dir = request.getfixturevalue(tables)
    publishing.monthly_run(spark, data_dir, str(tmp_path), workbooks=True)
    previous_outbox = collect_sorted(
        read_output_table(spark, tmp_path, "report_outbox").drop("attachment_path")
    )
    queued_df = publishing.agency_report_outbox(spark, data_dir, str(tmp_path))
    assert_matches_sql(
        queued_df.drop("attachment_path"), publishing_sql.QUEUED_AGENCY_MAILS, data_dir
    )
    assert (
        collect_sorted(
            read_output_table(spark, tmp_path, "report_outbox").drop("attachment_path")
        )
        == previous_outbox
    )
    emails = set(
        collect_sorted(queued_df, "agency_id", "layout", "attachment_path", "data_rows")
    )
    assert (
        len({email[:2] for email in emails})
        == len({email[2] for email in emails})
        == len(emails)
        > 0
    )
    for _, _, path, data_rows in emails:
        (sheet,) = read_workbook((tmp_path / path).read_bytes()).values()
        assert "/run=2/" in path and len(sheet) == data_rows + 1


def test_failed_rerun_leaves_outbox_empty(spark, awkward_dir, tmp_path):
    publishing.agency_report_outbox(spark, awkward_dir, str(tmp_path))
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        publishing.agency_report_outbox(
            spark, str(tmp_path / "no input"), str(tmp_path)
        )
    assert read_output_table(spark, tmp_path, "report_outbox").isEmpty()
