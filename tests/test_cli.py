import pytest

from stafftally.cli import get_batch_jobs, main, get_stream_jobs
from tests.comparing import collect_sorted
from tests.tables import parse_timestamp, write_rows, write_tables


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_words = capsys.readouterr().out.split()
    assert {*get_batch_jobs(), *get_stream_jobs()} <= set(help_words)


def test_job_that_writes_output_requires_out_dir(capsys):
    with pytest.raises(SystemExit):
        main(["monthly_run", "--data-dir", "anywhere"])
    assert "--out-dir" in capsys.readouterr().err


def test_batch_job_uses_run_date_and_directory_args(
    spark, awkward_dir, tmp_path, capsys
):
    dir_args = ["--data-dir", awkward_dir, "--out-dir", str(tmp_path)]
    main(["delivery_manifest", *dir_args, "--run-date", "2023-01-12"])
    assert "Twin Staff Entries 2022-12" in capsys.readouterr().out
    assert (tmp_path / "delivery_manifest" / "report_month=2022-12").is_dir()


def test_stream_job_processes_backlog_and_saves_result(spark, empty_dir, tmp_path):
    rows = [(0, 1, "a", parse_timestamp("2022-05-03"))]
    write_rows(tmp_path / "module_records" / "first.parquet", "module_records", rows)
    dir_args = [
        "--data-dir",
        empty_dir,
        "--inbox",
        str(tmp_path),
        "--out-dir",
        f"{tmp_path}/out",
    ]
    result_path = str(tmp_path / "saved")
    main(
        [
            "stream_owner_month_counts",
            *dir_args,
            "--grace-days",
            "0",
            "--save-to",
            result_path,
        ]
    )
    assert collect_sorted(spark.read.parquet(result_path)) == [
        ("a", 0, "2022-05", 1, 0)
    ]


def test_record_version_history_requires_export_date(spark, tmp_path, capsys):
    updated_rows = [
        (
            0,
            1,
            "new",
            None,
            None,
            parse_timestamp("2023-03-05"),
            1,
            parse_timestamp("2023-03-05"),
        )
    ]
    data_dir = write_tables(
        tmp_path, module_records=[(0, 1, "old")], nightly_records=updated_rows
    )
    command = ["record_version_history", "--data-dir", data_dir, "--out-dir", data_dir]
    with pytest.raises(SystemExit):
        main(command)
    assert "--export-date" in capsys.readouterr().err
    main([*command, "--export-date", "2023-03-01"])
    history_df = spark.read.parquet(f"{data_dir}/record_history")
    assert collect_sorted(history_df, "version_no", "reported_by_email") == [
        (1, "old"),
        (2, "new"),
    ]
