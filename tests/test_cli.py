"""Tests for the command-line interface."""

import pytest

from shelfpulse import cli
from shelfpulse.sources.tables import read_raw
from shelfpulse.streaming.feed_quality import FeedQualityJob
from tests.tables import FEATURES_HEADER


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_list_describes_all_reports_and_jobs(capsys):
    cli.main(["list"])
    lines = capsys.readouterr().out.splitlines()
    listed_names = {line.split()[0] for line in lines if line.endswith(".")}
    assert listed_names == {*cli.REPORTS, *cli.JOBS}


def test_report_prints_and_writes_output(spark, small_dir, tmp_path, capsys):
    cli.main(["report", "sign_profile", "--data", small_dir, "--output", str(tmp_path)])
    assert "negative" in capsys.readouterr().out
    assert spark.read.parquet(f"{tmp_path}/sign_profile").count() == 2


def test_job_preserves_unrelated_files_in_output_dir(small_dir, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    cli.main(["job", "export_sales", "--data", small_dir, "--output", str(tmp_path)])
    assert {path.name for path in tmp_path.iterdir()} == {"notes.txt", "sales"}


def test_job_rejects_unsupported_option(small_dir, tmp_path):
    dir_args = [f"--data={small_dir}", f"--output={tmp_path}"]
    with pytest.raises(SystemExit, match="strict-dates"):
        cli.main(["job", "export_sales", *dir_args, "--strict-dates"])


def test_empty_data_dir_exits_with_clear_error(tmp_path):
    with pytest.raises(SystemExit, match="has none of the tables"):
        cli.main(["report", "sign_profile", "--data", str(tmp_path)])


def test_import_csv_runs_full_analysis(spark, tmp_path):
    csv_contents = {
        "sales": "Store,Dept,Date,Weekly_Sales,IsHoliday\n1,1,7/1/2022,10,\n1,1,14/1/2022,30,",
        "features": f"{FEATURES_HEADER}\n1,7/1/2022,,,,,,,,,,FALSE\n1,14/1/2022,,,5,,,,,,,TRUE",
        "stores": "Store,Type,Size\n1,A,100",
    }
    for name, text in csv_contents.items():
        (tmp_path / f"{name}.csv").write_text(text)
    file_args = [f"--{name}={tmp_path}/{name}.csv" for name in csv_contents]
    cli.main(["import-csv", *file_args, f"--output={tmp_path}/output", "--analyse"])

    assert len(list((tmp_path / "output/analysis").iterdir())) == 17
    uplift_df = spark.read.parquet(f"{tmp_path}/output/analysis/holiday_uplift")
    assert dict(
        uplift_df.select("is_holiday", "mean_uplift_vs_nonholiday").collect()
    ) == {
        False: 0.0,
        True: 2.0,
    }


def test_follow_stops_after_processing_available_data(spark, small_dir, tmp_path):
    reports_df = read_raw(spark, small_dir, "sales_reports")
    reports_df.write.parquet(f"{tmp_path}/inbox")
    dir_args = [
        f"--data={small_dir}",
        f"--inbox={tmp_path}/inbox",
        f"--output={tmp_path}/output",
    ]
    cli.main(["follow", "feed_quality", *dir_args])
    daily_stats = FeedQualityJob(spark, f"{tmp_path}/output").read().collect()
    assert sum(row.n_deliveries for row in daily_stats) == reports_df.count()
