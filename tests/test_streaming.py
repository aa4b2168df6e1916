"""Tests for streaming jobs under restarts, interrupted writes and late-arriving reports."""

import datetime
from itertools import pairwise
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from shelfpulse.catalog import load_reference_sql
from shelfpulse.cli import FEED_JOBS
from shelfpulse.sources.schemas import SALES_REPORTS_SCHEMA, SchemaError
from shelfpulse.streaming import archive
from shelfpulse.streaming.feed import STATE_STORE_SETTINGS
from shelfpulse.streaming.feed_quality import FeedQualityJob, stream_feed_quality
from shelfpulse.streaming.gaps import GapMonitorJob
from shelfpulse.streaming.standing import WeeklyTotalsJob
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.stops import stopped_while_writing
from tests.tables import (
    FEED_START,
    SALES_SCHEMA,
    make_arrow_table,
    make_dirty_reports,
    make_df,
    make_series_rows,
    week,
    format_week_date,
    write_tables,
)


@pytest.fixture
def inbox(tmp_path):
    inbox_dir = tmp_path / "inbox"
    inbox_dir.mkdir()
    return inbox_dir


def deliver(inbox, reports):
    file_index = len(list(inbox.iterdir()))
    pq.write_table(
        make_arrow_table(reports, SALES_REPORTS_SCHEMA),
        inbox / f"delivery-{file_index}.parquet",
    )
    return str(inbox)


def report(report_id, hour, week_number, amount):
    issued_at = FEED_START + datetime.timedelta(hours=hour)
    return (
        report_id,
        issued_at,
        1,
        1,
        format_week_date(week_number),
        amount,
        False,
        None,
    )


def test_weekly_totals_apply_corrections_and_ignore_stale_reports(spark, inbox):
    job = WeeklyTotalsJob(spark)
    assert_same_rows(
        job.catch_up(deliver(inbox, [report(5, 1, 0, 1e20)])), [(1, week(0), 1, 1e20)]
    )
    deliver(inbox, [report(2, 9, 0, 7.0), report(3, 9, 0, 0.01)])
    deliver(inbox, [report(9, 2, 0, 99.0)])
    assert_same_rows(
        job.catch_up(str(inbox), files_per_batch=1), [(1, week(0), 1, 0.01)]
    )


def test_late_report_retracts_flagged_gap(spark, inbox):
    job = GapMonitorJob(make_df(spark, SALES_SCHEMA, make_series_rows(1, 1, [5.0])))
    gaps = job.catch_up(deliver(inbox, [report(1, 0, 2, 5.0)]))
    assert_same_rows(gaps, [(1, 1, week(2), week(0), 14)])
    assert job.catch_up(deliver(inbox, [report(2, 0, 1, None)])).isEmpty()


def test_replay_runs_multiple_batches_and_is_idempotent(spark, dirty_dir):
    job = FeedQualityJob(spark)
    original_conf = spark.conf.getAll
    first_result = job.replay(dirty_dir, min_batches=2).toArrow()
    assert_same_rows(job.replay(dirty_dir, min_batches=2), first_result)
    assert job.days.versions() == [0, 1]
    assert spark.conf.getAll == original_conf
    assert not original_conf.keys() & STATE_STORE_SETTINGS.keys()


def test_replay_of_rewritten_archive_adds_no_duplicates_after_interruption(
    spark, tmp_path
):
    job = FeedQualityJob(spark)
    reports = make_dirty_reports()
    job.replay(write_tables(tmp_path, sales_reports=reports[:300]), min_batches=1)
    data_dir = write_tables(tmp_path, n_files=2, sales_reports=reports)
    with stopped_while_writing("inbox/version=1"):
        job.replay(data_dir)
    result = job.replay(data_dir, min_batches=1)
    assert_matches_sql(result, load_reference_sql(stream_feed_quality), data_dir)


def test_replay_respects_batch_size_limit(spark, dirty_dir, monkeypatch):
    monkeypatch.setattr(archive, "MAX_REPORTS_PER_FILE", 120)
    job = FeedQualityJob(spark)
    job.replay(dirty_dir, min_batches=1, files_per_batch=2, state_partitions=1)
    daily_stats = job.days.read_versions(job.days.versions())
    running_totals = sorted(
        total
        for _, total in daily_stats.groupBy("version").sum("n_deliveries").collect()
    )
    assert running_totals[-1] == len(make_dirty_reports())
    assert (
        max(after - before for before, after in pairwise([0, *running_totals])) <= 240
    )


def test_replay_raises_on_missing_column(spark, tmp_path):
    path = Path(write_tables(tmp_path), "sales_reports.parquet/0.parquet")
    pq.write_table(pq.read_table(path).drop_columns("dept"), path)
    with pytest.raises(SchemaError, match="dept is missing"):
        stream_feed_quality(spark, str(tmp_path))


def test_small_batch_reads_only_affected_bucket(spark, inbox):
    job = WeeklyTotalsJob(spark)
    job.catch_up(
        deliver(inbox, [report(number, 0, number, 1.0) for number in range(40)])
    )
    affected_df = job.figures.read_current(
        make_df(spark, "week_date date", [(week(3),)])
    )
    other_files = set(job.figures.read_current().inputFiles()) - set(
        affected_df.inputFiles()
    )
    assert len(other_files) > 8
    for file_uri in other_files:
        Path(urlparse(file_uri).path).write_text(
            "Damaged for the test, so that reading it fails."
        )
    totals = job.catch_up(deliver(inbox, [report(99, 1, 3, 5.0)]))
    assert_same_rows(
        totals, [(1, week(n), 1, 5.0 if n == 3 else 1.0) for n in range(40)]
    )


def test_quarantine_preserves_note_column(spark, dirty_dir, tmp_path, inbox):
    job = FEED_JOBS["retail_append"](spark, dirty_dir, str(tmp_path / "output"))
    job.catch_up(deliver(inbox, [(*report(1, 0, 0, None)[:-1], "till is down")]))
    quarantined = job.quarantine.read_all().select("report_id", "note", "reason")
    assert_same_rows(quarantined, [(1, "till is down", "missing amount")])
