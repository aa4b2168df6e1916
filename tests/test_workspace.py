"""Tests for staging and caching intermediate results, and for the broadcast row limit."""

from types import SimpleNamespace

import pytest

from shelfpulse import workspace
from shelfpulse.limits import MAX_BROADCAST_ROWS
from shelfpulse.sources.filesystem import exists


def make_session_without_shared_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf={}, sparkContext=context)


def test_stage_writes_to_configured_checkpoint_dir(spark):
    staged = workspace.stage(spark.range(3), "numbers")
    assert all(
        spark.conf.get(workspace.CHECKPOINT_DIR_KEY) in path
        for path in staged.inputFiles()
    )


def test_shared_dir_falls_back_to_local_dir_only_in_local_mode():
    assert workspace.get_shared_dir(make_session_without_shared_dir("local[2]"))
    with pytest.raises(RuntimeError, match=workspace.CHECKPOINT_DIR_KEY):
        workspace.get_shared_dir(make_session_without_shared_dir("yarn"))


@pytest.mark.parametrize(("n_rows", "is_broadcast"), [(10, True), (11, False)])
def test_broadcast_if_small_respects_row_limit(spark, capsys, n_rows, is_broadcast):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(MAX_BROADCAST_ROWS, "10")
    session.range(99).join(
        workspace.broadcast_if_small(session.range(n_rows)), "id"
    ).explain()
    assert ("BroadcastHashJoin" in capsys.readouterr().out) == is_broadcast


def test_cached_unpersists_on_exception(spark):
    with pytest.raises(ZeroDivisionError), workspace.cached(spark.range(77)) as df:
        assert df.is_cached
        raise ZeroDivisionError
    assert not df.is_cached


def test_cleanup_deletes_only_tables_staged_inside_context(spark):
    outer_df = workspace.stage(spark.range(3), "numbers")
    with workspace.releasing_staged_tables():
        inner_df = workspace.stage(spark.range(3), "numbers")
        assert inner_df.count() == 3
    assert not any(exists(spark, path) for path in inner_df.inputFiles())
    assert outer_df.count() == 3
