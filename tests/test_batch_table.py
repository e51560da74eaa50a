"""Tests for commits, replays and compaction of the tables used by incremental jobs."""

import re
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from growth_metrics.concurrency import run_concurrently
from growth_metrics.schemas import BIGINT, STRING, build_schema
from growth_metrics.sources import scratch
from growth_metrics.sources.batch_table import BatchTable, sum_by_key, upsert_by_key
from growth_metrics.sources.scratch import (
    discarding_scratch,
    materialize,
    shared_folder,
)
from growth_metrics.sources.tables import local_table
from tests.support import assert_rows

COUNTER_SCHEMA = build_schema(name=STRING, hits=BIGINT)


@pytest.fixture
def counters(spark):
    return lambda **hits: local_table(spark, hits.items(), COUNTER_SCHEMA)


def test_table_without_batches_is_empty(spark, tmp_path):
    table = BatchTable(spark, tmp_path / "nothing", COUNTER_SCHEMA)
    assert table.read().schema == COUNTER_SCHEMA
    assert (table.read().count(), table.next_batch_id(), table.superseded()) == (
        0,
        0,
        [],
    )


def test_replayed_batch_is_ignored(spark, tmp_path, counters):
    table = BatchTable(spark, tmp_path / "with space", COUNTER_SCHEMA)
    table.append(0, counters(a=1))
    table.append(0, counters(a=1))
    table.append(1, counters(a=2))
    assert_rows(table.read(), [("a", 1), ("a", 2)])


def test_write_without_commit_marker_is_ignored(spark, tmp_path, counters):
    no_marker_writer = counters(torn=1).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    no_marker_writer.parquet(str(tmp_path / "batch_id=0" / "write=changes-stopped"))
    table = BatchTable(spark, tmp_path, COUNTER_SCHEMA)
    assert not table.has_batch(0)
    table.append(0, counters(a=1))
    assert_rows(table.read(), [("a", 1)])


def test_upsert_replaces_only_matching_keys_and_preserves_history(
    spark, tmp_path, counters
):
    table = BatchTable(
        spark, tmp_path, COUNTER_SCHEMA, upsert_by_key("name"), key="name"
    )
    table.append(9, counters(a=1, b=1))
    table.append(10, counters(b=2, c=2))
    assert_rows(table.read(), [("a", 1), ("b", 2), ("c", 2)])
    assert_rows(table.read(before=10), [("a", 1), ("b", 1)])
    assert_rows(table.read(keys_of=counters(b=0, d=0)), [("b", 2)])


def test_compaction_limits_scanned_directories_and_preserves_results(
    spark, tmp_path, counters
):
    table = BatchTable(
        spark,
        tmp_path,
        COUNTER_SCHEMA,
        sum_by_key(COUNTER_SCHEMA, "name"),
        compact_every=2,
    )
    for batch_id in range(6):
        table.append(batch_id, counters(a=1, b=batch_id))
        scanned_dirs = {path.rpartition("/")[0] for path in table.read().inputFiles()}
        assert len(scanned_dirs) <= 2
    table.append(1, counters(a=100))

    assert_rows(table.read(), [("a", 6), ("b", 15)])
    assert_rows(table.read(before=4), [("a", 4), ("b", 6)])
    assert_rows(table.read_batch(4), [("a", 1), ("b", 4)])
    stale_dirs = {path.rpartition("/")[2] for path in table.superseded()}
    assert len(stale_dirs) == 5 and not stale_dirs & {
        path.rpartition("/")[2] for path in scanned_dirs
    }


def test_append_only_table_auto_compacts_recent_batches(spark, tmp_path, counters):
    writer, reader = (
        BatchTable(spark, tmp_path, COUNTER_SCHEMA, compact_every=3) for _ in range(2)
    )
    for batch_id in range(-1, 12):
        writer.append(batch_id, counters(a=batch_id))
        assert reader.next_batch_id() == batch_id + 1
    write_types = [re.search("write=(.*)-", path)[1] for path in reader.folders()]
    assert write_types == ["changes", "since0", "since9"]
    assert_rows(reader.read(), [("a", batch_id) for batch_id in range(-1, 12)])


def test_application_releases_only_its_own_scratch_tables(spark, counters, monkeypatch):
    other_app_df = materialize(counters(a=1), "test")
    monkeypatch.setattr(scratch, "_own_paths", set())
    (own_file,) = materialize(counters(a=2), "test").inputFiles()
    scratch.release_scratch(spark)
    assert not Path(urlparse(own_file).path).parent.exists()
    assert_rows(other_app_df, [("a", 1)])


def test_materialize_writes_to_shared_folder(spark, counters):
    path, *_ = materialize(counters(a=1), "test").inputFiles()
    assert shared_folder(spark).removeprefix("file:") in path


def test_scratch_cleanup_deletes_only_tables_created_in_scope(spark, counters):
    def files_exist(df):
        return all(Path(urlparse(path).path).exists() for path in df.inputFiles())

    before_df = materialize(counters(a=1), "test")
    with discarding_scratch():
        (scoped_df,) = run_concurrently(spark, lambda: materialize(before_df, "test"))
        assert files_exist(scoped_df)
    after_df = materialize(before_df, "test")
    assert (
        files_exist(before_df) and not files_exist(scoped_df) and files_exist(after_df)
    )


def make_stub_session(master: str, **settings):
    """Build a SparkSession stub with only the attributes that ``shared_folder`` reads."""
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=settings, sparkContext=context)


def test_shared_folder_requires_checkpoint_dir_outside_local_mode():
    configured_session = make_stub_session(
        "yarn", **{"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert shared_folder(configured_session) == "hdfs:///shared/growth_metrics"
    assert shared_folder(make_stub_session("local[2]")) == shared_folder(
        make_stub_session("local[4]")
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(make_stub_session("yarn"))
