"""Tests for versioned tables and the shared checkpoint directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from postpulse.session import session_settings
from postpulse.sources import workspace
from postpulse.sources.files import Folder
from postpulse.sources.versions import (
    UpsertTable,
    SnapshotTable,
    TimeIndexedTable,
    VersionedTable,
)
from tests.support import assert_rows, make_df

SCHEMA = "key STRING, value INT"


@pytest.fixture
def table(spark, tmp_path):
    return VersionedTable(spark, str(tmp_path), SCHEMA)


def test_versioned_table_supports_snapshot_append_and_partition_reads(spark, table):
    assert_rows(table.snapshot(), [])
    table.write(make_df(spark, SCHEMA, [("a", 1), ("b", 1)]), 9, partition_by="key")
    table.write(make_df(spark, SCHEMA, [("b", 2)]), 11, partition_by="key")

    assert table.next_version() == 12
    assert_rows(table.snapshot(), [("b", 2)])
    assert_rows(table.snapshot(10), [("a", 1), ("b", 1)])
    assert_rows(table.appended(), [("a", 1), ("b", 1), ("b", 2)])
    assert_rows(table.partitions("key"), [("a", 1), ("b", 2)])
    assert_rows(table.partitions("key", ["a", "z"]), [("a", 1)])


def test_writing_existing_version_is_noop(spark, table):
    assert table.write(make_df(spark, SCHEMA, [("a", 1)]), 0)
    assert not table.write(make_df(spark, SCHEMA, [("a", 2)]), 0)
    assert_rows(table.appended(), [("a", 1)])


def test_failed_write_is_not_visible_to_readers(spark, table):
    table.write(make_df(spark, SCHEMA, [("a", 1)]), 0)
    failing_expr = "IF(id = 7, raise_error('made-up failure'), 2) AS value"
    with pytest.raises(PySparkException, match="made-up failure"):
        table.write(
            spark.range(8, numPartitions=8).selectExpr("'a' AS key", failing_expr), 1
        )
    assert_rows(table.appended(), [("a", 1)])

    table.write(make_df(spark, SCHEMA, [("a", 3)]), 1)
    assert_rows(table.snapshot(), [("a", 3)])


def test_retention_removes_only_snapshots_from_current_run(spark, tmp_path, table):
    df = make_df(spark, SCHEMA, [("a", 1)])
    table.write(df, 0)
    next_run_table = SnapshotTable(spark, str(tmp_path), SCHEMA, keep=1)
    for version in (1, 2):
        next_run_table.write(df, version)
    assert [table.has(version) for version in range(3)] == [True, False, True]
    assert {folder.name for folder in tmp_path.rglob("version=*")} == {
        "version=0",
        "version=2",
    }


def test_upsert_table_reads_only_latest_snapshot_and_later_deltas(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), SCHEMA, ["key"], full_every=2)
    expected = {}
    for version, key in enumerate("abacdc"):
        table.update(make_df(spark, SCHEMA, [(key, version)]), version)
        expected[key] = version
        assert_rows(table.current(), expected.items())
    scanned_versions = {Path(file).parts[-2] for file in table.current().inputFiles()}
    assert scanned_versions == {"version=4", "version=5"}


def test_latest_version_lookup_avoids_full_listing(spark, table, tmp_path, monkeypatch):
    for version in range(0, 30_000, 25):
        version_dir = f"era={version // 10_000}/span={version // 100}/version={version}"
        (tmp_path / version_dir).mkdir(parents=True)
    table.write(make_df(spark, SCHEMA, [("a", 1)]), 29_999)

    listed, find = [], Folder.find
    monkeypatch.setattr(
        Folder, "find", lambda *args: listed.extend(find(*args)) or find(*args)
    )
    assert_rows(table.snapshot(), [("a", 1)])
    assert len(listed) < 110
    assert (table.newest(10_024), table.newest(9_999)) == (10_000, 9_975)


def test_time_indexed_table_skips_versions_before_start_time(spark, tmp_path):
    table = TimeIndexedTable(spark, str(tmp_path), SCHEMA)
    for version, max_time in [(0, 10), (1, 30), (4, 20), (5, 50)]:
        table.append(make_df(spark, SCHEMA, [("a", max_time)]), version, max_time)
    assert [table.clock(version) for version in range(6)] == [10, 30, 30, 30, 30, 50]
    assert_rows(table.since(30, up_to=4), [("a", 30), ("a", 20)])
    assert_rows(table.since(31, up_to=9), [("a", 50)])
    assert_rows(table.since(0, up_to=-1), [])


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    shared_dir = Path(spark.conf.get(workspace.CHECKPOINT_DIR_CONF))
    workspace.checkpoint(spark.range(3))
    assert list(shared_dir.glob("*/rdd-*"))
    assert all(
        str(shared_dir) in f for f in workspace.materialize(spark.range(3)).inputFiles()
    )


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=workspace.CHECKPOINT_DIR_CONF):
        workspace.get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_session_settings_are_restored_on_exit(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": 1, "made.up": 2}):
        assert spark.conf.get("made.up") == "2"
    assert spark.conf.get("spark.sql.shuffle.partitions") == "4"
    assert spark.conf.get("made.up", None) is None
