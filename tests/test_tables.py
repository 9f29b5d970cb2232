from __future__ import annotations

import json
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import isnull

from tests.support import (
    collect_sorted_tuples,
    assert_same_rows,
    run_sql_definition,
    snapshot_file_versions,
    create_df,
)
from tilth.files import ManagedFolder
from tilth.operators.wide import pivot_feed_readings
from tilth.plans import merges
from tilth.plans.reports import hourly_report_device
from tilth.plans.series import pivot_readings
from tilth.scratch import materialize, scratch_scope, get_scratch_root
from tilth.sinks.state import TOMBSTONE, StateTable
from tilth.sinks.tables import DAY, Table
from tilth.sources.tables import Fleet, read_table

SCHEMA = "key bigint, value string, zone string"


@pytest.fixture
def table(spark, tmp_path) -> Table:
    table = Table(spark, str(tmp_path / "table"), SCHEMA, ("zone",))
    table.replace(
        create_df(spark, [(1, "old", "a"), (2, "old", "a"), (3, "old", "b")], SCHEMA)
    )
    return table


def test_upsert_preserves_other_rows_and_partitions(spark, table):
    versions_before = snapshot_file_versions(Path(table.path, "zone=b"))
    table.upsert(create_df(spark, [(1, "new", "a"), (4, "new", "c")], SCHEMA), ["key"])
    assert collect_sorted_tuples(table.read()) == [
        (1, "new", "a"),
        (2, "old", "a"),
        (3, "old", "b"),
        (4, "new", "c"),
    ]
    assert snapshot_file_versions(Path(table.path, "zone=b")) == versions_before


def test_upsert_recovers_from_interrupted_partition_overwrite(
    spark, table, monkeypatch
):
    original_replace = Table.replace_partitions

    def replace_partially_then_fail(self, df):
        original_replace(self, df.where("key = 1"))
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(
        KeyboardInterrupt
    ), scratch_scope():
        patch.setattr(Table, "replace_partitions", replace_partially_then_fail)
        table.upsert(create_df(spark, [(1, "new", "a")], SCHEMA), ["key"])
    assert collect_sorted_tuples(table.read_for_update()) == [
        (1, "new", "a"),
        (2, "old", "a"),
        (3, "old", "b"),
    ]


def test_state_lookup_prunes_files_by_key_range(spark, tmp_path):
    state = StateTable(spark, str(tmp_path), "seq bigint", "seq")
    for batch_id, seqs in enumerate([[], [-2, 1], [3, 9], [], [0, 5], [10], [11, 12]]):
        state.save(batch_id, create_df(spark, [(seq,) for seq in seqs], state.schema))
    matched_df = state.near(7, create_df(spark, [(-2,), (12,), (99,)], state.schema))
    assert collect_sorted_tuples(matched_df.select("seq")) == [(-2,), (12,)]
    assert {Path(file).parent.name for file in matched_df.inputFiles()} == {
        "0-1",
        "0-6",
    }
    assert (state.before(6).count(), state.read().count()) == (7, 9)
    assert state.near(6, create_df(spark, [(11,)], state.schema)).isEmpty()


def test_compacted_state_matches_applying_each_batch_once(spark, tmp_path):
    state, expected = (
        StateTable(spark, str(tmp_path), "key bigint, value bigint", "key", ("key",)),
        {},
    )
    for batch_id in range(66):
        changes = (
            []
            if batch_id % 7
            else [
                (batch_id % 5, batch_id),
                (100 + batch_id, batch_id),
                (batch_id % 3 + 5 * (batch_id % 2), None),
            ]
        )
        changes = [*dict(changes).items()]
        changes_df = (
            create_df(spark, changes, state.schema).withColumn(
                TOMBSTONE, isnull("value")
            )
            if changes
            else None
        )
        for _ in range(2 if batch_id in (7, 63) else 1):
            state.save(batch_id, changes_df, complete=batch_id == 28)
        expected = ({} if batch_id == 28 else expected) | dict(changes)
        if batch_id in (22, 29, 62, 65):
            assert collect_sorted_tuples(state.read()) == sorted(
                row for row in expected.items() if row[1] is not None
            )
    assert {Path(file).parent.name for file in state.read().inputFiles()} == {"2-0"}
    with pytest.raises(LookupError):
        state.before(3)


def test_report_overwrites_all_existing_day_partitions(
    spark, awkward_dir, two_tanks_dir, tmp_path
):
    hourly_report_device(spark, awkward_dir, str(tmp_path))
    hourly_report_device(spark, two_tanks_dir, str(tmp_path))
    assert {day.name for day in tmp_path.glob(f"{DAY}=*")} == {
        f"{DAY}=2024-01-01",
        f"{DAY}=2024-01-02",
    }


def test_pivot_creates_column_per_sensor_description(spark, awkward_dir, tmp_path):
    pivot_readings(spark, awkward_dir, str(tmp_path))
    wide_df = spark.read.parquet(str(tmp_path))
    columns = json.loads((tmp_path / "_columns.json").read_text())
    counts = wide_df.selectExpr(
        *(f"count({column})" for column in columns.values())
    ).first()
    readings = run_sql_definition("first_readings", awkward_dir).to_pandas()
    assert (
        dict(zip(columns, counts))
        == readings.sensordescription.value_counts().to_dict()
    )


def test_feed_merge_is_idempotent(spark, awkward_dir, tmp_path):
    fleet = Fleet.from_parquet(spark, awkward_dir)
    feed = pivot_feed_readings(read_table(spark, awkward_dir, "reading_feed"), fleet)
    history = merges.readings_table(spark, str(tmp_path / "history"))
    latest = merges.last_valid_table(spark, str(tmp_path / "latest"))
    merges.merge_feed_into_history(spark, awkward_dir, history.path)
    merges.live_table_merge(spark, awkward_dir, latest.path)
    files_before = set(tmp_path.rglob("*.parquet"))

    merges.insert_new_readings(history, feed)
    merges.merge_last_valid(latest, feed)
    assert set(tmp_path.rglob("*.parquet")) == files_before
    assert_same_rows(latest.read(), run_sql_definition("live_table_merge", awkward_dir))


def test_scratch_scope_cleans_up_only_its_own_files(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope():
        scoped_df = materialize(materialize(outer_df).where("id > 0"))
        files = [Path(uri.removeprefix("file:")) for uri in scoped_df.inputFiles()]
        assert files and all(file.exists() for file in files)
    assert not any(file.exists() for file in files)
    assert outer_df.count() == 3


def test_managed_folder_rejects_existing_directory(spark, tmp_path):
    with pytest.raises(FileExistsError):
        ManagedFolder(spark, str(tmp_path))


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_root_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(conf={}, sparkContext=context))
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared/"}, sparkContext=context
    )
    assert get_scratch_root(configured_session) == "hdfs:///shared"
