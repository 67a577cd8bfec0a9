"""Tests that output and state writes are atomic and that compaction preserves read results."""

from __future__ import annotations

from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest

from livetally.operators.incremental import set_changes
from livetally.session import run_concurrently
from livetally.storage import tables
from livetally.storage.folders import HadoopPath
from livetally.storage.job_folder import Batch, JobDirectory
from livetally.storage.published import publish, publish_table, read_published
from livetally.storage.scratch import scratch_dir, scratch_scope
from livetally.storage.tables import AppendTable, NetTable, UpsertTable
from tests.support import create_df


def test_directory_listing_handles_special_characters(spark, tmp_path):
    directory = tmp_path / "a, b"
    assert HadoopPath(spark, str(directory)).child_names() == []
    names = ["batch=1", "c,d}", "é f"]
    for name in names:
        (directory / name).mkdir(parents=True)
    assert sorted(HadoopPath(spark, str(directory)).child_names()) == names


def test_append_is_idempotent_per_batch_id(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), "id long")
    assert table.read().collect() == []
    table.append(spark.range(2), 0)
    table.append(spark.range(5), 0)
    table.append(spark.range(1), 1)
    assert (table.read(0).count(), table.read().count()) == (2, 3)


def test_streaming_read_returns_only_committed_batches(spark, tmp_path):
    table = AppendTable(spark, f"{tmp_path}/table", "id long")
    spark.range(100, 105).write.parquet(f"{table.path}/_staging/crashed")
    seen_ids = []
    for batch_id in range(2):
        table.append(spark.range(batch_id, batch_id + 1), batch_id)
        writer = table.stream().writeStream.option(
            "checkpointLocation", f"{tmp_path}/progress"
        )
        writer = writer.foreachBatch(
            lambda df, _: seen_ids.extend(row.id for row in df.collect())
        )
        writer.trigger(availableNow=True).start().awaitTermination()
    assert seen_ids == [0, 1]


def test_failed_write_leaves_published_output_unchanged(spark, tmp_path):
    def write_then_fail(path):
        spark.range(9).write.parquet(path)
        raise OSError("disk full")

    publish_table(spark.range(2), str(tmp_path))
    with pytest.raises(OSError, match="disk full"):
        publish(spark, str(tmp_path), write_then_fail)
    assert read_published(spark, str(tmp_path), "id long").count() == 2
    publish_table(spark.range(3), str(tmp_path))
    assert read_published(spark, str(tmp_path), "id long").count() == 3


def test_state_auto_compacts_and_deletes_only_batches_from_current_run(spark, tmp_path):
    for run_batch_ids in (range(2), range(2, 9)):
        table = NetTable(spark, str(tmp_path), "id int, weight bigint", ["id"])
        for batch_id in run_batch_ids:
            changes_df = create_df(
                spark, [(batch_id, -1), (batch_id + 1, 1)], "id int, weight bigint"
            )
            table.add(changes_df, batch_id)
    assert dict(table.snapshots.read().collect()) == {0: -1, 8: 1}
    assert table.changes.batches.numbers() == [0, 1, 8]
    for batch_id in (7, 8):
        assert dict(table.read(batch_id).collect()) == {0: -1, batch_id + 1: 1}


@pytest.mark.parametrize("kind", [NetTable, UpsertTable])
def test_small_batches_are_merged_without_rewriting_a_large_snapshot(
    spark, tmp_path, monkeypatch, kind
):
    monkeypatch.setattr(tables, "_MERGE_BATCHES", 2)
    table = kind(spark, str(tmp_path), "id bigint, weight bigint", ["id"])
    apply_batch = table.add if kind is NetTable else table.merge
    apply_batch(
        spark.range(50_000).selectExpr("id", "1L AS weight", "'insert' AS action"), 0
    )
    for batch_id in range(1, 11):
        apply_batch(
            spark.sql(f"SELECT {batch_id}L AS id, -1L AS weight, 'delete' AS action"),
            batch_id,
        )
    assert table.snapshots.batches.numbers() == [1]
    batch_dirs = {Path(file).parent.name for file in table.read().inputFiles()}
    assert sorted(int(name.removeprefix("batch=")) for name in batch_dirs) == [
        1,
        7,
        9,
        10,
    ]
    assert sorted(row.id for row in table.read().filter("id < 12").collect()) == [0, 11]


def test_upsert_table_keeps_latest_rows_across_compaction(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), "id int, name string", ["id"])
    batches = [
        [(1, "a", "insert"), (2, "b", "insert"), (3, "c", "insert")],
        [(1, "A", "update"), (2, "", "delete")],
        [(2, "B", "insert"), (3, "", "delete")],
        [(4, "", "delete"), (1, "z", "update")],
    ]
    for batch_id, rows in enumerate(batches):
        table.merge(
            create_df(spark, rows, "id int, name string, action string"), batch_id
        )
        if batch_id == 1:
            table.compact(batch_id)
    assert dict(table.read(0).collect()) == {1: "a", 2: "b", 3: "c"}
    assert dict(table.read(1).collect()) == {1: "A", 3: "c"}
    assert dict(table.read().collect()) == {1: "z", 2: "B"}


def test_set_state_drops_deleted_members(spark, tmp_path):
    job_dir = JobDirectory(spark, str(tmp_path), "sets")

    def apply_batch(batch_id, *records):
        df = create_df(spark, records, "id int, at int, weight int")
        return dict(
            set_changes(
                df, ["id"], ["at"], Batch(job_dir, batch_id), "members"
            ).collect()
        )

    assert apply_batch(0, (1, 1, 1), (1, 2, 1), (2, 3, 1), (3, 4, 1), (3, 5, -1)) == {
        1: 1,
        2: 1,
    }
    assert apply_batch(1, (1, 6, -1), (2, 7, 1), (4, 8, -1)) == {1: -1}
    state_table = job_dir.state("held_members", "id int, weight bigint", ["id"])
    state_table.compact(1)
    assert dict(state_table.snapshots.read().select("id", "weight").collect()) == {2: 1}


def test_job_directory_rejects_mismatched_parameters(spark, tmp_path):
    JobDirectory(spark, str(tmp_path), "revenue", segment="BUILDING")
    JobDirectory(spark, str(tmp_path), "revenue", segment="BUILDING")
    with pytest.raises(ValueError, match="belongs to"):
        JobDirectory(spark, str(tmp_path), "revenue", segment="MACHINERY")


def test_job_directory_raises_on_missing_checkpoint(spark, tmp_path):
    job_dir = JobDirectory(spark, str(tmp_path), "revenue")
    assert job_dir.checkpoint("main") == job_dir.checkpoint("main")
    Path(job_dir.checkpoint("main")).rmdir()
    with pytest.raises(FileNotFoundError, match="start over"):
        job_dir.checkpoint("main")


def test_scratch_scope_removes_only_directories_created_in_scope(spark):
    unscoped_dir = Path(scratch_dir(spark, "outside"))
    with scratch_scope():
        (scoped_dir,) = map(
            Path, run_concurrently(spark, [partial(scratch_dir, spark, "inside")])
        )
        assert scoped_dir.is_dir()
    assert not scoped_dir.exists()
    assert unscoped_dir.is_dir()
    assert unscoped_dir.parent == Path(spark.conf.get("spark.checkpoint.dir"))


def test_scratch_dir_requires_shared_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch_dir(SimpleNamespace(conf={}, sparkContext=spark_context), "step")
