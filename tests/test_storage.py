from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from threading import Barrier

import pytest

from formflow.storage import filesystem
from formflow.storage.reruns import retry_on_conflict
from formflow.storage.scratch import ScratchDirectory, get_scratch_root
from formflow.storage.warehouse import (
    ConcurrentWriteError,
    MicroBatch,
    Warehouse,
    append,
    delete,
    replace,
    upsert,
)
from tests.support.compare import assert_same_rows
from tests.support.faults import FailingWarehouse, SimulatedCrash, snapshot_files
from tests.support.plans import executed_plan


def make_key_value_df(spark, *rows):
    return spark.sql(f"VALUES {', '.join(map(repr, rows))} AS pairs (key, value)")


def test_changes_apply_in_commit_order(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    warehouse.commit(
        append("t", make_key_value_df(spark, (1, "a"), (1, "a"), (2, "b"), (3, "c")))
    )
    warehouse.commit(upsert("t", make_key_value_df(spark, (2, "B"), (4, "d")), ["key"]))
    keys_df = make_key_value_df(spark, (3, ""), (4, "")).select("key")
    commit = warehouse.commit(
        delete("t", keys_df), append("t", make_key_value_df(spark, (3, "C")))
    )
    expected = [(1, "a"), (1, "a"), (2, "B"), (3, "C")]
    assert commit.row_counts == {"t": 1}
    assert_same_rows(commit.rows("t"), [(3, "C")])
    assert_same_rows(Warehouse(spark, tmp_path).read("t"), expected)

    snapshot_df = warehouse.read("t")
    warehouse.compact("t")
    assert_same_rows(warehouse.read("t"), expected)
    assert len(warehouse.read("t").inputFiles()) == 1
    warehouse.commit(replace("t", snapshot_df.limit(0)))
    assert warehouse.read("t").isEmpty()
    assert_same_rows(snapshot_df, expected)


def test_upsert_rewrites_only_affected_buckets(spark, tmp_path):
    def make_uploads_df(count, size):
        return spark.range(count).selectExpr(
            "string(id) AS file_path", "'tag' AS etag", f"{size}L AS size_bytes"
        )

    warehouse = Warehouse(spark, tmp_path)
    warehouse.commit(append("uploads", make_uploads_df(100, 1)))
    files_before = set(warehouse.read("uploads").inputFiles())
    for size in (2, 3):
        warehouse.commit(
            upsert("uploads", make_uploads_df(1, size), ["file_path", "etag"])
        )
    uploads_df = warehouse.read("uploads")
    assert (
        len(files_before) == 8 and len(files_before - set(uploads_df.inputFiles())) == 1
    )
    # The Parquet files hold exactly the current table state, with no hidden rows or merge-on-read.
    parquet_df = spark.read.parquet(*uploads_df.inputFiles())
    assert parquet_df.columns == uploads_df.columns and "Join" not in executed_plan(
        uploads_df
    )
    assert_same_rows(parquet_df.groupBy("size_bytes").count(), [(1, 99), (3, 1)])

    warehouse.rebucket(3)
    warehouse.commit(delete("uploads", make_uploads_df(2, 0).select("file_path")))
    assert (
        len(warehouse.read("uploads").inputFiles()) == 3
        and warehouse.read("uploads").count() == 98
    )


def test_delete_rewrites_and_splits_only_affected_batch(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    first_batch_files, second_batch_files = (
        set(
            warehouse.commit(
                append("quarantine", spark.range(*id_range).toDF("file_id"))
            )
            .rows("quarantine")
            .inputFiles()
        )
        for id_range in ((0, 100), (100, 200))
    )
    warehouse.commit(delete("quarantine", spark.range(100, 101).toDF("file_id")))
    files_after_split = set(warehouse.read("quarantine").inputFiles())
    assert (
        first_batch_files <= files_after_split
        and not second_batch_files & files_after_split
    )
    warehouse.commit(
        delete("quarantine", spark.range(101, 102).selectExpr("int(id) AS file_id"))
    )
    assert len(files_after_split - set(warehouse.read("quarantine").inputFiles())) == 1
    assert warehouse.read("quarantine").count() == 198


def test_compacting_recent_batches_does_not_rewrite_older_batches(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    first_batch_files, *_ = [
        warehouse.commit(append("t", make_key_value_df(spark, (key, "a"))))
        .rows("t")
        .inputFiles()
        for key in range(4)
    ]
    warehouse.compact("t", after=1)
    files = warehouse.read("t").inputFiles()
    assert (
        len(files) == 2
        and set(first_batch_files) < set(files)
        and warehouse.read("t").count() == 4
    )


def test_failed_commit_is_not_visible_in_any_table(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    changes = append("a", make_key_value_df(spark, (1, "a"))), append(
        "b", make_key_value_df(spark, (1, "b"))
    )
    warehouse.commit(*changes)
    with pytest.raises(SimulatedCrash):
        FailingWarehouse(warehouse, "b").commit(*changes)
    warehouse.refresh()
    assert len(list((tmp_path / "a").iterdir())) == 2
    assert warehouse.read("a").count() == warehouse.read("b").count() == 1


def test_conflicting_commit_raises_and_leaves_table_unchanged(spark, tmp_path):
    first_writer = Warehouse(spark, tmp_path)
    second_writer = Warehouse(spark, tmp_path)
    first_writer.commit(append("t", make_key_value_df(spark, (1, "first"))))
    with pytest.raises(ConcurrentWriteError):
        second_writer.commit(append("t", make_key_value_df(spark, (2, "second"))))
    assert_same_rows(Warehouse(spark, tmp_path).read("t"), [(1, "first")])


def test_concurrent_file_creation_succeeds_for_exactly_one_writer(spark, tmp_path):
    barrier = Barrier(2)

    def create_file(trial, writer):
        barrier.wait()
        filesystem.create_text_file(spark, f"{tmp_path}/a b%20/{trial}", writer)

    with ThreadPoolExecutor(2) as pool:
        for trial in range(200):
            futures = {
                writer: pool.submit(create_file, trial, writer) for writer in "ab"
            }
            successful_writers = [
                writer
                for writer, future in futures.items()
                if not isinstance(future.exception(), FileExistsError)
            ]
            assert successful_writers == [
                (tmp_path / "a b%20" / str(trial)).read_text()
            ]
    assert len(snapshot_files(tmp_path)) == 200


def test_concurrent_jobs_both_commit_with_retry_on_conflict(spark, tmp_path):
    barrier, attempts = Barrier(2), []

    def append_row(key):
        warehouse = Warehouse(spark, tmp_path)
        attempts.append(key)
        if attempts.count(key) == 1:
            barrier.wait()
        warehouse.commit(append("t", make_key_value_df(spark, (key, "kept"))))

    with ThreadPoolExecutor(2) as pool:
        list(pool.map(lambda key: retry_on_conflict(lambda: append_row(key)), (1, 2)))
    assert len(attempts) == 3
    assert_same_rows(Warehouse(spark, tmp_path).read("t"), [(1, "kept"), (2, "kept")])


def test_warns_when_filesystem_lacks_exclusive_create():
    with pytest.warns(UserWarning, match="cannot keep two writers apart"):
        filesystem.warn_unless_exclusive("s3a://made-up-bucket/warehouse")


def test_reopened_warehouse_finds_latest_commit(spark, tmp_path):
    for batch_id in range(18):
        warehouse = Warehouse(spark, tmp_path)
        assert warehouse.version == batch_id
        assert not warehouse.has_committed(MicroBatch("stream", batch_id))
        warehouse.commit(micro_batch=MicroBatch("stream", batch_id))
    assert Warehouse(spark, tmp_path).has_committed(MicroBatch("stream", 3))
    assert not Warehouse(spark, tmp_path).has_committed(MicroBatch("another stream", 3))


def test_source_data_is_not_copied_or_modified(spark, tmp_path, awkward_dir):
    files_before = snapshot_files(Path(awkward_dir))
    warehouse = Warehouse.starting_from(spark, awkward_dir, ["file_registry"], tmp_path)
    assert list(tmp_path.rglob("*.parquet")) == []
    registry_df = warehouse.read("file_registry")
    warehouse.commit(delete("file_registry", registry_df.filter("id = 1").select("id")))
    reopened = Warehouse.starting_from(spark, awkward_dir, ["file_registry"], tmp_path)
    assert reopened.read("file_registry").count() == registry_df.count() - 1
    assert snapshot_files(Path(awkward_dir)) == files_before


def test_upsert_updates_rows_inherited_from_source_warehouse(spark, tmp_path):
    first = Warehouse(spark, tmp_path / "first")
    for value in "abc":
        first.commit(
            upsert("t", make_key_value_df(spark, (1, value), (2, value)), ["key"])
        )
    second = Warehouse.starting_from(spark, first.location, ["t"])
    second.commit(upsert("t", make_key_value_df(spark, (1, "d")), ["key"]))
    third = Warehouse.starting_from(spark, second.location, ["t"])
    third.commit(upsert("t", make_key_value_df(spark, (1, "e")), ["key"]))
    for warehouse, value in ((first, "c"), (second, "d"), (third, "e")):
        assert_same_rows(
            Warehouse(spark, warehouse.location).read("t"), [(1, value), (2, "c")]
        )


def test_scratch_directory_uses_checkpoint_dir_and_deletes_only_its_own_files(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    assert get_scratch_root(spark) == str(checkpoint_dir)
    retained_df = ScratchDirectory(spark).store(spark.range(3))
    entries_before = set(checkpoint_dir.iterdir())
    with ScratchDirectory(spark) as scratch:
        assert scratch.store(spark.range(5)).count() == 5
        assert len(set(checkpoint_dir.iterdir()) - entries_before) == 1
    assert set(checkpoint_dir.iterdir()) == entries_before
    assert retained_df.count() == 3
