"""Tests for file listing and change detection in very large inboxes."""

import os
from bisect import bisect_right
from datetime import UTC, datetime

import pytest

from formflow.plans.inbox_index import list_changed_objects
from formflow.plans.ingest import ingest_changes
from formflow.sources import inbox, stores
from formflow.sources.arrivals import InboxReader, watch_inbox
from formflow.sources.stores import (
    S3Store,
    FileEntry,
    FileSystemStore,
    ListingPartition,
)
from formflow.storage.scratch import ScratchDirectory
from formflow.storage.warehouse import Warehouse
from formflow.streaming.inbox import stream_ingest
from tests.support.compare import assert_same_rows
from tests.support.plans import recorded_reads
from tests.support.tables import START_TIME, inbox_rows, write_files


def fake_bucket(count, key_at):
    """Return a fake S3 store with ``count`` sorted keys, generated lazily rather than held in memory."""

    class FakeS3Client:
        def list_objects_v2(
            self, Bucket, Prefix, MaxKeys, StartAfter="", ContinuationToken=None
        ):
            start = int(
                ContinuationToken
                or bisect_right(
                    range(count), StartAfter, key=lambda i: Prefix + key_at(i)
                )
            )
            end = min(start + MaxKeys, count)
            modified_at = datetime(2025, 2, 1, tzinfo=UTC)
            page = [
                {"Key": Prefix + key_at(i), "Size": i, "LastModified": modified_at}
                for i in range(start, end)
            ]
            return {
                "Contents": page,
                "IsTruncated": end < count,
                "NextContinuationToken": str(end),
            }

    return S3Store(FakeS3Client, "made-up-bucket", "inbox/")


def iter_walk_results(store, budget):
    pending = [ListingPartition()]
    while pending:
        results = list(store.walk(pending.pop(), budget))
        pending += [
            partition
            for partition in results
            if isinstance(partition, ListingPartition)
        ]
        yield [entry.file_path for entry in results if isinstance(entry, FileEntry)]


def test_lists_million_keys_under_one_prefix_in_bounded_partitions(spark):
    bucket = fake_bucket(1_000_000, "NB{:06}_Gas_2024.xlsx".format)
    sizes = list(map(len, iter_walk_results(bucket, inbox.MAX_ENTRIES_PER_WALK)))
    assert sum(sizes) == 1_000_000 and max(sizes) == inbox.MAX_ENTRIES_PER_WALK
    with ScratchDirectory(spark) as scratch:
        counts_df = inbox.list_store(spark, bucket, scratch).selectExpr(
            "count(*)", "count(DISTINCT size_bytes)"
        )
        assert counts_df.first() == (1_000_000, 1_000_000)


def test_key_ranges_cover_each_key_exactly_once(monkeypatch):
    monkeypatch.setattr(stores, "PAGE", 2)
    alphabet = ["", " ", "/", "0", "5", "9", "A", "Z", "a", "ü", "\N{GRINNING FACE}"]
    keys = sorted({a + b + c for a in alphabet[1:] for b in alphabet for c in alphabet})
    for budget in (1, 7, 100):
        listed = [
            key
            for walk in iter_walk_results(
                fake_bucket(len(keys), keys.__getitem__), budget
            )
            for key in walk
        ]
        assert sorted(listed) == [key for key in keys if not key.endswith("/")]


def test_listing_partitions_large_and_nested_directories(tmp_path, monkeypatch):
    monkeypatch.setattr(stores, "_CROWDED_FOLDER", 50)
    paths = [f"hot/{i}" for i in range(400)] + [f"{i}/a/b" for i in range(30)]
    store = FileSystemStore(
        f"file:{write_files(tmp_path, inbox_rows(dict.fromkeys(paths, b'')))}"
    )
    listed = list(iter_walk_results(store, budget=10))
    assert (
        sorted(path for walk in listed for path in walk) == sorted(paths)
        and max(map(len, listed)) < 50
    )

    reader = InboxReader(FileSystemStore(f"{store.root}/hot"), tasks=4)
    partitions = reader.partitions(reader.initialOffset(), reader.latestOffset())
    assert not any(
        entries for _, _, entries, _ in (partition.value for partition in partitions)
    )
    assert (
        sum(len(batch) for partition in partitions for batch in reader.read(partition))
        == 400
    )


def test_stream_distributes_large_bucket_across_tasks():
    reader = InboxReader(fake_bucket(100_000, "{:05}".format), tasks=8)
    partitions = reader.partitions(reader.initialOffset(), reader.latestOffset())
    sizes = [sum(map(len, reader.read(partition))) for partition in partitions]
    assert len(sizes) == 8 and sum(sizes) == 100_000 and max(sizes) < 30_000


def test_each_batch_contains_files_written_since_last_offset(spark, tmp_path):
    batches = []
    for files in ({"a": b"1", "b/c": b"2"}, {}, {"a": b"3", "_d": b""}):
        stream = (
            watch_inbox(spark, write_files(tmp_path / "inbox", inbox_rows(files)))
            .dropna()
            .writeStream
        )
        stream = stream.foreachBatch(
            lambda df, _: batches.append({row.file_path for row in df.collect()})
        )
        stream.trigger(availableNow=True).start(
            checkpointLocation=str(tmp_path / "offsets")
        ).awaitTermination()
    assert batches == [{"a", "b/c"}, set(), {"a", "_d"}]


@pytest.mark.parametrize(
    "look", [ingest_changes, lambda *args: stream_ingest(*args).awaitTermination()]
)
def test_idle_poll_reads_no_tables_and_late_files_are_ingested(spark, tmp_path, look):
    write_files(tmp_path / "prepared", [("late.csv", START_TIME, b"a\n1")])
    folder = write_files(
        tmp_path / "inbox", inbox_rows({f"{i}.txt": b"1" for i in range(600)})
    )
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    look(warehouse, folder)
    with recorded_reads() as folders:
        look(warehouse, folder)
    assert not folders and warehouse.version == 1

    # Moving a directory does not update the timestamps of its files.
    os.rename(tmp_path / "prepared", tmp_path / "inbox" / "moved")
    write_files(tmp_path / "inbox", [("7.txt", START_TIME, b"corrected")])
    with ScratchDirectory(spark) as scratch:
        assert 2 <= list_changed_objects(warehouse, folder, scratch)[0].count() < 20
    look(warehouse, folder)
    assert_same_rows(
        warehouse.read("intake_log", after=1).select("file_path"),
        [("moved/late.csv",), ("7.txt",)],
    )
