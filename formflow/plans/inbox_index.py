"""Index the inbox so that unchanged objects require neither a download nor a join.

The index caches each object's hash by path, size and modification time. The commit file stores a digest of the full
listing for each path shard. A poll that finds matching digests and no new arrivals does not read any table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formflow.sources.arrivals import NUM_SHARDS, now_micros, read_arrivals, shard_id
from formflow.sources.inbox import (
    LISTING_COLUMNS,
    fetch_objects,
    fetched_content_hash,
    resolve_inbox_root,
    list_inbox,
)
from formflow.storage.scratch import ScratchDirectory
from formflow.storage.warehouse import TableChange, JobCheckpoint, Warehouse, append

TABLE = "inbox_index"

_LAST_POLL = "last_poll_no"


def list_changed_objects(
    warehouse: Warehouse,
    inbox: str,
    scratch: ScratchDirectory,
    arrivals: DataFrame | None = None,
) -> tuple[DataFrame | None, list[JobCheckpoint]]:
    """Return the objects that may have changed since the last poll (or None) and the checkpoints to commit on ingest.

    Streaming callers pass their micro-batch as ``arrivals``; otherwise arrivals are read from the inbox.
    """
    spark, poll_time = warehouse.spark, now_micros()
    checkpoint_name = f"listing of {resolve_inbox_root(spark, inbox)}"
    last_poll_time, previous_digests = warehouse.progress(
        checkpoint_name, (None, [0] * NUM_SHARDS)
    )
    arrivals = (
        scratch.store(arrivals)
        if arrivals
        else read_arrivals(spark, inbox, last_poll_time, poll_time, scratch)
    )
    shard_stats = arrivals.groupBy("shard").agg(
        F.bit_xor("digest"),
        F.expr("bit_xor(if(file_path IS NULL, digest, 0))"),
        F.count("file_path"),
    )
    digests = [0] * NUM_SHARDS
    mismatched_shards = []
    arrival_count = 0
    for shard, digest, older_files_digest, count in shard_stats.collect():
        digests[shard], arrival_count = digest, arrival_count + count
        mismatched_shards += (
            [] if older_files_digest in (0, previous_digests[shard]) else [shard]
        )

    listing = arrivals.filter(
        F.isnotnull("file_path") & ~F.col("shard").isin(mismatched_shards)
    ).select(*LISTING_COLUMNS)
    if mismatched_shards:
        listing = listing.union(
            list_inbox(spark, inbox, scratch).filter(
                shard_id("file_path").isin(mismatched_shards)
            )
        )
    return listing if arrival_count or mismatched_shards else None, (
        []
        if digests == previous_digests
        else [JobCheckpoint(checkpoint_name, [poll_time, digests])]
    )


def with_hashes(
    warehouse: Warehouse, inbox: str, listing: DataFrame, scratch: ScratchDirectory
) -> tuple[DataFrame, list[TableChange | JobCheckpoint]]:
    """Return the materialized listing with a ``hash`` column, and the index changes to commit to cache those hashes.

    New objects are indexed under the next ``poll_no``. A poll that finds none does not increment it.
    """
    listing = listing.select(*LISTING_COLUMNS)
    with_cached_hashes = listing.join(
        warehouse.read(TABLE, touching=listing.select("file_path")),
        LISTING_COLUMNS,
        "left",
    )
    fetched = fetch_objects(
        with_cached_hashes, inbox, only=F.isnull("hash"), hash_large=True
    )
    hashed = fetched.select(
        *LISTING_COLUMNS,
        F.coalesce("hash", fetched_content_hash()).alias("hash"),
        "poll_no",
    )
    hashed, new_count = scratch.store_counting(hashed, "poll_no IS NULL")
    poll_no = warehouse.progress(_LAST_POLL, 0) + 1
    new_entries = hashed.filter("poll_no IS NULL").withColumn("poll_no", F.lit(poll_no))
    return hashed, (
        [append(TABLE, new_entries), JobCheckpoint(_LAST_POLL, poll_no)]
        if new_count
        else []
    )
