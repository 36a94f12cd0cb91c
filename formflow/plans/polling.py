"""Poll the inbox: archive already loaded content, request ingestion of new paths, and ingest unprocessed uploads.

Uploads stay in the inbox. Each poll lists them all, but only fetches those with a new path, size or modification time.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formflow.plans import inbox_index
from formflow.plans.ingest import (
    DUPLICATE,
    IS_ARCHIVED,
    UPLOAD_KEY,
    fetch_unchanged,
    ingest_uploads,
    archive_large_objects,
    with_loaded_flag,
)
from formflow.sources.inbox import with_path_metadata, list_inbox
from formflow.storage.scratch import ScratchDirectory
from formflow.storage.warehouse import (
    TableChange,
    Commit,
    JobCheckpoint,
    Warehouse,
    append,
    replace,
    upsert,
)

_LAST_POLL = "last_poll"


def poll(warehouse: Warehouse, inbox: str, keep_listing: bool = False) -> DataFrame:
    """Poll the inbox once and return the ``action`` taken for each ``file_path`` and ``hash``.

    Successfully loaded content is archived. Other paths are marked 'wait' if they are already in the cursor, and
    are otherwise batched into a single 'ingest' request. The cursor only advances when a request is created.
    ``keep_listing`` also appends the listing to ``inbox_listings``, for the arrival and dwell time reports.
    If neither the listing digest nor the warehouse has changed, the previous result is reused without any joins.
    """
    return _poll(warehouse, inbox, keep_listing).select("file_path", "hash", "action")


def poll_and_ingest(
    warehouse: Warehouse, inbox: str, keep_listing: bool = False
) -> Commit:
    """Poll once and ingest every new (path, hash) pair, such as a corrected file at a path marked 'wait'.

    Unless ``keep_listing`` is set, only changed objects are looked up, and an idle poll does not read any table.
    """
    with ScratchDirectory(warehouse.spark) as scratch:
        if keep_listing:
            polled_objects = _poll(warehouse, inbox, keep_listing)
            return ingest_uploads(
                warehouse,
                polled_objects,
                partial(fetch_unchanged, inbox=inbox),
                skip_copies=False,
            )
        listing, checkpoints = inbox_index.list_changed_objects(
            warehouse, inbox, scratch
        )
        if listing is None:
            return warehouse.commit(*checkpoints)
        hashed, index_changes = inbox_index.with_hashes(
            warehouse, inbox, listing, scratch
        )
        poll_changes = (
            [append("inbox_cursor", hashed.filter("poll_no IS NULL")), *index_changes]
            if index_changes
            else []
        )
        return ingest_uploads(
            warehouse,
            hashed,
            partial(fetch_unchanged, inbox=inbox),
            False,
            *poll_changes,
            *checkpoints,
        )


def ingest_requested(warehouse: Warehouse, inbox: str) -> Commit:
    """Run only the ingest step of ``poll_and_ingest``, using the latest indexed version of each path."""
    latest_version = F.expr(
        "max_by(struct(size_bytes, modified_at, hash), poll_no) AS latest"
    )
    latest_objects = (
        warehouse.read(inbox_index.TABLE)
        .groupBy("file_path")
        .agg(latest_version)
        .select("file_path", "latest.*")
    )
    return ingest_uploads(
        warehouse,
        latest_objects,
        partial(fetch_unchanged, inbox=inbox),
        skip_copies=False,
    )


def resume_from_listings(warehouse: Warehouse, listings: DataFrame) -> Commit:
    """Reset the cursor to the paths from the latest poll in the listing history."""
    latest_poll_time = listings.agg(F.max("polled_at")).scalar()
    return warehouse.commit(
        replace(
            "inbox_cursor",
            listings.filter(F.col("polled_at") == latest_poll_time)
            .select("file_path")
            .distinct(),
        )
    )


def _poll(warehouse: Warehouse, inbox: str, keep_listing: bool) -> DataFrame:
    spark = warehouse.spark
    action_expr = "CASE WHEN loaded THEN 'archive' WHEN in_cursor THEN 'wait' ELSE 'ingest' END AS action"
    with ScratchDirectory(spark) as scratch:
        listing = list_inbox(spark, inbox, scratch)
        [digest] = listing.selectExpr("bit_xor(xxhash64(*))").first()
        if not keep_listing and warehouse.progress(_LAST_POLL) == [
            digest,
            warehouse.batch,
        ]:
            return warehouse.read(_LAST_POLL).replace("ingest", "wait", "action")

        hashed, changes = inbox_index.with_hashes(warehouse, inbox, listing, scratch)
        cursor = (
            warehouse.read("inbox_cursor")
            .selectExpr("file_path", "true AS in_cursor")
            .distinct()
        )
        actions = (
            with_loaded_flag(warehouse, hashed)
            .join(cursor, "file_path", "left")
            .selectExpr("*", action_expr)
        )
        actions, archive_count, ingest_count = scratch.store_counting(
            actions, "action = 'archive'", "action = 'ingest'"
        )
        changes += (
            _archive_duplicates(warehouse, inbox, actions.filter("loaded"), scratch)
            if archive_count
            else []
        )
        if ingest_count:
            request = actions.filter("action = 'ingest'").withColumn(
                "request_id", F.lit(warehouse.version + 1)
            )
            changes += [
                append("ingest_requests", request),
                replace("inbox_cursor", actions.filter("NOT loaded")),
            ]
        if keep_listing:
            listing = actions.selectExpr(
                "localtimestamp() AS polled_at",
                "file_path",
                "size_bytes",
                "hash AS etag",
            )
            changes.append(append("inbox_listings", listing))
        warehouse.commit(
            *changes,
            replace(_LAST_POLL, actions),
            JobCheckpoint(_LAST_POLL, [digest, warehouse.batch + 1]),
        )
    return warehouse.read(_LAST_POLL)


def _archive_duplicates(
    warehouse: Warehouse,
    inbox: str,
    loaded_objects: DataFrame,
    scratch: ScratchDirectory,
) -> list[TableChange]:
    """Build changes to archive materialized objects and log them as duplicates, unless already logged as archived."""
    archived = warehouse.read(
        "intake_log", touching=loaded_objects.select(*UPLOAD_KEY)
    ).filter(IS_ARCHIVED)
    fetched = fetch_unchanged(
        loaded_objects.join(archived, UPLOAD_KEY, "left_anti"), inbox
    )
    fetched, fetched_count, large_count = scratch.store_counting(
        fetched, "true", "location IS NOT NULL", wide=True
    )
    if not fetched_count:
        return []
    duplicates = with_path_metadata(
        archive_large_objects(warehouse, fetched, scratch) if large_count else fetched
    ).selectExpr(
        "* EXCEPT (energy)", f"'{DUPLICATE}' AS outcome", f"'{DUPLICATE}' AS reason"
    )
    return [append("archive", duplicates), upsert("intake_log", duplicates, UPLOAD_KEY)]
