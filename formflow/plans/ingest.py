"""Ingest job: skip already loaded content, parse the rest, then register, stage and archive each file.

Checks that depend on other files or tables run first, using only paths and hashes. File content is then fetched and
parsed in the partition that holds the result of those checks, so neither raw bytes nor payloads are shuffled.

Each run is a single commit, so a file's registry row, staging rows and archived original are written atomically.
The intake log records the outcome for every path and content hash, which makes reruns, restarts and
replayed micro-batches idempotent.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formflow.functions.files import content_hash
from formflow.operators.joins import broadcast_if_small, skew_safe_join
from formflow.operators.ordering import with_row_number
from formflow.plans.inbox_index import list_changed_objects, with_hashes
from formflow.plans.originals import hash_and_copy_objects
from formflow.plans.parsing import allocate_ids, parse_objects, build_staging_changes
from formflow.schemas import PROCESSING, SUCCESS
from formflow.sources.inbox import (
    LISTING_COLUMNS,
    with_object_metadata,
    with_path_metadata,
    fetch_objects,
    list_inbox,
)
from formflow.sources.tables import read_table, max_inline_file_bytes
from formflow.storage.scratch import ScratchDirectory
from formflow.storage.warehouse import (
    TableChange,
    Commit,
    JobCheckpoint,
    Warehouse,
    append,
)

REGISTERED, DUPLICATE = "registered", "duplicate"
IS_ARCHIVED = f"outcome IN ('{REGISTERED}', '{DUPLICATE}')"
UPLOAD_KEY = ["file_path", "hash"]

# Adds the ``content`` column to materialized upload metadata.
Fetcher = Callable[[DataFrame], DataFrame]


def ingest_folder(
    spark: SparkSession,
    inbox: str,
    warehouse: str,
    archive: str | None = None,
    route: str | None = None,
) -> DataFrame:
    """Recursively ingest the ``inbox`` folder and return the outcome of each object processed in this run.

    If ``route`` is 'workbook' or 'csv', objects of any other type are left for another run.
    """
    target_warehouse = Warehouse(spark, warehouse, archive)
    if route:
        commit = ingest_listed(
            target_warehouse,
            inbox,
            with_path_metadata(list_inbox(spark, inbox)).filter(
                F.col("route") == route
            ),
        )
    else:
        commit = ingest_changes(target_warehouse, inbox)
    return commit.rows("intake_log").select(
        "file_path",
        "file_name",
        "hash",
        "outcome",
        "file_id",
        "file_events",
        "energy",
        "staged_rows",
    )


def ingest_changes(
    warehouse: Warehouse,
    inbox: str,
    skip_copies: bool = False,
    arrivals: DataFrame | None = None,
) -> Commit:
    """Incrementally ingest inbox changes since the last poll. No table is read if nothing has changed."""
    with ScratchDirectory(warehouse.spark) as scratch:
        listing, checkpoints = list_changed_objects(warehouse, inbox, scratch, arrivals)
        if listing is None:
            return warehouse.commit(*checkpoints)
        return ingest_listed(warehouse, inbox, listing, skip_copies, *checkpoints)


def ingest_listed(
    warehouse: Warehouse,
    inbox: str,
    listing: DataFrame,
    skip_copies: bool = False,
    *extra_changes: TableChange | JobCheckpoint,
) -> Commit:
    """Ingest the objects in a folder listing. Known objects with unchanged size and modification time are not fetched.

    Content is a duplicate if it was previously loaded successfully, so a failed file can be resubmitted.
    With ``skip_copies``, later copies of content that is still being processed are also duplicates.
    """
    with ScratchDirectory(warehouse.spark) as scratch:
        hashed, index_changes = with_hashes(warehouse, inbox, listing, scratch)
        return ingest_uploads(
            warehouse,
            hashed,
            partial(fetch_unchanged, inbox=inbox),
            skip_copies,
            *index_changes,
            *extra_changes,
        )


def ingest_objects(
    warehouse: Warehouse, objects: DataFrame, skip_copies: bool = False
) -> Commit:
    """Ingest a table with the columns ``file_path`` (unique), ``modified_at`` and ``content``.

    A table has no lookup by path, so the classified upload metadata is broadcast-joined to its scan. If the
    metadata is too large to broadcast, the content is shuffled once, on the unique path.
    """

    def fetch_content(classified: DataFrame) -> DataFrame:
        return objects.select("file_path", "content").join(
            broadcast_if_small(classified), "file_path"
        )

    with ScratchDirectory(warehouse.spark) as scratch:
        hashed = scratch.store(
            with_object_metadata(objects).select(*LISTING_COLUMNS, "hash")
        )
        return ingest_uploads(warehouse, hashed, fetch_content, skip_copies)


def ingest_uploads(
    warehouse: Warehouse,
    hashed: DataFrame,
    fetch_content: Fetcher,
    skip_copies: bool,
    *extra_changes: TableChange | JobCheckpoint,
) -> Commit:
    """Ingest the objects in a materialized, hashed listing that are not yet in the intake log."""
    with ScratchDirectory(warehouse.spark) as scratch:
        is_large = f"size_bytes > {max_inline_file_bytes(warehouse.spark)}"
        intake_log = warehouse.read("intake_log", touching=hashed.select(*UPLOAD_KEY))
        new_uploads, new_count, large_count = scratch.store_counting(
            hashed.join(intake_log, UPLOAD_KEY, "left_anti"), "true", is_large
        )
        if not new_count:
            return warehouse.commit(*extra_changes)
        enriched = with_path_metadata(
            with_loaded_flag(
                warehouse, new_uploads.select(*LISTING_COLUMNS, "hash"), skip_copies
            )
        )
        # IDs must increase in submission order.
        order_columns = ["modified_at", "file_path"]
        classified = with_row_number(
            _with_duplicate_flag(enriched, skip_copies),
            order_columns,
            store=scratch.store,
        )
        files, items = parse_objects(
            fetch_content(classified), ~F.col("loaded"), scratch
        )
        outcome_expr = f"if(loaded, '{DUPLICATE}', coalesce(problem, if(is_copy, '{DUPLICATE}', '{REGISTERED}'))) AS outcome"
        files = files.selectExpr("*", outcome_expr)
        if large_count:
            archived = archive_large_objects(
                warehouse, files.filter(IS_ARCHIVED), scratch
            )
            files = files.filter(f"NOT {IS_ARCHIVED}").unionByName(archived)
        return warehouse.commit(
            *extra_changes, *_build_ingest_changes(warehouse, files, items, scratch)
        )


def fetch_unchanged(uploads: DataFrame, inbox: str) -> DataFrame:
    """Add the ``content`` column. Objects whose ``hash`` has changed are skipped; the next run treats them as new.

    Large objects, which only get a ``location``, are verified by ``archive_large_objects`` instead.
    """
    return fetch_objects(uploads, inbox).filter(
        F.isnotnull("location") | (content_hash("content") == F.col("hash"))
    )


def archive_large_objects(
    warehouse: Warehouse, objects: DataFrame, scratch: ScratchDirectory
) -> DataFrame:
    """Copy large objects to the archive and update their ``location``, dropping any whose hash has changed."""
    copies = broadcast_if_small(
        scratch.store(
            hash_and_copy_objects(objects, f"{warehouse.archive_location}/originals")
        )
    )
    unchanged = (
        objects.hint("merge")
        .join(copies, "location", "left")
        .filter("location IS NULL OR found_hash = hash")
    )
    return unchanged.withColumn("location", F.col("copy")).select(*objects.columns)


def with_loaded_flag(
    warehouse: Warehouse, uploads: DataFrame, include_processing: bool = False
) -> DataFrame:
    """Add ``loaded``: whether the ``hash`` matches a file with status Success or, optionally, Processing."""
    status_filter = f"file_events = '{SUCCESS}'"
    if include_processing:
        # Only files ingested here have a path. Imported rows stuck in Processing must not block new uploads.
        status_filter += f" OR file_events = '{PROCESSING}' AND file_path IS NOT NULL"
    loaded_files = warehouse.read(
        "file_registry", touching=uploads.select("hash")
    ).filter(status_filter)
    loaded_hashes = loaded_files.selectExpr("hash", "true AS loaded").distinct()
    return skew_safe_join(uploads, loaded_hashes, "hash", "left").fillna(
        False, "loaded"
    )


def get_rejections(files: DataFrame) -> DataFrame:
    """Return a rejection row for each unusable file (with ``sheet_index`` 0) and each empty sheet of a usable file."""
    unusable_files = files.filter("problem IS NOT NULL")
    empty_sheets = (
        files.filter("problem IS NULL")
        .selectExpr(*UPLOAD_KEY, "inline(sheets)")
        .filter("item_count = 0")
    )
    return empty_sheets.selectExpr(
        *UPLOAD_KEY, "sheet_index", "sheet_name", "'empty_sheet' AS reason"
    ).union(unusable_files.selectExpr(*UPLOAD_KEY, "0", "string(NULL)", "problem"))


def reject_unusable(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Record the inbox objects and sheets that cannot be staged, with the reason, regardless of registry status."""
    warehouse = Warehouse.starting_from(spark, data_dir, [], warehouse_dir)
    with ScratchDirectory(spark) as scratch:
        parsed = parse_objects(
            with_object_metadata(read_table(spark, data_dir, "inbox_objects")),
            F.lit(True),
            scratch,
        )
        return (
            warehouse.commit(append("rejects", get_rejections(parsed.files)))
            .rows("rejects")
            .drop("hash")
        )


def _with_duplicate_flag(uploads: DataFrame, skip_copies: bool) -> DataFrame:
    """Add ``is_copy``: whether an earlier upload has the same content hash and parser route."""
    if not skip_copies:
        return uploads.withColumn("is_copy", F.lit(False))
    first_uploads = uploads.groupBy("hash", "route").agg(
        F.expr("min(struct(modified_at, file_path)).file_path AS first_path")
    )
    joined = skew_safe_join(uploads, first_uploads, ["hash", "route"])
    return joined.selectExpr(
        "* EXCEPT (first_path)", "file_path <> first_path AS is_copy"
    )


def _build_ingest_changes(
    warehouse: Warehouse,
    files: DataFrame,
    items: DataFrame | None,
    scratch: ScratchDirectory,
) -> list:
    """Build the changes for each table by filtering ``files`` on their outcome."""
    is_registered = f"outcome = '{REGISTERED}'"
    id_allocation = allocate_ids(warehouse, files.filter(is_registered))
    registry_exprs = {
        "file_id": f"{id_allocation.file_id}L + position",
        "file_events": f"'{PROCESSING}'",
        "energy": "energy",
        "staged_rows": "bigint(size(array_remove(sheets.item_count, 0L)))",
        "item_count": "aggregate(sheets.item_count, 0L, (total, count) -> total + count)",
    }
    files = files.withColumns(
        {
            name: F.expr(f"if({is_registered}, {expr}, NULL)")
            for name, expr in registry_exprs.items()
        }
    )
    return [
        append(
            "file_registry",
            files.filter(is_registered).withColumnRenamed("file_id", "id"),
        ),
        *build_staging_changes(
            files.filter(is_registered), items, id_allocation, scratch
        ),
        append(
            "archive", files.filter(IS_ARCHIVED).selectExpr("*", "outcome AS reason")
        ),
        append("rejects", get_rejections(files.filter(f"outcome <> '{DUPLICATE}'"))),
        append("intake_log", files),
        id_allocation.progress(warehouse, new_files=True),
    ]
