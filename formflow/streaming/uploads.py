"""Emit one request per upload from a stream of inbox listings, including new content at an existing path."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from formflow.storage.scratch import ScratchDirectory
from formflow.storage.warehouse import Commit, MicroBatch, Warehouse, append, upsert
from formflow.streaming.batches import skip_replayed_batches, start, watch_table

UPLOAD_KEYS = ["file_path", "etag"]


def summarise_uploads(listings: DataFrame) -> DataFrame:
    """Aggregate first and last seen times per path and ETag. There is no watermark, so late rows are never dropped."""
    return listings.groupBy(*UPLOAD_KEYS).agg(
        F.expr("min(polled_at) AS first_seen"),
        F.expr("max(polled_at) AS last_seen"),
        F.expr("min_by(size_bytes, polled_at) AS size_bytes"),
    )


def announce_uploads(
    warehouse: Warehouse, seen: DataFrame, micro_batch: MicroBatch | None = None
) -> Commit:
    """Upsert the summaries into ``uploads`` and append those not yet requested to ``upload_requests``."""
    with ScratchDirectory(warehouse.spark) as scratch:
        seen = scratch.store(seen)
        existing_requests = warehouse.read(
            "upload_requests", touching=seen.select(*UPLOAD_KEYS)
        )
        return warehouse.commit(
            upsert("uploads", seen, UPLOAD_KEYS),
            append(
                "upload_requests",
                seen.join(existing_requests, UPLOAD_KEYS, "left_anti"),
            ),
            micro_batch=micro_batch,
        )


def stream_uploads(
    warehouse: Warehouse, listings_folder: str, interval: str | None = None
) -> StreamingQuery:
    """Start a streaming query that detects uploads from inbox listings arriving as Parquet files."""
    uploads = summarise_uploads(
        watch_table(warehouse, listings_folder, "inbox_listings")
    )
    return start(
        warehouse,
        "uploads",
        uploads,
        skip_replayed_batches(announce_uploads),
        interval,
        output_mode="update",
    )
