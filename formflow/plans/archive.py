"""Remove archived objects from the inbox.

Uploaded files are never deleted here. A table-based inbox is rewritten without the archived objects.
For a folder-based inbox, ``filter_archived_uploads`` lists the files that its owner can safely delete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formflow.functions.files import content_hash
from formflow.plans.ingest import UPLOAD_KEY, ingest_objects
from formflow.sources.tables import repartition_small_scan
from formflow.storage.scratch import ScratchDirectory
from formflow.storage.warehouse import Commit, Warehouse, delete


def filter_archived_uploads(warehouse: Warehouse, uploads: DataFrame) -> DataFrame:
    """Return the keys of uploads that match an archived object on both ``file_path`` and content ``hash``."""
    return uploads.select(*UPLOAD_KEY).join(
        warehouse.read("archive"), UPLOAD_KEY, "left_semi"
    )


def drain_inbox(warehouse: Warehouse) -> Commit:
    """Ingest the ``inbox_objects`` table, then delete its archived rows. Invalid objects remain in the inbox."""
    objects = warehouse.read("inbox_objects")
    ingest_commit = ingest_objects(
        warehouse, repartition_small_scan(objects, "file_path")
    )
    with ScratchDirectory(warehouse.spark) as scratch:
        archived = filter_archived_uploads(
            warehouse, objects.withColumn("hash", content_hash("content"))
        )
        warehouse.commit(
            delete("inbox_objects", scratch.store(archived.select("file_path")))
        )
    return ingest_commit


def archive_inbox(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Drain a working copy of the inbox and return the archive entries with their content size and hash."""
    warehouse = Warehouse.starting_from(
        spark, data_dir, ["inbox_objects", "file_registry"], warehouse_dir
    )
    drain_inbox(warehouse)
    size_bytes = F.expr("bigint(length(content)) AS size_bytes")
    return warehouse.read("archive").select(
        "file_path",
        "file_name",
        "reason",
        size_bytes,
        content_hash("content").alias("hash"),
    )
