"""Long-running service: each cycle processes pending inbox uploads and delivers their facts to the destination.

Ingest, transform and delivery each resume from their last commit. A cycle therefore needs no other state,
completes any interrupted work, and processes only new data.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formflow.operators.forms import LOAD_YEAR, Year
from formflow.plans.delivery import Destination, publish_new
from formflow.plans.ingest import UPLOAD_KEY, ingest_changes
from formflow.plans.stored import with_fact_totals
from formflow.plans.transform import transform_pending
from formflow.storage.warehouse import Warehouse


class CycleReport(NamedTuple):
    """Counts for one cycle: uploads ingested, workbooks processed and rows delivered per table."""

    uploads: int
    workbooks: int
    delivered: dict[str, int]


def run_cycle(
    inbox: str,
    warehouse: Warehouse,
    destination: Destination,
    strict: bool = False,
    year: Year = LOAD_YEAR,
) -> CycleReport:
    """Ingest new uploads under ``inbox``, load the workbooks, and append their facts to the destination.

    Identical new workbooks all load if they arrive in the same cycle; in later cycles they count as duplicates.
    A corrected file at an existing path is a new upload, and the facts of its earlier version are kept.
    """
    warehouse.refresh()
    upload_count = ingest_changes(warehouse, inbox).row_counts.get("intake_log", 0)
    workbook_count = transform_pending(warehouse, strict, year).row_counts.get(
        "file_status", 0
    )
    return CycleReport(
        upload_count, workbook_count, publish_new(warehouse, destination)
    )


def summarise_delivered_uploads(
    warehouse: Warehouse, destination: Destination
) -> DataFrame:
    """Return the first-seen cycle, outcome and delivered fact totals for each path and content hash.

    Cycles that found no new objects are not counted.
    """
    first_seen = (
        warehouse.read("inbox_index")
        .groupBy(*UPLOAD_KEY)
        .agg(F.expr("min(poll_no) AS cycle_no"))
    )
    uploads = first_seen.join(
        warehouse.read("intake_log").select(*UPLOAD_KEY, "outcome", "file_id"),
        UPLOAD_KEY,
    )
    registered_uploads = with_fact_totals(
        uploads.filter("file_id IS NOT NULL"), destination.read
    )
    all_uploads = registered_uploads.unionByName(
        uploads.filter("file_id IS NULL"), allowMissingColumns=True
    )
    return all_uploads.fillna(0, ["balance_rows", "switching_rows", "grid_rows"]).drop(
        "file_id"
    )
