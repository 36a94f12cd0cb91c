"""Incrementally transform staged sheets, keeping each file's load all-or-nothing across micro-batches.

There is no signal that a file's last sheet has arrived, so valid forms are loaded immediately. If an invalid
form arrives later, the commit that marks the file Failed also deletes its previously loaded facts.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from formflow.operators.forms import FORMS, LOAD_YEAR, Year, count_facts_by_file
from formflow.operators.joins import semi_join_batch
from formflow.plans.transform import (
    find_validation_errors,
    build_load_changes,
    build_outcome_report,
    materialize_sheets,
    read_layouts,
)
from formflow.schemas import PROCESSING, SUCCESS, WITHDRAWN
from formflow.sources.staging import (
    read_registry_for_batch,
    filter_sheets_by_name,
    with_file_metadata,
)
from formflow.storage.scratch import ScratchDirectory
from formflow.storage.statuses import get_latest_statuses
from formflow.storage.warehouse import Commit, MicroBatch, Warehouse, delete
from formflow.streaming.batches import skip_replayed_batches, start, watch_table


def transform_arrivals(
    warehouse: Warehouse,
    staged: DataFrame,
    micro_batch: MicroBatch | None = None,
    year: Year = LOAD_YEAR,
) -> Commit:
    """Load newly staged rows for files that are Processing, unregistered or partly processed by an earlier batch."""
    layouts = read_layouts(warehouse)
    is_eligible = f"outcome_so_far IS NOT NULL OR file_events IS NULL OR file_events = '{PROCESSING}'"
    with ScratchDirectory(warehouse.spark) as scratch:
        file_ids = scratch.store(
            filter_sheets_by_name(staged).select("file_id").distinct()
        )
        prior_statuses = get_latest_statuses(
            warehouse.read("file_status", touching=file_ids)
        ).filter(f"NOT reason <=> '{WITHDRAWN}'")
        prior_statuses = prior_statuses.selectExpr(
            "file_id", "file_events AS outcome_so_far"
        )
        files = with_file_metadata(
            file_ids, read_registry_for_batch(warehouse, file_ids), "left"
        ).join(prior_statuses, "file_id", "left")
        sheets = materialize_sheets(
            filter_sheets_by_name(staged).join(files.filter(is_eligible), "file_id"),
            scratch,
        )
        prior_errors = semi_join_batch(
            warehouse.read("quarantine", touching=file_ids), sheets, ["file_id"]
        )
        errors = scratch.store(
            find_validation_errors(sheets, layouts).unionByName(prior_errors)
        )
        changes = build_load_changes(warehouse, sheets, errors, layouts, year)

        previously_loaded_ids = (
            sheets.filter(f"outcome_so_far = '{SUCCESS}'").select("file_id").distinct()
        )
        rollback_ids, needs_rollback = scratch.store_counting(
            semi_join_batch(previously_loaded_ids, errors, ["file_id"]), "true"
        )
        changes += [
            delete(form.table, rollback_ids.toDF(form.file_column))
            for form in FORMS
            if needs_rollback
        ]
        return warehouse.commit(*changes, micro_batch=micro_batch)


def stream_transform(
    warehouse: Warehouse,
    staged_folder: str,
    interval: str | None = None,
    year: Year = LOAD_YEAR,
) -> StreamingQuery:
    """Start a streaming query that updates the fact tables and file statuses from staged Parquet files."""
    stream = watch_table(warehouse, staged_folder, "staged_sheets")
    return start(
        warehouse,
        "transform",
        stream,
        skip_replayed_batches(partial(transform_arrivals, year=year)),
        interval,
    )


def get_processed_files(warehouse: Warehouse) -> DataFrame:
    """Return each transformed file's latest status and its counts of fact rows visible to readers."""
    report = build_outcome_report(
        get_latest_statuses(warehouse.read("file_status")),
        count_facts_by_file(warehouse.read),
    )
    return report.select(
        "file_id", "file_events", "balance_rows", "switching_rows", "grid_rows"
    )
