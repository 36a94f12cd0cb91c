"""Ingest uploaded files as they arrive in the inbox directory.

Each micro-batch contains the files that arrived since the last offset, and an empty one reads no tables. The intake
log makes micro-batches safe to replay, even if more files have arrived in the meantime.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from formflow.functions.files import extension, get_parser_type
from formflow.operators.forms import LOAD_YEAR, Year, count_facts_by_file
from formflow.plans.ingest import DUPLICATE, REGISTERED, ingest_changes
from formflow.plans.transform import load_files, build_outcome_report, transform_pending
from formflow.sources.arrivals import watch_inbox
from formflow.storage.warehouse import MicroBatch, Warehouse
from formflow.streaming.batches import start


def stream_ingest(
    warehouse: Warehouse, inbox: str, interval: str | None = None
) -> StreamingQuery:
    """Register, stage and archive the files that arrive under ``inbox``."""

    def ingest_batch(
        warehouse: Warehouse, arrivals_df: DataFrame, _: MicroBatch
    ) -> None:
        ingest_changes(warehouse, inbox, arrivals=arrivals_df)

    return start(
        warehouse, "ingest", watch_inbox(warehouse.spark, inbox), ingest_batch, interval
    )


def stream_load(
    warehouse: Warehouse,
    inbox: str,
    interval: str | None = None,
    strict: bool = False,
    year: Year = LOAD_YEAR,
) -> StreamingQuery:
    """Ingest arriving files and load them into the fact tables, deduplicating by file content.

    Each micro-batch transforms only the files it registered. The first micro-batch, and any that follows a failed
    attempt, instead scans the warehouse for all pending files.
    """
    is_caught_up = False

    def load_batch(warehouse: Warehouse, arrivals_df: DataFrame, _: MicroBatch) -> None:
        nonlocal is_caught_up
        needs_backlog_scan, is_caught_up = not is_caught_up, False
        commit = ingest_changes(
            warehouse, inbox, skip_copies=True, arrivals=arrivals_df
        )
        if needs_backlog_scan:
            transform_pending(warehouse, strict, year)
        elif commit.row_counts.get("file_registry"):
            load_files(
                warehouse,
                commit.rows("file_registry").withColumnRenamed("id", "file_id"),
                strict,
                year,
            )
        is_caught_up = True

    return start(
        warehouse, "load", watch_inbox(warehouse.spark, inbox), load_batch, interval
    )


def get_loaded_workbooks(warehouse: Warehouse) -> DataFrame:
    """Return each registered workbook with its fact row counts and the number of skipped duplicates."""
    workbooks_df = warehouse.read("intake_log").filter(
        get_parser_type(extension("file_name")) == "workbook"
    )
    duplicate_counts_df = (
        workbooks_df.filter(f"outcome = '{DUPLICATE}'")
        .groupBy("hash")
        .agg(F.expr("count(*) AS copies"))
    )
    loaded_df = build_outcome_report(
        workbooks_df.filter(f"outcome = '{REGISTERED}'"),
        count_facts_by_file(warehouse.read),
    )
    return loaded_df.join(duplicate_counts_df, "hash", "left").selectExpr(
        "hash",
        "file_path",
        "energy",
        "coalesce(copies, 0) AS skipped_copies",
        "balance_rows",
        "switching_rows",
        "grid_rows",
    )
