"""Incrementally update the current switching figures, handling late and duplicate submissions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from formflow.operators.figures import get_current_figures
from formflow.operators.forms import SWITCHING
from formflow.plans.current_balance import merge_figures
from formflow.sources.staging import read_registry_for_batch
from formflow.storage.scratch import ScratchDirectory
from formflow.storage.warehouse import Commit, MicroBatch, Warehouse
from formflow.streaming.batches import skip_replayed_batches, start, watch_table

TABLE = "current_switching"


def merge_switching(
    warehouse: Warehouse, facts: DataFrame, micro_batch: MicroBatch | None = None
) -> Commit:
    """Merge a batch of switching facts. The target table is the only state, so batch order does not affect the result."""
    with ScratchDirectory(warehouse.spark) as scratch:
        files = read_registry_for_batch(
            warehouse,
            scratch.store(facts.select("file_data_id").distinct()),
            "file_data_id",
        )
        return merge_figures(
            warehouse, TABLE, get_current_figures(facts, files), micro_batch=micro_batch
        )


def stream_switching(
    warehouse: Warehouse, facts_folder: str, interval: str | None = None
) -> StreamingQuery:
    """Start a streaming query that merges switching facts from incoming Parquet files."""
    facts = watch_table(warehouse, facts_folder, SWITCHING.table)
    return start(
        warehouse, TABLE, facts, skip_replayed_batches(merge_switching), interval
    )
