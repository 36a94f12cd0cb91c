"""Incrementally aggregate the number of staged files, sheets and bytes per day and energy type."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from formflow.operators.joins import filter_new_rows
from formflow.sources.staging import read_registry_for_batch, with_file_metadata
from formflow.storage.scratch import ScratchDirectory
from formflow.storage.warehouse import Commit, MicroBatch, Warehouse, append, replace
from formflow.streaming.batches import skip_replayed_batches, start, watch_table

TABLE = "daily_load_metrics"

_FILE_DAY_KEYS = ["load_day", "energy", "file_id"]
_COUNTER_COLUMNS = ["staged_rows", "csv_rows", "file_count", "payload_bytes"]


def add_to_daily_metrics(
    warehouse: Warehouse, staged: DataFrame, micro_batch: MicroBatch | None = None
) -> Commit:
    """Add staged rows to the totals for their creation date, however late they arrive.

    Distinct file counts are exact: ``daily_files`` tracks the files already counted for each day.
    """
    file_metrics_df = (
        staged.filter("time_created IS NOT NULL")
        .groupBy(F.expr("date(time_created) AS load_day"), "file_id")
        .agg(
            F.expr("count(*) AS staged_rows"),
            F.expr("count_if(sheet_name IS NULL) AS csv_rows"),
            F.expr("sum(octet_length(json_data)) AS payload_bytes"),
        )
    )
    with ScratchDirectory(warehouse.spark) as scratch:
        file_metrics_df = scratch.store(file_metrics_df)
        registry_df = read_registry_for_batch(warehouse, file_metrics_df).select(
            "id", "energy"
        )
        file_metrics_df = scratch.store(
            with_file_metadata(file_metrics_df, registry_df, "left").fillna(
                "unregistered", "energy"
            )
        )
        new_files_df = filter_new_rows(
            warehouse.read("daily_files"), file_metrics_df, _FILE_DAY_KEYS
        ).select(*_FILE_DAY_KEYS)
        totals_df = (
            warehouse.read(TABLE)
            .unionByName(file_metrics_df, allowMissingColumns=True)
            .unionByName(
                new_files_df.selectExpr("*", "1L AS file_count"),
                allowMissingColumns=True,
            )
            .groupBy("load_day", "energy")
            .agg(
                *(
                    F.expr(f"sum({counter}) AS {counter}")
                    for counter in _COUNTER_COLUMNS
                )
            )
        )
        return warehouse.commit(
            append("daily_files", new_files_df),
            replace(TABLE, totals_df),
            micro_batch=micro_batch,
        )


def stream_daily_metrics(
    warehouse: Warehouse, staged_folder: str, interval: str | None = None
) -> StreamingQuery:
    """Start a streaming query that updates the daily metrics from staged rows arriving as Parquet files."""
    staged_df = watch_table(warehouse, staged_folder, "staged_sheets")
    return start(
        warehouse,
        TABLE,
        staged_df,
        skip_replayed_batches(add_to_daily_metrics),
        interval,
    )
