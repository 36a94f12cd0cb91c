"""Run a warehouse job on each micro-batch of a stream."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from formflow.schemas import TABLE_SCHEMAS
from formflow.storage.reruns import retry_on_conflict
from formflow.storage.warehouse import MicroBatch, Warehouse

BatchJob = Callable[[Warehouse, DataFrame, MicroBatch], object]


def watch_table(warehouse: Warehouse, input_dir: str, table: str) -> DataFrame:
    """Stream the Parquet files that arrive under ``input_dir``, using the declared schema of ``table``."""
    reader = warehouse.spark.readStream.schema(TABLE_SCHEMAS[table]).option(
        "recursiveFileLookup", True
    )
    return reader.parquet(str(input_dir))


def skip_replayed_batches(job: BatchJob) -> BatchJob:
    """Wrap a job to skip a replayed micro-batch that was committed just before the stream failed."""

    def wrapper(
        warehouse: Warehouse, batch_df: DataFrame, micro_batch: MicroBatch
    ) -> None:
        if warehouse.has_committed(micro_batch):
            # Force evaluation, since Spark only saves streaming state when the batch is computed.
            batch_df.write.save(format="noop", mode="append")
        else:
            job(warehouse, batch_df, micro_batch)

    return wrapper


def start(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    job: BatchJob,
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start the streaming query, or resume it from the checkpoint stored under ``name`` in the warehouse.

    With a trigger ``interval`` such as '10 seconds', the query runs until stopped. Otherwise it processes the
    available data and terminates. A micro-batch that hits a write conflict is retried against the latest state.
    """

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        stream_id = warehouse.spark.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )

        def refresh_and_run() -> None:
            warehouse.refresh()
            job(warehouse, batch_df, MicroBatch(stream_id or name, batch_id))

        retry_on_conflict(refresh_and_run)

    return (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{warehouse.location}/_streams/{name}")
        .trigger(
            **({"processingTime": interval} if interval else {"availableNow": True})
        )
        .foreachBatch(run_batch)
        .start()
    )
