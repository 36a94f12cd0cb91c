"""Build a Spark session tuned for these jobs. The jobs also run on any other session."""

from __future__ import annotations

import os
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

# Approximate bytes of file content per batch. A Python worker needs many times this in memory and does not release it.
FILE_BATCH_BYTES = 1 << 19

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # A single operator or blank template can heavily skew any table.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording the Python call site of every column expression costs more than planning the query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Workbooks expand to several times their size when decompressed.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    # The plans of a single micro-batch exceed the default of 100 entries.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Late uploads are never dropped, so streaming state is unbounded and must be kept on disk.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session on the cluster specified by ``spark-submit`` or ``settings``."""
    return (
        SparkSession.builder.appName("formflow")
        .config(map={**SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def build_local_session(
    cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local session tuned for many short jobs."""
    cores = cores or os.cpu_count()
    local_settings = {
        "spark.master": f"local[{cores}]",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        # With a shared class loader, generated code is compiled once instead of once per stream.
        "spark.sql.artifact.isolation.enabled": "false",
    }
    return build_session({**local_settings, **(settings or {})})


@contextmanager
def tuned(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark setting that does not affect query results.

    If overlapping contexts set the same value, only the first restores the original.
    """
    previous_value = spark.conf.get(name)
    if previous_value == value:
        yield
        return
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def use_small_arrow_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily reduce the Arrow batch size so Python workers do not receive thousands of whole files at once."""
    return tuned(
        spark, "spark.sql.execution.arrow.maxBytesPerBatch", str(FILE_BATCH_BYTES)
    )
