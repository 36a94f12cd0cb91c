"""Materialize intermediate tables in the cluster's shared checkpoint directory, where they survive executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F

from formflow.storage import filesystem

# Spark reads thousands of rows from a row group at once. When a row can be megabytes, small row groups bound memory.
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 4 << 20,
    "parquet.page.size.row.check.max": 16,
}


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without one."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.match(r"local\b", context.master):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="formflow-"))
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared scratch root."""
    return f"{get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def folder_writer(rows: DataFrame, wide: bool = False) -> DataFrameWriter:
    """Return a writer that omits the ``_SUCCESS`` marker, for new directories that are only read once complete."""
    # By default, Parquet first checks a row group's size after 100 rows, however large those rows are.
    options = {
        "parquet.page.size.row.check.min": 1,
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": False,
    }
    return rows.write.options(**options, **_SMALL_ROW_GROUP_OPTIONS if wide else {})


def observe_counts(
    rows: DataFrame, *conditions: str
) -> tuple[DataFrame, Callable[[], list[int]]]:
    """Count the rows matching each condition without running an extra Spark job.

    Return the observed DataFrame and a function that retrieves the counts after it has been written.
    """
    observation = Observation()
    count_exprs = (
        F.expr(f"count_if({condition}) AS count{index}")
        for index, condition in enumerate(conditions)
    )
    return rows.observe(observation, *count_exprs), lambda: list(
        observation.get.values()
    )


class ScratchDirectory:
    """A private directory for one job's intermediate tables.

    As a context manager, it deletes the directory on exit. A job that returns a DataFrame backed by
    these tables should omit the ``with`` block; the directory is then kept until the application exits.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = new_scratch_path(spark, "scratch")
        self._filesystem, self._path = filesystem.resolve_hadoop_path(
            spark, self._folder
        )

    def store(self, rows: DataFrame, wide: bool = False) -> DataFrame:
        """Materialize the rows to Parquet and read them back, giving the planner accurate size statistics."""
        path = f"{self._folder}/{uuid.uuid4().hex}"
        folder_writer(rows, wide).parquet(path)
        self._filesystem.deleteOnExit(self._path)
        return self._spark.read.schema(rows.schema).parquet(path)

    def store_counting(
        self, rows: DataFrame, *conditions: str, wide: bool = False
    ) -> tuple:
        """Return the materialized DataFrame, followed by the number of rows matching each condition."""
        observed_df, get_counts = observe_counts(rows, *conditions)
        return self.store(observed_df, wide), *get_counts()

    def __enter__(self) -> ScratchDirectory:
        return self

    def __exit__(self, *_) -> None:
        self._filesystem.delete(self._path, True)
        self._filesystem.cancelDeleteOnExit(self._path)


def materialize(rows: DataFrame) -> DataFrame:
    """Truncate lineage by writing to scratch files that stay readable until the application exits."""
    return ScratchDirectory(rows.sparkSession).store(rows)
