"""Helpers for inspecting the physical plans that Spark would run on large tables."""

from __future__ import annotations

import contextlib
import io
from collections.abc import Iterator
from typing import NamedTuple
from unittest.mock import patch

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from formflow.storage.partitions import PartitionFolder
from formflow.storage.warehouse import Warehouse


def session_without_broadcast_or_coalesce(spark: SparkSession) -> SparkSession:
    """Create a session that plans small tables like large ones, with no auto-broadcast or partition coalescing."""
    session = spark.newSession()
    for name, value in {
        "shuffle.partitions": "4",
        "maxMetadataStringLength": "2000",
        "autoBroadcastJoinThreshold": "-1",
        "adaptive.coalescePartitions.enabled": "false",
        "adaptive.advisoryPartitionSizeInBytes": "64k",
        "adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
    }.items():
        session.conf.set(f"spark.sql.{name}", value)
    return session


def executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    df.toArrow()
    with contextlib.redirect_stdout(io.StringIO()) as explain_output:
        df.explain()
    return explain_output.getvalue().split("\n+- == Initial Plan ==")[0]


class Shuffle(NamedTuple):
    """A shuffle exchange's columns, and the scanned paths that feed it without a broadcast semi join filter."""

    columns: set[str]
    whole_tables: set[str]


@contextlib.contextmanager
def recorded_shuffles(spark: SparkSession) -> Iterator[list[Shuffle]]:
    """Record the shuffle exchanges in the plan of every Parquet write inside the block."""
    shuffles = []
    original_write = DataFrameWriter.parquet

    def seq_to_list(scala_seq) -> list:
        return [scala_seq.apply(index) for index in range(scala_seq.size())]

    def visit_plan(node) -> set[str]:
        node_type = node.getClass().getSimpleName()
        if node_type == "FileSourceScanExec":
            return {
                path.toString()
                for path in seq_to_list(node.relation().location().rootPaths())
            }
        scan_paths = set().union(*map(visit_plan, seq_to_list(node.children())))
        if node_type == "ShuffleExchangeExec":
            shuffles.append(Shuffle(set(node.schema().fieldNames()), scan_paths))
        return (
            set()
            if node_type == "BroadcastHashJoinExec"
            and node.joinType().sql() == "LEFT SEMI"
            else scan_paths
        )

    def record_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        visit_plan(writer._df._jdf.queryExecution().executedPlan())
        original_write(writer, *args, **kwargs)

    spark.conf.set("spark.sql.adaptive.enabled", "false")
    with patch.object(DataFrameWriter, "parquet", record_and_write):
        yield shuffles
    spark.conf.set("spark.sql.adaptive.enabled", "true")


@contextlib.contextmanager
def recorded_reads() -> Iterator[list[PartitionFolder]]:
    """Record the warehouse partition folders for which a scan is planned inside the block."""
    scanned_folders = []
    original_scan = Warehouse.scan

    def record_and_scan(warehouse: Warehouse, table: str, folders) -> DataFrame:
        scanned_folders.extend(folders := list(folders))
        return original_scan(warehouse, table, folders)

    with patch.object(Warehouse, "scan", record_and_scan):
        yield scanned_folders


def session_with_small_chunks(
    spark: SparkSession, max_chunk_bytes: int
) -> SparkSession:
    """Create a session with a low chunk size limit, so that even small sheets and files are treated as large."""
    session = spark.newSession()
    session.conf.set("spark.formflow.pieceBytes", max_chunk_bytes)
    return session
