"""Read and write warehouse tables partitioned by commit and by hash bucket of their key."""

from __future__ import annotations

import json
import re
from collections import defaultdict
from collections.abc import Iterable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from formflow.schemas import FILE_ID_PARTITION_KEYS, PARTITION_KEYS
from formflow.storage import filesystem
from formflow.storage.scratch import observe_counts, folder_writer

# Sentinel bucket ID for rows that are not bucketed by key, such as those of a plain Parquet table.
UNBUCKETED = -1
DEFAULT_BUCKETS = 8


def bucket_id(table: str, num_buckets: int) -> Column:
    key = PARTITION_KEYS[table]
    return F.expr(
        f"int(pmod(xxhash64({f'bigint({key})' if table in FILE_ID_PARTITION_KEYS else key}), {num_buckets})) AS bucket"
    )


class PartitionFolder(NamedTuple):
    """A partition directory under a table's ``base`` path, or a plain Parquet table."""

    path: str
    base: str | None = None
    batch: int = 0
    bucket: int = UNBUCKETED

    @classmethod
    def at(cls, path: str) -> PartitionFolder:
        match = re.fullmatch(r"(.*)/batch=(\d+)/write=\w+/bucket=(-?\d+)", path)
        return cls(path, match[1], int(match[2]), int(match[3])) if match else cls(path)


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    return spark.sql(f"SELECT inline(CAST(NULL AS ARRAY<STRUCT<{schema}>>)) LIMIT 0")


def create_small_df(
    spark: SparkSession, schema: str, rows: Iterable[tuple]
) -> DataFrame:
    """Create a single-partition DataFrame from a few rows without starting a Python worker."""
    columns = StructType.fromDDL(schema).names
    rows_array = F.from_json(
        F.lit(json.dumps([dict(zip(columns, row)) for row in rows])),
        f"array<struct<{schema}>>",
    )
    return spark.range(1, numPartitions=1).select(F.inline(rows_array))


def read_partitions(
    spark: SparkSession, schema: str, partitions: Iterable[PartitionFolder]
) -> DataFrame:
    """Read the given partitions, including the ``batch`` and ``bucket`` partition columns."""
    paths_by_base = defaultdict(list)
    for partition in partitions:
        paths_by_base[partition.base].append(partition.path)

    def read_paths(base_path: str | None, paths: list[str]) -> DataFrame:
        if base_path is None:
            return (
                spark.read.schema(schema)
                .parquet(*paths)
                .selectExpr("*", "0L AS batch", f"{UNBUCKETED} AS bucket")
            )
        reader = spark.read.schema(
            f"{schema}, batch BIGINT, write STRING, bucket INT"
        ).option("basePath", base_path)
        return reader.parquet(*paths).drop("write")

    dfs = [read_paths(base_path, paths) for base_path, paths in paths_by_base.items()]
    return (
        reduce(DataFrame.union, dfs)
        if dfs
        else create_empty_df(spark, f"{schema}, batch BIGINT, bucket INT")
    )


def write_partitions(
    table: str,
    df: DataFrame,
    output_dir: str,
    bucket_col: Column | None,
    rebalance: bool = True,
) -> tuple[list[str], int]:
    """Write the DataFrame to a new directory and return the bucket paths and the row count."""
    if bucket_col is not None:
        # Without rebalancing by bucket first, every task writes its own file to each bucket.
        df = (
            df.select("*", bucket_col).hint("rebalance", "bucket")
            if rebalance
            else df.select("*", bucket_col)
        )
    observed_df, get_counts = observe_counts(df, "true")
    writer = folder_writer(observed_df, wide=table == "staged_items")
    if bucket_col is None:
        writer.parquet(f"{output_dir}/bucket={UNBUCKETED}")
    else:
        writer.parquet(output_dir, partitionBy="bucket")
    [row_count] = get_counts()
    names = filesystem.list_names(df.sparkSession, output_dir) if row_count else []
    return [
        f"{output_dir}/{name}" for name in names if name.startswith("bucket=")
    ], row_count
