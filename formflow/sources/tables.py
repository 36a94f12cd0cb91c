"""Read the input tables of a query."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from formflow.operators.joins import estimate_size_bytes
from formflow.sources.large_payloads import Staging
from formflow.storage.warehouse import Warehouse

# Each row of these tables is a whole file or sheet, so parsing takes far longer than reading.
_PAYLOAD_KEYS = {"staged_sheets": "id"} | dict.fromkeys(
    ["inbox_objects", "inbox_updates", "user_exports"], "file_path"
)
_SMALLEST_SPLIT = 4 << 20


def read_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    """Read tables from a single warehouse snapshot, or from a directory of ``<name>.parquet`` files.

    Tables are returned as stored, so jobs that parse staged payloads must use ``read_staging``.
    """
    warehouse = Warehouse(spark, data_dir)
    return [_read_repartitioned(warehouse, table_name) for table_name in table_names]


def read_staging(
    spark: SparkSession, data_dir: str, *table_names: str
) -> tuple[Staging, *tuple[DataFrame, ...]]:
    """Return the staged sheets and CSV files of any size, followed by the named tables from the same snapshot."""
    warehouse = Warehouse(spark, data_dir)
    return read_warehouse_staging(warehouse), *(
        _read_repartitioned(warehouse, table_name) for table_name in table_names
    )


def read_warehouse_staging(warehouse: Warehouse) -> Staging:
    items_df = (
        warehouse.read("staged_items") if warehouse.holds("staged_items") else None
    )
    return Staging(_read_repartitioned(warehouse, "staged_sheets"), items_df)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return read_tables(spark, data_dir, table_name)[0]


def repartition_small_scan(df: DataFrame, unique_key: str) -> DataFrame:
    """Repartition a scan that is too small for Spark to split across all cores. Larger scans are not shuffled."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, unique_key)
        if estimate_size_bytes(df) < parallelism * _SMALLEST_SPLIT
        else df
    )


def task_count(spark: SparkSession) -> int:
    """Return the task count for work whose cost is not reflected in input size, such as fetching or unzipping files."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def max_chunk_bytes(spark: SparkSession) -> int:
    """Return the approximate per-row size limit above which a sheet, shared string table or CSV file is chunked."""
    return int(spark.conf.get("spark.formflow.pieceBytes", str(4 << 20)))


def max_inline_file_bytes(spark: SparkSession) -> int:
    """Return the maximum size of a file inlined in a row. Larger files are read directly from storage."""
    return 4 * max_chunk_bytes(spark)


def _read_repartitioned(warehouse: Warehouse, table_name: str) -> DataFrame:
    df = warehouse.read(table_name, must_exist=True)
    return (
        repartition_small_scan(df, _PAYLOAD_KEYS[table_name])
        if table_name in _PAYLOAD_KEYS
        else df
    )
