"""Parse uploaded CSV files of any size, each with its own header, into fields and staging payloads."""

from __future__ import annotations

from collections.abc import Callable
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formflow.functions.base import explode_non_null
from formflow.functions.delimited import field_at, parse_csv, unique_names
from formflow.functions.text import null_if_missing
from formflow.sources.csv_splits import parse_in_blocks
from formflow.sources.inbox import with_path_metadata, fetch_objects, list_inbox
from formflow.sources.tables import max_chunk_bytes, read_table
from formflow.storage.scratch import ScratchDirectory


def parse_files(files: DataFrame, separator: str) -> DataFrame:
    """Parse each row's ``content`` and return ``file_path``, ``header`` and ``records``, skipping malformed files.

    A large file produces multiple rows, each with its record offset in ``records_before``.
    """
    files_with_size = files.selectExpr(
        "file_path",
        "binary(content) AS content",
        "octet_length(content) AS size_bytes",
        "string(NULL) AS location",
    )
    return _parse_by_size(
        files_with_size, lambda df: df, separator, ScratchDirectory(files.sparkSession)
    )


def parse_folder(
    spark: SparkSession,
    folder: str,
    separator: str,
    scratch: ScratchDirectory | None = None,
) -> DataFrame:
    """Parse all files under a folder, with the same output as ``parse_files``."""
    scratch = scratch or ScratchDirectory(spark)
    return _parse_by_size(
        list_inbox(spark, folder, scratch),
        lambda df: fetch_objects(df, folder),
        separator,
        scratch,
    )


def explode_fields(parsed: DataFrame) -> DataFrame:
    """Explode parsed files into one row per record and header column.

    An input row without records produces one row per column with a null ``record_no``.
    """
    records = parsed.selectExpr(
        "* EXCEPT (records)", "posexplode_outer(records) AS (line, record)"
    )
    fields = records.selectExpr(
        "file_path",
        "records_before + line + 1 AS record_no",
        "posexplode(arrays_zip(header, coalesce(record, array()))) AS (place, field)",
    )
    return fields.selectExpr(
        "file_path",
        "record_no",
        "place + 1 AS column_no",
        "field.header AS column_name",
        "field.`1` AS field_value",
    ).withColumn("field_value", null_if_missing("field_value"))


def record_to_map(column_names: Column, record: Column) -> Column:
    """Convert a record to a map with an entry for every column in its file."""
    return F.map_from_arrays(
        column_names,
        F.transform(column_names, lambda _, index: field_at(record, index)),
    )


def decode_records(objects: DataFrame) -> DataFrame:
    """Return one row per record and column of each CSV object, as untrimmed text. Malformed files are skipped."""
    parsed = parse_files(with_path_metadata(objects).filter("route = 'csv'"), ",")
    return explode_fields(
        parsed.filter("size(records) > 0").withColumn("header", unique_names("header"))
    )


def csv_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all fields of the CSV files in the inbox table in long format."""
    return decode_records(read_table(spark, data_dir, "inbox_objects"))


def _parse_by_size(
    files: DataFrame,
    fetch: Callable[[DataFrame], DataFrame],
    separator: str,
    scratch: ScratchDirectory,
) -> DataFrame:
    is_large = F.col("size_bytes") > max_chunk_bytes(files.sparkSession)
    small_files = fetch(files.filter(~is_large)).select(
        "file_path", explode_non_null(_parse_whole_file(separator)).alias("csv")
    )
    parsed = small_files.selectExpr("file_path", "csv.*", "0L AS records_before")
    if not files.filter(is_large).count():
        return parsed
    return parsed.unionByName(
        parse_in_blocks(fetch(files.filter(is_large)), separator, scratch)
    )


@cache
def _parse_whole_file(separator: str) -> Column:
    return parse_csv("content", separator)
