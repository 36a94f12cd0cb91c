"""Load first names that contain a given substring from the portal's user exports into a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formflow.operators.ordering import with_row_number
from formflow.sources.user_exports import FIRST_NAME, read_user_exports
from formflow.storage.scratch import ScratchDirectory
from formflow.storage.targets import LoadReport, ParquetTable, Target

# Default substring used to filter first names.
NAME_SUBSTRING = "ra"


def filter_matching_names(
    records: DataFrame, contains: str = NAME_SUBSTRING
) -> DataFrame:
    """Filter by a case-sensitive substring of the first name, and rename that column to ``field_name``."""
    return records.filter(F.col(FIRST_NAME.name).contains(contains)).withColumnRenamed(
        FIRST_NAME.name, "field_name"
    )


def load_user_names(
    spark: SparkSession,
    folder: str,
    target: Target,
    contains: str = NAME_SUBSTRING,
    sort: bool = False,
) -> LoadReport:
    """Append the matching names from all exports under ``folder``. Not idempotent: rows are never deduplicated."""
    names = filter_matching_names(
        read_user_exports(spark, folder, [FIRST_NAME]), contains
    )
    if not sort:
        return target.append(names.select("field_name"))
    with ScratchDirectory(spark) as scratch:
        # Store the input because a sort scans it twice. The tiebreakers spread very common names across tasks.
        sorted_names = scratch.store(names).orderBy(
            F.asc_nulls_last("field_name"), "file_path", "record_no"
        )
        return target.append(sorted_names.select("field_name"))


def rank_names(spark: SparkSession, table: ParquetTable) -> DataFrame:
    """Return the stored names with their 1-based ``sort_position`` in code point order."""
    stored_names = table.read(spark).select(
        "field_name", "_metadata.file_name", "_metadata.row_index"
    )
    return with_row_number(stored_names, stored_names.columns, "sort_position").select(
        "sort_position", "field_name"
    )
