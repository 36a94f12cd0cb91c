"""Parse staged JSON payloads into sheets and cells.

Join to the registry before parsing, so that any shuffle moves compact JSON text
rather than one row per cell.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formflow.functions import payloads
from formflow.functions.addresses import address_column, address_row
from formflow.functions.base import explode_non_null
from formflow.sources.tables import read_staging


def filter_sheets_by_name(staged_df: DataFrame, *sheet_names: str) -> DataFrame:
    """Select staged sheets by exact name, or all sheets if no names are given. Rename ``id`` to ``staged_id``."""
    name_filter = (
        F.col("sheet_name").isin(*sheet_names)
        if sheet_names
        else F.isnotnull("sheet_name")
    )
    return staged_df.filter(name_filter).selectExpr(
        "id AS staged_id", "file_id", "sheet_name", "json_data"
    )


def with_file_metadata(
    sheets: DataFrame, registry: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join to the registry to add the name, hash, status and energy type of each row's file."""
    return sheets.join(registry.withColumnRenamed("id", "file_id"), "file_id", how)


def read_registry_for_batch(
    warehouse: Warehouse, batch_df: DataFrame, id_column: str = "file_id"
) -> DataFrame:
    """Read the registry pruned by the batch's file IDs, so a small batch shuffles only its own registry rows."""
    return warehouse.read(
        "file_registry", touching=batch_df.selectExpr(f"{id_column} AS id")
    )


def get_registered_sheets(
    staged_df: DataFrame, registry: DataFrame, *sheet_names: str
) -> DataFrame:
    return with_file_metadata(filter_sheets_by_name(staged_df, *sheet_names), registry)


def with_cells(sheets: DataFrame) -> DataFrame:
    """Replace ``json_data`` with the parsed ``cells`` map, dropping sheets with invalid payloads."""
    return sheets.withColumn(
        "cells", explode_non_null(payloads.parse_sheet_cells("json_data"))
    ).drop("json_data")


def with_cell_texts(sheets: DataFrame, **addresses: str) -> DataFrame:
    """Add a column per ``name=address`` with that cell's text or null, dropping sheets with invalid payloads."""
    selected_cells = explode_non_null(
        payloads.parse_selected_cells("json_data", *addresses.values())
    )
    text_columns = {
        name: payloads.cell_text(f"picked.{address}")
        for name, address in addresses.items()
    }
    return (
        sheets.withColumn("picked", selected_cells)
        .withColumns(text_columns)
        .drop("picked")
    )


def explode_cells(sheets: DataFrame) -> DataFrame:
    """Explode valid sheets into one row per cell. Spark prunes any columns the caller does not use.

    Adds ``address``, ``row_no``, ``col_no``, ``value_type``, ``number_value`` (numbers only),
    ``text_value`` (all other types) and ``value_data``, the numeric value used by the load jobs.
    """
    cells_df = sheets.select(
        "*", F.explode(payloads.parse_sheet_cells("json_data")).alias("address", "cell")
    )
    typed_df = cells_df.withColumn("value_type", payloads.cell_type("cell"))
    return typed_df.withColumns(_cell_columns()).drop("json_data", "cell")


@cache
def _cell_columns() -> dict[str, Column]:
    return {
        "row_no": address_row("address"),
        "col_no": address_column("address"),
        "number_value": F.when(
            F.expr("value_type = 'number'"), payloads.cell_number("cell")
        ),
        "text_value": F.expr("if(value_type = 'number', NULL, CAST(cell AS STRING))"),
        "value_data": payloads.cell_as_number("cell"),
    }


def parse_csv_payloads(staged_df: DataFrame) -> DataFrame:
    """Return ``staged_id``, ``file_id`` and ``records`` for staged CSV payloads that are JSON arrays of objects."""
    records = explode_non_null(payloads.parse_csv_payload("json_data")).alias("records")
    return staged_df.filter("sheet_name IS NULL").select(
        F.expr("id AS staged_id"), "file_id", records
    )


def staged_sheet_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all cells of valid staged sheets in long format, preserving each value's type."""
    [staging] = read_staging(spark, data_dir)
    return explode_cells(filter_sheets_by_name(staging.item_by_item())).select(
        "staged_id",
        "file_id",
        "sheet_name",
        "address",
        "row_no",
        "col_no",
        "value_type",
        "number_value",
        "text_value",
    )
