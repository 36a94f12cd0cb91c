"""Profile the staged sheets and CSV files to help design new layouts and loads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formflow.functions.addresses import address_column, address_row
from formflow.functions.dates import MONTH_NAMES
from formflow.functions.payloads import cell_text, cell_type
from formflow.operators.joins import skew_safe_join
from formflow.schemas import UNKNOWN
from formflow.sources.large_payloads import Staging
from formflow.sources.staging import (
    parse_csv_payloads,
    explode_cells,
    filter_sheets_by_name,
    get_registered_sheets,
    with_cells,
)
from formflow.sources.tables import read_staging
from formflow.storage.scratch import materialize

# HyperLogLog sketches with 2 ** 13 buckets have about 1% error, and stay small for low-cardinality cells.
_SKETCH_BITS = 13


def profile_cells(sheets: DataFrame) -> DataFrame:
    """Count populated cells, numeric cells and approximate distinct values per sheet name and address."""
    value_hash_sql = "xxhash64(value_type, number_value, text_value)"
    return (
        explode_cells(sheets)
        .groupBy("sheet_name", "address")
        .agg(
            F.expr("count(*) AS filled_count"),
            F.expr("count_if(value_type = 'number') AS number_count"),
            F.expr(
                f"hll_sketch_estimate(hll_sketch_agg({value_hash_sql}, {_SKETCH_BITS})) AS distinct_values"
            ),
        )
    )


def cell_profile_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every cell position to distinguish static labels from input fields."""
    [staging] = read_staging(spark, data_dir)
    return profile_cells(filter_sheets_by_name(staging.item_by_item()))


def infer_layouts(sheets: DataFrame, large_cells: DataFrame | None = None) -> DataFrame:
    """Infer the most common anchor (the January heading) and its data rows, per sheet name and energy type.

    A row below the anchor is included if at least 10% of the sheets with that anchor fill it. Each sheet is
    evaluated against its own anchor during parsing, so one pass over the payloads is enough.
    """
    filled_rows = _get_filled_rows(sheets)
    filled_rows = (
        filled_rows
        if large_cells is None
        else filled_rows.unionByName(_get_filled_rows_from_cells(sheets, large_cells))
    )
    # Row 0 is a sentinel for the sheet itself, so one aggregation counts both sheets and rows.
    counts = filled_rows.groupBy("sheet_name", "energy", "anchor", "row_no").agg(
        F.expr("count(*) AS filled_sheets")
    )
    most_common_anchor_sql = "min(if(row_no = 0, struct(-filled_sheets AS rarity, anchor), NULL)) OVER (PARTITION BY sheet_name, energy)"
    return (
        counts.withColumn("usual", F.expr(most_common_anchor_sql))
        .filter("anchor = usual.anchor AND row_no > 0")
        .selectExpr(
            "sheet_name",
            "energy",
            "row_no",
            "anchor.*",
            "-usual.rarity AS sheet_count",
            "filled_sheets",
        )
        .filter("10 * filled_sheets >= sheet_count")
    )


def infer_form_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the layout of monthly forms from the sheets that gas and electricity operators have filed."""
    staging, registry = read_staging(spark, data_dir, "file_registry")
    sheets = get_registered_sheets(staging.rows, registry).filter(
        f"energy <> '{UNKNOWN}'"
    )
    return infer_layouts(sheets, staging.large_cells())


def build_header_catalogue(staging: Staging) -> DataFrame:
    """Return one row per distinct column set, with its missing and extra columns relative to the most common set."""
    headers = materialize(
        _summarise_csv_files(staging)
        .groupBy("header")
        .agg(
            F.expr("min(staged_id) AS first_staged_id"),
            F.expr("count(*) AS payload_count"),
            F.expr("sum(record_count) AS record_count"),
        )
    )
    most_common_header = headers.selectExpr(
        "min_by(header, struct(-payload_count, first_staged_id))"
    ).scalar()
    return headers.withColumn("usual", most_common_header).selectExpr(
        "first_staged_id",
        "array_join(header, '|') AS column_names",
        "payload_count",
        "record_count",
        "array_join(array_except(usual, header), '|') AS missing_columns",
        "array_join(array_except(header, usual), '|') AS extra_columns",
    )


def csv_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue the column sets of the staged CSV files."""
    return build_header_catalogue(*read_staging(spark, data_dir))


def _parse_anchor_position(address: Column) -> Column:
    return F.struct(
        address_row(address).alias("heading_row"),
        address_column(address).alias("first_col"),
    )


def _is_january(cell: Column) -> Column:
    return cell_text(cell) == MONTH_NAMES[0]


def _is_below_month_headings(address: Column) -> Column:
    is_month_column = (address_column(address) - F.col("anchor.first_col")).isin(
        *range(12)
    )
    return (address_row(address) > F.col("anchor.heading_row")) & is_month_column


def _get_filled_rows(sheets: DataFrame) -> DataFrame:
    """Return the ``anchor`` of each sheet with a payload, once per filled ``row_no`` and once for sentinel row 0."""
    january_addresses = F.map_keys(
        F.map_filter("cells", lambda _, cell: _is_january(cell))
    )
    figures = F.map_filter(
        "cells",
        lambda address, cell: _is_below_month_headings(address)
        & (cell_type(cell) == "number"),
    )
    filled_rows = F.array_distinct(F.transform(F.map_keys(figures), address_row))
    return (
        with_cells(sheets)
        .withColumn(
            "anchor",
            F.explode(
                F.slice(
                    F.sort_array(
                        F.transform(january_addresses, _parse_anchor_position)
                    ),
                    1,
                    1,
                )
            ),
        )
        .select(
            "sheet_name",
            "energy",
            "anchor",
            F.explode(F.array_append(filled_rows, 0)).alias("row_no"),
        )
    )


def _get_filled_rows_from_cells(sheets: DataFrame, cells: DataFrame) -> DataFrame:
    """Like ``_get_filled_rows``, but for sheets that are staged cell by cell. Only addresses are shuffled."""
    address = F.col("address")
    january_cells = cells.filter(_is_january(F.col("cell")))
    anchors = january_cells.groupBy("staged_id").agg(
        F.min(_parse_anchor_position(address)).alias("anchor")
    )
    anchors = materialize(
        anchors.join(sheets.select("staged_id", "sheet_name", "energy"), "staged_id")
    )
    numeric_cells = (
        cells.filter(cell_type("cell") == "number").drop("cell").hint("merge")
    )
    figures = skew_safe_join(numeric_cells, anchors, "staged_id").filter(
        _is_below_month_headings(address)
    )
    filled_rows = figures.select(
        *anchors.columns, address_row(address).alias("row_no")
    ).distinct()
    return filled_rows.union(anchors.withColumn("row_no", F.lit(0))).drop("staged_id")


def _summarise_csv_files(staging: Staging) -> DataFrame:
    """Return the ``header`` and ``record_count`` of each staged CSV file with at least one record."""
    summaries = (
        parse_csv_payloads(staging.rows)
        .filter("size(records) > 0")
        .selectExpr(
            "staged_id",
            "get(records, 0) AS first_record",
            "size(records) AS record_count",
        )
    )
    if staging.items is not None:
        first_record = F.from_json(
            F.min_by("json_value", "row_no"), "map<string,string>"
        )
        large_file_summaries = (
            staging.items.filter("address IS NULL")
            .groupBy("staged_id")
            .agg(first_record, F.count("*"))
        )
        summaries = summaries.union(
            large_file_summaries.join(
                staging.rows.selectExpr("id AS staged_id"), "staged_id", "left_semi"
            )
        )
    return summaries.selectExpr(
        "staged_id", "sort_array(map_keys(first_record)) AS header", "record_count"
    )
