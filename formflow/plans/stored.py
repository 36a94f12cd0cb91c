"""Queries that summarise job output in the warehouse and trace it back to the uploaded files."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formflow.functions import payloads
from formflow.functions.numbers import finite_or_null
from formflow.operators.forms import (
    GRID_LEVEL,
    MONTHLY_FORMS,
    ROW_COLUMNS,
    Form,
    union_by_target,
)
from formflow.sources.staging import filter_sheets_by_name, with_file_metadata
from formflow.sources.tables import read_warehouse_staging
from formflow.storage.warehouse import Warehouse


def read_uploaded_files(warehouse: Warehouse) -> DataFrame:
    """Read the registry rows created by ingest, excluding imported rows, which have no path."""
    return warehouse.read("file_registry").filter("file_path IS NOT NULL")


def count_staged_rows(
    warehouse: Warehouse, touching: DataFrame | None = None
) -> DataFrame:
    """Count the ``staged_rows`` and their cells or CSV records (``item_count``) per ``file_id``."""
    item_count_expr = "if(sheet_name IS NULL, json_array_length(json_data), size(json_object_keys(json_data))) AS items"
    inline_counts = warehouse.read("staged_sheets", touching=touching).selectExpr(
        "file_id", "id", item_count_expr
    )
    overflow_counts = warehouse.read("staged_items", touching=touching).selectExpr(
        "file_id", "NULL", "1"
    )
    per_file = inline_counts.union(overflow_counts).groupBy("file_id")
    return per_file.agg(
        F.expr("count(id) AS staged_rows"), F.expr("sum(items) AS item_count")
    )


def summarise_ingested_files(warehouse: Warehouse) -> DataFrame:
    """Count the registry, staging and archive rows for each registered path and content hash.

    ``item_count`` is the number of cells or CSV records in the file's staged payloads.
    """
    staged_counts = count_staged_rows(warehouse).withColumnRenamed("file_id", "id")
    archive_counts = (
        warehouse.read("archive")
        .groupBy("file_path", "hash")
        .agg(F.expr("count(*) AS archive_copies"))
    )
    return (
        read_uploaded_files(warehouse)
        .join(staged_counts, "id", "left")
        .groupBy("file_path", "hash", "file_name", "energy")
        .agg(
            F.expr("count(*) AS registry_rows"),
            F.expr("sum(staged_rows) AS staged_rows"),
            F.expr("sum(item_count) AS item_count"),
        )
        .join(archive_counts, ["file_path", "hash"], "left")
        .fillna(0)
    )


def get_upload_history(warehouse: Warehouse) -> DataFrame:
    """Return the first-seen poll, outcome and sum of staged numeric cells for each path and content hash."""
    cells = F.map_values(payloads.parse_sheet_cells("json_data"))
    numbers = F.transform(
        F.filter(cells, lambda cell: payloads.cell_type(cell) == "number"),
        payloads.cell_number,
    )
    sheet_sum = F.aggregate(
        numbers, F.expr("double(NULL)"), lambda acc, x: F.coalesce(acc + x, x)
    )
    staging_stats = read_warehouse_staging(warehouse).item_by_item().groupBy("file_id")
    staging_stats = staging_stats.agg(
        F.expr("count(DISTINCT id) AS staged_rows"),
        F.sum(sheet_sum).alias("number_sum"),
    )
    first_seen = (
        warehouse.read("inbox_index")
        .groupBy("file_path", "hash")
        .agg(F.expr("min(poll_no) AS poll_no"))
    )
    uploads = first_seen.join(
        warehouse.read("intake_log").drop("staged_rows"), ["file_path", "hash"]
    )
    return uploads.join(staging_stats, "file_id", "left").select(
        *first_seen.columns, "outcome", "file_id", "energy", "staged_rows", "number_sum"
    )


def summarise_staged_workbooks(warehouse: Warehouse) -> DataFrame:
    """Return the staged sheets of uploaded workbooks, numbered in tab order, with total and numeric cell counts."""
    numbered_sheets = filter_sheets_by_name(warehouse.read("staged_sheets")).selectExpr(
        "staged_id",
        "file_id",
        "row_number() OVER (PARTITION BY file_id ORDER BY staged_id) AS sheet_no",
    )
    cell_types = F.transform(
        F.map_values(payloads.parse_sheet_cells("json_data")), payloads.cell_type
    )
    return (
        filter_sheets_by_name(read_warehouse_staging(warehouse).whole())
        .join(
            with_file_metadata(numbered_sheets, read_uploaded_files(warehouse)),
            "staged_id",
        )
        .withColumn("types", cell_types)
        .selectExpr(
            "file_path",
            "sheet_no",
            "sheet_name",
            "bigint(size(types)) AS cell_count",
            "bigint(size(types) - size(array_remove(types, 'number'))) AS number_count",
            "json_data",
        )
    )


def summarise_staged_csv_files(warehouse: Warehouse) -> DataFrame:
    """Return the staged payloads of uploaded CSV files, with record, column and null counts."""
    csv_payloads = with_file_metadata(
        read_warehouse_staging(warehouse).whole().filter("sheet_name IS NULL"),
        read_uploaded_files(warehouse),
    )
    return csv_payloads.withColumn(
        "records", payloads.parse_csv_payload("json_data")
    ).selectExpr(
        "file_path",
        "sheet_name",
        "bigint(size(records)) AS record_count",
        "size(get(records, 0)) AS column_count",
        """aggregate(records, 0L, (nulls, record) ->
               nulls + size(record) - size(array_compact(map_values(record)))) AS null_count""",
        "json_data",
    )


def monthly_facts(warehouse: Warehouse, touching: DataFrame | None = None) -> DataFrame:
    """Union the balance and switching facts, tagging each row with the ``sheet_name`` of its form."""

    def read_form_facts(form: Form) -> DataFrame:
        return warehouse.read(form.table, touching=touching).withColumn(
            "sheet_name", F.lit(form.sheet_name)
        )

    return union_by_target(read_form_facts, MONTHLY_FORMS)


def read_facts_with_paths(warehouse: Warehouse) -> DataFrame:
    """Read the monthly facts of uploaded files, with their source file paths."""
    paths = read_uploaded_files(warehouse).selectExpr("id AS file_data_id", "file_path")
    facts = monthly_facts(warehouse).join(paths, "file_data_id")
    return facts.select(
        "file_path", "sheet_name", "key_data", "monat", "jahr", "value_data"
    )


def summarise_facts(read_fact_table: Callable[[str], DataFrame]) -> DataFrame:
    """Aggregate the fact tables to ``row_count``, ``value_count`` and ``value_sum`` per ``target`` and file."""

    def summarise_form(form: Form) -> DataFrame:
        finite_value = (
            F.expr("double(NULL)")
            if form == GRID_LEVEL
            else finite_or_null("value_data")
        )
        per_file = read_fact_table(form.table).groupBy(
            F.col(form.file_column).alias("file_id")
        )
        return per_file.agg(
            F.expr("count(*) AS row_count"),
            F.count("endverbraucher_wv" if form == GRID_LEVEL else finite_value).alias(
                "value_count"
            ),
            F.sum(finite_value).alias("value_sum"),
        )

    return union_by_target(summarise_form)


def with_fact_totals(
    files: DataFrame, read_fact_table: Callable[[str], DataFrame]
) -> DataFrame:
    """Add each file's row count per fact table, and the ``value_sum`` of its finite values (null if it has none)."""
    count_exprs = (
        F.expr(f"sum(if(target = '{target}', row_count, 0)) AS {name}")
        for name, target in ROW_COLUMNS.items()
    )
    totals = (
        summarise_facts(read_fact_table)
        .groupBy("file_id")
        .agg(*count_exprs, F.expr("sum(value_sum) AS value_sum"))
    )
    return files.join(totals, "file_id", "left").fillna(0, list(ROW_COLUMNS))
