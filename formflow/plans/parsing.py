"""Parse raw file content into staging rows. Used both to ingest uploads and to restore archived originals.

A typical file stays in a single row from raw bytes to payloads, so neither is shuffled. Cells or records are only
exploded into separate rows for large sheets, shared string tables or CSV files.
"""

from __future__ import annotations

from functools import cache, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formflow.functions.addresses import address_row
from formflow.functions.base import let
from formflow.functions.cells import to_json_value
from formflow.functions.delimited import parse_csv, unique_names
from formflow.operators.joins import broadcast_if_small
from formflow.session import use_small_arrow_batches
from formflow.sources.csv_files import record_to_map
from formflow.sources.csv_splits import parse_in_blocks
from formflow.sources.large_payloads import with_assembled_payloads
from formflow.sources.tables import max_chunk_bytes
from formflow.sources.workbooks import (
    IS_CHUNK,
    decode_chunked_cells,
    sheet_payloads,
    unzip_workbooks,
)
from formflow.storage.scratch import ScratchDirectory
from formflow.storage.warehouse import TableChange, JobCheckpoint, Warehouse, append

_SHEET_KEY = ["file_path", "sheet_index"]
_SHEETS_TYPE = "array<struct<sheet_index INT, sheet_name STRING, item_count BIGINT, json_data STRING>>"
_LAST_IDS = "last_ids"
# Estimated bytes per payload value for quotes, separators and a cell address or null.
_JSON_OVERHEAD = 8


class ParseResult(NamedTuple):
    """One row per file with its ``sheets`` (null if unreadable), plus the ``items`` of sheets without ``json_data``.

    A CSV file is treated as a single unnamed sheet. ``problem`` is 'unsupported', 'unreadable', 'empty' or null.
    """

    files: DataFrame
    items: DataFrame | None


class IdAllocation(NamedTuple):
    """The ID high-water marks and a per-file staging ID range large enough for the sheets of any new file."""

    file_id: int
    staged_id: int
    most_sheets: int
    last_position: int

    def progress(self, warehouse: Warehouse, new_files: bool) -> JobCheckpoint:
        file_id = self.file_id + self.last_position * new_files
        staged_id = self.staged_id + self.last_position * self.most_sheets
        return JobCheckpoint(_LAST_IDS, [file_id, staged_id, warehouse.batch + 1])


def parse_objects(
    objects: DataFrame, should_parse: Column, scratch: ScratchDirectory
) -> ParseResult:
    """Parse fetched objects matching ``should_parse``. Each needs a unique ``file_path``, a ``route`` and ``size_bytes``."""
    limit = max_chunk_bytes(objects.sparkSession)
    unzipped = unzip_workbooks(objects, should_parse & (F.col("route") == "workbook"))
    is_csv = should_parse & (F.col("route") == "csv")
    unzipped = unzipped.withColumn(
        "sheets", F.when(is_csv, _csv_payload(limit)).otherwise(sheet_payloads())
    )
    is_large_csv = (
        "route = 'csv' AND sheets IS NOT NULL AND get(sheets, 0).item_count IS NULL"
    )
    is_large = "exists(sheets, sheet -> sheet.item_count IS NULL)"
    with use_small_arrow_batches(objects.sparkSession):
        materialized, large_count, large_csv_count = scratch.store_counting(
            unzipped, is_large, is_large_csv, wide=True
        )
    files = materialized.filter(f"NOT {IS_CHUNK}").drop(
        "intact", "date1904", "piece", "strings"
    )
    items = None
    if large_count:
        item_dfs = (
            [_parse_cell_items(materialized)] if large_count > large_csv_count else []
        )
        item_dfs += (
            [_parse_record_items(files.filter(is_large_csv), scratch)]
            if large_csv_count
            else []
        )
        items = scratch.store(reduce(DataFrame.unionByName, item_dfs), wide=True)
        large_files = _fill_item_counts(files.filter(is_large), items, scratch)
        files = files.filter(f"NOT coalesce({is_large}, false)").unionByName(
            large_files
        )
    problem_expr = """CASE WHEN route = 'unsupported' THEN 'unsupported'
                      WHEN sheets IS NULL THEN 'unreadable'
                      WHEN NOT exists(sheets.item_count, count -> count > 0) THEN 'empty' END AS problem"""
    return ParseResult(files.selectExpr("*", problem_expr), items)


def build_staging_changes(
    files: DataFrame,
    items: DataFrame | None,
    id_allocation: IdAllocation,
    scratch: ScratchDirectory,
) -> list[TableChange]:
    """Build staging rows for parsed files with a ``file_id`` and a 1-based ``position``. IDs increase in sheet order."""
    sheets = files.selectExpr(
        "file_path", "file_id", "position", "inline(sheets)"
    ).filter("item_count > 0")
    staged_id_expr = f"{id_allocation.staged_id}L + (position - 1) * {id_allocation.most_sheets} + sheet_index AS id"
    sheets = sheets.selectExpr("*", staged_id_expr, "localtimestamp() AS time_created")
    if items is None:
        return [append("staged_sheets", sheets)]
    # Small sheets are still staged as a single row, even if their workbook has a large shared string table.
    fits_inline = F.expr(
        f"sum(octet_length(json_value) + {_JSON_OVERHEAD}) <= {max_chunk_bytes(files.sparkSession)} AS fits"
    )
    parent_sheets = sheets.filter("json_data IS NULL").selectExpr(
        *_SHEET_KEY, "id AS staged_id", "file_id"
    )
    parent_sheets = broadcast_if_small(
        scratch.store(
            parent_sheets.join(items.groupBy(*_SHEET_KEY).agg(fits_inline), _SHEET_KEY)
        )
    )
    sheet_items = (
        items.filter("json_value IS NOT NULL")
        .hint("merge")
        .join(parent_sheets, _SHEET_KEY)
    )
    assembled_sheets = with_assembled_payloads(sheets, sheet_items.filter("fits"))
    return [
        append("staged_sheets", assembled_sheets),
        append("staged_items", sheet_items.filter("NOT fits")),
    ]


def allocate_ids(warehouse: Warehouse, files: DataFrame) -> IdAllocation:
    """Allocate IDs for parsed files with a ``position``. Only batches after the last ID checkpoint are scanned."""
    file_id, staged_id, checkpoint_batch = warehouse.progress(_LAST_IDS, (0, 0, None))
    id_dfs = [
        files.selectExpr(
            "0L AS file_id",
            "0L AS staged_id",
            "size(sheets.item_count) AS most_sheets",
            "position",
        )
    ]
    id_columns_by_table = {"file_registry": ("id", "0L")} | dict.fromkeys(
        ["staged_sheets", "staged_history"], ("file_id", "id")
    )
    for table, columns in id_columns_by_table.items():
        if warehouse.holds(table, after=checkpoint_batch):
            id_dfs.append(
                warehouse.read(table, after=checkpoint_batch).selectExpr(
                    *columns, "0", "0L"
                )
            )
    lower_bounds = {
        "file_id": file_id,
        "staged_id": staged_id,
        "most_sheets": 1,
        "position": 0,
    }
    max_exprs = (
        f"greatest(max({name}), {bound}L)" for name, bound in lower_bounds.items()
    )
    return IdAllocation(*reduce(DataFrame.union, id_dfs).selectExpr(*max_exprs).first())


@cache
def _csv_payload(limit: int) -> Column:
    """Parse a CSV file into ``sheets``. If the file or its JSON is too large, defer it to ``_parse_record_items``."""

    def build_sheets(item_count: Column | None, json_data: Column | None) -> Column:
        return F.array(F.struct(*map(F.lit, (1, None, item_count, json_data)))).cast(
            _SHEETS_TYPE
        )

    def records_to_maps(column_names: Column, records: Column) -> Column:
        return F.transform(records, lambda record: record_to_map(column_names, record))

    def build_payload(csv: Column) -> Column:
        record_count = F.size(csv["records"]).cast("bigint")
        record_overhead = F.octet_length(
            F.array_join(csv["header"], "")
        ) + _JSON_OVERHEAD * F.size(csv["header"])
        json_data = F.to_json(
            let(
                unique_names(csv["header"]),
                lambda column_names: records_to_maps(column_names, csv["records"]),
            )
        )
        return F.when(
            record_count * record_overhead > limit, build_sheets(None, None)
        ).when(F.isnotnull(csv), build_sheets(record_count, json_data))

    return F.when(F.col("size_bytes") > limit, build_sheets(None, None)).otherwise(
        let(parse_csv("content"), build_payload)
    )


def _parse_cell_items(unzipped: DataFrame) -> DataFrame:
    position_columns = (
        address_row("typed.address").cast("bigint").alias("row_no"),
        "typed.address",
    )
    return decode_chunked_cells(unzipped).select(
        *_SHEET_KEY, *position_columns, to_json_value("typed").alias("json_value")
    )


def _parse_record_items(files: DataFrame, scratch: ScratchDirectory) -> DataFrame:
    """Return one item per CSV record. Empty blocks yield a null-valued item to distinguish empty from malformed files."""
    blocks = parse_in_blocks(files, ",", scratch).withColumn(
        "header", unique_names("header")
    )
    return blocks.selectExpr(
        "* EXCEPT (records)", "posexplode_outer(records) AS (line, record)"
    ).select(
        "file_path",
        F.expr("1 AS sheet_index"),
        F.expr("records_before + line + 1 AS row_no"),
        F.expr("string(NULL) AS address"),
        F.when(
            F.isnotnull("line"),
            F.to_json(record_to_map(F.col("header"), F.col("record"))),
        ).alias("json_value"),
    )


def _fill_item_counts(
    files: DataFrame, items: DataFrame, scratch: ScratchDirectory
) -> DataFrame:
    """Fill in missing ``item_count`` values for each sheet. A CSV file that produced no blocks is marked unreadable."""
    grouped_by_file = (
        items.groupBy(*_SHEET_KEY)
        .agg(F.expr("count(row_no) AS items"))
        .groupBy("file_path")
    )
    item_counts = grouped_by_file.agg(
        F.expr("map_from_entries(collect_list((sheet_index, items))) AS counts")
    )
    filled_sheets_expr = """transform(sheets, sheet -> struct(sheet.sheet_index, sheet.sheet_name,
                     coalesce(sheet.item_count, try_element_at(counts, sheet.sheet_index), 0), sheet.json_data))"""
    sheets = F.expr(
        f"if(route = 'csv' AND counts IS NULL, NULL, {filled_sheets_expr})"
    ).cast(_SHEETS_TYPE)
    files_with_counts = files.hint("merge").join(
        broadcast_if_small(scratch.store(item_counts)), "file_path", "left"
    )
    return files_with_counts.withColumn("sheets", sheets).drop("counts")
