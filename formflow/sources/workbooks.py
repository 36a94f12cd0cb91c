"""Decode uploaded workbooks of any size into typed cells with their addresses, and into staging payloads.

A small file can decompress to a thousand times its size, so decoded rows must stay bounded regardless of sheet size.
A typical workbook is one row containing all its sheets. Sheets that do not fit are split into chunks, one per
additional row. Oversized shared string tables are chunked too, and cell text is then resolved with a join.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache, partial
from itertools import chain
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructType

from formflow.functions.addresses import address_column, address_row
from formflow.functions.base import explode_non_null, let
from formflow.functions.cells import (
    SHARED_STRING,
    TEXTS,
    is_kept,
    to_json_value,
    decode_cell,
)
from formflow.operators.joins import skew_safe_join, semi_join_batch, anti_join_batch
from formflow.session import FILE_BATCH_BYTES
from formflow.sources.inbox import with_path_metadata, with_location
from formflow.sources.stores import open_object
from formflow.sources.tables import max_chunk_bytes, read_table
from formflow.sources.xlsx import CorruptWorkbookError, Workbook, largest_part_size
from formflow.storage.scratch import ScratchDirectory

# Distinguishes a large workbook's chunk rows from the file-level row that every file has.
IS_CHUNK = "intact IS NULL"

_CHUNKS_PER_ROW = 4
_ITEM_OVERHEAD = 32
_CELL_TYPE = pa.struct(
    {
        "address": pa.string(),
        "code": pa.string(),
        "stored": pa.string(),
        "is_date": pa.bool_(),
    }
)
_SHEET_TYPE = pa.struct(
    {
        "sheet_index": pa.int32(),
        "sheet_name": pa.string(),
        "cells": pa.list_(_CELL_TYPE),
    }
)
_SHARED_STRING_TYPE = pa.struct({"string_no": pa.int64(), "text": pa.string()})


class _DecodedRow(NamedTuple):
    """A file's ``sheets`` (cells omitted if chunked), one sheet chunk (``piece``), or a chunk of shared ``strings``."""

    intact: bool | None = None
    date1904: bool | None = None
    sheets: list[tuple] | None = None
    piece: tuple | None = None
    strings: list[tuple] | None = None


_DECODED_ROW_TYPE = pa.struct(
    zip(
        _DecodedRow._fields,
        (
            pa.bool_(),
            pa.bool_(),
            pa.list_(_SHEET_TYPE),
            _SHEET_TYPE,
            pa.list_(_SHARED_STRING_TYPE),
        ),
    )
)


def unzip_workbooks(objects: DataFrame, should_decode: Column) -> DataFrame:
    """Add the raw cells of objects matching ``should_decode``. Only file-level rows keep their ``content``."""
    objects = with_location(objects)
    unzip = partial(_unzip, objects.columns, max_chunk_bytes(objects.sparkSession))
    schema = StructType(
        [*objects.schema.toNullable(), *from_arrow_type(_DECODED_ROW_TYPE)]
    )
    return objects.withColumn("wanted", should_decode).mapInArrow(unzip, schema)


def decode_chunked_cells(unzipped_df: DataFrame) -> DataFrame:
    """Decode materialized chunk rows into ``file_path``, ``sheet_index``, ``sheet_name`` and valid ``typed`` cells."""
    cells_df = _explode_sheet_cells(
        unzipped_df.select("file_path", "date1904", "piece.*")
    )
    # Force a sort-merge join: repetitive text compresses so well that Spark would broadcast gigabytes of it.
    shared_strings_df = unzipped_df.selectExpr("file_path", "inline(strings)").hint(
        "merge"
    )
    is_shared_string = F.col("cell.code") == SHARED_STRING
    string_refs_df = cells_df.where(is_shared_string).withColumn(
        "string_no", F.col("cell.stored").try_cast("bigint")
    )
    resolved_cell = (
        F.col("cell")
        .withField("code", F.lit(TEXTS[0]))
        .withField("stored", F.col("text"))
    )
    resolved_df = skew_safe_join(
        string_refs_df, shared_strings_df, ["string_no", "file_path"]
    ).withColumn("cell", resolved_cell)
    return _select_valid_cells(
        cells_df.where(~is_shared_string).unionByName(
            resolved_df.drop("string_no", "text")
        )
    )


@cache
def sheet_payloads() -> Column:
    """Return a file's ``sheets``, each with the ``item_count`` of its valid cells and ``json_data`` keyed by address.

    Both are null for chunked sheets. The expression is cached because streaming needs it for every micro-batch.
    """

    def build_staged_sheet(sheet: Column, valid_cells: Column) -> Column:
        entries = F.transform(
            valid_cells,
            lambda cell: F.concat(
                F.lit('"'), cell["address"], F.lit('":'), to_json_value(cell)
            ),
        )
        return F.struct(
            sheet["sheet_index"].alias("sheet_index"),
            sheet["sheet_name"].alias("sheet_name"),
            F.array_size(valid_cells).cast("bigint").alias("item_count"),
            F.concat(F.lit("{"), F.array_join(entries, ","), F.lit("}")).alias(
                "json_data"
            ),
        )

    def build_payload(sheet: Column) -> Column:
        typed_cells = F.transform(
            sheet["cells"], lambda cell: decode_cell(cell, "date1904")
        )
        return let(
            F.filter(typed_cells, is_kept),
            lambda valid_cells: build_staged_sheet(sheet, valid_cells),
        )

    return F.transform("sheets", build_payload)


def decode_cells(objects: DataFrame) -> DataFrame:
    """Return one row per valid cell of every sheet, including hidden and large sheets. Corrupt workbooks are skipped.

    Each ZIP directory is checked to find workbooks that may need a shared string join. The rest decode in one pass.
    """
    limit = max_chunk_bytes(objects.sparkSession)
    scratch = ScratchDirectory(objects.sparkSession)
    workbooks_df = with_path_metadata(with_location(objects)).where(
        "route = 'workbook'"
    )
    workbooks_df = workbooks_df.select("file_path", "content", "location")
    large_files_df = workbooks_df.mapInArrow(
        partial(_find_large_workbooks, limit), "file_path STRING"
    )
    large_files_df, large_count = scratch.store_counting(large_files_df, "true")
    unzipped_df = unzip_workbooks(
        (
            anti_join_batch(workbooks_df, large_files_df, ["file_path"])
            if large_count
            else workbooks_df
        ),
        F.lit(True),
    )
    cells_df = _select_valid_cells(
        _explode_sheet_cells(
            unzipped_df.selectExpr(
                "file_path", "date1904", "inline(coalesce(sheets, array(piece)))"
            )
        )
    )
    if large_count:
        unzipped_df = unzip_workbooks(
            semi_join_batch(workbooks_df, large_files_df, ["file_path"]), F.lit(True)
        ).drop("content")
        materialized_df = scratch.store(unzipped_df, wide=True)
        inline_cells_df = _select_valid_cells(
            _explode_sheet_cells(
                materialized_df.selectExpr("file_path", "date1904", "inline(sheets)")
            )
        )
        cells_df = cells_df.unionByName(inline_cells_df).unionByName(
            decode_chunked_cells(materialized_df)
        )
    return cells_df.select(
        "file_path",
        "sheet_index",
        "sheet_name",
        "typed.address",
        address_row("typed.address").alias("row_no"),
        address_column("typed.address").alias("col_no"),
        "typed.value_type",
        "typed.number_value",
        "typed.text_value",
    )


def workbook_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all cells of the workbooks in the inbox table, in long format."""
    return decode_cells(read_table(spark, data_dir, "inbox_objects"))


def _explode_sheet_cells(sheets: DataFrame) -> DataFrame:
    return sheets.selectExpr("* EXCEPT (cells)", "explode(cells) AS cell")


def _select_valid_cells(cells: DataFrame) -> DataFrame:
    typed_cell, is_valid = _typed_cell_and_filter()
    return cells.select("file_path", "sheet_index", "sheet_name", typed_cell).where(
        is_valid
    )


@cache
def _typed_cell_and_filter() -> tuple[Column, Column]:
    return explode_non_null(decode_cell("cell", "date1904")).alias("typed"), is_kept(
        "typed"
    )


def _find_large_workbooks(
    limit: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_index in range(len(batch)):
            with open_object(batch, row_index) as source:
                if largest_part_size(source) > limit:
                    yield batch.select(["file_path"])[row_index : row_index + 1]


def _unzip(
    names: list[str], limit: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def decode_batch(
        batch: pa.RecordBatch,
    ) -> Iterator[tuple[tuple[int, _DecodedRow], int]]:
        for row_index, should_decode in enumerate(batch["wanted"].to_pylist()):
            if should_decode:
                with open_object(batch, row_index) as source:
                    yield from (
                        ((row_index, decoded_row), size)
                        for decoded_row, size in _decode_workbook(source, limit)
                    )
            else:
                yield (row_index, _DecodedRow(intact=False)), 0

    for batch in batches:
        for chunk, _ in _chunk_by_size(
            decode_batch(batch), min(limit, FILE_BATCH_BYTES)
        ):
            row_indices, decoded_rows = zip(*chunk)
            content_indices = pa.array(
                [
                    None if decoded_row.intact is None else row_index
                    for row_index, decoded_row in chunk
                ],
                pa.int64(),
            )
            columns = {
                name: batch[name].take(
                    content_indices if name == "content" else list(row_indices)
                )
                for name in names
            }
            yield pa.record_batch(
                columns
                | dict(
                    zip(
                        _DecodedRow._fields,
                        pa.array(decoded_rows, _DECODED_ROW_TYPE).flatten(),
                    )
                )
            )


def _decode_workbook(source: BinaryIO, limit: int) -> Iterator[tuple[_DecodedRow, int]]:
    """Yield a workbook's decoded rows with their estimated sizes. The file-level row comes last."""
    try:
        workbook = Workbook(source)
    except CorruptWorkbookError:
        yield _DecodedRow(intact=False), 0
        return
    is_small_string_table = workbook.string_bytes <= limit
    indexed_strings = enumerate(workbook.shared_strings())
    string_lookup = (
        {str(index): text for index, text in indexed_strings}
        if is_small_string_table
        else {}
    )
    for strings, size in _chunk_by_size(
        ((entry, len(entry[1])) for entry in indexed_strings), limit
    ):
        yield _DecodedRow(strings=strings), size

    def read_cells(sheet_part: str) -> Iterator[tuple[tuple, int]]:
        for cell in workbook.cells(sheet_part):
            if cell[1] == SHARED_STRING and is_small_string_table:
                cell = (
                    cell[0],
                    TEXTS[0],
                    string_lookup.get(cell[2].strip().lstrip("+0") or "0", ""),
                    False,
                )
            yield cell, len(cell[2])

    sheets, inline_bytes = [], 0
    for sheet_index, (sheet_name, sheet_part) in enumerate(workbook.tabs, start=1):
        chunks = _chunk_by_size(read_cells(sheet_part), limit)
        first_chunk, size = next(chunks, ([], 0))
        if (
            is_small_string_table
            and size < limit
            and inline_bytes < _CHUNKS_PER_ROW * limit
        ):
            sheets.append(
                (sheet_index, sheet_name, _deduplicate_by_address(first_chunk))
            )
            inline_bytes += size
        else:
            sheets.append((sheet_index, sheet_name, None))
            for cells, size in chain([(first_chunk, size)], chunks):
                yield _DecodedRow(
                    date1904=workbook.date1904,
                    piece=(sheet_index, sheet_name, _deduplicate_by_address(cells)),
                ), size
    yield _DecodedRow(True, workbook.date1904, sheets), inline_bytes


def _deduplicate_by_address(cells: list[tuple]) -> list[tuple]:
    return list({cell[0]: cell for cell in cells}.values())


def _chunk_by_size[Item](
    sized_items: Iterable[tuple[Item, int]], limit: int
) -> Iterator[tuple[list[Item], int]]:
    """Yield chunks of items with their total size, ending each chunk as soon as it reaches ``limit``."""
    chunk, chunk_bytes = [], 0
    for item, size in sized_items:
        chunk.append(item)
        if (chunk_bytes := chunk_bytes + size + _ITEM_OVERHEAD) >= limit:
            yield chunk, chunk_bytes
            chunk, chunk_bytes = [], 0
    if chunk:
        yield chunk, chunk_bytes
