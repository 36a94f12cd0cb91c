"""Reshape staged forms into facts. Cells are located by position; labels are never validated.

The input is staged sheets joined to their files. No shuffle is needed when the layout is broadcast.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from string import ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formflow.functions import payloads
from formflow.functions.dates import extract_year
from formflow.operators.joins import semi_join_batch
from formflow.operators.layouts import VARIANT_KEY, Layouts, with_variant
from formflow.sources.large_payloads import with_assembled_payloads
from formflow.sources.staging import explode_cells, with_cell_texts, with_cells

# Year assigned to facts unless the caller overrides it, regardless of the year on the sheet.
LOAD_YEAR = "2024"


class Form(NamedTuple):
    """A sheet type to load and its target fact table."""

    target: str
    sheet_name: str
    table: str
    file_column: str


BALANCE = Form("balance", "MM_Bil", "balance_history", "file_data_id")
SWITCHING = Form("switching", "MM_Wechsel", "switching_history", "file_data_id")
GRID_LEVEL = Form(
    "grid_level", "Mengen für NV und Blindstrom", "grid_level_history", "file_id"
)

FORMS = (BALANCE, SWITCHING, GRID_LEVEL)
MONTHLY_FORMS = (BALANCE, SWITCHING)
FORM_SHEETS = tuple(form.sheet_name for form in FORMS)
MONTHLY_SHEETS = tuple(form.sheet_name for form in MONTHLY_FORMS)
FACT_TABLES = tuple(form.table for form in FORMS)
# Maps each per-file row count column in reports to its target.
ROW_COLUMNS = {
    "balance_rows": "balance",
    "switching_rows": "switching",
    "grid_rows": "grid_level",
}

# Header cells of a monthly form.
REGISTRATION_CELL = "A4"
TITLE_CELL = "A6"
COMPANY_CELL = "B7"
MONTH_HEADING_ROW = 9


class GridBlock(NamedTuple):
    """A block of seven rows in the grid level sheet, one per level, with its field-to-column mapping."""

    key_prefix: str
    first_row: int
    columns: dict[str, str]


GRID_LEVELS = 7
GRID_FIELDS = (
    "ebene_titel",
    "endverbraucher_wv",
    "einspeiser",
    "pumpspeicher",
    "kommentar",
)
# Tariff quantities, then reactive power.
GRID_BLOCKS = (
    GridBlock(
        "B.2.8",
        3,
        {
            "ebene_titel": "D",
            "endverbraucher_wv": "E",
            "einspeiser": "F",
            "pumpspeicher": "G",
        },
    ),
    GridBlock("B.2.9", 13, {"ebene_titel": "D", "endverbraucher_wv": "H"}),
)

Year = Column | str | None


def with_form_cells(sheets: DataFrame, items: DataFrame, layouts: Layouts) -> DataFrame:
    """Assemble a payload for each sheet staged as ``items``, limited to the cells used by the forms and their headers."""
    fixed_addresses = {REGISTRATION_CELL, TITLE_CELL, COMPANY_CELL} | {
        f"{column}{block.first_row + level}"
        for block in GRID_BLOCKS
        for column in block.columns.values()
        for level in range(GRID_LEVELS)
    }
    fixed_addresses |= {f"{column}{MONTH_HEADING_ROW}" for column in ascii_uppercase}
    cells = semi_join_batch(items, sheets.filter("json_data IS NULL"), ["staged_id"])
    cells = cells.join(
        layouts.distinct_addresses().withColumn("in_layout", F.lit(True)),
        "address",
        "left",
    )
    value = F.when(
        F.col("in_layout") | F.expr(f"address IN {tuple(sorted(fixed_addresses))}"),
        F.col("json_value"),
    )
    return with_assembled_payloads(
        sheets, cells.withColumn("json_value", value), "staged_id"
    )


def extract_layout_cells(sheets: DataFrame, layouts: Layouts) -> DataFrame:
    """Return the cells present in both the sheet and its layout, each with its ``key_data`` and ``monat``."""
    return explode_cells(with_variant(sheets)).join(
        layouts.cells().drop("row_no", "col_no"), [*VARIANT_KEY, "address"]
    )


def unpivot_monthly(
    sheets: DataFrame, layouts: Layouts, dense: bool, year: Year = LOAD_YEAR
) -> DataFrame:
    """Unpivot monthly forms to one fact per valid sheet, key and month.

    A dense form yields a row for every layout cell, with null for missing cells. A sparse form yields rows
    only for cells that are present, so cost scales with the populated cells rather than the size of the form.
    ``year`` is a constant or an expression over the columns of ``sheets``.
    """
    sheets = sheets.withColumn("jahr", F.lit(year).cast("string"))
    if dense:
        # array_union appends the addresses missing from a sheet, and arrays_zip pads their values with null.
        padded_cells_sql = "inline(arrays_zip(array_union(map_keys(cells), addresses), map_values(cells))) AS (address, cell)"
        padded_cells = (
            with_cells(with_variant(sheets))
            .join(layouts.addresses(), VARIANT_KEY)
            .selectExpr("*", padded_cells_sql)
        )
        cells = padded_cells.join(layouts.cells(), [*VARIANT_KEY, "address"])
        cells = cells.withColumn("value_data", payloads.cell_as_number("cell"))
    else:
        cells = extract_layout_cells(sheets, layouts)
    return cells.selectExpr(
        "staged_id",
        "file_id AS file_data_id",
        "jahr",
        "monat",
        "key_data",
        "value_data",
    )


def extract_facts_with_title_year(sheets: DataFrame, layouts: Layouts) -> DataFrame:
    """Extract the populated cells of monthly forms, using the year in each sheet's title and falling back to the load year."""
    year = F.coalesce(extract_year("title"), F.lit(LOAD_YEAR))
    return unpivot_monthly(
        with_cell_texts(sheets, title=TITLE_CELL), layouts, dense=False, year=year
    )


def extract_grid_levels(
    sheets: DataFrame, blocks: tuple[GridBlock, ...] = GRID_BLOCKS
) -> DataFrame:
    """Extract one wide record per valid sheet, block and level. Values remain strings, exactly as staged."""

    def build_record_sql(block: GridBlock) -> str:
        cell_exprs = {
            field: f"try_element_at(cells, '{column}' || (level + {block.first_row - 1}))"
            for field, column in block.columns.items()
        }
        fields_sql = ", ".join(
            f"{cell_exprs.get(field, 'string(NULL)')} AS {field}"
            for field in GRID_FIELDS
        )
        return f"struct('{block.key_prefix}.' || level AS ckey, string(level) AS ebene, {fields_sql})"

    return (
        sheets.filter(F.isnotnull("file_id") & payloads.is_sound("json_data"))
        .select(
            "staged_id", "file_id", payloads.spelled_cells("json_data").alias("cells")
        )
        .selectExpr("*", f"explode(sequence(1, {GRID_LEVELS})) AS level")
        .selectExpr(
            "staged_id",
            "file_id",
            f"inline(array({', '.join(map(build_record_sql, blocks))}))",
        )
    )


def extract_form_facts(
    form: Form, sheets: DataFrame, layouts: Layouts, year: Year = LOAD_YEAR
) -> DataFrame:
    """Extract the facts of one standard form from the sheets whose name matches it exactly."""
    sheets = sheets.filter(F.col("sheet_name") == form.sheet_name)
    if form == GRID_LEVEL:
        return extract_grid_levels(sheets)
    return unpivot_monthly(sheets, layouts, dense=form == BALANCE, year=year)


def union_by_target(
    build_df: Callable[[Form], DataFrame], forms: tuple[Form, ...] = FORMS
) -> DataFrame:
    """Union one DataFrame per form, each labelled with its ``target``."""
    labelled_dfs = (
        build_df(form).selectExpr(f"'{form.target}' AS target", "*") for form in forms
    )
    return reduce(DataFrame.unionByName, labelled_dfs)


def count_facts_by_file(read_table: Callable[[str], DataFrame]) -> DataFrame:
    """Return ``row_count`` per ``target`` and ``file_id``, given a function that reads a fact table by name."""
    facts = union_by_target(
        lambda form: read_table(form.table).selectExpr(f"{form.file_column} AS file_id")
    )
    return facts.groupBy("target", "file_id").agg(F.expr("count(*) AS row_count"))


def count_rows_and_flag_duplicates(form: Form, facts: DataFrame) -> DataFrame:
    """Return the ``row_count`` per ``file_id`` of a fact table, with a ``repeats`` flag for duplicate form cells."""
    # A month bitmask detects duplicates without shuffling one row per fact.
    key_column, cell_count_sql = (
        ("ckey", "1")
        if form == GRID_LEVEL
        else ("key_data", "bit_count(bit_or(shiftleft(1, int(monat))))")
    )
    return (
        facts.groupBy(F.expr(f"{form.file_column} AS file_id"), key_column)
        .agg(F.expr("count(*) AS facts"), F.expr(f"{cell_count_sql} AS cells"))
        .groupBy("file_id")
        .agg(
            F.expr("sum(facts) AS row_count"),
            F.expr("bool_or(facts > cells) AS repeats"),
        )
    )
