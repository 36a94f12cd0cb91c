"""Backfill a form's fact table from all of its staged sheets, e.g. for an initial load.

These loads read every valid sheet of a registered file, regardless of its status. They do not update
the status and are not idempotent: a rerun appends the same facts again.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formflow.functions.files import year_in_name
from formflow.operators.forms import (
    BALANCE,
    GRID_LEVEL,
    LOAD_YEAR,
    SWITCHING,
    Form,
    extract_form_facts,
    unpivot_monthly,
)
from formflow.operators.layouts import OTHER_VARIANT, KeyRange, Layouts
from formflow.plans.transform import (
    INPUT_TABLES,
    read_staged_workbook_sheets,
    read_layouts,
)
from formflow.schemas import GAS
from formflow.sources.staging import with_file_metadata
from formflow.storage.scratch import materialize
from formflow.storage.warehouse import Commit, Warehouse, append

_MONTHLY_COLUMNS = [
    "staged_id",
    "file_data_id",
    "jahr",
    "monat",
    "key_data",
    "value_data",
]


@dataclass(frozen=True)
class CustomForm:
    """A user-defined monthly form with the same layout for every energy type.

    ``key_ranges`` holds (first key, last key, first row) tuples. ``first_col`` is the January column.
    If ``year_from_name`` is set, ``year`` is only a fallback for file names that contain no year.
    """

    sheet_name: str
    table: str
    key_ranges: Sequence[tuple[int, int, int]]
    first_col: int
    dense: bool = True
    year: str = LOAD_YEAR
    year_from_name: bool = False


OUTAGES = CustomForm(
    "MM_Ausfall", "outage_history", [(5001, 5004, 6)], first_col=23, year_from_name=True
)


def extract_staged_facts(warehouse: Warehouse, form: Form) -> DataFrame:
    """Extract facts from a standard form's staged sheets without writing them."""
    return extract_form_facts(
        form,
        _read_registered_sheets(warehouse, form.sheet_name),
        read_layouts(warehouse),
    )


def load_forms(warehouse: Warehouse, *forms: Form) -> Commit:
    """Append standard forms to their fact tables. The returned commit reports the number of rows written."""
    return warehouse.commit(
        *(append(form.table, extract_staged_facts(warehouse, form)) for form in forms)
    )


def load_custom_form(warehouse: Warehouse, form: CustomForm) -> Commit:
    """Append a user-defined form to its own fact table, creating the table if it does not exist."""
    key_ranges = [
        KeyRange(form.sheet_name, variant, *key_range, form.first_col)
        for variant in (GAS, OTHER_VARIANT)
        for key_range in form.key_ranges
    ]
    year = (
        F.coalesce(year_in_name("file_name"), F.lit(form.year))
        if form.year_from_name
        else form.year
    )
    layouts = Layouts.of(warehouse.spark, key_ranges)
    facts = unpivot_monthly(
        _read_registered_sheets(warehouse, form.sheet_name, layouts),
        layouts,
        form.dense,
        year,
    )
    return warehouse.commit(append(form.table, facts))


def _read_registered_sheets(
    warehouse: Warehouse, sheet_name: str, layouts: Layouts | None = None
) -> DataFrame:
    return with_file_metadata(
        read_staged_workbook_sheets(warehouse, sheet_name, layouts=layouts),
        warehouse.read("file_registry"),
    )


def load_monthly_balance(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the balance sheets as dense facts: one row per key and month, including empty cells."""
    warehouse = Warehouse.starting_from(spark, data_dir, INPUT_TABLES, warehouse_dir)
    return load_forms(warehouse, BALANCE).rows(BALANCE.table).select(*_MONTHLY_COLUMNS)


def load_monthly_switching(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the supplier switching sheets as sparse facts: one row per non-empty cell."""
    warehouse = Warehouse.starting_from(spark, data_dir, INPUT_TABLES, warehouse_dir)
    return (
        load_forms(warehouse, SWITCHING).rows(SWITCHING.table).select(*_MONTHLY_COLUMNS)
    )


def load_grid_level_quantities(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the 14 records of each grid level sheet and return them with their staging row ID."""
    warehouse = Warehouse.starting_from(
        spark, data_dir, ["staged_sheets", "file_registry"], warehouse_dir
    )
    records = materialize(extract_staged_facts(warehouse, GRID_LEVEL))
    warehouse.commit(append(GRID_LEVEL.table, records))
    return records


def custom_form_extract(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    form: CustomForm = OUTAGES,
) -> DataFrame:
    """Load a form that has no built-in transform from its layout definition. Defaults to monthly outages."""
    warehouse = Warehouse.starting_from(
        spark, data_dir, ["staged_sheets", "file_registry"], warehouse_dir
    )
    return load_custom_form(warehouse, form).rows(form.table)
