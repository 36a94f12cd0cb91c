"""Parse the staging table's JSON payloads: an object of cells per sheet, or an array of records per CSV file.

A valid payload is exactly one JSON value matching the expected schema. Payloads that are truncated,
wrapped in an array, double-encoded or followed by trailing text parse to null.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F

from formflow.functions.base import ColumnOrName, as_column, let
from formflow.functions.numbers import text_as_number

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}
# Use a random key so that a payload cannot forge the sentinel.
_SENTINEL_KEY = f"seal{uuid.uuid4().hex}"
_SENTINEL_OBJECT = f'{{"{_SENTINEL_KEY}":""}}'
_STRING_OR_NUMBER = r'"((?:[^"\\]++|\\.)*+)"|(-?[0-9][0-9.eE+-]*+)'


def _parse_json_strict(
    payload: ColumnOrName,
    data_type: str,
    sentinel: str,
    is_sentinel: Callable[[Column], Column],
) -> Column:
    """Parse exactly one JSON value, returning null if the payload is malformed or has trailing content.

    ``from_json`` ignores trailing content and returns partial results on errors. To detect both, the payload is
    wrapped in an array inside a struct with a corrupt record column, and must be followed only by ``sentinel``.
    """
    wrapped = F.concat(
        F.lit(f'{{"{_SENTINEL_KEY}":['), payload, F.lit(f",{sentinel}]}}")
    )

    def unwrap(record: Column) -> Column:
        items = record[_SENTINEL_KEY]
        return F.when(
            F.isnull(record["damage"])
            & (F.size(items) == 2)
            & is_sentinel(F.get(items, 1)),
            F.get(items, 0),
        )

    return let(
        F.from_json(
            wrapped,
            f"{_SENTINEL_KEY} array<{data_type}>, damage string",
            _STRICT_JSON_OPTIONS,
        ),
        unwrap,
    )


def _has_sentinel(item: Column) -> Column:
    return F.isnotnull(item[_SENTINEL_KEY])


def parse_sheet_cells(payload: ColumnOrName) -> Column:
    """Parse a payload into a map from address to value. Values are variants to preserve their JSON types."""
    return _parse_json_strict(
        payload, "map<string,variant>", _SENTINEL_OBJECT, _has_sentinel
    )


def parse_selected_cells(payload: ColumnOrName, *addresses: str) -> Column:
    """Parse the given cells into a struct. The rest is validated but not materialized, which is three times as fast."""
    fields = ",".join(f"{address}:variant" for address in (*addresses, _SENTINEL_KEY))
    parsed = _parse_json_strict(
        payload, f"struct<{fields}>", _SENTINEL_OBJECT, _has_sentinel
    )
    return let(parsed, lambda cells: cells.dropFields(_SENTINEL_KEY))


def is_sound(payload: ColumnOrName) -> Column:
    """Check that the payload is a single valid JSON object."""
    return F.isnotnull(parse_selected_cells(payload, "A1"))


def spelled_cells(payload: ColumnOrName) -> Column:
    """Parse a valid payload into a map from address to string, keeping numbers like ``1.50`` and ``1e3`` verbatim."""
    return F.from_json(
        F.regexp_replace(payload, _STRING_OR_NUMBER, '"$1$2"'), "map<string,string>"
    )


def parse_csv_payload(payload: ColumnOrName) -> Column:
    """Parse a payload into an array of maps from column name to string."""
    records = _parse_json_strict(
        payload,
        "array<map<string,string>>",
        f"[{_SENTINEL_OBJECT}]",
        partial(F.exists, f=_has_sentinel),
    )
    return let(records, lambda parsed: F.when(F.forall(parsed, F.isnotnull), parsed))


def cell_type(cell: ColumnOrName) -> Column:
    """Return 'number', 'string' or 'boolean' for a non-null cell."""
    type_name = F.try_element_at(
        F.expr("map('STRING', 'string', 'BOOLEAN', 'boolean')"),
        F.schema_of_variant(cell),
    )
    return F.coalesce(type_name, F.lit("number"))


def cell_text(cell: ColumnOrName) -> Column:
    """Return the cell's string value, or null if the cell is missing, numeric or boolean."""
    return F.when(F.schema_of_variant(cell) == "STRING", as_column(cell).cast("string"))


def cell_number(cell: ColumnOrName) -> Column:
    """Convert a numeric cell to a double. Booleans become 1 or 0."""
    # Converting via JSON text is much faster than a direct cast, which is the fallback for booleans and overflows.
    return F.coalesce(
        F.to_json(cell).try_cast("double"), as_column(cell).try_cast("double")
    )


def cell_as_number(cell: ColumnOrName) -> Column:
    """Coerce a cell to a double for loading: numbers keep their value, booleans become 1 or 0, strings are parsed."""
    cell = as_column(cell)
    is_text = F.schema_of_variant(cell) == "STRING"
    return F.when(is_text, text_as_number(cell.cast("string"))).otherwise(
        cell_number(cell)
    )


def parse_comparable_cells(payload: ColumnOrName) -> Column:
    """Map each address to ``value_type``, ``number_value`` and ``text_value``, as variants do not support equality."""

    def to_typed_struct(_: Column, cell: Column) -> Column:
        return let(
            cell_type(cell),
            lambda value_type: F.struct(
                value_type.alias("value_type"),
                F.when(value_type == "number", cell_number(cell)).alias("number_value"),
                F.when(value_type != "number", cell.cast("string")).alias("text_value"),
            ),
        )

    return F.transform_values(parse_sheet_cells(payload), to_typed_struct)
