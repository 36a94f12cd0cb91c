"""Decode raw workbook cells into typed values, filter them, and serialize them as JSON."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from formflow.functions.addresses import address_row
from formflow.functions.base import ColumnOrName, as_column
from formflow.functions.dates import (
    first_serial_past_9999,
    format_iso_timestamp,
    serial_to_iso,
)
from formflow.functions.text import is_missing

# The first row of every sheet is a header and contains no data.
HEADING_ROW = 1
# XLSX cell type codes: number, boolean, ISO date, shared string, and inline text.
NUMBER = "n"
BOOLEAN = "b"
ISO_DATE = "d"
SHARED_STRING = "s"
TEXTS = ("str", "inlineStr")


def decode_cell(cell: ColumnOrName, date1904: ColumnOrName) -> Column:
    """Decode a raw cell (``address``, ``code``, ``stored``, ``is_date``) into ``address``, ``value_type`` and a value.

    Both ``number_value`` and ``text_value`` are null for error cells and cells that cannot be decoded. A
    date-formatted number beyond the year 9999 remains a number.
    """
    cell = as_column(cell)
    code = cell["code"]
    raw_value = cell["stored"]
    number = cell["stored"].try_cast("double")
    is_date = cell["is_date"] & number.between(
        -1e300, first_serial_past_9999(date1904) - 1e-9
    )
    boolean_text = F.when(
        raw_value.rlike(r"(?i)\A\s*(0|1|true|false)\s*\z"),
        raw_value.cast("boolean").cast("string"),
    )

    def build_cell(
        value_type: str, number: Column | None = None, text: Column | None = None
    ) -> Column:
        fields = {"value_type": value_type, "number_value": number, "text_value": text}
        return F.struct(
            cell["address"].alias("address"),
            *(F.lit(value).alias(name) for name, value in fields.items()),
        )

    return (
        F.when(
            (code == NUMBER) & is_date,
            build_cell("datetime", text=serial_to_iso(number, date1904)),
        )
        .when(code == NUMBER, build_cell("number", number))
        .when(code.isin(*TEXTS), build_cell("string", text=raw_value))
        .when(code == BOOLEAN, build_cell("boolean", text=boolean_text))
        .when(
            code == ISO_DATE,
            build_cell(
                "datetime",
                text=format_iso_timestamp(raw_value.try_cast("timestamp_ntz")),
            ),
        )
    )


def is_kept(typed: ColumnOrName) -> Column:
    """Return false for headers, errors, missing markers and 'null' (any case). Keep 0, false and whitespace."""
    typed = as_column(typed)
    text = typed["text_value"]
    is_finite = F.abs(typed["number_value"]) < float("inf")
    is_null_literal = (F.octet_length(text) == len("null")) & text.rlike("(?i)null")
    has_value = F.coalesce(
        is_finite, ~is_missing(text) & ~is_null_literal, F.lit(False)
    )
    is_header = typed["address"].endswith(str(HEADING_ROW)) & (
        address_row(typed["address"]) == HEADING_ROW
    )
    return has_value & ~is_header


def to_json_value(typed: ColumnOrName) -> Column:
    """Serialize the value of a cell that passes ``is_kept`` as JSON."""
    typed = as_column(typed)
    return (
        F.when(
            typed["value_type"] == "number", _format_plain_number(typed["number_value"])
        )
        .when(typed["value_type"] == "boolean", typed["text_value"])
        .otherwise(F.to_json(typed["text_value"].cast("variant")))
    )


def _format_plain_number(number: Column) -> Column:
    """Format a number in plain notation, e.g. 12500000 and 0.1 instead of 1.25E7 and 0.10000000000000001."""
    magnitude = F.abs(number)
    decimal_text = F.rtrim(number.cast("decimal(38,21)").cast("string"), F.lit("0"))
    return (
        F.when(
            (magnitude < 1e16) & (number == F.rint(number)),
            number.cast("bigint").cast("string"),
        )
        .when(
            magnitude.between(1e7, 1e16 - 2) | magnitude.between(1e-4, 1e-3),
            decimal_text,
        )
        .otherwise(number.cast("string"))
    )
