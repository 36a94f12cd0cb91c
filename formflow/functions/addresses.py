"""A1 cell addresses. Rows and columns are 1-based, and column names have at most three letters."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from formflow.functions.base import ColumnOrName, as_column

_COLUMN_AA, _COLUMN_AAA = 27, 703


def column_name(col_no: ColumnOrName) -> Column:
    """Convert a column number to letters: 1 is A, 26 is Z and 27 is AA."""
    col_no = as_column(col_no)

    def get_letter(first_column: int, step: int) -> Column:
        return F.when(
            col_no >= first_column,
            F.char(F.floor((col_no - first_column) / step) % 26 + ord("A")),
        )

    return F.concat_ws(
        "",
        get_letter(_COLUMN_AAA, 26 * 26),
        get_letter(_COLUMN_AA, 26),
        get_letter(1, 1),
    )


def cell_address(row_no: ColumnOrName, col_no: ColumnOrName) -> Column:
    return F.concat(column_name(col_no), as_column(row_no).cast("string"))


def address_row(address: ColumnOrName) -> Column:
    _, second, third = _letter_ordinals(address)
    start = F.when(second < 1, 2).when(third < 1, 3).otherwise(4)
    return F.substr(address, start).try_cast("int")


def address_column(address: ColumnOrName) -> Column:
    first, second, third = _letter_ordinals(address)
    two_letter_col = first * 26 + second
    return (
        F.when(second < 1, first)
        .when(third < 1, two_letter_col)
        .otherwise(two_letter_col * 26 + third)
    )


def _letter_ordinals(address: ColumnOrName) -> list[Column]:
    """Return the ordinals of the first three characters, where A is 1 and digits are less than 1."""
    return [
        F.ascii(F.substring(address, position, 1)) - (ord("A") - 1)
        for position in (1, 2, 3)
    ]
