"""Column expressions for months, years and Excel serial dates."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from formflow.functions.addresses import cell_address
from formflow.functions.base import ColumnOrName, as_column
from formflow.functions.text import first_match

# Austrian month names used as headers in the monthly forms.
MONTH_NAMES = (
    "Jänner",
    "Februar",
    "März",
    "April",
    "Mai",
    "Juni",
    "Juli",
    "August",
    "September",
    "Oktober",
    "November",
    "Dezember",
)
MONTHS = range(1, 13)

_EXCEL_EPOCH = date(1899, 12, 30)
_EPOCH_1904_OFFSET_DAYS = (date(1904, 1, 1) - _EXCEL_EPOCH).days
_MAX_DATE_SERIAL = (date.max - _EXCEL_EPOCH).days
_LEAP_BUG_SERIAL = 60
_MILLISECONDS_PER_DAY = 86_400_000


def month_name(month_no: ColumnOrName) -> Column:
    """Return the month name, or null if ``month_no`` is outside 1 to 12."""
    return F.get(F.lit(list(MONTH_NAMES)), as_column(month_no) - 1)


def month_cell_address(month_no: ColumnOrName, row_no: int, first_col: int) -> Column:
    """Return a month's cell address in a row with January in ``first_col``, or null for months outside 1 to 12."""
    month_no = as_column(month_no)
    return F.when(
        month_no.between(1, 12), cell_address(F.lit(row_no), month_no + (first_col - 1))
    )


def extract_year(title: ColumnOrName) -> Column:
    """Return the first sequence of exactly four digits, or null."""
    return first_match(title, "(?<![0-9])([0-9]{4})(?![0-9])")


def format_iso_timestamp(timestamp: ColumnOrName) -> Column:
    """Format a timestamp without time zone as ISO 8601, with six fractional digits unless they are all 0."""
    # date_format would apply the session time zone and shift times that fall in a daylight saving gap.
    text = F.translate(as_column(timestamp).cast("string"), " ", "T")
    return F.when(
        text.contains("."), F.rpad(text, len("yyyy-MM-ddTHH:mm:ss.SSSSSS"), "0")
    ).otherwise(text)


def first_serial_past_9999(date1904: ColumnOrName) -> Column:
    """Return the first serial number beyond the maximum date, 9999-12-31."""
    return (
        _MAX_DATE_SERIAL + 1 - _EPOCH_1904_OFFSET_DAYS * as_column(date1904).cast("int")
    )


def serial_to_iso(serial: ColumnOrName, date1904: ColumnOrName) -> Column:
    """Convert an Excel serial date to an ISO string with millisecond precision. Values below 1 are times of day.

    The 1900 date system includes the nonexistent 29 February 1900, so earlier dates are shifted forward one day.
    Dates beyond the year 9999 return null.
    """
    serial = as_column(serial)
    offset = (
        F.when(as_column(date1904), _EPOCH_1904_OFFSET_DAYS)
        .when(serial < _LEAP_BUG_SERIAL, 1)
        .otherwise(0)
    )
    days = (F.greatest(F.floor(serial), F.lit(0)) + offset).cast("int")
    seconds = (
        F.rint(F.pmod(serial, 1) * _MILLISECONDS_PER_DAY).cast("decimal(8,0)") / 1000
    )
    text = format_iso_timestamp(
        F.expr(f"TIMESTAMP_NTZ '{_EXCEL_EPOCH}'")
        + F.make_dt_interval(days, secs=seconds)
    )
    return F.when(serial < 1, F.substring_index(text, "T", -1)).when(
        serial < _MAX_DATE_SERIAL + 1, text
    )
