"""Derive file metadata from paths, names and content."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from formflow.functions.base import ColumnOrName, as_column
from formflow.functions.text import first_match
from formflow.schemas import ELECTRICITY, GAS, UNKNOWN

WORKBOOK_EXTENSIONS = ("xlsx", "xls")


def content_hash(content: ColumnOrName) -> Column:
    """Return the SHA-256 hash of the content as lowercase hex."""
    return F.sha2(content, 256)


def base_name(file_path: ColumnOrName) -> Column:
    return F.substring_index(file_path, "/", -1)


def extension(file_name: ColumnOrName) -> Column:
    """Return the text after the last dot, or the whole name if there is no dot, in lowercase."""
    return F.lower(F.substring_index(file_name, ".", -1))


def get_parser_type(file_extension: ColumnOrName) -> Column:
    """Map a file extension to 'workbook', 'csv' or 'unsupported'."""
    file_extension = as_column(file_extension)
    return (
        F.when(file_extension.isin(*WORKBOOK_EXTENSIONS), "workbook")
        .when(file_extension == "csv", "csv")
        .otherwise("unsupported")
    )


def energy_type(file_name: ColumnOrName) -> Column:
    """Extract the first energy type between underscores (case-sensitive), defaulting to Unknown."""
    return F.coalesce(
        first_match(file_name, f"_({GAS}|{ELECTRICITY})_"), F.lit(UNKNOWN)
    )


def operator_code(file_name: ColumnOrName) -> Column:
    """Return the file name prefix before the first underscore."""
    return F.substring_index(file_name, "_", 1)


def year_in_name(file_name: ColumnOrName) -> Column:
    """Return the first four-digit sequence between underscores, or null."""
    return first_match(file_name, "_([0-9]{4})_")
