"""Column expressions for missing-value markers, regex matching and Unicode normalization."""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from formflow.functions.base import ColumnOrName, as_column

# Strings that represent a missing value in a cell or CSV field. They are matched exactly.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def is_missing(text: ColumnOrName) -> Column:
    return as_column(text).isin(*MISSING_MARKERS)


def null_if_missing(text: ColumnOrName) -> Column:
    return F.when(~is_missing(text), as_column(text))


def first_match(text: ColumnOrName, pattern: str) -> Column:
    """Return the first capture group of the first match, or null."""
    return F.nullif(F.regexp_extract(text, pattern, 1), F.lit(""))


def composed(text: ColumnOrName) -> Column:
    """Normalize text to Unicode NFC with a UDF, since Spark has no built-in function for it."""
    return F.arrow_udf(_normalize_unicode_batch, "string")(text)


def _normalize_unicode_batch(texts: pa.Array) -> pa.Array:
    encoded = texts.dictionary_encode()
    normalized = [
        unicodedata.normalize("NFC", text) for text in encoded.dictionary.to_pylist()
    ]
    return pa.array(normalized, pa.string()).take(encoded.indices)
