"""Parse numbers from user-entered text."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from formflow.functions.base import ColumnOrName, as_column

_DIGITS = "[0-9]++(?:_[0-9]++)*+"
_DECIMAL = rf"(?:{_DIGITS}(?:\.(?:{_DIGITS})?)?|\.{_DIGITS})(?:e[+-]?{_DIGITS})?"
_WHITESPACE = r"\p{IsWhite_Space}*+"
# Exclude the sign of a NaN from the capture group, because Spark's cast would reject it.
_NUMBER_PATTERN = rf"(?i)\A{_WHITESPACE}(?:[+-](?=nan))?([+-]?(?:{_DECIMAL}|inf|infinity)|nan){_WHITESPACE}\z"


def text_as_number(text: ColumnOrName) -> Column:
    """Parse text as a double, returning null if it is not numeric.

    Accepts surrounding whitespace, a sign, an exponent, underscores between digits, ``nan`` and ``inf``.
    Rejects decimal commas. Unlike a plain cast, it also rejects ``12d`` and ``0x1p3``.
    """
    return F.replace(F.regexp_extract(text, _NUMBER_PATTERN, 1), F.lit("_")).try_cast(
        "double"
    )


def text_as_integer(text: ColumnOrName) -> Column:
    """Parse optionally signed digits as a 64-bit integer, or return null. Whitespace is not trimmed."""
    text = as_column(text)
    return F.when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast("bigint"))


def is_finite(number: ColumnOrName) -> Column:
    """Return false for NaN and infinities, and null for null. The range check allows Parquet predicate pushdown."""
    number = as_column(number)
    return (number > -math.inf) & (number < math.inf)


def finite_or_null(number: ColumnOrName) -> Column:
    return F.when(is_finite(number), as_column(number))
