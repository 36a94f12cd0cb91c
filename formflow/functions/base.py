"""Shared helpers for building column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def let(value: ColumnOrName, body: Callable[[Column], Column]) -> Column:
    """Evaluate an expensive expression once, regardless of how often ``body`` references it."""
    return F.get(F.transform(F.array(value), body), 0)


def explode_non_null(value: Column) -> Column:
    """Return the value, dropping rows where it is null.

    A filter on the computed column would be pushed down below the projection and evaluate the expression twice.
    """
    return F.explode(F.array_compact(F.array(value)))
