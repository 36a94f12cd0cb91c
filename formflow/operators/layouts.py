"""Form layout metadata that maps each key and month of a monthly form to a cell."""

from __future__ import annotations

import json
from collections.abc import Iterable
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formflow.functions.addresses import cell_address
from formflow.schemas import GAS, TABLE_SCHEMAS
from formflow.sources.tables import read_table

# Gas files have their own variant of each form. Electricity and unknown energy types share this one.
OTHER_VARIANT = "other"
VARIANT_KEY = ["sheet_name", "energy_variant"]

_MAX_BROADCAST_RANGES = 10_000
_MAX_BROADCAST_KEYS = 50_000


class KeyRange(NamedTuple):
    """A range of consecutive keys in consecutive rows, with January in ``first_col`` (column A is 1)."""

    sheet_name: str
    energy_variant: str
    first_key: int
    last_key: int
    first_row: int
    first_col: int


# Cell ranges of the values in the monthly balance and switching forms.
STANDARD_RANGES = (
    KeyRange("MM_Bil", GAS, 2022, 2025, first_row=11, first_col=3),
    KeyRange("MM_Bil", GAS, 2026, 2029, first_row=29, first_col=3),
    KeyRange("MM_Bil", GAS, 2031, 2032, first_row=34, first_col=3),
    KeyRange("MM_Bil", OTHER_VARIANT, 1633, 1651, first_row=11, first_col=4),
    KeyRange("MM_Wechsel", GAS, 1652, 1665, first_row=11, first_col=5),
    KeyRange("MM_Wechsel", GAS, 1666, 1860, first_row=35, first_col=5),
    KeyRange("MM_Wechsel", OTHER_VARIANT, 1, 16, first_row=11, first_col=6),
    KeyRange("MM_Wechsel", OTHER_VARIANT, 17, 903, first_row=43, first_col=6),
)


def with_variant(sheets: DataFrame) -> DataFrame:
    """Add an ``energy_variant`` column derived from ``energy``."""
    return sheets.withColumn(
        "energy_variant", F.expr(f"if(energy = '{GAS}', '{GAS}', '{OTHER_VARIANT}')")
    )


def expand_keys(ranges: DataFrame) -> DataFrame:
    """Explode ranges into one row per variant and key, with its ``row_no`` and ``first_col``."""
    keys = ranges.filter("first_key <= last_key").selectExpr(
        "*", "explode(sequence(first_key, last_key)) AS key"
    )
    return keys.selectExpr(
        *VARIANT_KEY,
        "string(key) AS key_data",
        "first_row + key - first_key AS row_no",
        "first_col",
    )


def expand_cells(ranges: DataFrame) -> DataFrame:
    """Explode ranges into one row per variant, key and month, with the cell position and address."""
    months = expand_keys(ranges).selectExpr("*", "explode(sequence(1, 12)) AS month")
    cells = months.selectExpr(
        *VARIANT_KEY,
        "key_data",
        "string(month) AS monat",
        "row_no",
        "first_col + month - 1 AS col_no",
    )
    return cells.withColumn("address", cell_address("row_no", "col_no"))


class Layouts:
    """Lookup tables built from key ranges, for joining to sheets or cells.

    The lookups are broadcast if the ranges are within the size limits, as any hand-written set will be.
    Otherwise Spark chooses the join strategy.
    """

    def __init__(self, ranges: DataFrame):
        self.ranges = ranges

    @classmethod
    def of(
        cls, spark: SparkSession, ranges: Iterable[KeyRange] = STANDARD_RANGES
    ) -> Layouts:
        rows = [
            {"layout_id": layout_id, **key_range._asdict()}
            for layout_id, key_range in enumerate(ranges, start=1)
        ]
        ranges_array = F.from_json(
            F.lit(json.dumps(rows)), f"array<struct<{TABLE_SCHEMAS['form_layouts']}>>"
        )
        return cls(spark.range(1, numPartitions=1).select(F.inline(ranges_array)))

    def cells(self) -> DataFrame:
        return self._joinable(self._cells)

    def keys(self) -> DataFrame:
        return self._joinable(expand_keys(self.ranges))

    def addresses(self) -> DataFrame:
        """Return one row per variant, with an array of its cell addresses."""
        per_variant = self._cells.groupBy(*VARIANT_KEY)
        return self._joinable(
            per_variant.agg(F.expr("collect_list(address) AS addresses"))
        )

    def distinct_addresses(self) -> DataFrame:
        """Return the distinct cell addresses across all variants."""
        return self._joinable(self._cells.select("address").distinct())

    def variants(self) -> DataFrame:
        """Return one row per variant, with the column number for January."""
        return self._joinable(
            self.ranges.groupBy(*VARIANT_KEY).agg(F.expr("min(first_col) AS first_col"))
        )

    def is_empty(self) -> bool:
        return not self._key_counts

    @cached_property
    def _cells(self) -> DataFrame:
        return expand_cells(self.ranges)

    @cached_property
    def _key_counts(self) -> list[int]:
        sizes = self.ranges.selectExpr("greatest(last_key + 1L - first_key, 0)")
        return [size for (size,) in sizes.take(_MAX_BROADCAST_RANGES + 1)]

    def _joinable(self, df: DataFrame) -> DataFrame:
        can_broadcast = (
            len(self._key_counts) <= _MAX_BROADCAST_RANGES
            and sum(self._key_counts) <= _MAX_BROADCAST_KEYS
        )
        return F.broadcast(df) if can_broadcast else df


def expand_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored layouts and return the cell for each key and month."""
    return expand_cells(read_table(spark, data_dir, "form_layouts"))
