"""Read sheets and CSV files that are too large for a single staging row.

A large sheet still has one row in ``staged_sheets``, but with a null ``json_data``. Its cells, or a CSV file's
records, are stored as rows of ``staged_items`` with JSON-encoded values. Jobs select only the items they need.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formflow.functions.payloads import parse_sheet_cells

_JSON_ENTRY_EXPR = (
    """if(address IS NULL, json_value, concat('"', address, '":', json_value))"""
)


@dataclass(frozen=True)
class Staging:
    """The staged ``rows`` and, if any payloads are too large to inline, their ``items``.

    Each method returns a different view of the data. Only ``whole`` builds rows that grow with sheet size.
    """

    rows: DataFrame
    items: DataFrame | None = None

    def item_by_item(self) -> DataFrame:
        """Return the staged rows, expanding each large one into a row per item with a single-item payload."""
        if self.items is None:
            return self.rows
        return _fill_missing_payloads(
            self.rows,
            self.items.selectExpr("staged_id AS id", f"{_JSON_ENTRY_EXPR} AS entries"),
            "id",
        )

    def cut_to(self, address_filter: Column) -> DataFrame:
        """Return each staged row once, limiting large sheets to the cells that match ``address_filter``."""
        if self.items is None:
            return self.rows
        return with_assembled_payloads(
            self.rows,
            self.items.withColumn(
                "json_value", F.when(address_filter, F.col("json_value"))
            ),
        )

    def whole(self) -> DataFrame:
        """Return each staged row with its full payload, for output formats that require one payload per sheet."""
        return self.cut_to(F.lit(True))

    def large_cells(self) -> DataFrame | None:
        """Return ``staged_id``, ``address`` and ``cell`` for large sheets, for use in per-sheet aggregations."""
        if self.items is None:
            return None
        cell = F.explode(
            parse_sheet_cells(F.expr(f"concat('{{', {_JSON_ENTRY_EXPR}, '}}')"))
        ).alias("address", "cell")
        return self.items.filter("address IS NOT NULL").select("staged_id", cell)


def with_assembled_payloads(
    staged_df: DataFrame, items: DataFrame, id_column: str = "id"
) -> DataFrame:
    """Assemble each null ``json_data`` from the row's items, skipping items with a null ``json_value``."""
    entries = F.expr(
        f"sort_array(collect_list(if(json_value IS NULL, NULL, struct(row_no, {_JSON_ENTRY_EXPR} AS entry))))"
    )
    entries_df = items.groupBy(F.col("staged_id").alias(id_column)).agg(
        F.array_join(entries.entry, ",").alias("entries")
    )
    return _fill_missing_payloads(staged_df, entries_df, id_column)


def _fill_missing_payloads(
    staged_df: DataFrame, entries_df: DataFrame, id_column: str
) -> DataFrame:
    # Force a sort-merge join: repetitive text compresses so well that Spark would broadcast gigabytes of it.
    matched_df = entries_df.hint("merge").join(
        staged_df.filter("json_data IS NULL"), id_column
    )
    payload = F.expr(
        "if(sheet_name IS NULL, concat('[', entries, ']'), concat('{', entries, '}'))"
    )
    unmatched_df = staged_df.filter("json_data IS NULL").join(
        entries_df.select(id_column).distinct(), id_column, "left_anti"
    )
    filled_df = matched_df.withColumn("json_data", payload).drop("entries")
    return (
        staged_df.filter("json_data IS NOT NULL")
        .unionByName(filled_df)
        .unionByName(unmatched_df)
    )
