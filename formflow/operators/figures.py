"""Deduplicate facts into current figures: one value per operator, year, month and key.

Every submission repeats the year's earlier months, and submissions can be corrected or loaded twice.
Among the finite values, the latest file takes precedence, with ties broken by the largest value.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formflow.functions.dates import MONTHS
from formflow.functions.files import operator_code
from formflow.functions.numbers import is_finite
from formflow.schemas import SUCCESS

SERIES_KEY = ["operator_code", "key_data"]
LINE_KEY = ["operator_code", "jahr", "key_data"]
FIGURE_KEY = ["operator_code", "jahr", "monat", "key_data"]


def filter_success_files(registry: DataFrame) -> DataFrame:
    return registry.filter(f"file_events = '{SUCCESS}'")


def select_file_operators(files: DataFrame) -> DataFrame:
    """Select ``file_data_id`` and ``operator_code`` for the given registry rows."""
    return files.select(
        F.expr("id AS file_data_id"), operator_code("file_name").alias("operator_code")
    )


def filter_valid_facts(facts: DataFrame) -> DataFrame:
    """Keep the facts that have a year and a finite value."""
    return facts.filter("jahr IS NOT NULL").filter(is_finite("value_data"))


def pivot_facts_to_lines(facts: DataFrame) -> DataFrame:
    """Pivot facts to one row per file, year and key, with the months as columns ``m1`` to ``m12``.

    Pivoting first sends up to twelve times fewer rows through downstream shuffles and joins,
    and removes the duplicates from files that were loaded repeatedly.
    """
    month_aggs = [
        F.expr(f"max(if(month = {month}, value_data, NULL)) AS m{month}")
        for month in MONTHS
    ]
    valid_facts = filter_valid_facts(facts).selectExpr("*", "int(monat) AS month")
    return valid_facts.groupBy("file_data_id", "jahr", "key_data").agg(*month_aggs)


def get_latest_lines(facts: DataFrame, files: DataFrame) -> DataFrame:
    """Return one row per operator, year and key, using the facts of the given registry rows.

    ``figures`` holds the latest value for each of the twelve months (null if missing) and ``file_ids`` their
    source files. All aggregates are fixed-width, so Spark uses hash aggregation rather than sort aggregation.
    """
    file_id_exprs = {
        month: f"if(m{month} IS NULL, NULL, file_data_id)" for month in MONTHS
    }
    figures_sql = ", ".join(
        f"max_by(m{month}, {file_id_expr})"
        for month, file_id_expr in file_id_exprs.items()
    )
    file_ids_sql = ", ".join(
        f"max({file_id_expr})" for file_id_expr in file_id_exprs.values()
    )
    return (
        pivot_facts_to_lines(facts)
        .join(select_file_operators(files), "file_data_id")
        .groupBy(*LINE_KEY)
        .agg(
            F.expr(f"array({figures_sql}) AS figures"),
            F.expr(f"array({file_ids_sql}) AS file_ids"),
        )
    )


def get_current_lines(facts: DataFrame, registry: DataFrame) -> DataFrame:
    """Return the latest lines from successfully loaded files."""
    return get_latest_lines(facts, filter_success_files(registry))


def unpivot_lines(lines: DataFrame) -> DataFrame:
    """Unpivot lines to one row per month with a non-null figure."""
    months = lines.selectExpr("*", "posexplode(figures) AS (place, value_data)").filter(
        "value_data IS NOT NULL"
    )
    return months.selectExpr(
        "operator_code",
        "jahr",
        "string(place + 1) AS monat",
        "key_data",
        "file_ids[place] AS file_data_id",
        "value_data",
    )


def build_month_bitmasks(figures: DataFrame) -> DataFrame:
    """Aggregate figures to one row per line key, with a ``months`` bitmask of the months present."""
    return figures.groupBy(*LINE_KEY).agg(
        F.expr("bit_or(shiftleft(1, int(monat))) AS months")
    )


def unpivot_selected_months(lines: DataFrame, month_bitmasks: DataFrame) -> DataFrame:
    """Unpivot only the months selected by ``month_bitmasks``, as returned by ``build_month_bitmasks``."""
    selected_sql = ", ".join(
        f"if(getbit(months, {month}) = 1, figures[{month - 1}], NULL)"
        for month in MONTHS
    )
    return unpivot_lines(
        lines.join(month_bitmasks, LINE_KEY).withColumn(
            "figures", F.expr(f"array({selected_sql})")
        )
    )


def get_current_figures(facts: DataFrame, registry: DataFrame) -> DataFrame:
    """Return the current ``file_data_id`` and ``value_data`` for each operator, year, month and key."""
    return unpivot_lines(get_current_lines(facts, registry))


def filter_effective_updates(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Keep the updates (one per figure) that are new or supersede the existing figure, with their ``change_type``."""
    return (
        resolve_figure_updates(existing, updates).filter("is_update").drop("is_update")
    )


def resolve_figure_updates(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into ``existing``, returning every figure with its ``change_type`` and an ``is_update`` flag.

    Precedence goes to the later file, then to an update over an original ('kept') figure, then to the
    larger value. An update never supersedes itself, so the merge is idempotent.
    """
    old_figures = existing.selectExpr(
        *FIGURE_KEY, "struct(file_data_id, value_data, change_type) AS old"
    )
    supersedes_sql = "(file_data_id, true, value_data) > (old.file_data_id, old.change_type <> 'kept', old.value_data)"
    change_type_sql = "if(old IS NULL OR old.change_type = 'inserted', 'inserted', 'updated') AS change_type"
    is_update_sql = f"file_data_id IS NOT NULL AND (old IS NULL OR {supersedes_sql})"
    resolved_sql = f"if({is_update_sql}, struct(file_data_id, value_data, {change_type_sql}), old) AS winner"
    merged = updates.join(old_figures, FIGURE_KEY, "full").selectExpr(
        *FIGURE_KEY, resolved_sql, f"{is_update_sql} AS is_update"
    )
    return merged.select(*FIGURE_KEY, "winner.*", "is_update")


def sum_months_sql(months: Iterable[int] = MONTHS) -> str:
    """Build SQL that sums the given months of ``figures`` in calendar order, treating nulls as 0."""
    return " + ".join(f"coalesce(figures[{month - 1}], 0)" for month in months)


def count_months_sql(months: Iterable[int] = MONTHS) -> str:
    """Build SQL that counts the non-null figures in the given months."""
    return " + ".join(f"int(figures[{month - 1}] IS NOT NULL)" for month in months)


def sum_shared_months(keys: list[str], **named_lines: DataFrame) -> DataFrame:
    """Join two named sets of lines on ``keys`` and sum each over the ``month_count`` months present in both."""
    left_name, right_name = named_lines
    left, right = (
        lines.selectExpr(*keys, f"figures AS {name}")
        for name, lines in named_lines.items()
    )
    shared_months = (
        left.join(right, keys)
        .selectExpr(*keys, f"inline(arrays_zip({left_name}, {right_name}))")
        .dropna()
    )
    return shared_months.groupBy(*keys).agg(
        F.expr("int(count(*)) AS month_count"),
        *(F.expr(f"sum({name}) AS {name}") for name in named_lines),
    )
