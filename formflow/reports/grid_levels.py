"""Tariff quantities and reactive power per grid level."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formflow.functions.files import operator_code, year_in_name
from formflow.functions.numbers import finite_or_null, text_as_number
from formflow.operators.figures import filter_success_files
from formflow.operators.joins import skew_safe_join
from formflow.sources.staging import with_file_metadata
from formflow.sources.tables import read_tables

_TOTALS = {
    "consumer_total": "endverbraucher_wv",
    "feed_in_total": "einspeiser",
    "pumped_total": "pumpspeicher",
}


def compute_level_totals(records: DataFrame, registry: DataFrame) -> DataFrame:
    """Sum the parseable quantities in each operator's latest successfully loaded filing per year.

    The year is taken from the file name.
    """
    latest_files = (
        with_file_metadata(
            records.select("file_id").distinct(), filter_success_files(registry)
        )
        .groupBy(operator_code("file_name"), year_in_name("file_name").alias("jahr"))
        .agg(F.expr("max(file_id) AS file_id"))
        .filter("jahr IS NOT NULL")
        .select("file_id", "jahr")
    )
    quantities = skew_safe_join(records.distinct(), latest_files, "file_id")
    quantities = quantities.withColumns(
        {total_col: text_as_number(raw_col) for total_col, raw_col in _TOTALS.items()}
    )
    quantities = quantities.withColumns(
        {total_col: finite_or_null(total_col) for total_col in _TOTALS}
    )
    invalid_count_expr = " + ".join(
        f"count({raw_col}) - count({total_col})"
        for total_col, raw_col in _TOTALS.items()
    )
    return quantities.groupBy("jahr", "ckey").agg(
        *(F.expr(f"sum({total_col}) AS {total_col}") for total_col in _TOTALS),
        F.expr("count(DISTINCT file_id) AS operator_count"),
        F.expr(f"{invalid_count_expr} AS unreadable_values"),
    )


def grid_level_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the tariff quantities and reactive power by year and grid level."""
    return compute_level_totals(
        *read_tables(spark, data_dir, "grid_level_history", "file_registry")
    )
