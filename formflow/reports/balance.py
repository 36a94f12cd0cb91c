"""Monthly balance reports. Resubmitted values are deduplicated so that each counts once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formflow.functions.dates import MONTHS
from formflow.operators.figures import (
    LINE_KEY,
    SERIES_KEY,
    count_months_sql,
    get_current_lines,
    select_file_operators,
    filter_valid_facts,
    filter_success_files,
    sum_months_sql,
)
from formflow.schemas import ELECTRICITY_DELIVERY_KEY, GAS_DELIVERY_KEY
from formflow.sources.tables import read_tables
from formflow.storage.scratch import materialize

PERIODS = {
    **{str(month): [month] for month in MONTHS},
    **{
        f"Q{quarter}": MONTHS[3 * quarter - 3 : 3 * quarter] for quarter in (1, 2, 3, 4)
    },
    "year": MONTHS,
}


def read_balance_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_current_lines(
        *read_tables(spark, data_dir, "balance_history", "file_registry")
    )


def compute_period_totals(lines: DataFrame) -> DataFrame:
    """Aggregate totals by year, key and period. Groups have one row per operator, so no distinct count is needed."""
    period_structs = ", ".join(
        f"struct('{name}' AS period_name, {sum_months_sql(months)} AS total, {count_months_sql(months)} AS months)"
        for name, months in PERIODS.items()
    )
    return (
        lines.selectExpr("jahr", "key_data", f"inline(array({period_structs}))")
        .filter("months > 0")
        .groupBy("jahr", "key_data", "period_name")
        .agg(
            F.expr("sum(total) AS total_value"),
            F.expr("sum(months) AS figure_count"),
            F.expr("count(*) AS operator_count"),
        )
    )


def market_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each balance metric across all operators by month, quarter and year."""
    return compute_period_totals(read_balance_lines(spark, data_dir))


def select_month_columns(lines: DataFrame) -> DataFrame:
    return lines.selectExpr(
        *LINE_KEY,
        *(f"figures[{month - 1}] AS m{month}" for month in MONTHS),
        f"{count_months_sql()} AS month_count",
        f"{sum_months_sql()} AS year_total",
        "array_max(file_ids) AS last_file_id",
    )


def balance_wide_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the balance in the form's wide format: one row per operator, year and key, with twelve month columns."""
    return select_month_columns(read_balance_lines(spark, data_dir))


def compare_with_prior_year(lines: DataFrame) -> DataFrame:
    """Return each monthly value with its prior-year value and year-to-date total.

    Each window partition holds only one row per year.
    """
    series_window = "OVER (PARTITION BY operator_code, key_data ORDER BY jahr)"
    prior_expr = f"if(int(lag(jahr) {series_window}) = int(jahr) - 1, lag(figures) {series_window}, NULL) AS prior"
    ytd_expr = f"array({', '.join(sum_months_sql(MONTHS[:month]) for month in MONTHS)}) AS running"
    return (
        lines.selectExpr("*", prior_expr, ytd_expr)
        .selectExpr("*", "posexplode(figures) AS (place, value_data)")
        .filter("value_data IS NOT NULL")
        .selectExpr(
            "operator_code",
            "jahr",
            "string(place + 1) AS monat",
            "key_data",
            "value_data",
            "prior[place] AS prior_value",
            "try_divide(value_data - prior[place], abs(prior[place])) AS change_ratio",
            "running[place] AS year_to_date",
        )
    )


def balance_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the year-over-year change and year-to-date total for each monthly value."""
    return compare_with_prior_year(read_balance_lines(spark, data_dir))


def find_reporting_gaps(facts: DataFrame, registry: DataFrame) -> DataFrame:
    """Find ranges of missing months between each series' first month and the latest month of any series."""
    reported_months = materialize(
        filter_valid_facts(facts)
        .join(select_file_operators(filter_success_files(registry)), "file_data_id")
        .selectExpr(*SERIES_KEY, "12 * int(jahr) + int(monat) - 1 AS month")
        .distinct()
    )
    next_month_expr = (
        "lead(month) OVER (PARTITION BY operator_code, key_data ORDER BY month)"
    )
    gaps = (
        reported_months.withColumn(
            "last_due", reported_months.agg(F.max("month")).scalar()
        )
        .selectExpr("*", f"coalesce({next_month_expr} - 1, last_due) AS last_missing")
        .filter("last_missing > month")
    )
    return gaps.selectExpr(
        *SERIES_KEY,
        "add_months(DATE '0000-01-01', month + 1) AS gap_start",
        "add_months(DATE '0000-01-01', last_missing) AS gap_end",
        "last_missing - month AS month_count",
        "last_missing = last_due AS still_open",
    )


def filing_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the month ranges for which an operator has not reported deliveries to end consumers."""
    facts, registry = read_tables(spark, data_dir, "balance_history", "file_registry")
    return find_reporting_gaps(
        facts.filter(
            F.col("key_data").isin(GAS_DELIVERY_KEY, ELECTRICITY_DELIVERY_KEY)
        ),
        registry,
    )
