"""Reports on supplier switches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formflow import schemas
from formflow.functions.numbers import is_finite
from formflow.operators.figures import (
    LINE_KEY,
    get_current_lines,
    sum_months_sql,
    sum_shared_months,
)
from formflow.sources.tables import read_table, read_tables

# Accuracy for percentile_approx: the relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000


def rank_top_operators(lines: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top N operators per year and key. Each task shuffles only its local top N for ranking."""
    operator_totals = lines.selectExpr(*LINE_KEY, f"{sum_months_sql()} AS switches")
    market_totals = operator_totals.groupBy("jahr", "key_data").agg(
        F.expr("sum(switches) AS market")
    )
    rank_expr = "row_number() OVER (PARTITION BY jahr, key_data ORDER BY switches DESC, operator_code) AS rank_no"
    top_operators = operator_totals.selectExpr("*", rank_expr).filter(
        f"rank_no <= {top_n}"
    )
    return top_operators.join(market_totals, ["jahr", "key_data"]).selectExpr(
        "jahr",
        "key_data",
        "rank_no",
        "operator_code",
        "switches",
        "try_divide(switches, market) AS market_share",
    )


def switching_top_operators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten operators with the most switches for every year and key, with their market share."""
    return rank_top_operators(
        get_current_lines(
            *read_tables(spark, data_dir, "switching_history", "file_registry")
        )
    )


def compute_switching_rates(
    balance_lines: DataFrame, switching_lines: DataFrame
) -> DataFrame:
    """Compute switches per GWh, using only months with both values.

    The energy type is derived from the metric key, not the registry.
    """

    def select_energy_metrics(
        lines: DataFrame, gas_key: str, electricity_key: str
    ) -> DataFrame:
        energy_expr = f"if(key_data = '{gas_key}', '{schemas.GAS}', '{schemas.ELECTRICITY}') AS energy"
        return lines.filter(
            f"key_data IN ('{gas_key}', '{electricity_key}')"
        ).selectExpr("*", energy_expr)

    return sum_shared_months(
        ["operator_code", "energy", "jahr"],
        delivered=select_energy_metrics(
            balance_lines, schemas.GAS_DELIVERY_KEY, schemas.ELECTRICITY_DELIVERY_KEY
        ),
        switches=select_energy_metrics(
            switching_lines, schemas.GAS_SWITCHES_KEY, schemas.ELECTRICITY_SWITCHES_KEY
        ),
    ).selectExpr(
        "*", "if(delivered > 0, 1000 * switches / delivered, NULL) AS switches_per_gwh"
    )


def switching_per_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the balance and switching forms into switches per GWh delivered, by operator, energy type and year."""
    balance, switching, registry = read_tables(
        spark, data_dir, "balance_history", "switching_history", "file_registry"
    )
    return compute_switching_rates(
        get_current_lines(balance, registry), get_current_lines(switching, registry)
    )


def compute_value_ranges(facts: DataFrame) -> DataFrame:
    """Compute the exact min/max and approximate quantiles of each key's finite values.

    Only quantile sketches are shuffled, not the raw values.
    """
    return (
        facts.filter(is_finite("value_data"))
        .groupBy("key_data")
        .agg(
            F.expr("count(*) AS value_count"),
            F.expr("min(value_data) AS min_value"),
            F.expr("max(value_data) AS max_value"),
            F.percentile_approx(
                "value_data", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY
            ).alias("quantiles"),
        )
        .selectExpr(
            "* EXCEPT (quantiles)",
            "quantiles[0] AS p50",
            "quantiles[1] AS p90",
            "quantiles[2] AS p99",
        )
    )


def switching_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the typical range of each switching metric to provide thresholds for plausibility checks."""
    return compute_value_ranges(read_table(spark, data_dir, "switching_history"))
