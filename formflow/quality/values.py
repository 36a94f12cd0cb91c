"""Value-level checks on the monthly forms: non-numeric cells, mismatched totals and unmapped numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formflow import schemas
from formflow.functions.dates import MONTHS
from formflow.functions.numbers import finite_or_null
from formflow.operators.figures import filter_valid_facts
from formflow.operators.forms import extract_layout_cells
from formflow.operators.layouts import VARIANT_KEY, Layouts, with_variant
from formflow.quality.sheets import read_monthly_forms
from formflow.sources.staging import explode_cells
from formflow.sources.tables import read_table
from formflow.storage.scratch import materialize

TOLERANCE = 0.01
# The annual total is in the column immediately after December.
_TOTAL_SLOT = 13


def _map_cells_to_slots(sheets: DataFrame, layouts: Layouts, how: str) -> DataFrame:
    """Return each cell with its row's ``key_data`` and its column position as ``slot``, where January is 1."""
    cells = explode_cells(with_variant(sheets)).join(
        layouts.keys(), [*VARIANT_KEY, "row_no"], how
    )
    return cells.selectExpr("*", "col_no - first_col + 1 AS slot")


def find_non_numeric_cells(sheets: DataFrame, layouts: Layouts) -> DataFrame:
    """Return the layout cells that contain text or a boolean, flagging those that load as null."""
    cells = extract_layout_cells(sheets, layouts).filter("value_type <> 'number'")
    return cells.selectExpr(
        "staged_id",
        "address",
        "value_type",
        "text_value AS raw_value",
        "value_data",
        "value_data IS NULL AS lost",
    )


def number_cast_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report every value cell that was not entered as a number, with the result of casting it."""
    return find_non_numeric_cells(*read_monthly_forms(spark, data_dir))


def frequent_unreadable_texts(
    spark: SparkSession, data_dir: str, min_percent: float = 1
) -> DataFrame:
    """Find candidate missing-value markers: strings that make up at least ``min_percent`` of all unparseable cells.

    The counts are exact: unparseable cells are rare, and frequent values are partially aggregated before the shuffle.
    """
    unparseable_cells = number_cast_report(spark, data_dir).filter("lost")
    counts = materialize(
        unparseable_cells.groupBy("raw_value").agg(F.expr("count(*) AS approx_count"))
    )
    total = counts.agg(F.sum("approx_count")).scalar()
    return counts.withColumn("total_count", total).filter(
        f"100 * approx_count >= {min_percent} * total_count"
    )


def find_mismatched_totals(sheets: DataFrame, layouts: Layouts) -> DataFrame:
    """Return the keys whose annual total is numeric and differs from the sum of their finite monthly values."""
    cells = _map_cells_to_slots(sheets, layouts, "inner").filter(
        f"slot BETWEEN 1 AND {_TOTAL_SLOT}"
    )
    # Adding in calendar order makes the floating-point sum independent of the order of the cells.
    month_sum_sql = " + ".join(
        f"coalesce(max(if(slot = {month}, finite, NULL)), 0)" for month in MONTHS
    )
    return (
        cells.withColumn("finite", finite_or_null("value_data"))
        .groupBy("staged_id", "file_id", "sheet_name", "key_data")
        .agg(
            F.expr(
                f"max(if(slot = {_TOTAL_SLOT}, number_value, NULL)) AS reported_total"
            ),
            F.expr(f"{month_sum_sql} AS month_sum"),
            F.expr(
                f"int(count(if(slot < {_TOTAL_SLOT}, finite, NULL))) AS month_count"
            ),
        )
        .filter(f"abs(reported_total - month_sum) > {TOLERANCE}D")
    )


def annual_total_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find form rows whose reported annual total does not match the sum of their twelve months."""
    return find_mismatched_totals(*read_monthly_forms(spark, data_dir))


def find_unmapped_numbers(sheets: DataFrame, layouts: Layouts) -> DataFrame:
    """Return the numeric cells that are neither a layout cell nor a key's annual total."""
    unmapped_cells = _map_cells_to_slots(sheets, layouts, "left").filter(
        f"slot IS NULL OR slot NOT BETWEEN 1 AND {_TOTAL_SLOT}"
    )
    return unmapped_cells.filter("value_type = 'number'").selectExpr(
        "staged_id",
        "file_id",
        "sheet_name",
        "address",
        "number_value",
        "slot IS NOT NULL AS in_layout_row",
    )


def unmapped_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the numbers in monthly forms that the layouts never read."""
    return find_unmapped_numbers(*read_monthly_forms(spark, data_dir))


def check_gas_consumer_totals(facts: DataFrame) -> DataFrame:
    """Check that the figure for other consumers equals deliveries minus load-metered consumers and households.

    Returns one row per file and month that has all four keys.
    """
    keys_by_alias = {
        "delivered": schemas.GAS_DELIVERY_KEY,
        "load_metered": schemas.GAS_LOAD_METERED_KEY,
        "households": schemas.GAS_HOUSEHOLDS_KEY,
        "reported_rest": schemas.GAS_OTHER_CONSUMERS_KEY,
    }
    group_columns = ["file_data_id", "jahr", "monat"]
    return (
        filter_valid_facts(facts)
        .filter(F.col("key_data").isin(*keys_by_alias.values()))
        .groupBy(*group_columns)
        .agg(
            *(
                F.expr(f"max(if(key_data = '{key}', value_data, NULL)) AS {alias}")
                for alias, key in keys_by_alias.items()
            )
        )
        .dropna()
        .selectExpr(
            *group_columns,
            "delivered - load_metered - households AS expected_rest",
            "reported_rest",
        )
        .selectExpr(
            "*", f"abs(expected_rest - reported_rest) <= {TOLERANCE}D AS consistent"
        )
    )


def gas_identity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that deliveries in every gas balance equal the sum of load-metered, household and other consumption."""
    return check_gas_consumer_totals(read_table(spark, data_dir, "balance_history"))
