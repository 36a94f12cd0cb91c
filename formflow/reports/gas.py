"""Reports on gas filings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formflow.functions.addresses import address_row
from formflow.functions.dates import month_cell_address, month_name
from formflow.functions.payloads import cell_as_number
from formflow.operators.figures import sum_shared_months
from formflow.operators.forms import BALANCE
from formflow.operators.layouts import STANDARD_RANGES
from formflow.operators.ordering import with_median
from formflow.reports.balance import read_balance_lines
from formflow.schemas import GAS, GAS_DELIVERY_KEY, GAS_LOSSES_KEY
from formflow.sources.staging import get_registered_sheets, with_cells
from formflow.sources.tables import read_staging

_DELIVERY_ROW = next(
    entry for entry in STANDARD_RANGES if str(entry.first_key) == GAS_DELIVERY_KEY
)


def extract_monthly_deliveries(sheets: DataFrame) -> DataFrame:
    """Extract twelve monthly rows from each valid gas balance sheet, ignoring the sheet's own headers."""
    return (
        with_cells(sheets)
        .selectExpr(
            "staged_id", "file_id", "cells", "explode(sequence(1, 12)) AS month_no"
        )
        .withColumn("month_name", month_name("month_no"))
        .withColumn(
            "address",
            month_cell_address(
                "month_no", _DELIVERY_ROW.first_row, _DELIVERY_ROW.first_col
            ),
        )
        .withColumn("cell", F.try_element_at("cells", "address"))
        .withColumn("value_data", cell_as_number("cell"))
        .drop("cells", "cell")
    )


def gas_delivery_by_month_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each gas filing's deliveries to end consumers with the month name and source cell address."""
    staging, registry = read_staging(spark, data_dir, "file_registry")
    staged = staging.cut_to(address_row("address") == _DELIVERY_ROW.first_row)
    return extract_monthly_deliveries(
        get_registered_sheets(staged, registry, BALANCE.sheet_name).filter(
            f"energy = '{GAS}'"
        )
    )


def compute_loss_ratios(lines: DataFrame) -> DataFrame:
    """Compute annual loss-to-delivery ratios and each year's exact median, using only months with both values."""
    annual_totals = sum_shared_months(
        ["operator_code", "jahr"],
        delivered=lines.filter(f"key_data = '{GAS_DELIVERY_KEY}'"),
        losses=lines.filter(f"key_data = '{GAS_LOSSES_KEY}'"),
    )
    ratios = annual_totals.filter("delivered > 0").selectExpr(
        "*", "try_divide(losses, delivered) AS loss_ratio"
    )
    return with_median(
        ratios, ["jahr"], "loss_ratio", unique_by=["operator_code"], name="median_ratio"
    )


def gas_loss_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark each gas operator's network losses against the median of all operators."""
    return compute_loss_ratios(read_balance_lines(spark, data_dir))
