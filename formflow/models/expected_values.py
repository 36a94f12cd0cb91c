"""Expected balance figures: forecasting, imputation of missing months, and validation of incoming submissions.

All metrics of a network are correlated, so a figure is modelled as its key's level times the network's
activity in that month, and activity as a yearly factor times a seasonal factor. Each is fitted with Tukey's
median polish in log space, which is robust to outliers such as a figure entered a thousand times too large.

A network is one operator's gas or electricity keys. Its number of current figures is bounded by the form and
the calendar regardless of resubmissions, so each network is fitted in memory.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formflow.operators.figures import (
    FIGURE_KEY,
    LINE_KEY,
    SERIES_KEY,
    count_months_sql,
    select_file_operators,
    filter_valid_facts,
)
from formflow.operators.forms import (
    BALANCE,
    extract_facts_with_title_year,
    with_form_cells,
)
from formflow.operators.joins import skew_safe_join
from formflow.operators.layouts import Layouts
from formflow.reports.balance import read_balance_lines
from formflow.schemas import GAS_DELIVERY_KEY
from formflow.sources.staging import get_registered_sheets
from formflow.sources.tables import read_staging
from formflow.storage.scratch import materialize

MIN_OBSERVATIONS = 12
HOLDOUT_ONE_IN = 10
# Midpoint on a log scale between a correct value and one entered in kWh instead of MWh.
EXCESS_FACTOR = 30

_NULL_MONTHS_SQL = "array_repeat(double(NULL), 12)"
_MEDIAN_POLISH_ITERATIONS = 3
# A month off its seasonal fit by more than this factor is treated as a data entry error
# that the median had too few other keys to reject.
_MAX_RESIDUAL = 3
# Shrinks the trend towards zero for networks with a short history.
_TREND_DAMPING = 0.5


def with_expected_values(
    lines: DataFrame, min_figures: int = MIN_OBSERVATIONS
) -> DataFrame:
    """Add an ``expected`` array of twelve monthly values to each line, fitted on ``figures`` only.

    Series with fewer than ``min_figures`` observations contribute to their network's fit but are not returned.
    """
    # Gas keys start at the gas delivery key.
    networks = lines.selectExpr("*", f"int(key_data) >= {GAS_DELIVERY_KEY} AS is_gas")
    schema = f"{networks.schema.toNullable().toDDL()}, expected ARRAY<DOUBLE>"
    by_network = networks.groupBy("operator_code", "is_gas")
    return by_network.applyInArrow(
        lambda group: _fit_network(group, min_figures), schema
    ).drop("is_gas")


def forecast_latest_year(lines: DataFrame) -> DataFrame:
    """Forecast twelve months per series for the latest year in the data, training on earlier years."""
    lines = materialize(lines.drop("file_ids"))
    with_target_year = lines.withColumn(
        "target_year", lines.agg(F.max("jahr")).scalar()
    )
    targets = with_target_year.groupBy(*SERIES_KEY, F.expr("target_year AS jahr")).agg(
        F.expr(f"{_NULL_MONTHS_SQL} AS figures"),
        F.expr("first(figures) FILTER (WHERE jahr = target_year) AS actual"),
        F.expr(
            "first(figures) FILTER (WHERE int(jahr) = int(target_year) - 1) AS prior"
        ),
        F.expr("true AS is_target"),
    )
    history = with_target_year.filter("jahr < target_year").drop("target_year")
    return (
        with_expected_values(targets.unionByName(history, allowMissingColumns=True))
        .filter("is_target")
        .selectExpr("*", "posexplode(expected) AS (place, forecast_value)")
        .selectExpr(
            *SERIES_KEY,
            "string(place + 1) AS monat",
            "jahr",
            "actual[place] AS actual_value",
            "prior[place] AS prior_value",
            "forecast_value",
        )
    )


def forecast_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast every operator's monthly figures for the latest year, as expected values for incoming submissions."""
    return forecast_latest_year(read_balance_lines(spark, data_dir))


def imputations(
    lines: DataFrame, holdout_one_in: int | None = HOLDOUT_ONE_IN
) -> DataFrame:
    """Impute every missing month of the years in which a series has figures.

    A holdout set of observed figures is masked from the model and returned as ``actual_value``, so that
    accuracy can be evaluated on each run. Pass ``holdout_one_in=None`` to train on all figures.
    """
    holdout_sql = (
        f"(int(key_data) + int(jahr) + place + 1) % {holdout_one_in} = 0"
        if holdout_one_in
        else "false"
    )
    masked_lines = lines.selectExpr(
        *LINE_KEY,
        "figures AS actual",
        f"transform(figures, (figure, place) -> if({holdout_sql}, NULL, figure)) AS figures",
    )
    return (
        with_expected_values(masked_lines)
        .filter(f"{count_months_sql()} > 0")
        .selectExpr("*", "posexplode(expected) AS (place, estimated_value)")
        .filter("figures[place] IS NULL")
        .selectExpr(
            *SERIES_KEY,
            "jahr",
            "string(place + 1) AS monat",
            "actual[place] AS actual_value",
            "estimated_value",
        )
    )


def impute_missing_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the figures that operators left blank, along with a holdout set for evaluation."""
    return imputations(read_balance_lines(spark, data_dir))


def flag_excessive_values(
    facts: DataFrame, history: DataFrame, factor: float = EXCESS_FACTOR
) -> DataFrame:
    """Return each valid fact with its ``expected_value`` and a ``verdict``. Facts must have an ``operator_code``.

    A value is 'excessive' if it is at least ``factor`` times as large as expected, 'unexpected' if it is non-zero where
    0 is expected, and otherwise 'plausible'. One historical figure is sufficient; with none the verdict is 'no_history'.
    """
    facts = materialize(filter_valid_facts(facts))
    lines = history.select(*LINE_KEY, "figures").join(
        facts.select(*LINE_KEY).distinct(), LINE_KEY, "full"
    )
    expected = with_expected_values(
        lines.withColumn("figures", F.expr(f"coalesce(figures, {_NULL_MONTHS_SQL})")),
        min_figures=1,
    )
    compared = skew_safe_join(facts, expected, LINE_KEY, "left").selectExpr(
        "staged_id",
        "file_data_id",
        *FIGURE_KEY,
        "value_data",
        "get(expected, int(monat) - 1) AS expected_value",
    )
    return compared.selectExpr(
        "*",
        f"""CASE WHEN expected_value IS NULL THEN 'no_history'
                 WHEN expected_value = 0 THEN if(value_data = 0, 'plausible', 'unexpected')
                 WHEN abs(value_data / expected_value) >= {factor} THEN 'excessive'
                 ELSE 'plausible' END AS verdict""",
    )


def incoming_plausibility_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each staged balance value against its operator's history, so that errors can be followed up early."""
    staging, registry, ranges = read_staging(
        spark, data_dir, "file_registry", "form_layouts"
    )
    sheets = get_registered_sheets(staging.rows, registry, BALANCE.sheet_name)
    layouts = Layouts(ranges)
    sheets = (
        sheets
        if staging.items is None
        else with_form_cells(sheets, staging.items, layouts)
    )
    facts = extract_facts_with_title_year(sheets, layouts)
    return flag_excessive_values(
        facts.join(select_file_operators(registry), "file_data_id"),
        read_balance_lines(spark, data_dir),
    )


def _fit_network(lines: pa.Table, min_figures: int) -> pa.Table:
    keys, key_indices = np.unique(lines["key_data"].to_numpy(), return_inverse=True)
    years, year_indices = np.unique(
        lines["jahr"].cast(pa.int32()).to_numpy(), return_inverse=True
    )
    figures = np.full((len(keys), len(years), 12), np.nan)
    flat_values = (
        lines["figures"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    )
    figures[key_indices, year_indices] = flat_values.reshape(-1, 12)

    by_month = figures.reshape(len(keys), -1)
    _, observed_activity = _median_polish(
        np.log(np.where(by_month > 0, by_month, np.nan))
    )
    with np.errstate(all="ignore"):
        activity = np.exp(_impute_activity(observed_activity.reshape(-1, 12), years))
        # Fit levels on a linear scale so that all-zero series stay zero and negative losses keep their sign.
        levels = _row_nanmedian((figures / activity).reshape(len(keys), -1))
        expected = np.nan_to_num(levels[key_indices, None] * activity[year_indices])

    has_min_figures = np.isfinite(by_month).sum(axis=1) >= min_figures
    expected_column = pa.ListArray.from_arrays(
        np.arange(len(lines) + 1) * 12, expected.ravel()
    )
    return lines.append_column("expected", expected_column).filter(
        has_min_figures[key_indices]
    )


def _impute_activity(observed: np.ndarray, years: np.ndarray) -> np.ndarray:
    """Impute missing or outlying log activity per year and month. Years with no data follow the trend of the others."""
    year_effects, month_effects = _median_polish(observed)
    has_data = np.isfinite(year_effects)
    if not has_data.any():
        return np.zeros_like(observed)
    offsets = years - years[has_data].mean()
    slope = (
        offsets[has_data]
        @ year_effects[has_data]
        / (offsets[has_data] @ offsets[has_data] + _TREND_DAMPING)
    )
    year_effects = np.where(
        has_data, year_effects, year_effects[has_data].mean() + slope * offsets
    )
    fitted = year_effects[:, None] + np.nan_to_num(month_effects)
    return np.where(np.abs(observed - fitted) < np.log(_MAX_RESIDUAL), observed, fitted)


def _median_polish(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fit additive row and column effects to a matrix with missing values. Empty rows and columns get NaN."""
    column_effects = np.zeros(matrix.shape[1])
    for _ in range(_MEDIAN_POLISH_ITERATIONS):
        row_effects = _row_nanmedian(matrix - column_effects)
        column_effects = _row_nanmedian(matrix.T - row_effects)
    return row_effects, column_effects


def _row_nanmedian(matrix: np.ndarray) -> np.ndarray:
    """Return each row's median, ignoring NaNs. ``np.nanmedian`` is many times slower on arrays this small."""
    sorted_rows = np.sort(matrix)
    counts = (~np.isnan(matrix)).sum(axis=1)
    row_indices = np.arange(len(matrix))
    return (
        sorted_rows[row_indices, (counts - 1) // 2]
        + sorted_rows[row_indices, counts // 2]
    ) / 2
