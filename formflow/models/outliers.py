"""Detect outliers in balance figures, such as kWh entered instead of MWh, by iterative sigma clipping."""

from __future__ import annotations

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formflow.operators.figures import SERIES_KEY
from formflow.reports.balance import read_balance_lines

SIGMA_THRESHOLD = 3
# Prevents floating-point error from producing outliers in a constant series.
_EPSILON = 1e-9


def find_outliers(lines: DataFrame) -> DataFrame:
    """Return the positive figures more than three standard deviations from their series mean in log space.

    Clipping repeats until no outliers remain. ``round_no`` is the iteration that removed a figure and
    ``typical_value`` is the geometric mean of the inliers. A series has one current line per calendar year,
    so it fits in a single row and the iterations need no shuffle.
    """
    years = F.expr("sort_array(collect_list(struct(jahr, figures, file_ids))) AS years")
    sigma_clip_udf = F.arrow_udf(
        _sigma_clip_series,
        "ARRAY<STRUCT<place: INT, round_no: INT, typical_value: DOUBLE>>",
    )
    return (
        lines.groupBy(*SERIES_KEY)
        .agg(years)
        .select("*", F.inline(sigma_clip_udf(F.flatten("years.figures"))))
        .selectExpr("*", "years[int(place DIV 12)] AS line")
        .selectExpr(
            "operator_code",
            "line.jahr",
            "string(place % 12 + 1) AS monat",
            "key_data",
            "line.file_ids[place % 12] AS file_data_id",
            "line.figures[place % 12] AS value_data",
            "round_no",
            "typical_value",
        )
    )


def _sigma_clip_series(batch: pa.Array) -> pa.Array:
    """Apply vectorized sigma clipping to a batch of series and return each series' outliers by position."""
    values = batch.flatten().to_numpy(zero_copy_only=False)
    offsets = np.r_[0, batch.value_lengths().to_numpy().cumsum()]
    positions = np.flatnonzero(values > 0)
    series_ids = np.searchsorted(offsets, positions, side="right") - 1
    log_values = np.log(values[positions])
    removal_round = np.zeros(len(log_values), np.int32)
    for round_no in count(1):
        is_inlier = removal_round == 0
        counts = np.bincount(series_ids, is_inlier)[series_ids]
        means = np.bincount(series_ids, log_values * is_inlier)[series_ids] / counts
        deviations = np.abs(log_values - means) * is_inlier
        is_outlier = (
            deviations
            > SIGMA_THRESHOLD
            * np.sqrt(np.bincount(series_ids, deviations**2)[series_ids] / counts)
            + _EPSILON
        )
        if not is_outlier.any():
            break
        removal_round[is_outlier] = round_no

    fields = {
        "place": np.int32(positions - offsets[series_ids]),
        "round_no": removal_round,
        "typical_value": np.exp(means),
    }
    outliers = pa.StructArray.from_arrays(
        [field[~is_inlier] for field in fields.values()], list(fields)
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(positions[~is_inlier], offsets), outliers
    )


def balance_outlier_clipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current balance figures that are outliers in their operator's series."""
    return find_outliers(read_balance_lines(spark, data_dir))
