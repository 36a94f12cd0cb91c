"""Skew-safe alternatives to ordered window functions.

A window sorts each group in a single task. These operators use range partitioning instead, so a group
that holds a third of the table is spread over a third of the tasks.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formflow.operators.joins import skew_safe_join
from formflow.storage.scratch import materialize

# monotonically_increasing_id stores the row offset in these low bits and the partition ID in the upper bits.
_ROW_BITS = 33


def with_row_number(
    df: DataFrame,
    order_by: Sequence[str],
    name: str = "position",
    store: Callable[[DataFrame], DataFrame] = materialize,
) -> DataFrame:
    """Add consecutive row numbers starting at 1, sorted by ``order_by`` ascending with nulls last.

    ``order_by`` should be a unique key, since tied rows cannot be split across tasks. Only one
    count per partition is collected to the driver.
    """
    sorted_df = df.orderBy(*map(F.asc_nulls_last, order_by))
    materialized = store(sorted_df.withColumn(name, F.monotonically_increasing_id()))
    partition_id = F.expr(f"int(shiftright({name}, {_ROW_BITS}))")
    row_counts = dict(materialized.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (row_counts.get(index, 0) for index in range(max(row_counts, default=0))),
        initial=1,
    )
    offset = F.get(
        F.from_json(F.lit(json.dumps(list(offsets))), "array<bigint>"), partition_id
    )
    return materialized.withColumn(name, offset + F.pmod(name, F.lit(1 << _ROW_BITS)))


def with_previous_row(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add the preceding row in the group as the struct ``previous``, dropping each group's first row."""
    numbered = with_row_number(df, [*group_by, *order_by])
    previous = numbered.select(
        F.expr("position + 1 AS position"),
        *group_by,
        F.struct(*df.columns).alias("previous"),
    )
    return numbered.join(previous, ["position", *group_by]).drop("position")


def with_median(
    df: DataFrame,
    group_by: Sequence[str],
    value_col: str,
    unique_by: Sequence[str],
    name: str,
) -> DataFrame:
    """Add the exact per-group median of ``value_col``, ignoring nulls.

    ``unique_by`` identifies rows within a group. For an even count, the two middle values are averaged.
    """
    numbered = with_row_number(df, [*group_by, value_col, *unique_by])
    non_null = numbered.filter(F.isnotnull(value_col))
    endpoint_sums = non_null.groupBy(*group_by).agg(
        F.expr("min(position) + max(position) AS ends")
    )
    midpoints = endpoint_sums.selectExpr(
        "explode(array(ends DIV 2, (ends + 1) DIV 2)) AS position"
    )
    medians = (
        non_null.join(midpoints, "position", "left_semi")
        .groupBy(*group_by)
        .agg(F.avg(value_col).alias(name))
    )
    return skew_safe_join(numbered, medians, list(group_by), "left").select(
        *df.columns, name
    )
