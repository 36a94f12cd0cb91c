"""Join helpers for skewed keys and very large tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

# Maximum size, as Parquet files, of a DataFrame that gets a broadcast hint.
MAX_BROADCAST_BYTES = 8 << 20


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate. It is based on file sizes and tends to overestimate after a join."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_small(df: DataFrame) -> bool:
    return estimate_size_bytes(df) <= MAX_BROADCAST_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if its files are small. Otherwise joining it requires a shuffle."""
    return F.broadcast(df) if is_small(df) else df


def skew_safe_join(
    df: DataFrame, lookup: DataFrame, keys: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a DataFrame with potentially skewed keys to a lookup table with one row per key.

    Adaptive query execution does not split a skewed partition whose partitioning is shared with an aggregation before
    or after the join. Adding a hash of the keys as an extra join key gives the join its own partitioning.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    return (
        _with_partition_hash(df, keys)
        .join(_with_partition_hash(lookup, keys), [*keys, "_spread"], how)
        .drop("_spread")
    )


def semi_join_batch(table: DataFrame, batch: DataFrame, keys: list[str]) -> DataFrame:
    """Return the rows of ``table`` whose keys occur at least once in ``batch``. A small batch requires only a scan."""
    batch_keys = batch.select(*keys)
    if is_small(batch_keys):
        return table.join(F.broadcast(batch_keys), keys, "left_semi").select(
            *table.columns
        )
    return skew_safe_join(table, batch_keys.distinct(), keys, "left_semi").select(
        *table.columns
    )


def anti_join_batch(table: DataFrame, batch: DataFrame, keys: list[str]) -> DataFrame:
    """Return the rows of ``table`` whose keys do not occur in ``batch``: the complement of ``semi_join_batch``."""
    batch_keys = batch.select(*keys)
    if is_small(batch_keys):
        return table.join(F.broadcast(batch_keys), keys, "left_anti").select(
            *table.columns
        )
    return skew_safe_join(table, batch_keys.distinct(), keys, "left_anti").select(
        *table.columns
    )


def prefilter_for_join(
    table: DataFrame, batch: DataFrame, keys: list[str]
) -> DataFrame:
    """Filter ``table`` to the keys in ``batch`` if they can be broadcast, so a later join avoids shuffling the full table."""
    return (
        semi_join_batch(table, batch, keys) if is_small(batch.select(*keys)) else table
    )


def filter_new_rows(table: DataFrame, batch: DataFrame, keys: list[str]) -> DataFrame:
    """Return the rows of ``batch`` whose keys are not yet in ``table``, which can be of any size."""
    return batch.join(
        prefilter_for_join(table.select(*keys), batch, keys), keys, "left_anti"
    )


def _with_partition_hash(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    # Cast to bigint because equal integers of different widths would hash differently.
    key_exprs = [
        f"bigint({key})" if isinstance(df.schema[key].dataType, IntegralType) else key
        for key in keys
    ]
    return df.selectExpr("*", f"hash({', '.join(key_exprs)}) AS _spread")
