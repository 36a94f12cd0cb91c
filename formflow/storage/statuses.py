"""Resolve file statuses. Jobs append status changes to ``file_status`` instead of updating registry rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def get_latest_statuses(statuses_df: DataFrame) -> DataFrame:
    """Return the latest status record for each processed file."""
    latest_status = F.expr(
        "max_by(struct(hash, file_events, reason, bad_values), batch_no) AS latest"
    )
    return (
        statuses_df.groupBy("file_id").agg(latest_status).select("file_id", "latest.*")
    )


def with_latest_status(registry_df: DataFrame, statuses_df: DataFrame) -> DataFrame:
    """Return the registry with each file's latest status, falling back to its status at registration.

    A failure caused by a missing registry row is recorded without a hash, so registering the file resets it to pending.
    """
    latest_df = get_latest_statuses(statuses_df).selectExpr(
        "file_id AS id", "hash", "file_events AS settled_as"
    )
    joined_df = registry_df.join(latest_df, ["id", "hash"], "left")
    return joined_df.withColumn(
        "file_events", F.coalesce("settled_as", "file_events")
    ).select(*registry_df.columns)
