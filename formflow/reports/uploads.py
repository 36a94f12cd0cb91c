"""Trace each polled inbox object to its staged file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formflow.functions.files import base_name
from formflow.operators.ordering import with_row_number
from formflow.reports.operations import number_polls, find_presence_intervals
from formflow.sources.staging import with_file_metadata
from formflow.storage.scratch import materialize
from formflow.storage.warehouse import Warehouse

_INTERVAL_KEY = ["file_path", "first_seen", "gone_at"]


def match_intervals_to_files(
    listings: DataFrame, staged: DataFrame, registry: DataFrame
) -> DataFrame:
    """Match each inbox presence interval to the files of the same name that were staged during it.

    An interval runs from its first poll until ``gone_at``, the first poll that no longer lists the path. ``file_id``,
    ``wait_seconds`` and ``fate`` come from the earliest staged match. Unmatched intervals are 'waiting' or 'vanished'.

    One name can have any number of intervals and files, so a range join is avoided. Instead, interval boundaries and
    files are sorted together by name and time. The match count is the number of files before the interval's end minus
    the number before its start.
    """
    polls = number_polls(listings)
    next_polls = polls.toDF("last_seen", "poll_no").join(
        polls.selectExpr("poll_no - 1 AS poll_no", "polled_at AS gone_at"),
        "poll_no",
        "left",
    )
    boundaries = (
        find_presence_intervals(listings)
        .join(next_polls, "last_seen")
        .select(
            *_INTERVAL_KEY,
            base_name("file_path").alias("file_name"),
            F.expr("explode(array(first_seen, gone_at)) AS moment"),
        )
    )
    staged_times = (
        staged.groupBy("file_id")
        .agg(F.expr("min(time_created) AS moment"))
        .filter("moment IS NOT NULL")
    )
    files = materialize(
        with_file_metadata(staged_times, registry).select(
            "file_name", "moment", "file_id", "file_events"
        )
    )
    files = with_row_number(files, ["file_name", "moment", "file_id"], "file_no")
    boundaries = with_row_number(
        materialize(boundaries),
        ["file_name", "moment", "file_path", "first_seen"],
        "end_no",
    )

    # Nulls sort last, so an open end follows all files of the same name, and files follow boundaries on timestamp ties.
    events = boundaries.unionByName(
        files.select("file_name", "moment", "file_no"), allowMissingColumns=True
    )
    ranked_boundaries = with_row_number(
        events, ["file_name", "moment", "end_no", "file_no"]
    ).filter("end_no IS NOT NULL")
    intervals = ranked_boundaries.groupBy(*_INTERVAL_KEY).agg(
        F.expr("min(position - end_no) AS earlier"),
        F.expr("max(position - end_no) - min(position - end_no) AS match_count"),
    )
    matched = (
        intervals.filter("match_count > 0")
        .withColumn("file_no", F.col("earlier") + 1)
        .join(files, "file_no")
    )
    wait_expr = "timestampdiff(SECOND, first_seen, moment) AS wait_seconds"
    unmatched_exprs = "NULL", "NULL", "if(gone_at IS NULL, 'waiting', 'vanished')"
    return matched.selectExpr(
        *_INTERVAL_KEY, "match_count", "file_id", wait_expr, "file_events AS fate"
    ).union(
        intervals.filter("match_count = 0").selectExpr(
            *_INTERVAL_KEY, "match_count", *unmatched_exprs
        )
    )


def trace_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each upload's staging latency, and find uploads that left the inbox without being staged."""
    warehouse = Warehouse(spark, data_dir)
    table_names = "inbox_listings", "staged_sheets", "file_registry"
    return match_intervals_to_files(
        *(warehouse.read(name, must_exist=True) for name in table_names)
    )
