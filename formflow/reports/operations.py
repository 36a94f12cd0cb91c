"""Operational reports on inbox polling and fact table loads."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formflow.operators.forms import FACT_TABLES, GRID_LEVEL, Form, union_by_target
from formflow.operators.ordering import with_row_number
from formflow.sources.staging import with_file_metadata
from formflow.sources.tables import read_table, read_tables

POLLS_PER_BLOCK = 256


def number_polls(listings: DataFrame) -> DataFrame:
    """Assign a consecutive ``poll_no`` to each distinct ``polled_at``, regardless of the time between polls."""
    return with_row_number(
        listings.select("polled_at").distinct(), ["polled_at"], "poll_no"
    )


def find_arrivals(listings: DataFrame) -> DataFrame:
    """Return the paths in each poll that were absent from the immediately preceding poll."""
    polls = number_polls(listings)
    polls = polls.join(
        polls.selectExpr("poll_no + 1 AS poll_no", "polled_at AS previous_poll"),
        "poll_no",
        "left",
    )
    listed_paths = listings.select("polled_at", "file_path").distinct()
    return (
        listed_paths.join(polls, "polled_at")
        .join(
            listed_paths.withColumnRenamed("polled_at", "previous_poll"),
            ["previous_poll", "file_path"],
            "left_anti",
        )
        .select("polled_at", "file_path", "previous_poll")
    )


def new_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the new paths in each recorded inbox poll."""
    return find_arrivals(read_table(spark, data_dir, "inbox_listings"))


def find_presence_intervals(
    listings: DataFrame, polls_per_block: int = POLLS_PER_BLOCK
) -> DataFrame:
    """Find the intervals of consecutive polls in which each path is listed.

    A stuck path appears in every poll. To limit skew, runs are first aggregated within blocks of polls and then
    merged per path.
    """
    polls = number_polls(listings)
    listed_paths = (
        listings.select("polled_at", "file_path", "etag")
        .distinct()
        .join(polls, "polled_at")
    )
    # Gaps and islands: the poll number minus the path's running poll count is constant until the path misses a poll.
    run_id_expr = "poll_no - dense_rank() OVER (PARTITION BY file_path, block ORDER BY poll_no) AS run"
    interval_id_expr = (
        "last_no - sum(polls) OVER (PARTITION BY file_path ORDER BY last_no) AS stay"
    )
    runs = (
        listed_paths.selectExpr("*", f"poll_no DIV {polls_per_block} AS block")
        .selectExpr("*", run_id_expr)
        .groupBy("file_path", "block", "run")
        .agg(
            F.expr("min(polled_at) AS first_seen"),
            F.expr("max(polled_at) AS last_seen"),
            F.expr("max(poll_no) AS last_no"),
            F.expr("max(poll_no) - min(poll_no) + 1 AS polls"),
            F.expr("collect_set(etag) AS etags"),
        )
    )
    return (
        runs.selectExpr("*", interval_id_expr)
        .selectExpr("*", "posexplode(etags) AS (place, etag)")
        .groupBy("file_path", "stay")
        .agg(
            F.expr("min(first_seen) AS first_seen"),
            F.expr("max(last_seen) AS last_seen"),
            F.expr("sum(if(place = 0, polls, 0)) AS poll_count"),
            F.expr("count(DISTINCT etag) AS version_count"),
        )
        .withColumn(
            "still_there", F.col("last_seen") == polls.agg(F.max("polled_at")).scalar()
        )
        .drop("stay")
    )


def inbox_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how long each object stayed in the inbox, and find those that are stuck there."""
    return find_presence_intervals(read_table(spark, data_dir, "inbox_listings"))


def compute_fact_table_metrics(
    facts: Mapping[str, DataFrame], registry: DataFrame
) -> DataFrame:
    """Count files, rows and nulls by target and energy type, with a per-target rollup under energy 'all'."""

    def compute_file_metrics(form: Form) -> DataFrame:
        measure_col = "endverbraucher_wv" if form == GRID_LEVEL else "value_data"
        by_file = facts[form.table].groupBy(F.expr(f"{form.file_column} AS file_id"))
        return by_file.agg(
            F.expr("count(*) AS file_rows"),
            F.expr(f"count_if({measure_col} IS NULL) AS file_nulls"),
        )

    return (
        with_file_metadata(union_by_target(compute_file_metrics), registry, "left")
        .withColumn(
            "energy", F.expr("explode(array(coalesce(energy, 'unregistered'), 'all'))")
        )
        .groupBy("target", "energy")
        .agg(
            F.expr("count(*) AS file_count"),
            F.expr("sum(file_rows) AS row_count"),
            F.expr("sum(file_nulls) AS null_values"),
            F.expr("min(file_rows) AS min_file_rows"),
            F.expr("max(file_rows) AS max_file_rows"),
        )
    )


def load_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report load metrics for each fact table."""
    registry, *facts = read_tables(spark, data_dir, "file_registry", *FACT_TABLES)
    return compute_fact_table_metrics(dict(zip(FACT_TABLES, facts)), registry)
