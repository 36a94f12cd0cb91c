"""Reconcile the registry with the inbox, staging and the fact tables."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formflow.functions.files import content_hash
from formflow.operators.figures import filter_success_files
from formflow.operators.forms import FACT_TABLES, FORMS, count_rows_and_flag_duplicates
from formflow.operators.joins import skew_safe_join
from formflow.schemas import SUCCESS
from formflow.sources.tables import read_tables


def summarise_previous_attempts(
    inbox_objects: DataFrame, registry: DataFrame
) -> DataFrame:
    """Return how often each object's content hash was registered, under any status, and the outcome."""
    attempts = registry.groupBy("hash").agg(
        F.expr(f"bool_or(file_events = '{SUCCESS}') AS loaded"),
        F.expr("count(*) AS attempts"),
        F.expr("max(id) AS last_file_id"),
        F.expr("max_by(file_events, id) AS last_status"),
    )
    uploads = inbox_objects.select("file_path", content_hash("content").alias("hash"))
    return skew_safe_join(uploads, attempts, "hash", "left").selectExpr(
        "file_path",
        "hash",
        "attempts IS NOT NULL AS seen",
        "coalesce(loaded, false) AS loaded",
        "coalesce(attempts, 0) AS attempts",
        "last_file_id",
        "last_status",
    )


def flag_seen_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each upload's content was ever registered, and whether it was loaded."""
    return summarise_previous_attempts(
        *read_tables(spark, data_dir, "inbox_objects", "file_registry")
    )


def audit_registry(
    registry: DataFrame, staged: DataFrame, facts: Mapping[str, DataFrame]
) -> DataFrame:
    """Return one row per file and discrepancy. Tables are reduced to per-file flags and unioned to avoid joins."""
    flag_dfs = [
        registry.selectExpr("id AS file_id", f"file_events = '{SUCCESS}' AS success"),
        filter_success_files(registry)
        .groupBy("hash")
        .agg(F.expr("min(id) AS file_id"), F.expr("true AS first_load")),
        staged.groupBy("file_id", "sheet_name").agg(
            F.expr("count(*) > 1 AS sheet_repeats")
        ),
        *(
            count_rows_and_flag_duplicates(form, facts[form.table]).withColumnRenamed(
                "repeats", "fact_repeats"
            )
            for form in FORMS
        ),
    ]
    # A flag is null when the file is absent from that flag's source.
    flag_columns = ["success", "first_load", "sheet_repeats", "fact_repeats"]
    file_flags = (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), flag_dfs)
        .groupBy("file_id")
        .agg(*(F.expr(f"bool_or({flag}) AS {flag}") for flag in flag_columns))
    )
    audit_rules = {
        "unregistered": "success IS NULL",
        "no_data": "sheet_repeats IS NULL AND fact_repeats IS NULL",
        "facts_without_success": "fact_repeats IS NOT NULL AND NOT success",
        "staged_twice": "sheet_repeats",
        "facts_repeated": "fact_repeats",
        "content_loaded_twice": "success AND first_load IS NULL",
    }
    findings_sql = ", ".join(
        f"if({condition}, '{finding}', NULL)"
        for finding, condition in audit_rules.items()
    )
    return file_flags.selectExpr(
        "file_id", f"explode(array_compact(array({findings_sql}))) AS finding"
    )


def registry_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the registry with staging and the fact tables."""
    registry, staged, *facts = read_tables(
        spark, data_dir, "file_registry", "staged_sheets", *FACT_TABLES
    )
    return audit_registry(registry, staged, dict(zip(FACT_TABLES, facts)))
