"""Reconcile stored facts with their staged source sheets, to repair facts or clear a closed year's staging data."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formflow.functions.files import year_in_name
from formflow.functions.payloads import is_sound
from formflow.operators.figures import filter_success_files
from formflow.operators.forms import (
    FACT_TABLES,
    FORM_SHEETS,
    FORMS,
    GRID_FIELDS,
    GRID_LEVEL,
    LOAD_YEAR,
    Form,
    extract_form_facts,
    union_by_target,
)
from formflow.operators.joins import prefilter_for_join, semi_join_batch
from formflow.plans.transform import with_large_sheet_payloads, read_layouts
from formflow.schemas import SUCCESS
from formflow.sources.staging import filter_sheets_by_name, with_file_metadata
from formflow.sources.tables import repartition_small_scan
from formflow.storage.scratch import ScratchDirectory, materialize
from formflow.storage.sieve import split_by_key_match
from formflow.storage.warehouse import Warehouse, append, delete

# Staging tables for the current year and for closed years that have not been cleared yet.
STAGING_TABLES = ("staged_sheets", "staged_history")
CLOSED_YEAR = "2023"

_INPUT_TABLES = ("file_registry", "form_layouts", *FACT_TABLES)


def clear_year(warehouse: Warehouse, year: str) -> DataFrame:
    """Delete the staged rows of a year's Success files whose stored facts all match the staged data.

    Facts are compared as sets of rows, ignoring their year. Returns each staged file's ``rows_before``, ``rows_after``
    and ``outcome``: 'not_loaded', 'other_year', 'no_form', 'damaged', 'mismatch' or 'cleared'. Only staging buckets
    with deleted rows are rewritten.
    """
    layouts = read_layouts(warehouse)
    with ScratchDirectory(warehouse.spark) as scratch:
        files = with_file_metadata(
            _count_staged_rows(warehouse, "rows_before"),
            warehouse.read("file_registry"),
            "left",
        )
        files = scratch.store(
            files.withColumn("is_due", year_in_name("file_name").eqNullSafe(str(year)))
        )
        eligible_files = (
            filter_success_files(files).filter("is_due").select("file_id", "energy")
        )
        sheets = filter_sheets_by_name(
            repartition_small_scan(_read_staging(warehouse), "id"), *FORM_SHEETS
        )
        sheets = scratch.store(
            with_large_sheet_payloads(
                warehouse, prefilter_for_join(sheets, eligible_files, ["file_id"])
            ).join(eligible_files, "file_id")
        )

        def find_mismatches(form: Form) -> DataFrame:
            stored = semi_join_batch(
                _select_comparable_facts(form, warehouse.read(form.table)),
                eligible_files,
                ["file_id"],
            )
            return _find_mismatched_files(
                stored,
                _select_comparable_facts(
                    form, extract_form_facts(form, sheets, layouts)
                ),
            )

        payload_validity = sheets.groupBy("file_id").agg(
            F.bool_and(is_sound("json_data")).alias("sound")
        )
        mismatches = (
            union_by_target(find_mismatches)
            .selectExpr("file_id", "true AS differs")
            .distinct()
        )
        outcome_expr = f"""CASE WHEN NOT file_events <=> '{SUCCESS}' THEN 'not_loaded'
                           WHEN NOT is_due THEN 'other_year'
                           WHEN sound IS NULL THEN 'no_form'
                           WHEN NOT sound THEN 'damaged'
                           WHEN differs THEN 'mismatch'
                           ELSE 'cleared' END AS outcome"""
        outcomes = files.join(payload_validity, "file_id", "left").join(
            mismatches, "file_id", "left"
        )
        outcomes = materialize(
            outcomes.selectExpr("file_id", outcome_expr, "rows_before")
        )

    cleared_ids = outcomes.filter("outcome = 'cleared'").select("file_id")
    warehouse.commit(
        *(delete(table, cleared_ids) for table in (*STAGING_TABLES, "staged_items"))
    )
    return outcomes.join(
        _count_staged_rows(warehouse, "rows_after"), "file_id", "left"
    ).fillna(0, "rows_after")


def clear_closed_staging(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    year: str = CLOSED_YEAR,
) -> DataFrame:
    """Clear a closed year's staging data and report the outcome for each staged file."""
    warehouse = Warehouse.starting_from(
        spark, data_dir, [*STAGING_TABLES, *_INPUT_TABLES], warehouse_dir
    )
    return clear_year(warehouse, year)


def repair_facts(
    warehouse: Warehouse, staging_table: str = "staged_history"
) -> DataFrame:
    """Repair the facts of Success files to match the latest valid sheet for each file and form.

    A mismatched fact is 'missing', 'surplus' or 'changed'. Its stored rows are replaced by the expected row, if any,
    with the year taken from the file name. Matching duplicates and the facts of forms without a valid sheet are kept.
    All repairs run in one commit that rewrites only the affected buckets. Returns each ``finding`` with the fact as
    stored after the repair.
    """
    layouts = read_layouts(warehouse)
    with ScratchDirectory(warehouse.spark) as scratch:
        sheets = filter_sheets_by_name(
            repartition_small_scan(warehouse.read(staging_table), "id"), *FORM_SHEETS
        )
        sheets = with_large_sheet_payloads(warehouse, sheets, layouts)
        latest_ids = sheets.filter(is_sound("json_data")).groupBy(
            "file_id", "sheet_name"
        )
        latest_ids = latest_ids.agg(F.expr("max(staged_id) AS staged_id"))
        sheet_metadata = with_file_metadata(
            latest_ids, filter_success_files(warehouse.read("file_registry"))
        )
        sheet_metadata = scratch.store(
            sheet_metadata.select("staged_id", "file_name", "energy")
        )
        source_sheets = scratch.store(sheets.join(sheet_metadata, "staged_id"))
        year = F.coalesce(year_in_name("file_name"), F.lit(LOAD_YEAR))

        changes, mismatches_by_form = [], {}
        for form in FORMS:
            expected = extract_form_facts(form, source_sheets, layouts, year)
            files = scratch.store(
                source_sheets.filter(F.col("sheet_name") == form.sheet_name).select(
                    "file_id", "staged_id"
                )
            )
            mismatches = mismatches_by_form[form] = materialize(
                _find_mismatched_facts(
                    form, warehouse.read(form.table), expected, files
                )
            )
            changes += [
                delete(
                    form.table,
                    mismatches.selectExpr(
                        f"file_id AS {form.file_column}", *_key_columns(form)
                    ),
                ),
                append(
                    form.table,
                    mismatches.filter("expected IS NOT NULL").select("expected.*"),
                ),
            ]
    warehouse.commit(*changes)
    return union_by_target(
        lambda form: _with_stored_fact(form, mismatches_by_form[form], warehouse)
    )


def repair_facts_from_staging(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Reconcile the facts of closed years with their staged sheets, value by value, and repair any mismatches."""
    return repair_facts(
        Warehouse.starting_from(
            spark, data_dir, ["staged_history", *_INPUT_TABLES], warehouse_dir
        )
    )


def _read_staging(warehouse: Warehouse) -> DataFrame:
    return reduce(DataFrame.unionByName, map(warehouse.read, STAGING_TABLES))


def _count_staged_rows(warehouse: Warehouse, count_column: str) -> DataFrame:
    return (
        _read_staging(warehouse)
        .groupBy("file_id")
        .agg(F.count("*").alias(count_column))
    )


def _key_columns(form: Form) -> list[str]:
    return ["ckey"] if form == GRID_LEVEL else ["key_data", "monat"]


def _value_columns(form: Form) -> list[str]:
    return ["ebene", *GRID_FIELDS] if form == GRID_LEVEL else ["value_data"]


def _select_comparable_facts(
    form: Form, facts: DataFrame, *extra_exprs: str
) -> DataFrame:
    """Select ``file_id``, the key columns and a ``value`` struct, in which null equals null and NaN equals NaN."""
    value_expr = f"struct({', '.join(_value_columns(form))}) AS value"
    return facts.selectExpr(
        f"{form.file_column} AS file_id", *_key_columns(form), value_expr, *extra_exprs
    )


def _find_mismatched_files(stored: DataFrame, expected: DataFrame) -> DataFrame:
    """Return the ``file_id`` of each fact that appears in only one of the two inputs.

    A single aggregation over both deduplicates before the shuffle and partitions large files by fact to avoid skew.
    """
    combined = stored.withColumn("side", F.lit(1)).unionByName(
        expected.withColumn("side", F.lit(2))
    )
    return (
        combined.groupBy(*stored.columns)
        .agg(F.expr("bit_or(side) AS sides"))
        .filter("sides <> 3")
        .select("file_id")
    )


def _find_mismatched_facts(
    form: Form, stored: DataFrame, expected: DataFrame, files: DataFrame
) -> DataFrame:
    """Return the missing, surplus and changed facts of ``files``, each with its ``expected`` row as a struct."""
    join_keys = ["file_id", *_key_columns(form)]
    min_expr, max_expr = "min(value)", "max(value)"
    if form != GRID_LEVEL:
        # Min/max on a struct needs a sort aggregate, while a numeric column allows a hash aggregate. Nulls sort first.
        min_expr = "struct(if(count(value.value_data) = count(*), min(value.value_data), NULL) AS value_data)"
        max_expr = "struct(max(value.value_data) AS value_data)"
    stored_stats = split_by_key_match(
        _select_comparable_facts(form, stored), files.select("file_id")
    ).touched.groupBy(*join_keys)
    stored_stats = stored_stats.agg(
        F.expr("count(*) AS rows_before"),
        F.expr(f"{min_expr} AS least"),
        F.expr(f"{max_expr} AS most"),
    )
    finding_expr = """CASE WHEN rows_before IS NULL THEN 'missing'
                      WHEN expected IS NULL THEN 'surplus'
                      WHEN least <> value OR most <> value THEN 'changed' END AS finding"""
    joined = _select_comparable_facts(form, expected, "struct(*) AS expected").join(
        stored_stats, join_keys, "full"
    )
    classified = joined.selectExpr(
        *join_keys, finding_expr, "coalesce(rows_before, 0) AS rows_before", "expected"
    )
    return classified.filter("finding IS NOT NULL").join(files, "file_id")


def _with_stored_fact(
    form: Form, mismatches: DataFrame, warehouse: Warehouse
) -> DataFrame:
    join_keys = ["file_id", *_key_columns(form)]
    stored = warehouse.read(
        form.table, touching=mismatches.selectExpr(f"file_id AS {form.file_column}")
    )
    report_columns = {
        "jahr": "string",
        "value_data": "double",
        **dict.fromkeys(GRID_FIELDS[:-1], "string"),
    }
    missing_columns = {
        name: F.lit(None).cast(data_type)
        for name, data_type in report_columns.items()
        if name not in stored.columns
    }
    per_fact = (
        stored.withColumnRenamed(form.file_column, "file_id")
        .withColumns(missing_columns)
        .groupBy(*join_keys)
    )
    repaired_facts = per_fact.agg(
        F.expr("count(*) AS rows_after"),
        *(F.max(name).alias(name) for name in report_columns),
    )
    return mismatches.join(repaired_facts, join_keys, "left").selectExpr(
        "file_id",
        f"concat_ws('/', {', '.join(_key_columns(form))}) AS fact_key",
        "staged_id",
        "finding",
        "rows_before",
        "coalesce(rows_after, 0) AS rows_after",
        *report_columns,
    )
