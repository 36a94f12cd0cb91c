"""Idempotent repairs of stored facts: wrong energy types, renamed sheets, missing years and duplicate loads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formflow.functions.dates import MONTH_NAMES
from formflow.functions.files import year_in_name
from formflow.functions.payloads import is_sound
from formflow.operators.figures import filter_success_files
from formflow.operators.forms import (
    BALANCE,
    FACT_TABLES,
    FORM_SHEETS,
    FORMS,
    LOAD_YEAR,
    MONTHLY_FORMS,
    MONTHLY_SHEETS,
    SWITCHING,
    Form,
    count_facts_by_file,
    extract_form_facts,
    union_by_target,
    count_rows_and_flag_duplicates,
)
from formflow.operators.joins import skew_safe_join, filter_new_rows, semi_join_batch
from formflow.plans.stored import monthly_facts
from formflow.plans.transform import (
    INPUT_TABLES,
    with_large_sheet_payloads,
    read_staged_workbook_sheets,
    read_layouts,
)
from formflow.quality.sheets import with_routes
from formflow.schemas import GAS, REGISTRY_KEY, SUCCESS, UNKNOWN
from formflow.sources.staging import (
    read_registry_for_batch,
    with_cell_texts,
    with_file_metadata,
)
from formflow.storage.scratch import ScratchDirectory, materialize
from formflow.storage.sieve import split_by_key_match
from formflow.storage.warehouse import Warehouse, append, delete, replace, upsert


def find_misclassified_gas_returns(sheets: DataFrame, registry: DataFrame) -> DataFrame:
    """Return registry rows of unknown energy type with a monthly form whose January header matches the gas layout."""
    unclassified_files = registry.filter(f"energy = '{UNKNOWN}'")
    headings = with_cell_texts(
        with_file_metadata(sheets, unclassified_files),
        balance_heading="C9",
        switching_heading="E9",
    )
    gas_sheets = headings.filter(
        f"""CASE sheet_name WHEN '{BALANCE.sheet_name}' THEN balance_heading
                            WHEN '{SWITCHING.sheet_name}' THEN switching_heading END = '{MONTH_NAMES[0]}'"""
    )
    return unclassified_files.join(
        gas_sheets.selectExpr("file_id AS id").distinct(), "id", "left_semi"
    )


def correct_energy(
    warehouse: Warehouse, reload: Sequence[str] = (SUCCESS,)
) -> DataFrame:
    """Register misclassified gas returns as Gas and replace the monthly facts extracted with the wrong layout.

    Only files with a status in ``reload`` are reloaded; the others are loaded when they are transformed.
    Only the affected buckets are rewritten. Returns the corrected files' monthly facts as stored after the commit.
    """
    sheets = read_staged_workbook_sheets(warehouse, *MONTHLY_SHEETS)
    layouts = read_layouts(warehouse)
    with ScratchDirectory(warehouse.spark) as scratch:
        misclassified_files = scratch.store(
            find_misclassified_gas_returns(sheets, warehouse.read("file_registry"))
        )
        corrected_files = scratch.store(
            _with_load_year(warehouse, misclassified_files, "id").withColumn(
                "energy", F.lit(GAS)
            )
        )
        files_to_reload = corrected_files.filter(F.col("file_events").isin(*reload))
        changes = [upsert("file_registry", corrected_files, REGISTRY_KEY)]
        for form in MONTHLY_FORMS:
            facts = extract_form_facts(
                form,
                with_file_metadata(sheets, files_to_reload),
                layouts,
                F.col("load_year"),
            )
            changes += [
                delete(form.table, files_to_reload.selectExpr("id AS file_data_id")),
                append(form.table, facts),
            ]
        corrected_files = warehouse.commit(*changes).rows("file_registry")
    file_ids = corrected_files.selectExpr("id AS file_data_id")
    facts = semi_join_batch(
        monthly_facts(warehouse, file_ids), file_ids, file_ids.columns
    )
    return facts.select(
        "staged_id",
        "file_data_id",
        "sheet_name",
        "jahr",
        "monat",
        "key_data",
        "value_data",
    )


def restore_tab_names(warehouse: Warehouse) -> DataFrame:
    """Restore the canonical names of slightly misnamed form sheets in staging, and load those the transform skipped.

    The first valid near match per file and form is used, and only if no sheet has the exact name. Files that are
    not Success are loaded when they are transformed. Returns each renamed row and its new ``fact_rows``.
    """
    staged_sheets = warehouse.read("staged_sheets")
    sheet_name_by_target = F.create_map(
        *(F.lit(name) for form in FORMS for name in (form.target, form.sheet_name))
    )
    near_matches = (
        with_routes(staged_sheets.filter(~F.col("sheet_name").isin(*FORM_SHEETS)))
        .filter("near_miss IS NOT NULL")
        .withColumnsRenamed({"sheet_name": "old_name", "near_miss": "target"})
        .withColumn("sheet_name", F.element_at(sheet_name_by_target, F.col("target")))
    )
    with ScratchDirectory(warehouse.spark) as scratch:
        candidates = scratch.store(
            filter_new_rows(
                staged_sheets, scratch.store(near_matches), ["file_id", "sheet_name"]
            )
        )
        candidates = with_large_sheet_payloads(
            warehouse,
            candidates.selectExpr(
                "*", "id AS staged_id", "isnull(json_data) AS is_large"
            ),
        )
        first_valid_ids = (
            candidates.filter(is_sound("json_data"))
            .groupBy("file_id", "target")
            .agg(F.expr("min(id) AS id"))
        )
        selected_sheets = candidates.join(first_valid_ids, "id", "left_semi")
        registered_sheets = scratch.store(
            with_file_metadata(
                selected_sheets, read_registry_for_batch(warehouse, candidates)
            )
        )
        renamed_sheets = materialize(
            _with_load_year(warehouse, registered_sheets, "file_id")
        )

    layouts = read_layouts(warehouse)
    staging_updates = renamed_sheets.withColumn(
        "json_data", F.expr("if(is_large, NULL, json_data)")
    )
    commit = warehouse.commit(
        upsert("staged_sheets", staging_updates, ["id", "file_id"]),
        *(
            append(
                form.table,
                extract_form_facts(
                    form,
                    filter_success_files(renamed_sheets),
                    layouts,
                    F.col("load_year"),
                ),
            )
            for form in FORMS
        ),
    )
    return renamed_sheets.join(
        count_facts_by_file(commit.rows), ["target", "file_id"], "left"
    ).selectExpr(
        "staged_id",
        "file_id",
        "old_name",
        "sheet_name",
        "coalesce(row_count, 0) AS fact_rows",
    )


def _with_load_year(
    warehouse: Warehouse, files: DataFrame, id_column: str
) -> DataFrame:
    """Add ``load_year`` from each file's existing facts, so that a repair never moves them to another year."""
    file_ids = files.selectExpr(f"{id_column} AS file_data_id")
    facts_by_file = semi_join_batch(
        monthly_facts(warehouse, file_ids), file_ids, file_ids.columns
    ).groupBy(F.col("file_data_id").alias(id_column))
    return files.join(
        facts_by_file.agg(F.expr("max(jahr) AS load_year")), id_column, "left"
    ).fillna(LOAD_YEAR, "load_year")


def recover_renamed_forms(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Recover forms that were skipped only because a sheet name differed in case, whitespace or Unicode form."""
    return restore_tab_names(
        Warehouse.starting_from(spark, data_dir, INPUT_TABLES, warehouse_dir)
    )


def backfill_switching_years(warehouse: Warehouse) -> DataFrame:
    """Backfill null years in the switching facts from the file name, falling back to the load year.

    Returns the stored ``row_count`` per file and year, and how many of those are ``repaired_rows``.
    """
    facts = warehouse.read(SWITCHING.table)
    registry = warehouse.read("file_registry")
    file_years = registry.select(
        F.expr("id AS file_data_id"), year_in_name("file_name").alias("jahr")
    )

    def with_file_year(df: DataFrame) -> DataFrame:
        return (
            df.drop("jahr")
            .join(file_years, "file_data_id", "left")
            .fillna(LOAD_YEAR, "jahr")
        )

    # Join only the rows that need a backfill.
    facts_without_year = facts.filter("jahr IS NULL")
    warehouse.commit(
        replace(
            SWITCHING.table,
            facts.filter("jahr IS NOT NULL").unionByName(
                with_file_year(facts_without_year)
            ),
        )
    )

    repaired_counts = with_file_year(
        facts_without_year.groupBy("file_data_id").agg(
            F.expr("count(*) AS repaired_rows")
        )
    )
    stored_counts = (
        warehouse.read(SWITCHING.table)
        .groupBy("file_data_id", "jahr")
        .agg(F.expr("count(*) AS row_count"))
    )
    return stored_counts.join(repaired_counts, ["file_data_id", "jahr"], "left").fillna(
        0, "repaired_rows"
    )


def switching_year_backfill(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Repair the switching facts that were stored without a year."""
    tables = [SWITCHING.table, "file_registry"]
    return backfill_switching_years(
        Warehouse.starting_from(spark, data_dir, tables, warehouse_dir)
    )


def purge_duplicates(warehouse: Warehouse) -> DataFrame:
    """Rewrite each fact table, removing duplicate rows and later loads of the same file content.

    Among Success files that share a hash and have rows in a table, only the lowest file ID keeps its rows. Returns
    each file's ``rows_before`` and ``rows_after``, plus the ``kept_file_id`` if it was a duplicate load.
    """
    join_keys = ["target", "file_id"]
    counts_before = materialize(
        union_by_target(
            lambda form: count_rows_and_flag_duplicates(
                form, warehouse.read(form.table)
            )
        )
    )
    loads = with_file_metadata(
        counts_before, filter_success_files(warehouse.read("file_registry"))
    )
    first_loads = loads.groupBy("target", "hash").agg(
        F.expr("min(file_id) AS kept_file_id")
    )
    duplicate_loads = skew_safe_join(loads, first_loads, ["target", "hash"]).filter(
        "file_id <> kept_file_id"
    )
    file_stats = counts_before.join(
        duplicate_loads.select(*join_keys, "kept_file_id"), join_keys, "left"
    )
    affected_files = materialize(
        file_stats.filter("repeats OR kept_file_id IS NOT NULL").select(
            *join_keys, "kept_file_id"
        )
    )

    def deduplicate_table(form: Form) -> DataFrame:
        """Drop duplicate loads and rows. Only files with duplicate rows are shuffled; the rest are copied unchanged."""
        facts = warehouse.read(form.table)
        files = affected_files.filter(f"target = '{form.target}'").withColumnRenamed(
            "file_id", form.file_column
        )
        facts_with_duplicates = split_by_key_match(
            facts, files.filter("kept_file_id IS NULL").select(form.file_column)
        ).touched
        return split_by_key_match(
            facts, files.select(form.file_column)
        ).untouched.unionByName(_deduplicate_facts(facts_with_duplicates))

    warehouse.commit(
        *(replace(form.table, deduplicate_table(form), bulk=True) for form in FORMS)
    )
    return (
        counts_before.withColumnRenamed("row_count", "rows_before")
        .join(count_facts_by_file(warehouse.read), join_keys, "left")
        .join(affected_files, join_keys, "left")
        .selectExpr(
            *join_keys,
            "rows_before",
            "coalesce(row_count, 0) AS rows_after",
            "kept_file_id",
        )
    )


def _deduplicate_facts(facts: DataFrame) -> DataFrame:
    """Deduplicate facts, ignoring ``staged_id`` so that identical facts from a sheet staged twice count as duplicates.

    Grouping by a single struct spreads a heavily duplicated file across all tasks, even if the input is partitioned
    by file.
    """
    lineage_expr = "min(staged_id)" if "staged_id" in facts.columns else "NULL"
    grouped = facts.groupBy(F.struct(*facts.drop("staged_id").columns).alias("fact"))
    return (
        grouped.agg(F.expr(f"{lineage_expr} AS staged_id"))
        .select("fact.*", "staged_id")
        .select(*facts.columns)
    )


def purge_duplicate_loads(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Remove duplicate facts caused by loading the same content, or the same file, more than once."""
    return purge_duplicates(
        Warehouse.starting_from(
            spark, data_dir, [*FACT_TABLES, "file_registry"], warehouse_dir
        )
    )
