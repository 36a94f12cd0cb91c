"""Transform job: atomically load all forms of each pending workbook and mark it Success or Failed.

Validation runs first and facts are built only for valid files, so no rollback is needed and one
bad file never affects another. Facts and statuses are published in a single commit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formflow.functions.numbers import finite_or_null
from formflow.functions.payloads import is_sound
from formflow.operators.figures import filter_success_files
from formflow.operators.forms import (
    FORM_SHEETS,
    FORMS,
    LOAD_YEAR,
    MONTHLY_SHEETS,
    ROW_COLUMNS,
    Year,
    count_facts_by_file,
    extract_form_facts,
    extract_layout_cells,
    with_form_cells,
)
from formflow.operators.joins import skew_safe_join, filter_new_rows
from formflow.operators.layouts import Layouts
from formflow.schemas import FAILED, PROCESSING, SUCCESS, UNKNOWN, WITHDRAWN
from formflow.sources.staging import (
    read_registry_for_batch,
    filter_sheets_by_name,
    with_file_metadata,
)
from formflow.sources.tables import repartition_small_scan
from formflow.storage.scratch import ScratchDirectory, materialize
from formflow.storage.warehouse import (
    TableChange,
    Commit,
    JobCheckpoint,
    Warehouse,
    append,
    delete,
    upsert,
)

INPUT_TABLES = ("staged_sheets", "file_registry", "form_layouts")
# Listed in priority order: a failed file is reported with the first reason that applies.
FAILURE_REASONS = ("unregistered", "damaged_sheet", "unknown_energy", "bad_value")

_LAST_TRANSFORMED_BATCH = "transformed_batch"


def transform_pending(
    warehouse: Warehouse, strict: bool = False, year: Year = LOAD_YEAR
) -> Commit:
    """Load workbooks with status Processing. Those staged without a registry row are marked Failed, only once.

    Each run processes all pending files, so the next only needs to read the batches written after its checkpoint.
    """
    last_batch = warehouse.progress(_LAST_TRANSFORMED_BATCH)
    if not warehouse.holds("staged_sheets", "file_registry", after=last_batch):
        return warehouse.commit()
    with ScratchDirectory(warehouse.spark) as scratch:
        candidates = _read_workbooks_since(warehouse, last_batch, scratch).filter(
            f"coalesce(file_events = '{PROCESSING}', true)"
        )
        pending_files, pending_count, unregistered_count = scratch.store_counting(
            candidates, "true", "file_events IS NULL"
        )
        if unregistered_count and warehouse.holds("file_status"):
            unregistered_files = pending_files.filter("file_events IS NULL")
            new_unregistered_files = filter_new_rows(
                warehouse.read("file_status"), unregistered_files, ["file_id"]
            )
            pending_files, pending_count = scratch.store_counting(
                pending_files.dropna(subset="file_events").unionByName(
                    new_unregistered_files
                ),
                "true",
            )
        if not pending_count:
            return warehouse.commit()
        return load_files(
            warehouse,
            pending_files,
            strict,
            year,
            JobCheckpoint(_LAST_TRANSFORMED_BATCH, warehouse.batch),
        )


def _read_workbooks_since(
    warehouse: Warehouse, last_batch: int | None, scratch: ScratchDirectory
) -> DataFrame:
    """Read the workbooks staged or registered after ``last_batch``, with their registry metadata where available."""
    staged_ids = (
        filter_sheets_by_name(warehouse.read("staged_sheets", after=last_batch))
        .select("file_id")
        .distinct()
    )
    registered_files = warehouse.read("file_registry", after=last_batch)
    if last_batch is None:
        return with_file_metadata(staged_ids, registered_files, "left")
    recent_files = with_file_metadata(
        staged_ids.withColumn("is_staged", F.lit(True)), registered_files, "full"
    )
    recent_files, unmatched_count = scratch.store_counting(
        recent_files, "file_events IS NULL"
    )
    files = recent_files.filter("file_events IS NOT NULL").drop("is_staged")
    if unmatched_count:
        unmatched_ids = recent_files.filter("file_events IS NULL").select("file_id")
        files = files.unionByName(
            with_file_metadata(
                unmatched_ids, read_registry_for_batch(warehouse, unmatched_ids), "left"
            )
        )
    previously_staged = warehouse.read(
        "staged_sheets",
        touching=recent_files.filter("is_staged IS NULL").select("file_id"),
    )
    return files.join(
        filter_sheets_by_name(previously_staged).select("file_id").union(staged_ids),
        "file_id",
        "left_semi",
    )


def load_files(
    warehouse: Warehouse,
    files: DataFrame,
    strict: bool,
    year: Year,
    *extra_changes: TableChange | JobCheckpoint,
) -> Commit:
    """Validate and load ``files``, given as materialized rows of ``file_id`` and the other registry columns.

    Files are selected before any payload is read, so the staging scan skips data that cannot contain them.
    """
    sheets = filter_sheets_by_name(
        repartition_small_scan(
            warehouse.read("staged_sheets", touching=files.select("file_id")), "id"
        )
    )
    layouts = read_layouts(warehouse)
    with ScratchDirectory(warehouse.spark) as scratch:
        sheets = materialize_sheets(
            with_large_sheet_payloads(warehouse, sheets, layouts).join(
                files, "file_id"
            ),
            scratch,
        )
        errors = scratch.store(find_validation_errors(sheets, layouts, strict))
        return warehouse.commit(
            *extra_changes,
            *build_load_changes(warehouse, sheets, errors, layouts, year),
        )


def with_large_sheet_payloads(
    warehouse: Warehouse, sheets: DataFrame, layouts: Layouts | None = None
) -> DataFrame:
    """Rebuild the payloads of sheets too large for one row from ``staged_items``, using only the cells a load reads."""
    if not warehouse.holds("staged_items"):
        return sheets
    items = warehouse.read(
        "staged_items", touching=sheets.filter("json_data IS NULL").select("file_id")
    )
    return with_form_cells(sheets, items, layouts or read_layouts(warehouse))


def read_staged_workbook_sheets(
    warehouse: Warehouse, *sheet_names: str, layouts: Layouts | None = None
) -> DataFrame:
    sheets = filter_sheets_by_name(
        repartition_small_scan(warehouse.read("staged_sheets"), "id"), *sheet_names
    )
    return with_large_sheet_payloads(warehouse, sheets, layouts)


def read_layouts(warehouse: Warehouse) -> Layouts:
    """Read the warehouse's layouts, falling back to the defaults if it has none."""
    layouts = Layouts(warehouse.read("form_layouts"))
    return Layouts.of(warehouse.spark) if layouts.is_empty() else layouts


def materialize_sheets(sheets: DataFrame, scratch: ScratchDirectory) -> DataFrame:
    """Materialize the sheets, keeping only form payloads, so that staging is scanned and joined just once."""
    is_form = F.col("sheet_name").isin(*FORM_SHEETS)
    return scratch.store(
        sheets.withColumn("json_data", F.when(is_form, F.col("json_data")))
    )


def find_validation_errors(
    sheets: DataFrame, layouts: Layouts, strict: bool = False
) -> DataFrame:
    """Return one quarantine row per sheet or cell that prevents its file from loading.

    In strict mode, a monthly form must also have a known energy type and only finite numbers in its layout cells.
    """
    sheet_name = F.col("sheet_name")
    reason = F.when(F.isnull("energy"), "unregistered").when(
        sheet_name.isin(*FORM_SHEETS) & ~is_sound("json_data"), "damaged_sheet"
    )
    if strict:
        reason = reason.when(
            sheet_name.isin(*MONTHLY_SHEETS) & (F.col("energy") == UNKNOWN),
            "unknown_energy",
        )
    lineage_columns = ["file_id", "staged_id", "sheet_name"]
    sheet_errors = sheets.withColumn("reason", reason).filter("reason IS NOT NULL")
    sheet_errors = sheet_errors.selectExpr(
        *lineage_columns,
        "reason",
        "string(NULL) AS address",
        "string(NULL) AS raw_value",
    )
    if not strict:
        return sheet_errors
    cells = extract_layout_cells(
        sheets.filter(sheet_name.isin(*MONTHLY_SHEETS)).filter(
            f"energy <> '{UNKNOWN}'"
        ),
        layouts,
    )
    invalid_cells = cells.filter(F.isnull(finite_or_null("value_data")))
    raw_value_expr = "coalesce(text_value, string(number_value)) AS raw_value"
    return sheet_errors.unionByName(
        invalid_cells.selectExpr(
            *lineage_columns, "'bad_value' AS reason", "address", raw_value_expr
        )
    )


def build_load_changes(
    warehouse: Warehouse,
    sheets: DataFrame,
    errors: DataFrame,
    layouts: Layouts,
    year: Year = LOAD_YEAR,
) -> list[TableChange]:
    """Build the changes that append the valid files' facts, quarantine the errors and update every file's status."""
    reasons_expr = f"array{FAILURE_REASONS}"
    failures = errors.groupBy("file_id").agg(
        F.expr(
            f"element_at({reasons_expr}, int(min(array_position({reasons_expr}, reason)))) AS reason"
        ),
        F.expr("count(address) AS bad_cells"),
    )
    files = sheets.select("file_id", "hash").distinct()
    outcomes = files.join(failures, "file_id", "left").selectExpr(
        "*",
        f"if(reason IS NULL, '{SUCCESS}', '{FAILED}') AS file_events",
        "if(reason = 'bad_value', bad_cells, 0) AS bad_values",
    )
    sheets_to_load = skew_safe_join(
        sheets, errors.select("file_id").distinct(), "file_id", "left_anti"
    )
    return [
        *(
            append(form.table, extract_form_facts(form, sheets_to_load, layouts, year))
            for form in FORMS
        ),
        upsert("quarantine", errors, ["file_id"]),
        build_status_change(warehouse, outcomes),
    ]


def build_status_change(warehouse: Warehouse, outcomes: DataFrame) -> TableChange:
    """Build a change that records a new ``file_events`` status and optional ``reason`` per ``file_id`` and ``hash``."""
    return append(
        "file_status", outcomes.withColumn("batch_no", F.lit(warehouse.batch + 1))
    )


def build_outcome_report(outcomes: DataFrame, fact_counts: DataFrame) -> DataFrame:
    """Return each file's outcome, with its row count per fact table and the total in ``fact_rows``."""
    per_file = fact_counts.groupBy("file_id").agg(
        *(
            F.expr(f"sum(if(target = '{target}', row_count, 0)) AS {name}")
            for name, target in ROW_COLUMNS.items()
        ),
        F.expr("sum(row_count) AS fact_rows"),
    )
    return outcomes.join(per_file, "file_id", "left").fillna(
        0, [*ROW_COLUMNS, "fact_rows"]
    )


def build_run_report(commit: Commit) -> DataFrame:
    """Return the file outcomes of one run, with counts of the fact rows it wrote."""
    return build_outcome_report(
        commit.rows("file_status").drop("hash", "batch_no"),
        count_facts_by_file(commit.rows),
    )


def retry_failed(
    warehouse: Warehouse, strict: bool = False, year: Year = LOAD_YEAR
) -> DataFrame:
    """Retry Failed files from staging, unless they were withdrawn or their content has since been loaded.

    Returns each file's ``outcome``: 'superseded', 'no_data', 'failed_again' or 'loaded'.
    """
    registry = warehouse.read("file_registry")
    loaded_hashes = (
        filter_success_files(registry)
        .selectExpr("hash", "true AS superseded")
        .distinct()
    )
    withdrawn_ids = (
        warehouse.read("file_status")
        .filter(f"reason = '{WITHDRAWN}'")
        .selectExpr("file_id AS id")
    )
    failed_files = registry.filter(f"file_events = '{FAILED}'").join(
        withdrawn_ids, "id", "left_anti"
    )
    failed_files = materialize(
        skew_safe_join(failed_files, loaded_hashes, "hash", "left")
    )
    files_to_retry = failed_files.filter("superseded IS NULL").withColumnRenamed(
        "id", "file_id"
    )
    report = build_run_report(
        load_files(
            warehouse,
            files_to_retry,
            strict,
            year,
            delete("quarantine", files_to_retry.select("file_id")),
        )
    )
    return (
        failed_files.selectExpr("id AS file_id", "superseded")
        .join(report, "file_id", "left")
        .selectExpr(
            "file_id",
            f"""CASE WHEN superseded THEN 'superseded'
                     WHEN file_events IS NULL THEN 'no_data'
                     WHEN file_events = '{FAILED}' THEN 'failed_again'
                     ELSE 'loaded' END AS outcome""",
            f"coalesce(file_events, '{FAILED}') AS file_events",
            "coalesce(fact_rows, 0) AS fact_rows",
        )
    )


def process_pending_files(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Transform the pending workbooks and report each one's status and row counts."""
    warehouse = Warehouse.starting_from(spark, data_dir, INPUT_TABLES, warehouse_dir)
    report = build_run_report(transform_pending(warehouse))
    return report.select(
        "file_id", "file_events", "balance_rows", "switching_rows", "grid_rows"
    )


def process_with_validation(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Run the transform in strict mode, quarantining files with an unknown energy type or invalid values."""
    warehouse = Warehouse.starting_from(spark, data_dir, INPUT_TABLES, warehouse_dir)
    report = build_run_report(transform_pending(warehouse, strict=True))
    return report.select("file_id", "file_events", "reason", "bad_values", "fact_rows")


def retry_failed_files(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Retry the Failed files and report the outcome of each."""
    return retry_failed(
        Warehouse.starting_from(spark, data_dir, INPUT_TABLES, warehouse_dir)
    )
