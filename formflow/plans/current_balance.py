"""Maintain the current balance figure per operator, year, month and key through incremental upserts.

A lineage table tracks the source files and sheets. This lets a merge parse only new sheets and detect
source files that have since failed or changed energy type.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from formflow.functions.files import operator_code
from formflow.operators.figures import (
    FIGURE_KEY,
    get_current_figures,
    get_current_lines,
    unpivot_selected_months,
    get_latest_lines,
    unpivot_lines,
    build_month_bitmasks,
    resolve_figure_updates,
    filter_effective_updates,
)
from formflow.operators.forms import BALANCE, Form, extract_facts_with_title_year
from formflow.operators.joins import semi_join_batch
from formflow.plans.transform import (
    INPUT_TABLES,
    read_staged_workbook_sheets,
    read_layouts,
)
from formflow.schemas import FAILED
from formflow.sources.staging import (
    read_registry_for_batch,
    filter_sheets_by_name,
    with_file_metadata,
)
from formflow.storage.scratch import ScratchDirectory
from formflow.storage.sieve import split_by_key_match
from formflow.storage.warehouse import (
    TableChange,
    Commit,
    MicroBatch,
    Warehouse,
    append,
    delete,
    reinsert,
    replace,
)

TABLE = "current_balance"
# ``staged_id`` and ``energy`` are null for files whose figures came from the fact table.
SOURCES_TABLE = "current_balance_sources"


def get_figures_table_name(form: Form) -> str:
    return f"current_{form.target}"


def bootstrap_from_history(
    warehouse: Warehouse, forms: Sequence[Form] = (BALANCE,)
) -> Commit:
    """Initialize the current-figures table of each given monthly form from its stored facts."""
    with ScratchDirectory(warehouse.spark) as scratch:
        changes = []
        for form in forms:
            figures = scratch.store(
                _mark_as_kept(
                    get_current_figures(
                        warehouse.read(form.table), warehouse.read("file_registry")
                    )
                )
            )
            changes.append(replace(get_figures_table_name(form), figures, bulk=True))
            changes += (
                [replace(SOURCES_TABLE, _get_source_file_ids(figures))]
                if form == BALANCE
                else []
            )
        return warehouse.commit(*changes)


def recompute_figures_excluding(
    warehouse: Warehouse,
    form: Form,
    outdated_files: DataFrame,
    scratch: ScratchDirectory,
) -> list[TableChange]:
    """Recompute figures sourced from ``outdated_files`` (materialized file IDs) using their operators' other files."""
    table = get_figures_table_name(form)
    tracks_sources = form == BALANCE
    outdated_ids = outdated_files.toDF("file_data_id")
    stale_months, count = scratch.store_counting(
        build_month_bitmasks(
            split_by_key_match(warehouse.read(table), outdated_ids).touched
        ),
        "true",
    )
    changes = [delete(SOURCES_TABLE, outdated_files)] if tracks_sources else []
    if not count:
        return changes
    files = _read_non_failed_files(warehouse).join(
        outdated_files.toDF("id"), "id", "left_anti"
    )
    files = files.select(
        "id",
        "file_name",
        "file_events",
        operator_code("file_name").alias("operator_code"),
    )
    operators = scratch.store(_get_distinct_operators(stale_months))
    files = scratch.store(semi_join_batch(files, operators, operators.columns))
    file_ids = scratch.store(files.selectExpr("id AS file_data_id"))
    facts = split_by_key_match(
        warehouse.read(form.table, touching=file_ids), file_ids
    ).touched
    figures = baseline = scratch.store(
        _mark_as_kept(
            unpivot_selected_months(get_current_lines(facts, files), stale_months)
        )
    )
    if tracks_sources:
        sheets = warehouse.read(SOURCES_TABLE).drop("energy").dropna()
        merged_sheets, count = scratch.store_counting(
            with_file_metadata(sheets, files), "true"
        )
        changes.append(append(SOURCES_TABLE, _get_source_file_ids(baseline)))
        if count:
            staged_figures = unpivot_selected_months(
                _read_staged_lines(warehouse, merged_sheets), stale_months
            )
            updates = scratch.store(filter_effective_updates(baseline, staged_figures))
            figures = baseline.join(updates, FIGURE_KEY, "left_anti").unionByName(
                updates
            )
    return [*changes, delete(table, outdated_ids), append(table, figures)]


def merge_figures(
    warehouse: Warehouse,
    table: str,
    updates: DataFrame,
    *extra_changes: TableChange,
    micro_batch: MicroBatch | None = None,
) -> Commit:
    """Upsert figures that are new or supersede the stored ones, rewriting only the affected operators' buckets.

    A single join resolves all figures for those operators. Their rows are then replaced by operator using only scans.
    """
    with ScratchDirectory(warehouse.spark) as scratch:
        updates = scratch.store(updates)
        operators = scratch.store(_get_distinct_operators(updates))
        existing = split_by_key_match(
            warehouse.read(table, touching=operators), operators
        ).touched
        merged = scratch.store(resolve_figure_updates(existing, updates))
        changed_operators = scratch.store(
            _get_distinct_operators(merged.filter("is_update"))
        )
        return warehouse.commit(
            delete(table, changed_operators),
            reinsert(
                table,
                split_by_key_match(
                    merged.filter("NOT is_update"), changed_operators
                ).touched,
                bulk=True,
            ),
            append(table, merged.filter("is_update"), bulk=True),
            *extra_changes,
            micro_batch=micro_batch,
        )


def update_current_balance(warehouse: Warehouse) -> Commit:
    """Merge new balance sheets from non-failed files, taking the year from each sheet's title.

    The first run bootstraps the table from history. Later runs retract outdated figures before merging.
    """
    if warehouse.read(SOURCES_TABLE).isEmpty():
        bootstrap_from_history(warehouse)
    else:
        _retract_outdated_figures(warehouse)
    sheets = with_file_metadata(
        filter_sheets_by_name(warehouse.read("staged_sheets"), BALANCE.sheet_name),
        _read_non_failed_files(warehouse),
    )
    new_sheets = sheets.select("file_id", "staged_id", "energy").join(
        warehouse.read(SOURCES_TABLE), "staged_id", "left_anti"
    )
    with ScratchDirectory(warehouse.spark) as scratch:
        new_sheets = scratch.store(new_sheets)
        updates = unpivot_lines(_read_staged_lines(warehouse, new_sheets))
        return merge_figures(
            warehouse, TABLE, updates, append(SOURCES_TABLE, new_sheets)
        )


def current_balance_upsert(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Update and return the current balance; ``change_type`` shows how each figure differs from the initial state."""
    warehouse = Warehouse.starting_from(
        spark, data_dir, [*INPUT_TABLES, BALANCE.table], warehouse_dir
    )
    update_current_balance(warehouse)
    return warehouse.read(TABLE)


def _retract_outdated_figures(warehouse: Warehouse) -> None:
    """Retract figures whose source file has failed or changed energy type."""
    sources = warehouse.read(SOURCES_TABLE).withColumnRenamed("energy", "merged_as")
    is_outdated = f"file_events = '{FAILED}' OR energy <> merged_as"
    with ScratchDirectory(warehouse.spark) as scratch:
        outdated_files = with_file_metadata(
            sources, warehouse.read("file_registry")
        ).filter(is_outdated)
        outdated_files, count = scratch.store_counting(
            outdated_files.select("file_id").distinct(), "true"
        )
        if count:
            warehouse.commit(
                *recompute_figures_excluding(
                    warehouse, BALANCE, outdated_files, scratch
                )
            )


def _read_non_failed_files(warehouse: Warehouse) -> DataFrame:
    return warehouse.read("file_registry").filter(f"file_events <> '{FAILED}'")


def _mark_as_kept(figures: DataFrame) -> DataFrame:
    return figures.selectExpr("*", "'kept' AS change_type")


def _get_distinct_operators(figures: DataFrame) -> DataFrame:
    return figures.select("operator_code").distinct()


def _get_source_file_ids(figures: DataFrame) -> DataFrame:
    return figures.selectExpr("file_data_id AS file_id").distinct()


def _read_staged_lines(warehouse: Warehouse, sheet_keys: DataFrame) -> DataFrame:
    """Read the latest balance lines for ``sheet_keys``, a materialized DataFrame of ``staged_id`` and ``file_id``."""
    files = read_registry_for_batch(warehouse, sheet_keys)
    sheets = semi_join_batch(
        read_staged_workbook_sheets(warehouse, BALANCE.sheet_name),
        sheet_keys,
        ["staged_id"],
    )
    return get_latest_lines(
        extract_facts_with_title_year(
            with_file_metadata(sheets, files), read_layouts(warehouse)
        ),
        files,
    )
