"""Rebuild lost staging rows and facts from the archived originals, preserving the existing file IDs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formflow.functions.files import content_hash, extension, get_parser_type
from formflow.operators.figures import filter_success_files
from formflow.operators.forms import (
    FACT_TABLES,
    FORM_SHEETS,
    FORMS,
    LOAD_YEAR,
    Year,
    extract_form_facts,
    with_form_cells,
)
from formflow.operators.joins import broadcast_if_small, skew_safe_join, semi_join_batch
from formflow.operators.ordering import with_row_number
from formflow.plans.originals import hash_and_copy_objects
from formflow.plans.parsing import allocate_ids, parse_objects, build_staging_changes
from formflow.plans.reconcile import STAGING_TABLES
from formflow.plans.stored import count_staged_rows, with_fact_totals
from formflow.plans.transform import read_layouts
from formflow.sources.inbox import with_location
from formflow.sources.staging import filter_sheets_by_name
from formflow.sources.tables import read_table, repartition_small_scan
from formflow.storage.scratch import ScratchDirectory, materialize
from formflow.storage.warehouse import Warehouse, append


def restore_files(
    warehouse: Warehouse, archive: DataFrame | None = None, year: Year = LOAD_YEAR
) -> DataFrame:
    """Restage registered files that have neither staged rows nor facts, and load those with status Success.

    ``archive`` has ``file_path`` and ``content`` or ``location``, and defaults to the warehouse's archive. Originals
    are matched by the hash of their current content, so a corrupt one is never used, and are parsed according to the
    registered file name. Each is parsed once, even if several files share it. All rows are written in one commit,
    and file statuses are unchanged.

    Returns each such file's ``archive_path``, ``outcome`` ('no_original', 'unusable' or 'restored') and row counts.
    """
    archive = with_location(warehouse.read("archive") if archive is None else archive)
    with ScratchDirectory(warehouse.spark) as scratch:
        files_to_restore = scratch.store(
            find_files_without_data(warehouse).withColumn(
                "route", get_parser_type(extension("file_name"))
            )
        )
        parsed = parse_objects(
            _find_archived_objects(archive, files_to_restore, scratch),
            F.lit(True),
            scratch,
        )
        parse_results = parsed.files.select("hash", "route", "archive_path", "problem")
        outcome_expr = "if(archive_path IS NULL, 'no_original', if(problem IS NULL, 'restored', 'unusable'))"
        files = materialize(
            skew_safe_join(
                files_to_restore, parse_results, ["hash", "route"], "left"
            ).withColumn("outcome", F.expr(outcome_expr))
        )

        restored_files = with_row_number(
            files.filter("outcome = 'restored'"), ["file_id"], store=scratch.store
        )
        payloads = parsed.files.select("file_path", "hash", "route", "sheets").hint(
            "merge"
        )
        files_to_stage = skew_safe_join(
            broadcast_if_small(restored_files), payloads, ["hash", "route"]
        )
        if (id_allocation := allocate_ids(warehouse, files_to_stage)).last_position:
            staging_changes = build_staging_changes(
                files_to_stage, parsed.items, id_allocation, scratch
            )
            sheets, layouts = filter_sheets_by_name(
                staging_changes[0].rows, *FORM_SHEETS
            ), read_layouts(warehouse)
            sheets = (
                with_form_cells(sheets, staging_changes[1].rows, layouts)
                if parsed.items
                else sheets
            )
            sheets_to_load = scratch.store(
                sheets.join(filter_success_files(restored_files), "file_id")
            )
            fact_changes = [
                append(
                    form.table, extract_form_facts(form, sheets_to_load, layouts, year)
                )
                for form in FORMS
            ]
            warehouse.commit(
                *staging_changes,
                *fact_changes,
                id_allocation.progress(warehouse, new_files=False),
            )

    staged_counts = count_staged_rows(warehouse, touching=files.select("file_id"))
    report = (
        files.select("file_id", "archive_path", "outcome")
        .join(staged_counts, "file_id", "left")
        .fillna(0)
    )
    file_ids_by_table = {
        form.table: files.selectExpr(f"file_id AS {form.file_column}") for form in FORMS
    }
    return with_fact_totals(
        report, lambda table: warehouse.read(table, touching=file_ids_by_table[table])
    )


def find_files_without_data(warehouse: Warehouse) -> DataFrame:
    """Return the registry rows of files with no staged rows or facts, with ``id`` renamed to ``file_id``."""
    files = warehouse.read("file_registry").selectExpr(
        "id AS file_id", "file_name", "hash", "file_events", "energy"
    )
    id_columns = dict.fromkeys(STAGING_TABLES, "file_id") | {
        form.table: form.file_column for form in FORMS
    }
    ids_with_data = reduce(
        DataFrame.union,
        (warehouse.read(table).select(column) for table, column in id_columns.items()),
    )
    return files.join(ids_with_data.distinct(), "file_id", "left_anti")


def restore_from_archive(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Restore files with no staged rows or facts, using the ``inbox_objects`` table as the archive."""
    tables = ["file_registry", "form_layouts", *STAGING_TABLES, *FACT_TABLES]
    warehouse = Warehouse.starting_from(spark, data_dir, tables, warehouse_dir)
    return restore_files(warehouse, read_table(spark, data_dir, "inbox_objects"))


def _find_archived_objects(
    archive: DataFrame, files_to_restore: DataFrame, scratch: ScratchDirectory
) -> DataFrame:
    """Return one archived object per required hash and parser, choosing the matching path that sorts first."""
    # The stored hash is only a prefilter to avoid reading unrelated objects. Candidates are rehashed to verify them.
    candidates = (
        semi_join_batch(archive, files_to_restore, ["hash"])
        if "hash" in archive.columns
        else archive
    )
    rehashed = candidates.select(
        "file_path", "content", "location", content_hash("content").alias("hash")
    )
    objects = semi_join_batch(rehashed, files_to_restore, ["hash"]).selectExpr(
        "*", "bigint(length(content)) AS size_bytes"
    )
    external_objects, external_count = scratch.store_counting(
        rehashed.filter("location IS NOT NULL").drop("hash"), "true"
    )
    if external_count:
        external_metadata = hash_and_copy_objects(external_objects).selectExpr(
            "location", "found_hash AS hash", "found_bytes AS size_bytes"
        )
        objects = objects.unionByName(
            external_objects.join(external_metadata, "location")
        )
    objects = scratch.store(
        objects.withColumn("row_id", F.monotonically_increasing_id()), wide=True
    )
    first_per_hash = objects.groupBy("hash").agg(
        F.expr("min(struct(file_path, row_id)).row_id AS row_id")
    )
    selected_rows = scratch.store(
        first_per_hash.join(
            files_to_restore.select("hash", "route").distinct(), "hash"
        ).drop("hash")
    )
    originals = (
        repartition_small_scan(objects, "row_id")
        .hint("merge")
        .join(broadcast_if_small(selected_rows), "row_id")
    )
    return originals.selectExpr(
        "* EXCEPT (file_path)",
        "file_path AS archive_path",
        "hash || route AS file_path",
    )
