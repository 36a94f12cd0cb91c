"""Publish facts from loaded files to a destination exactly once, and propagate later repairs and deletions.

The destination keeps a ledger with a row count and digest per target and file, plus a checkpoint of the last warehouse
batch processed. Both are committed atomically with the facts, so an interrupted run leaves no partial state.
Publishing is incremental: it reads only batches after the checkpoint and looks up only their files in the ledger.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formflow.operators.figures import filter_success_files
from formflow.operators.forms import (
    FACT_TABLES,
    FORMS,
    Form,
    count_facts_by_file,
    union_by_target,
)
from formflow.operators.joins import semi_join_batch, anti_join_batch
from formflow.plans.stored import summarise_facts
from formflow.schemas import SUCCESS, TABLE_SCHEMAS
from formflow.storage.database import Database, storable
from formflow.storage.partitions import create_small_df
from formflow.storage.scratch import ScratchDirectory
from formflow.storage.sieve import split_by_key_match
from formflow.storage.statuses import get_latest_statuses
from formflow.storage.warehouse import TableChange, Warehouse, append, delete, replace

# Parquet tables with their own commit file, or tables in a relational database.
Destination = Warehouse | Database

LEDGER_TABLE = "delivery_ledger"
PROGRESS_TABLE = "delivery_progress"
# One row per completed run and fact table.
RUNS_TABLE = "publish_runs"

_FILE_KEY = ["target", "file_id"]
_STATUS_TABLES = ("file_registry", "file_status")
_DIGEST_MODULUS = 1 << 62
# Hashes are summed in slices of this many bits so each sum fits in a long, which is much faster than a decimal sum.
_SLICE_BITS = 21


class _Checkpoint(NamedTuple):
    """The destination's last run number and its last published and corrected warehouse batches."""

    source: str
    run_no: int = 0
    published_batch: int | None = None
    corrected_batch: int | None = None


def publish_new(warehouse: Warehouse, destination: Destination) -> dict[str, int]:
    """Append unpublished facts from Success files and return this run's row count per table.

    Published rows are never modified, even if they are later repaired or purged in the warehouse. Earlier batches are
    read only for files already in the ledger: those that gained rows, or whose facts were 'withheld' until loaded.
    """
    return _run_delivery(warehouse, destination, correct=False)


def correct_destination(
    warehouse: Warehouse, destination: Destination
) -> dict[str, int]:
    """Sync the destination to exactly match the facts of Success files, and return the row count sent per table.

    Only files whose facts differ from the ledger are republished. Values are compared for files written since
    the last correction; for all others, row counts are enough to detect deletions.
    """
    return _run_delivery(warehouse, destination, correct=True)


def summarise_delivered_files(destination: Destination) -> DataFrame:
    """Return the destination's latest run, row count, value count and value sum per ``target`` and file."""
    runs = get_latest_ledger_entries(destination).select(*_FILE_KEY, "run_no")
    return runs.join(summarise_facts(destination.read), _FILE_KEY)


def get_last_run_no(destination: Destination) -> int:
    return _Checkpoint(*destination.read(PROGRESS_TABLE).first() or [""]).run_no


def get_changes_since_run(destination: Destination, run_no: int) -> DataFrame:
    """Return the destination's changes since run ``run_no``, per target and file.

    ``stale_rows`` and ``fresh_rows`` are the total rows removed and added by later runs.
    """
    ledger = (
        destination.read(LEDGER_TABLE)
        .groupBy(*_FILE_KEY)
        .agg(
            F.expr(
                f"max_by(row_count, if(run_no <= {run_no}, run_no, NULL)) AS rows_before"
            ),
            *(
                F.expr(f"sum(if(run_no > {run_no}, {name}, 0)) AS {name}")
                for name in ("stale_rows", "fresh_rows")
            ),
        )
    )
    current_stats = summarise_facts(destination.read).withColumnRenamed(
        "row_count", "rows_after"
    )
    count_columns = ["rows_before", "rows_after", "stale_rows", "fresh_rows"]
    action = """CASE WHEN stale_rows + fresh_rows = 0 THEN 'kept' WHEN rows_before = 0 THEN 'added'
                     WHEN rows_after = 0 THEN 'removed' ELSE 'replaced' END AS action"""
    files = (
        ledger.join(current_stats, _FILE_KEY, "full")
        .fillna(0, count_columns)
        .filter("rows_before + rows_after > 0")
    )
    return files.selectExpr(*_FILE_KEY, action, *count_columns, "value_sum")


def get_latest_ledger_entries(
    destination: Destination, pruning_keys: DataFrame | None = None
) -> DataFrame:
    """Return the latest ledger entry per target and file, with ``run_no``, ``held_rows`` and ``held_digest``."""
    latest = F.expr(
        "max_by(struct(run_no, row_count AS held_rows, digest AS held_digest), run_no) AS latest"
    )
    return (
        destination.read(LEDGER_TABLE, touching=pruning_keys)
        .groupBy(*_FILE_KEY)
        .agg(latest)
        .select(*_FILE_KEY, "latest.*")
    )


def _run_delivery(
    warehouse: Warehouse, destination: Destination, correct: bool
) -> dict[str, int]:
    spark = warehouse.spark
    destination.refresh()
    last_run = _Checkpoint(
        *destination.read(PROGRESS_TABLE).first() or [warehouse.location]
    )
    last_run = (
        last_run
        if last_run.source == warehouse.location
        else _Checkpoint(warehouse.location, last_run.run_no)
    )
    since_batch = last_run.corrected_batch if correct else last_run.published_batch
    if since_batch == warehouse.batch or not (
        correct or warehouse.holds(*FACT_TABLES, *_STATUS_TABLES, after=since_batch)
    ):
        return dict.fromkeys(FACT_TABLES, 0)

    run = last_run._replace(run_no=last_run.run_no + 1, published_batch=warehouse.batch)
    run = run._replace(corrected_batch=warehouse.batch) if correct else run
    with ScratchDirectory(spark) as scratch:
        files = _compare_with_ledger(
            warehouse, destination, since_batch, correct, scratch
        ).selectExpr("*", _action_sql(correct))
        files, known_count = scratch.store_counting(
            files.filter("action IS NOT NULL"), "is_known"
        )
        changes, stats_by_form = [], {}
        for form in FORMS:
            form_files = files.filter(F.col("target") == form.target)
            # A file with no ledger entry has all its facts in the new batches.
            new_ids = form_files.filter("NOT is_known AND action = 'added'").selectExpr(
                f"file_id AS {form.file_column}"
            )
            changes.append(
                append(
                    form.table,
                    split_by_key_match(
                        warehouse.read(form.table, after=since_batch), new_ids
                    ).touched,
                )
            )
            stats_by_form[form] = form_files.selectExpr(
                "*", "0L AS stale_rows", "0L AS fresh_rows"
            )
            if known_count:
                resend_changes, stats_by_form[form] = _resend(
                    warehouse, destination, form, form_files, scratch
                )
                changes += resend_changes
        ledger = union_by_target(
            lambda form: stats_by_form[form].drop("target")
        ).selectExpr(
            *_FILE_KEY,
            f"{run.run_no} AS run_no",
            "action",
            *(
                f"if(is_loaded, {name}, 0) AS {name}"
                for name in ("row_count", "digest")
            ),
            "stale_rows",
            "if(action = 'added', row_count, fresh_rows) AS fresh_rows",
        )
        sent_rows = F.expr("sum(if(action = 'extended', fresh_rows, row_count))")
        counts_by_target = dict(ledger.groupBy("target").agg(sent_rows).collect())
        row_counts = {
            form.table: counts_by_target.get(form.target, 0) for form in FORMS
        }
        run_records = [
            (run.run_no, table, row_count) for table, row_count in row_counts.items()
        ]
        destination.commit(
            *changes,
            append(LEDGER_TABLE, ledger),
            append(
                RUNS_TABLE,
                create_small_df(spark, TABLE_SCHEMAS[RUNS_TABLE], run_records),
            ),
            replace(
                PROGRESS_TABLE,
                create_small_df(spark, TABLE_SCHEMAS[PROGRESS_TABLE], [run]),
            ),
        )
    return row_counts


def _compare_with_ledger(
    warehouse: Warehouse,
    destination: Destination,
    since_batch: int | None,
    correct: bool,
    scratch: ScratchDirectory,
) -> DataFrame:
    """Return the warehouse row count, digest, ``is_loaded`` flag and ledger entry per candidate target and file."""
    digests = scratch.store(
        _compute_file_digests(
            lambda form: warehouse.read(form.table, after=since_batch)
        )
    )
    is_full_scan = since_batch is None
    statuses = scratch.store(_read_statuses_since(warehouse, since_batch))
    candidate_ids = digests.select("file_id").union(statuses.select("file_id"))
    if correct:
        counts = get_latest_ledger_entries(destination).join(
            digests if is_full_scan else count_facts_by_file(warehouse.read),
            _FILE_KEY,
            "left",
        )
        candidate_ids = candidate_ids.union(
            scratch.store(
                counts.filter("held_rows > coalesce(row_count, 0)").select("file_id")
            )
        )
    ledger, known_count = scratch.store_counting(
        semi_join_batch(
            get_latest_ledger_entries(destination, candidate_ids),
            candidate_ids,
            ["file_id"],
        ),
        "true",
    )
    if known_count and not is_full_scan:
        recomputed_digests = _compute_file_digests(
            partial(_read_file_facts, warehouse, files=ledger)
        )
        digests = anti_join_batch(digests, ledger, _FILE_KEY).unionByName(
            recomputed_digests
        )
    files = digests.join(
        ledger.selectExpr("*", "true AS is_known"), _FILE_KEY, "full"
    ).join(statuses, "file_id", "left")
    if since_batch is not None:
        files, missing_status_count = scratch.store_counting(files, "is_loaded IS NULL")
        if missing_status_count:
            registry = warehouse.read(
                "file_registry", touching=files.selectExpr("file_id AS id")
            )
            loaded_files = filter_success_files(registry).selectExpr(
                "id AS file_id", "true AS is_loaded"
            )
            files = files.drop("is_loaded").join(loaded_files, "file_id", "left")
    return files.drop("run_no").fillna(0).fillna(False)


def _read_statuses_since(warehouse: Warehouse, since_batch: int | None) -> DataFrame:
    """Return ``file_id`` and ``is_loaded`` for files registered or given a final status after ``since_batch``."""
    files = warehouse.read("file_registry", after=since_batch).selectExpr(
        "id AS file_id", "file_events"
    )
    if since_batch is not None:
        status_updates = get_latest_statuses(
            warehouse.read("file_status", after=since_batch)
        ).filter("hash IS NOT NULL")
        files = files.union(status_updates.select(*files.columns)).distinct()
    return files.selectExpr("file_id", f"file_events = '{SUCCESS}' AS is_loaded")


def _action_sql(correct: bool) -> str:
    on_mismatch = "if(is_loaded AND row_count > 0, 'replaced', 'removed')"
    on_mismatch = (
        on_mismatch
        if correct
        else "if(is_loaded AND row_count > held_rows, 'extended', NULL)"
    )
    return f"""CASE WHEN held_rows = 0 AND is_loaded AND row_count > 0 THEN 'added'
                    WHEN held_rows = 0 THEN if(is_known, NULL, 'withheld')
                    WHEN NOT is_loaded OR row_count <> held_rows OR digest <> held_digest THEN {on_mismatch}
               END AS action"""


def _resend(
    warehouse: Warehouse,
    destination: Destination,
    form: Form,
    files: DataFrame,
    scratch: ScratchDirectory,
) -> tuple[list[TableChange], DataFrame]:
    """Return the changes for files already in the ledger, and the files with ``stale_rows`` and ``fresh_rows`` counts."""
    expected = _read_file_facts(
        warehouse, form, files.filter("held_rows > 0 AND is_loaded")
    )
    actual = _read_file_facts(destination, form, files.filter("held_rows > 0"))
    expected = storable(expected) if isinstance(destination, Database) else expected
    signed_rows = expected.selectExpr("*", "1 AS surplus").unionByName(
        actual.selectExpr("*", "-1 AS surplus")
    )
    net_counts = signed_rows.groupBy(*expected.columns).agg(
        F.expr("sum(surplus) AS surplus")
    )
    differences = scratch.store(net_counts.filter("surplus <> 0"))
    diff_counts = differences.groupBy(F.col(form.file_column).alias("file_id")).agg(
        F.expr("sum(greatest(-surplus, 0)) AS stale_rows"),
        F.expr("sum(greatest(surplus, 0)) AS fresh_rows"),
    )
    # An append-only run cannot sync a file with both new and modified rows, so defer it to a correction run.
    files = files.join(diff_counts, "file_id", "left").filter(
        "action <> 'extended' OR stale_rows = 0"
    )
    files = scratch.store(files.fillna(0))

    def select_file_ids(condition: str) -> DataFrame:
        return files.filter(condition).selectExpr(f"file_id AS {form.file_column}")

    missing_facts = semi_join_batch(
        differences, select_file_ids("action = 'extended'"), [form.file_column]
    )
    missing_facts = missing_facts.withColumn(
        "copy_no", F.expr("explode(sequence(1, surplus))")
    ).select(*expected.columns)
    full_reload_facts = _read_file_facts(
        warehouse, form, files.filter("is_known AND action IN ('added', 'replaced')")
    )
    outdated_ids = select_file_ids("action IN ('replaced', 'removed')")
    return [
        delete(form.table, outdated_ids),
        append(form.table, full_reload_facts.union(missing_facts)),
    ], files


def _read_file_facts(tables: Destination, form: Form, files: DataFrame) -> DataFrame:
    file_ids = files.filter(F.col("target") == form.target).selectExpr(
        f"file_id AS {form.file_column}"
    )
    return split_by_key_match(
        tables.read(form.table, touching=file_ids), file_ids
    ).touched.drop("staged_id")


def _compute_file_digests(read_facts: Callable[[Form], DataFrame]) -> DataFrame:
    """Compute each file's ``row_count`` and an order-independent ``digest`` of its rows, including duplicates."""

    def compute_form_digests(form: Form) -> DataFrame:
        facts = read_facts(form).drop("staged_id")
        # xxhash64 skips nulls, so hash a null indicator for each column as well.
        row_hash = F.xxhash64(*facts.columns, *map(F.isnull, facts.columns))
        hashed = facts.select(
            F.col(form.file_column).alias("file_id"), row_hash.alias("row_hash")
        )
        hash_sum_sql = " + ".join(
            f"sum(shiftright(row_hash, {shift}) & {(1 << _SLICE_BITS) - 1}) * {1 << shift}BD"
            for shift in range(0, _DIGEST_MODULUS.bit_length(), _SLICE_BITS)
        )
        digest = F.expr(f"bigint(pmod({hash_sum_sql}, {_DIGEST_MODULUS})) AS digest")
        return hashed.groupBy("file_id").agg(F.expr("count(*) AS row_count"), digest)

    return union_by_target(compute_form_digests)
