"""Run the jobs and reports from a shell or a scheduler."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from formflow.models import expected_values, outliers, peer_groups, sheet_kinds
from formflow.operators import layouts
from formflow.operators.forms import FORMS, LOAD_YEAR
from formflow.plans import archive as archiving
from formflow.plans import (
    csv_load,
    current_balance,
    delivery,
    exchange,
    flow,
    meter_readings,
    polling,
    reconcile,
    repairs,
    service,
    user_names,
)
from formflow.plans.ingest import ingest_changes
from formflow.plans.publish import configured_database, import_table, publish_facts
from formflow.plans.restore import restore_files
from formflow.plans.transform import retry_failed, build_run_report, transform_pending
from formflow.plans.withdraw import find_invalid_returns, withdraw_files
from formflow.quality import profiling, registry, resubmissions, sheets, values
from formflow.reports import balance, gas, grid_levels, operations, switching, uploads
from formflow.session import build_session
from formflow.sources import csv_files, staging, user_exports, workbooks
from formflow.sources.inbox import scan_inbox
from formflow.sources.tables import read_staging, read_tables
from formflow.storage import filesystem
from formflow.storage.database import Database
from formflow.storage.partitions import create_small_df
from formflow.storage.reruns import retry_on_conflict
from formflow.storage.targets import ParquetTable
from formflow.storage.warehouse import Warehouse
from formflow.streaming.inbox import stream_ingest, stream_load
from formflow.streaming.metrics import stream_daily_metrics
from formflow.streaming.staged import stream_transform
from formflow.streaming.switching import stream_switching
from formflow.streaming.uploads import stream_uploads

REPORTS = {
    query.__name__: query
    for query in (
        workbooks.workbook_cells,
        csv_files.csv_records,
        user_exports.csv_column_types,
        staging.staged_sheet_scan,
        layouts.expand_layout,
        sheets.route_by_sheet,
        sheets.return_headers,
        sheets.layout_mismatch_check,
        sheets.template_label_drift,
        values.number_cast_report,
        values.frequent_unreadable_texts,
        values.annual_total_check,
        values.unmapped_numbers,
        values.gas_identity_check,
        profiling.cell_profile_distinct,
        profiling.infer_form_layout,
        profiling.csv_header_drift,
        registry.flag_seen_files,
        registry.registry_audit,
        resubmissions.resaved_duplicates,
        resubmissions.resubmission_cell_changes,
        resubmissions.resubmission_families,
        resubmissions.operator_identities,
        operations.new_paths,
        operations.inbox_stays,
        operations.load_metrics,
        uploads.trace_uploads,
        balance.market_totals,
        balance.balance_wide_report,
        balance.balance_year_over_year,
        balance.filing_gaps,
        gas.gas_delivery_by_month_name,
        gas.gas_loss_ratio,
        grid_levels.grid_level_totals,
        switching.switching_top_operators,
        switching.switching_per_volume,
        switching.switching_quantiles,
        outliers.balance_outlier_clipping,
        expected_values.forecast_balance,
        expected_values.impute_missing_months,
        expected_values.incoming_plausibility_check,
        peer_groups.seasonal_profile_clusters,
        sheet_kinds.classify_unknown_energy,
        sheet_kinds.recognise_renamed_sheets,
    )
}
TARGETS = {form.target: form for form in FORMS}
STREAMS = {
    "ingest": stream_ingest,
    "load": stream_load,
    "transform": stream_transform,
    "uploads": stream_uploads,
    "switching": stream_switching,
    "metrics": stream_daily_metrics,
}
MAINTENANCE_TASKS = {
    "current-balance": current_balance.update_current_balance,
    "meter-readings": meter_readings.load_meter_readings,
    "correct-energy": repairs.correct_energy,
    "restore-tab-names": repairs.restore_tab_names,
    "backfill-years": repairs.backfill_switching_years,
    "purge-duplicates": repairs.purge_duplicates,
    "repair-facts": reconcile.repair_facts,
}


def adopt(spark: SparkSession, source: str, warehouse: str, tables: list[str]) -> None:
    """Initialize a warehouse from existing <table>.parquet files without copying them."""
    Warehouse.starting_from(spark, source, tables, warehouse)


def poll(
    spark: SparkSession,
    inbox: str,
    warehouse: str,
    archive: str | None = None,
    keep_listing: bool = False,
    and_ingest: bool = False,
) -> None:
    """Archive already loaded content and request ingestion of new paths, or ingest them now with --and-ingest."""
    store = Warehouse(spark, warehouse, archive)
    if and_ingest:
        _print_counts(
            polling.poll_and_ingest(store, inbox, keep_listing).rows("intake_log"),
            "outcome",
        )
    else:
        _print_counts(polling.poll(store, inbox, keep_listing), "action")


def ingest(
    spark: SparkSession,
    inbox: str,
    warehouse: str,
    archive: str | None = None,
    skip_copies: bool = False,
) -> None:
    """Register, stage and archive the new files under a folder."""
    commit = ingest_changes(Warehouse(spark, warehouse, archive), inbox, skip_copies)
    _print_counts(commit.rows("intake_log"), "outcome")


def transform(
    spark: SparkSession, warehouse: str, strict: bool = False, year: str = LOAD_YEAR
) -> None:
    """Load the forms of the pending workbooks into the fact tables."""
    _print_counts(
        build_run_report(
            transform_pending(_open_existing_warehouse(spark, warehouse), strict, year)
        ),
        "file_events",
        "reason",
    )


def retry(
    spark: SparkSession, warehouse: str, strict: bool = False, year: str = LOAD_YEAR
) -> None:
    """Reprocess files with status Failed from staging."""
    _print_counts(
        retry_failed(_open_existing_warehouse(spark, warehouse), strict, year),
        "outcome",
    )


def load(
    spark: SparkSession,
    inbox: str,
    warehouse: str,
    archive: str | None = None,
    skip_copies: bool = False,
    strict: bool = False,
    year: str = LOAD_YEAR,
) -> None:
    """Ingest a folder and transform the pending files."""
    outcomes_df = flow.load_inbox(
        Warehouse(spark, warehouse, archive), inbox, skip_copies, strict, year
    )
    _print_counts(outcomes_df, "file_events", "reason")


def stream(
    spark: SparkSession,
    job: str,
    folder: str,
    warehouse: str,
    archive: str | None = None,
    every: str | None = None,
) -> None:
    """Stream from a folder: process available files once, or run until stopped with --every '10 seconds'."""
    STREAMS[job](Warehouse(spark, warehouse, archive), folder, every).awaitTermination()


def removable(
    spark: SparkSession, inbox: str, warehouse: str, output: str | None = None
) -> None:
    """List the inbox files whose content is already archived."""
    _write_or_show(
        archiving.filter_archived_uploads(
            _open_existing_warehouse(spark, warehouse), scan_inbox(spark, inbox)
        ),
        output,
    )


def load_names(
    spark: SparkSession,
    folder: str,
    target: str,
    contains: str = user_names.NAME_SUBSTRING,
    sort: bool = False,
    database: bool = False,
) -> None:
    """Append matching first names from user exports to a Parquet folder, or with --database to a table."""
    table = configured_database(spark, target) if database else ParquetTable(target)
    print(user_names.load_user_names(spark, folder, table, contains, sort))


def load_csv(
    spark: SparkSession,
    folder: str,
    target: str,
    column: str | None = None,
    contains: str = "",
    pattern: bool = False,
    sort_by: str | None = None,
    rename: str = "",
    separator: str = user_exports.SEPARATOR,
    max_columns: int = user_exports.MAX_COLUMNS,
    database: bool = False,
) -> None:
    """Append CSV records with inferred types. Filter with --column and --contains; use --rename 'old=new,...'."""
    column_mapping = dict(pair.split("=", 1) for pair in rename.split(",") if pair)
    table = configured_database(spark, target) if database else ParquetTable(target)
    config = csv_load.CsvLoad(
        column, contains, pattern, sort_by, column_mapping, separator, int(max_columns)
    )
    print(csv_load.load_csv(spark, folder, table, config))


def cycle(
    spark: SparkSession,
    inbox: str,
    warehouse: str,
    folder: str | None = None,
    archive: str | None = None,
    strict: bool = False,
    year: str = LOAD_YEAR,
) -> None:
    """Process pending uploads end to end and publish the facts to the database or a destination --folder."""
    print(
        service.run_cycle(
            inbox,
            Warehouse(spark, warehouse, archive),
            _get_destination(spark, folder),
            strict,
            year,
        )
    )


def publish_new(spark: SparkSession, warehouse: str, folder: str | None = None) -> None:
    """Incrementally publish new facts to the database or a destination --folder."""
    print(
        delivery.publish_new(
            _open_existing_warehouse(spark, warehouse), _get_destination(spark, folder)
        )
    )


def publish_corrections(
    spark: SparkSession, warehouse: str, folder: str | None = None
) -> None:
    """Propagate corrections and deletions to the database or a destination --folder."""
    print(
        delivery.correct_destination(
            _open_existing_warehouse(spark, warehouse), _get_destination(spark, folder)
        )
    )


def publish(
    spark: SparkSession, form: str, warehouse: str, database_table: str
) -> None:
    """Append the loaded facts of one form to a database table."""
    facts_df, files_df = read_tables(
        spark, warehouse, TARGETS[form].table, "file_registry"
    )
    print(
        publish_facts(
            TARGETS[form],
            facts_df,
            files_df,
            configured_database(spark, database_table),
        )
    )


def take_over(
    spark: SparkSession, database_table: str, warehouse: str, table: str
) -> None:
    """Append a database table to a warehouse table."""
    print(
        import_table(
            Warehouse(spark, warehouse),
            table,
            configured_database(spark, database_table),
        ).row_counts
    )


def export_staging(spark: SparkSession, warehouse: str, folder: str) -> None:
    """Write the staging table to a new folder as tab-separated text."""
    [staged] = read_staging(spark, warehouse)
    print(exchange.export_staging(staged.whole(), folder))


def upkeep(spark: SparkSession, task: str, warehouse: str) -> None:
    """Update a derived table or repair stored facts."""
    MAINTENANCE_TASKS[task](_open_existing_warehouse(spark, warehouse))


def withdraw(
    spark: SparkSession,
    warehouse: str,
    ids: str = "",
    listed_in: str | None = None,
    faulty: bool = False,
) -> None:
    """Roll back file loads selected by --ids 1,2, --listed-in (a Parquet folder with file_id), or --faulty."""
    store = _open_existing_warehouse(spark, warehouse)
    files_df = create_small_df(
        spark,
        "file_id BIGINT",
        [(int(file_id),) for file_id in ids.split(",") if file_id],
    )
    files_df = (
        files_df.union(spark.read.parquet(listed_in).select("file_id"))
        if listed_in
        else files_df
    )
    _print_counts(
        withdraw_files(
            store, files_df.union(find_invalid_returns(store)) if faulty else files_df
        ),
        "target",
    )


def restore(
    spark: SparkSession,
    warehouse: str,
    archive: str | None = None,
    year: str = LOAD_YEAR,
) -> None:
    """Rebuild lost staging rows and facts from the warehouse's archive, or from the Parquet table at --archive."""
    archive_df = spark.read.parquet(archive) if archive else None
    _print_counts(
        restore_files(_open_existing_warehouse(spark, warehouse), archive_df, year),
        "outcome",
    )


def close_year(spark: SparkSession, warehouse: str, year: str) -> None:
    """Purge the staging rows of a year's loaded files after reconciling them with the facts."""
    _print_counts(
        reconcile.clear_year(_open_existing_warehouse(spark, warehouse), year),
        "outcome",
    )


def compact(
    spark: SparkSession, warehouse: str, tables: list[str], last: int | None = None
) -> None:
    """Compact tables fragmented by many small commits, or only the data added by the --last N commits."""
    store = _open_existing_warehouse(spark, warehouse)
    store.compact(*tables, after=last and store.batch - int(last))


def rebucket(spark: SparkSession, warehouse: str, buckets: int) -> None:
    """Change the bucket count of the tables. A new warehouse has no data to rewrite."""
    Warehouse(spark, warehouse).rebucket(int(buckets))


def report(
    spark: SparkSession, name: str, warehouse: str, output: str | None = None
) -> None:
    """Show the first rows of a check, report or model, or write all of them to a new folder."""
    _write_or_show(REPORTS[name](spark, warehouse), output)


COMMANDS = (
    adopt,
    poll,
    ingest,
    transform,
    retry,
    load,
    stream,
    removable,
    load_names,
    load_csv,
    cycle,
    publish_new,
    publish_corrections,
    publish,
    take_over,
    export_staging,
    upkeep,
    withdraw,
    restore,
    close_year,
    compact,
    rebucket,
    report,
)
_POSITIONAL_ARGS = {
    "form": {"choices": TARGETS},
    "job": {"choices": STREAMS},
    "task": {"choices": MAINTENANCE_TASKS},
    "name": {"choices": REPORTS, "metavar": "name", "help": ", ".join(REPORTS)},
    "tables": {"nargs": "+"},
}


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("formflow").setLevel(logging.INFO)
    settings = dict(setting.split("=", 1) for setting in options.pop("conf"))
    spark = SparkSession.getActiveSession() or build_session(settings=settings)
    retry_on_conflict(partial(options.pop("command"), spark, **options))


def _build_parser() -> argparse.ArgumentParser:
    """Build the parser from command signatures: required parameters become positional arguments, the rest options."""
    parser = argparse.ArgumentParser(prog="formflow", description=__doc__)
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in COMMANDS:
        help_text = command.__doc__
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"), help=help_text, description=help_text
        )
        subparser.set_defaults(command=command)
        for name, parameter in list(inspect.signature(command).parameters.items())[1:]:
            if parameter.default is parameter.empty:
                subparser.add_argument(name, **_POSITIONAL_ARGS.get(name, {}))
            else:
                action = "store_true" if parameter.default is False else "store"
                subparser.add_argument(
                    f"--{name.replace('_', '-')}",
                    action=action,
                    default=parameter.default,
                )
    return parser


def _open_existing_warehouse(spark: SparkSession, location: str) -> Warehouse:
    """Open a warehouse, raising if it does not exist so that a mistyped path is not treated as an empty warehouse."""
    if not filesystem.exists(spark, location):
        raise FileNotFoundError(f"There is no warehouse at {location}")
    return Warehouse(spark, location)


def _get_destination(spark: SparkSession, folder: str | None) -> delivery.Destination:
    return (
        Warehouse(spark, folder)
        if folder
        else Database(spark, partial(configured_database, spark))
    )


def _print_counts(df: DataFrame, *group_cols: str) -> None:
    df.groupBy(*group_cols).count().orderBy(*group_cols).show()


def _write_or_show(df: DataFrame, output: str | None) -> None:
    if output:
        df.write.parquet(output)
    else:
        df.show(truncate=60)
