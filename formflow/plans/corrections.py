"""Clean up previously published warehouse facts and propagate the corrections to the destination."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from formflow.operators.forms import FACT_TABLES
from formflow.plans.delivery import (
    Destination,
    get_changes_since_run,
    correct_destination,
    get_last_run_no,
    publish_new,
)
from formflow.plans.reconcile import repair_facts
from formflow.plans.repairs import purge_duplicates
from formflow.storage.scratch import new_scratch_path
from formflow.storage.warehouse import Warehouse


def clean_and_correct(warehouse: Warehouse, destination: Destination) -> DataFrame:
    """Repair facts from staging, purge duplicate loads, and republish the affected files.

    Pending facts are published first, so the returned changes per target and file reflect only the cleanup.
    """
    publish_new(warehouse, destination)
    baseline_run_no = get_last_run_no(destination)
    repair_facts(warehouse)
    purge_duplicates(warehouse)
    correct_destination(warehouse, destination)
    return get_changes_since_run(destination, baseline_run_no)


def publish_corrections(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    destination: Destination | None = None,
) -> DataFrame:
    """Clean up historical facts and return the changes made to the destination (default: a new scratch warehouse)."""
    tables = ["file_registry", "staged_history", "form_layouts", *FACT_TABLES]
    warehouse = Warehouse.starting_from(spark, data_dir, tables, warehouse_dir)
    return clean_and_correct(
        warehouse,
        destination or Warehouse(spark, new_scratch_path(spark, "destination")),
    )
