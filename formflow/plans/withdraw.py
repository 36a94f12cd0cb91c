"""Roll back the load of invalid returns, and revert the current figures to earlier values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formflow.functions.numbers import finite_or_null
from formflow.operators.figures import FIGURE_KEY, filter_success_files
from formflow.operators.forms import (
    BALANCE,
    FACT_TABLES,
    FORMS,
    MONTHLY_FORMS,
    SWITCHING,
    Form,
    union_by_target,
)
from formflow.plans.current_balance import (
    get_figures_table_name,
    recompute_figures_excluding,
    bootstrap_from_history,
)
from formflow.plans.transform import build_status_change
from formflow.schemas import FAILED, WITHDRAWN
from formflow.sources.staging import read_registry_for_batch, with_file_metadata
from formflow.storage.scratch import ScratchDirectory, materialize
from formflow.storage.sieve import split_by_key_match
from formflow.storage.warehouse import Warehouse, append, delete


def withdraw_files(warehouse: Warehouse, file_ids: DataFrame) -> DataFrame:
    """Mark the files in the ``file_id`` column as Failed, and move their facts to ``<target>_quarantine``.

    Statuses, facts and current figures are updated in one commit. Other files are unaffected, even with the same name
    or content, and the content can be uploaded again. Returns each current figure that came from a withdrawn file,
    with its ``withdrawn_file_id``, its ``withdrawn_value`` and its replacement, if any.
    """
    ids = materialize(file_ids.selectExpr("bigint(file_id) AS file_id").distinct())
    previous_figures = {
        form: warehouse.read(get_figures_table_name(form)) for form in MONTHLY_FORMS
    }
    with ScratchDirectory(warehouse.spark) as scratch:
        files_to_update = with_file_metadata(
            ids, read_registry_for_batch(warehouse, ids)
        ).filter(f"file_events <> '{FAILED}'")
        status_columns = {
            "file_events": F.lit(FAILED),
            "reason": F.lit(WITHDRAWN),
            "bad_values": F.lit(0),
        }
        changes = [
            build_status_change(warehouse, files_to_update.withColumns(status_columns))
        ]
        for form in FORMS:
            file_keys = ids.toDF(form.file_column)
            facts = split_by_key_match(
                warehouse.read(form.table, touching=file_keys), file_keys
            ).touched
            changes += [
                append(f"{form.target}_quarantine", facts),
                delete(form.table, file_keys),
            ]
        for form in MONTHLY_FORMS:
            changes += recompute_figures_excluding(warehouse, form, ids, scratch)
        commit = warehouse.commit(*changes)

    def get_replaced_figures(form: Form) -> DataFrame:
        withdrawn = split_by_key_match(
            previous_figures[form], ids.toDF("file_data_id")
        ).touched
        withdrawn = withdrawn.selectExpr(
            *FIGURE_KEY,
            "file_data_id AS withdrawn_file_id",
            "value_data AS withdrawn_value",
        )
        # Any replacement figures are in the directories added by this commit, so only those need to be read.
        return withdrawn.join(
            commit.rows(get_figures_table_name(form)).drop("change_type"),
            FIGURE_KEY,
            "left",
        )

    return union_by_target(get_replaced_figures, MONTHLY_FORMS)


def find_invalid_returns(warehouse: Warehouse) -> DataFrame:
    """Return the ``file_id`` of Success files with a NaN or infinite value, or an unparseable switching cell."""
    values = (
        warehouse.read(BALANCE.table)
        .filter("value_data IS NOT NULL")
        .union(warehouse.read(SWITCHING.table))
    )
    invalid_ids = (
        values.filter(F.isnull(finite_or_null("value_data")))
        .selectExpr("file_data_id AS file_id")
        .distinct()
    )
    return with_file_metadata(
        invalid_ids, filter_success_files(warehouse.read("file_registry"))
    ).select("file_id")


def withdraw_returns(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Withdraw all invalid returns in one batch, and report the effect on the current figures."""
    warehouse = Warehouse.starting_from(
        spark, data_dir, ["file_registry", *FACT_TABLES], warehouse_dir
    )
    bootstrap_from_history(
        warehouse,
        [
            form
            for form in MONTHLY_FORMS
            if not warehouse.holds(get_figures_table_name(form))
        ],
    )
    return withdraw_files(warehouse, find_invalid_returns(warehouse))
