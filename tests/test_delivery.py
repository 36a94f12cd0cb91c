import math
from collections import Counter, defaultdict
from dataclasses import replace

import pytest

from formflow.operators.forms import FACT_TABLES, FORMS
from formflow.plans.corrections import publish_corrections
from formflow.plans.delivery import correct_destination, publish_new
from formflow.plans.publish import trial_database
from formflow.plans.transform import INPUT_TABLES, transform_pending
from formflow.plans.withdraw import withdraw_files
from formflow.storage.warehouse import Warehouse, append, delete
from tests.support.brute_force import read_table_rows
from tests.support.compare import assert_same_rows
from tests.support.tables import GRID_SHEET_NAME, write_tables


@pytest.fixture
def warehouse(spark, tmp_path):
    """Return a warehouse with file 1 pending, the later file 5 loaded, file 8 failed and file 9 unregistered."""
    statuses = {1: "Processing", 5: "Success", 8: "Failed"}
    sheets = {
        "MM_Bil": '{"C11": 2}',
        "MM_Wechsel": '{"E11": 3, "F11": "inf"}',
        GRID_SHEET_NAME: '{"E3": 1}',
    }
    facts = [(5, 1.5), (5, 1.5), (5, math.nan), (1, 4.0), (8, 1.0), (9, 1.0)]
    data_dir = write_tables(
        tmp_path / "tables",
        file_registry=[
            (file_id, "A_Gas_", str(file_id), status, "Gas")
            for file_id, status in statuses.items()
        ],
        staged_sheets=[
            (staged_id, 1, name, None, cells)
            for staged_id, (name, cells) in enumerate(sheets.items())
        ],
        balance_history=[
            (file_id, "2023", "1", "2022", value) for file_id, value in facts
        ],
    )
    return Warehouse.starting_from(spark, data_dir, [*INPUT_TABLES, *FACT_TABLES])


def test_publishes_rows_appended_to_file_and_ignores_compaction(
    spark, tmp_path, warehouse
):
    destination = Warehouse(spark, tmp_path / "destination")
    publish_new(warehouse, destination)
    warehouse.commit(
        append(
            "balance_history",
            warehouse.read("balance_history").filter("value_data = 1.5"),
        )
    )
    assert publish_new(warehouse, destination)["balance_history"] == 2
    warehouse.compact("balance_history")
    assert publish_new(warehouse, destination)["balance_history"] == 0
    assert_same_rows(
        destination.read("balance_history").select("value_data"),
        [(1.5,)] * 4 + [(math.nan,)],
    )


def test_history_cleanup_propagates_to_destination(spark, tmp_path, sample_dir):
    actual_df = publish_corrections(spark, sample_dir, str(tmp_path))
    loaded_ids = {
        row["id"]
        for row in read_table_rows(sample_dir, "file_registry")
        if row["file_events"] == "Success"
    }
    expected = []
    for form in FORMS:
        cleaned_rows = (
            Warehouse(spark, tmp_path)
            .read(form.table)
            .drop("staged_id")
            .toArrow()
            .to_pylist()
        )
        rows_by_file = defaultdict(lambda: ([], []))
        for side, rows in enumerate(
            [read_table_rows(sample_dir, form.table), cleaned_rows]
        ):
            for row in rows:
                rows_by_file[row[form.file_column]][side].append(row)
        for file_id in loaded_ids & rows_by_file.keys():
            before, after = (Counter(map(repr, rows)) for rows in rows_by_file[file_id])
            action = (
                "kept"
                if before == after
                else "added" if not before else "replaced" if after else "removed"
            )
            values = [row.get("value_data") for row in rows_by_file[file_id][1]]
            finite = [
                value for value in values if value is not None and math.isfinite(value)
            ]
            counts = map(Counter.total, [before, after, before - after, after - before])
            expected.append(
                (form.target, file_id, action, *counts, sum(finite) if finite else None)
            )
    assert {"kept", "removed", "replaced"} <= {row[2] for row in expected}
    assert_same_rows(actual_df, expected)
