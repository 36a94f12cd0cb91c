"""Tests for the long-running service and the withdraw and restore jobs."""

import re
from datetime import timedelta

import pytest

from formflow.operators.forms import FACT_TABLES, FORMS, count_facts_by_file
from formflow.plans import current_balance, flow, ingest, restore, transform, withdraw
from formflow.plans.service import summarise_delivered_uploads, run_cycle
from formflow.reports.uploads import trace_uploads
from formflow.storage.warehouse import Warehouse, append
from tests.support import brute_force
from tests.support.compare import assert_same_rows, to_sorted_rows
from tests.support.faults import FailingWarehouse, SimulatedCrash
from tests.support.plans import (
    executed_plan,
    recorded_reads,
    session_without_broadcast_or_coalesce,
)
from tests.support.tables import (
    COVER_WORKBOOK,
    GAS_WORKBOOK,
    START_TIME,
    inbox_rows,
    sha256,
    write_files,
    write_tables,
)
from tests.support.workbooks import build_workbook


def make_workbook_rows(numbers):
    return inbox_rows(
        {
            f"A_Gas_{number}.xlsx": build_workbook({"MM_Bil": {"C11": number}})
            for number in numbers
        }
    )


def test_cycle_resumes_after_crash_and_reads_facts_incrementally(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    destination = Warehouse(spark, tmp_path / "destination")
    inbox_dir = write_files(tmp_path / "inbox", make_workbook_rows(range(30)))
    with pytest.raises(SimulatedCrash):
        run_cycle(
            inbox_dir, warehouse, FailingWarehouse(destination, "delivery_ledger")
        )
    assert run_cycle(inbox_dir, warehouse, destination) == (
        0,
        0,
        dict(zip(FACT_TABLES, [30 * 120, 0, 0])),
    )

    previous_batch = warehouse.batch
    duplicate_upload = ("copy.xlsx", *make_workbook_rows([3])[0][1:])
    write_files(
        tmp_path / "inbox",
        [("B_Gas_.xlsx", START_TIME, GAS_WORKBOOK), duplicate_upload],
    )
    with recorded_reads() as folders:
        assert run_cycle(inbox_dir, warehouse, destination) == (
            2,
            1,
            dict(zip(FACT_TABLES, [120, 4, 14])),
        )
    fact_folders = [folder for folder in folders if folder.base.endswith(FACT_TABLES)]
    assert fact_folders and all(
        folder.base.startswith(warehouse.location) and folder.batch > previous_batch
        for folder in fact_folders
    )
    lookup_folders = [
        folder
        for folder in folders
        if folder.base.endswith(("file_registry", "file_status", "intake_log"))
    ]
    assert len({folder.bucket for folder in lookup_folders}) <= 2

    versions = warehouse.version, destination.version
    assert run_cycle(inbox_dir, warehouse, destination) == (
        0,
        0,
        dict.fromkeys(FACT_TABLES, 0),
    )
    assert (warehouse.version, destination.version) == versions
    second_cycle_df = (
        summarise_delivered_uploads(warehouse, destination)
        .filter("cycle_no = 2")
        .select("outcome", "grid_rows", "value_sum")
    )
    assert_same_rows(second_cycle_df, [("registered", 14, 4.5), ("duplicate", 0, None)])


def test_small_batch_lookups_use_partition_filters(spark, tmp_path):
    warehouse = Warehouse(
        session_without_broadcast_or_coalesce(spark), tmp_path / "warehouse"
    )
    flow.load_inbox(
        warehouse, write_files(tmp_path / "inbox", make_workbook_rows(range(20)))
    )
    upload_df = warehouse.spark.sql(
        f"SELECT '{sha256(make_workbook_rows([3])[0][2])}' AS hash"
    )
    flagged_df = ingest.with_loaded_flag(warehouse, upload_df)
    assert (
        len(
            re.findall(
                r"PartitionFilters: \[bucket#\d+ IN \(-1,\d\)\]",
                executed_plan(flagged_df),
            )
        )
        == 2
    )
    assert flagged_df.first().loaded
    assert re.search(
        r"PartitionFilters: .*batch#\d+L > 0",
        executed_plan(warehouse.read("staged_sheets", after=0)),
    )


def test_transform_is_append_only_and_handles_files_split_across_commits(
    spark, tmp_path
):
    def make_registry_append(file_id):
        select_list = f"{file_id}L AS id, 'h{file_id}' AS hash, 'Processing' AS file_events, 'Gas' AS energy"
        return append("file_registry", spark.sql(f"SELECT {select_list}"))

    def make_staging_append(file_id):
        select_list = f"{file_id}L AS id, {file_id}L AS file_id, 'MM_Bil' AS sheet_name, '{{}}' AS json_data"
        return append("staged_sheets", spark.sql(f"SELECT {select_list}"))

    def commit_and_transform(*changes):
        warehouse.commit(*changes)
        return to_sorted_rows(
            transform.transform_pending(warehouse)
            .rows("file_status")
            .select("file_id", "reason")
        )

    warehouse = Warehouse(spark, tmp_path)
    assert commit_and_transform(
        make_registry_append(1), make_staging_append(2), make_staging_append(3)
    ) == [(2, "unregistered"), (3, "unregistered")]
    assert commit_and_transform(
        make_staging_append(1), make_registry_append(2), make_staging_append(3)
    ) == [(1, None), (2, None)]
    assert not warehouse.holds("file_registry", after=warehouse.batch - 1)
    warehouse.compact("file_registry", "file_status", "staged_sheets")
    assert commit_and_transform() == []
    assert_same_rows(
        warehouse.read("file_registry").select("file_events"), [("Success",)] * 2
    )


@pytest.fixture(scope="module")
def lost_dir(tmp_path_factory):
    """Build a dataset where files with different names, energy types and statuses share one original."""
    originals = {
        "z/return.pdf": GAS_WORKBOOK,
        "a/return": GAS_WORKBOOK,
        "readings.xlsx": b"a\n1\n2",
        "cover.xlsx": COVER_WORKBOOK,
    }
    files = [
        ("A.xlsx", GAS_WORKBOOK, "Success", "Gas"),
        ("B.XLS", GAS_WORKBOOK, "Success", "Unknown"),
        ("C_Gas_.xlsx", GAS_WORKBOOK, "Failed", "Gas"),
        ("D.csv", GAS_WORKBOOK, "Success", "Gas"),
        ("E.pdf", GAS_WORKBOOK, "Success", "Gas"),
        ("csv", b"a\n1\n2", "Processing", "Unknown"),
        ("gone.xlsx", b"other bytes", "Success", "Gas"),
        ("staged.xlsx", COVER_WORKBOOK, "Success", "Gas"),
        ("loaded.xlsx", GAS_WORKBOOK, "Success", "Gas"),
    ]
    return write_tables(
        tmp_path_factory.mktemp("lost"),
        inbox_objects=inbox_rows(originals),
        file_registry=[
            (file_id, name, sha256(content), *rest)
            for file_id, (name, content, *rest) in enumerate(files)
        ],
        staged_history=[(40, 7, "Deckblatt", None, "{}")],
        switching_history=[(8, None, "1", "1", None)],
    )


@pytest.mark.parametrize("folder", ["sample_dir", "lost_dir"])
def test_restored_files_match_brute_force(spark, tmp_path, request, folder):
    data_dir = request.getfixturevalue(folder)
    layouts = brute_force.read_table_rows(data_dir, "form_layouts")
    uploads = brute_force.read_uploads(data_dir)
    originals_by_hash = {
        upload.hash: upload
        for upload in sorted(uploads, key=lambda upload: upload.file_path, reverse=True)
    }
    file_id_columns = {"staged_sheets": "file_id", "staged_history": "file_id"} | {
        form.table: form.file_column for form in FORMS
    }
    file_ids_with_data = {
        row[column]
        for table, column in file_id_columns.items()
        for row in brute_force.read_table_rows(data_dir, table)
    }
    expected = []
    for file in brute_force.read_table_rows(data_dir, "file_registry"):
        original = originals_by_hash.get(file["hash"])
        upload = original and brute_force.Upload(
            file["file_name"], START_TIME, original.content, set()
        )
        if upload and upload.usability == "registered":
            upload.energy = file["energy"]
            totals = (
                upload.fact_totals(layouts)
                if file["file_events"] == "Success"
                else (0, 0, 0, None)
            )
            result = (
                "restored",
                len(upload.payloads),
                sum(len(items) for _, items in upload.payloads),
                *totals,
            )
        else:
            result = "unusable" if upload else "no_original", 0, 0, 0, 0, 0, None
        expected += (
            []
            if file["id"] in file_ids_with_data
            else [(file["id"], original and original.file_path, *result)]
        )
    assert {"restored", "no_original"} <= {row[2] for row in expected}
    assert_same_rows(
        restore.restore_from_archive(spark, data_dir, str(tmp_path)), expected
    )

    rerun_df = restore.restore_from_archive(spark, data_dir, str(tmp_path))
    assert_same_rows(rerun_df, [row for row in expected if row[2] != "restored"])
    warehouse = Warehouse(spark, tmp_path)
    ids_df = (
        warehouse.read("staged_sheets")
        .union(warehouse.read("staged_history"))
        .select("id")
    )
    assert warehouse.version == 2 and ids_df.count() == ids_df.distinct().count()


def test_restore_ignores_corrupt_original(spark, tmp_path, lost_dir):
    warehouse = Warehouse.starting_from(spark, lost_dir, ["file_registry"])
    hash_mismatch_df = spark.createDataFrame(
        [("a", sha256(GAS_WORKBOOK), COVER_WORKBOOK)],
        "file_path STRING, hash STRING, content BINARY",
    )
    outcomes_df = restore.restore_files(warehouse, hash_mismatch_df).filter(
        "outcome <> 'no_original'"
    )
    assert_same_rows(outcomes_df.select("file_id", "balance_rows"), [(7, 0)])


def test_withdrawal_is_atomic_idempotent_and_allows_reingestion(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    faulty_upload = "A_Gas_2.xlsx", START_TIME + timedelta(days=1), GAS_WORKBOOK
    flow.load_inbox(
        warehouse,
        write_files(tmp_path / "inbox", [*make_workbook_rows([9]), faulty_upload]),
    )
    current_balance.update_current_balance(warehouse)
    file_ids_df = spark.sql("VALUES (2), (2), (404) AS files (file_id)")
    with pytest.raises(SimulatedCrash):
        withdraw.withdraw_files(
            FailingWarehouse(warehouse, "current_balance"), file_ids_df
        )
    assert Warehouse(spark, warehouse.location).version == warehouse.version

    balance_changes_df = withdraw.withdraw_files(warehouse, file_ids_df).select(
        "monat", "withdrawn_value", "value_data"
    )
    assert_same_rows(
        balance_changes_df, [("1", 1.5, 9.0), ("3", 1.0, None), ("12", 2.0, None)]
    )
    assert_same_rows(count_facts_by_file(warehouse.read), [("balance", 1, 120)])
    assert [warehouse.read(f"{form.target}_quarantine").count() for form in FORMS] == [
        120,
        4,
        14,
    ]
    version = warehouse.version
    assert (
        withdraw.withdraw_files(warehouse, file_ids_df).isEmpty()
        and transform.retry_failed(warehouse).isEmpty()
    )
    assert warehouse.version == version

    flow.load_inbox(
        warehouse,
        write_files(
            tmp_path / "inbox", [("again/A_Gas_2.xlsx", START_TIME, GAS_WORKBOOK)]
        ),
    )
    statuses_df = warehouse.read("file_registry").select("id", "file_events")
    assert_same_rows(statuses_df, [(1, "Success"), (2, "Failed"), (3, "Success")])
