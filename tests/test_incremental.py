"""Incremental processing cost must scale with the size of the batch, not the size of the warehouse."""

import json
import time
from datetime import timedelta
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from formflow.operators.joins import skew_safe_join, anti_join_batch
from formflow.plans import (
    current_balance,
    flow,
    ingest,
    polling,
    repairs,
    stored,
    transform,
)
from formflow.quality import sheets
from formflow.sources.inbox import list_inbox
from formflow.sources.tables import read_table
from formflow.storage.scratch import materialize
from formflow.storage.warehouse import Warehouse, append
from formflow.streaming import inbox as inbox_streams
from formflow.streaming import staged, switching
from tests.support.compare import assert_same_rows, to_sorted_rows
from tests.support.faults import snapshot_files
from tests.support.plans import (
    executed_plan,
    recorded_shuffles,
    session_without_broadcast_or_coalesce,
)
from tests.support.tables import (
    COVER_WORKBOOK,
    GAS_WORKBOOK,
    GRID_SHEET_NAME,
    START_TIME,
    inbox_rows,
    sha256,
    write_files,
    write_tables,
)

LATER = START_TIME + timedelta(days=9)


@pytest.fixture
def cluster_like(spark, monkeypatch):
    # Only tables too small to keep all cores busy are repartitioned.
    monkeypatch.setattr("formflow.sources.tables._SMALLEST_SPLIT", 0)
    session = session_without_broadcast_or_coalesce(spark)
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    return session


def test_neither_files_nor_payloads_are_shuffled(cluster_like, tmp_path, awkward_dir):
    warehouse = Warehouse.starting_from(cluster_like, awkward_dir, ["file_registry"])
    flow.load_inbox(warehouse, write_files(tmp_path, inbox_rows()[:1]))
    with recorded_shuffles(cluster_like) as shuffles:
        polling.poll_and_ingest(warehouse, write_files(tmp_path, inbox_rows()[:10]))
        inbox = write_files(tmp_path, inbox_rows())
        ingest.ingest_listed(
            warehouse, inbox, list_inbox(cluster_like, inbox), skip_copies=True
        )
    assert warehouse.read("intake_log").count() == len(inbox_rows())
    assert shuffles and not any(
        {"content", "json_data", "cells"} & shuffle.columns for shuffle in shuffles
    )


def test_polling_fetches_each_file_version_once_and_detects_changes(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    inbox = write_files(
        tmp_path / "inbox",
        [("a.csv", START_TIME, b"a\n1"), ("b.csv", START_TIME, b"b\n1")],
    )
    polling.poll_and_ingest(warehouse, inbox)
    write_files(
        tmp_path / "inbox", [("a.csv", LATER, b"a\n2"), ("b.csv", LATER, b"b\n1")]
    )
    polling.poll_and_ingest(warehouse, inbox)

    # New content with the same size and mtime would only be detected if the files were fetched again.
    write_files(
        tmp_path / "inbox", [("a.csv", LATER, b"a\n3"), ("b.csv", LATER, b"b\n3")]
    )
    before = snapshot_files(tmp_path / "warehouse")
    polling.poll_and_ingest(warehouse, inbox)
    flow.load_inbox(warehouse, inbox)
    assert snapshot_files(tmp_path / "warehouse") == before
    expected_actions = [
        ("a.csv", sha256(b"a\n2"), "wait"),
        ("b.csv", sha256(b"b\n1"), "wait"),
    ]
    assert_same_rows(polling.poll(warehouse, inbox), expected_actions)
    history_df = stored.get_upload_history(warehouse).select(
        "file_path", "poll_no", "file_id", "staged_rows"
    )
    assert_same_rows(
        history_df, [("a.csv", 1, 1, 1), ("b.csv", 1, 2, 1), ("a.csv", 2, 3, 1)]
    )


def test_file_replaced_after_poll_is_deferred_to_next_poll(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    inbox = tmp_path / "inbox"
    polling.poll(warehouse, write_files(inbox, [("a.xlsx", START_TIME, GAS_WORKBOOK)]))
    polling.ingest_requested(
        warehouse, write_files(inbox, [("a.xlsx", LATER, COVER_WORKBOOK)])
    )
    assert warehouse.read("intake_log").isEmpty()

    imported_df = spark.sql("SELECT 70L AS id, 'old' AS hash, 'Failed' AS file_events")
    warehouse.commit(append("file_registry", imported_df))
    polling.poll_and_ingest(warehouse, str(inbox))
    assert_same_rows(
        warehouse.read("intake_log").select("hash", "file_id"),
        [(sha256(COVER_WORKBOOK), 71)],
    )


def test_inbox_stream_is_stateless_and_scans_for_pending_files_once(
    spark, tmp_path, monkeypatch
):
    transform_spy = Mock(wraps=transform.transform_pending)
    monkeypatch.setattr(inbox_streams, "transform_pending", transform_spy)
    inbox = write_files(tmp_path / "inbox", [])
    query = inbox_streams.stream_load(
        Warehouse(spark, tmp_path / "warehouse"), inbox, interval="1 second"
    )

    def wait_until(condition):
        deadline = time.monotonic() + 120
        while not condition():
            assert not query.awaitTermination(0.2) and time.monotonic() < deadline

    try:
        wait_until(lambda: query.lastProgress)
        write_files(tmp_path / "upload", [("A_Gas_.xlsx", START_TIME, GAS_WORKBOOK)])
        (tmp_path / "upload").rename(tmp_path / "inbox" / "A")
        wait_until(lambda: Warehouse(spark, tmp_path / "warehouse").version == 2)
    finally:
        query.stop()
    assert not query.lastProgress.stateOperators and transform_spy.call_count == 1
    assert (
        Warehouse(spark, tmp_path / "warehouse").read("balance_history").count() == 120
    )


@pytest.mark.parametrize(
    "table, job",
    [
        ("switching_history", switching.merge_switching),
        ("staged_sheets", staged.transform_arrivals),
    ],
)
def test_small_batch_avoids_full_shuffle_of_stored_tables(
    cluster_like, awkward_dir, table, job
):
    warehouse = Warehouse.starting_from(cluster_like, awkward_dir, ["file_registry"])
    df = read_table(cluster_like, awkward_dir, table)
    for batch_index in range(2):
        job(warehouse, df.filter(f"pmod(hash(*), 3) = {batch_index}"))
    with recorded_shuffles(cluster_like) as shuffles:
        job(warehouse, df.filter("pmod(hash(*), 3) = 2"))
    shuffled = {path for shuffle in shuffles for path in shuffle.whole_tables}
    assert shuffled and not any(
        path.startswith(warehouse.location) or "file_registry" in path
        for path in shuffled
    )


def test_skew_join_optimization_applies_before_aggregation(cluster_like, monkeypatch):
    df = cluster_like.range(0, 200_000, 1, 4).selectExpr(
        "if(id % 20 = 0, id, 1) AS key", "xxhash64(id) AS value"
    )
    monkeypatch.setattr("formflow.operators.joins.MAX_BROADCAST_BYTES", 0)
    unmatched_df = anti_join_batch(df, cluster_like.range(20, 99).toDF("key"), ["key"])
    int_keys_df = cluster_like.range(99).selectExpr("int(id) AS key")
    for joined_df, key_count in (
        (unmatched_df, 9997),
        (skew_safe_join(df, int_keys_df, "key"), 6),
    ):
        max_values_df = joined_df.groupBy("key").agg(F.max("value"))
        assert (
            "skew=true" in executed_plan(max_values_df)
            and max_values_df.count() == key_count
        )


def test_label_maps_are_not_shuffled(cluster_like, awkward_dir):
    with recorded_shuffles(cluster_like) as shuffles:
        materialize(sheets.template_label_drift(cluster_like, awkward_dir))
    assert not any("labels" in shuffle.columns for shuffle in shuffles)


def test_restore_tab_names_uses_first_valid_near_match(cluster_like, tmp_path):
    tabs = [
        (1, "mm_bil", "{"),
        (1, "MM_Bil (2)", '{"C11": 2}'),
        (1, " MM_BIL", '{"C11": 3}'),
        (1, "MM_Wechsel alt", '{"E11": 4}'),
        (1, "MM_Wechsel", "{}"),
        (1, GRID_SHEET_NAME.upper(), "{}"),
        (2, "mm_wechsel", '{"E11": 5}'),
    ]
    data_dir = write_tables(
        tmp_path / "tables",
        file_registry=[
            (1, "A_Gas_", "a", "Success", "Gas"),
            (2, "B_Gas_", "b", "Processing", "Gas"),
        ],
        staged_sheets=[
            (i, file_id, name, None, cells)
            for i, (file_id, name, cells) in enumerate(tabs)
        ],
        switching_history=[(1, "2022", "1", "1652", 1.0)],
    )
    warehouse = Warehouse.starting_from(
        cluster_like, data_dir, ["file_registry", "staged_sheets", "switching_history"]
    )
    with recorded_shuffles(cluster_like) as shuffles:
        renamed_df = repairs.restore_tab_names(warehouse)
    assert to_sorted_rows(renamed_df) == [
        (1, 1, "MM_Bil (2)", "MM_Bil", 120),
        (5, 1, GRID_SHEET_NAME.upper(), GRID_SHEET_NAME, 14),
        (6, 2, "mm_wechsel", "MM_Wechsel", 0),
    ]
    assert_same_rows(
        warehouse.read("balance_history").select("jahr", "value_data").dropna(),
        [("2022", 2.0)],
    )
    assert not any(
        data_dir in path for shuffle in shuffles for path in shuffle.whole_tables
    )


def test_file_that_later_fails_is_removed_from_current_balance(spark, tmp_path):
    statuses = {1: "Success", 2: "Success", 3: "Processing"}
    tabs = [
        (2, "MM_Bil", {"D11": 22}),
        (3, "MM_Bil", {"C11": 31, "D11": 32, "E11": 33}),
        (3, "MM_Wechsel", "damaged"),
    ]
    data_dir = write_tables(
        tmp_path,
        file_registry=[
            (file_id, "A_Gas_", str(file_id), status, "Gas")
            for file_id, status in statuses.items()
        ],
        staged_sheets=[
            (i, file_id, name, None, json.dumps(cells))
            for i, (file_id, name, cells) in enumerate(tabs)
        ],
        balance_history=[
            (1, "2024", month, "2022", 10.0 + int(month)) for month in "124"
        ],
    )
    warehouse = Warehouse.starting_from(
        spark, data_dir, [*transform.INPUT_TABLES, "balance_history"]
    )

    def run_merge():
        sheets_parsed = current_balance.update_current_balance(warehouse).row_counts[
            current_balance.SOURCES_TABLE
        ]
        return sheets_parsed, to_sorted_rows(
            warehouse.read("current_balance").select(
                "monat", "value_data", "change_type"
            )
        )

    unchanged_row = ("4", 14.0, "kept")
    assert run_merge() == (
        2,
        [
            ("1", 31.0, "updated"),
            ("2", 32.0, "updated"),
            ("3", 33.0, "inserted"),
            unchanged_row,
        ],
    )
    transform.transform_pending(warehouse)
    for _ in range(2):
        assert run_merge() == (
            0,
            [("1", 11.0, "kept"), ("2", 22.0, "updated"), unchanged_row],
        )
