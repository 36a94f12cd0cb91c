"""Bulk file changes must avoid row-level shuffles of the stored fact and figures tables."""

import pytest
from pyspark.sql import functions as F

from formflow.operators.forms import FACT_TABLES, MONTHLY_FORMS
from formflow.plans.corrections import clean_and_correct
from formflow.plans.current_balance import (
    get_figures_table_name,
    bootstrap_from_history,
)
from formflow.plans.delivery import get_latest_ledger_entries
from formflow.plans.withdraw import withdraw_files
from formflow.storage.sieve import split_by_key_match
from formflow.storage.warehouse import Warehouse
from formflow.streaming.switching import merge_switching
from tests.support.compare import assert_same_rows
from tests.support.plans import recorded_shuffles, session_without_broadcast_or_coalesce
from tests.support.tables import write_tables


@pytest.fixture
def nothing_is_small(spark, monkeypatch):
    """Return a session in which no key set or table is considered broadcastable."""
    for module in ("sieve", "warehouse"):
        monkeypatch.setattr(f"formflow.storage.{module}.is_small", lambda df: False)
    return session_without_broadcast_or_coalesce(spark)


def make_change_row(operator, month, file_id, value, change_type="kept"):
    return operator, "2024", month, "2022", file_id, value, change_type


def make_history_warehouse(spark, base_dir, facts, **extra_tables):
    history_rows = [
        (file_id, "2024", month, "2022", value) for file_id, month, value in facts
    ]
    file_names = {1: "A_Gas_", 2: "A_Gas_", 3: "B_Gas_"}
    registry_rows = [
        (file_id, name, str(file_id), "Success", "Gas")
        for file_id, name in file_names.items()
    ]
    data_dir = write_tables(
        base_dir,
        file_registry=registry_rows,
        balance_history=history_rows,
        switching_history=history_rows,
        **extra_tables,
    )
    return Warehouse.starting_from(
        spark, data_dir, ["file_registry", *FACT_TABLES, *extra_tables]
    )


@pytest.mark.parametrize("names, max_words", [(["id"], 1 << 21), (["id", "tag"], 1)])
def test_split_by_key_match_is_exact_regardless_of_filter_saturation(
    nothing_is_small, monkeypatch, names, max_words
):
    monkeypatch.setattr("formflow.storage.sieve._MAX_WORDS", max_words)
    df = nothing_is_small.range(3000).selectExpr(
        "nullif(id % 1000, 6) AS id", "string(nullif(id % 3, 0)) AS tag"
    )
    keys_df = (
        df.filter("id IS NULL OR id % 2 = 0")
        .selectExpr("int(id) AS id", "tag")
        .select(*names)
    )
    for actual_df, join_type in zip(
        split_by_key_match(df, keys_df), ("left_semi", "left_anti")
    ):
        assert_same_rows(actual_df, df.join(keys_df, names, join_type))


def test_bulk_withdrawal_does_not_shuffle_facts_or_unaffected_figures(
    nothing_is_small, tmp_path
):
    facts = [
        (1, "1", 1.0),
        (1, "12", 2.0),
        (2, "1", 3.0),
        (2, "2", 4.0),
        (2, "2", 4.0),
        (3, "1", 5.0),
    ]
    warehouse = make_history_warehouse(nothing_is_small, tmp_path, facts)
    bootstrap_from_history(warehouse, MONTHLY_FORMS)
    with recorded_shuffles(nothing_is_small) as shuffles:
        replaced_df = withdraw_files(
            warehouse, nothing_is_small.range(2, 3).toDF("file_id")
        )
    shuffled_table_paths = {
        path
        for shuffle in shuffles
        if "monat" in shuffle.columns
        for path in shuffle.whole_tables
    }
    assert not any(
        "_history" in path or "/current_" in path for path in shuffled_table_paths
    )

    expected_replacements = [
        ("A", "2024", "1", "2022", 2, 3.0, 1, 1.0),
        ("A", "2024", "2", "2022", 2, 4.0, None, None),
    ]
    assert_same_rows(
        replaced_df,
        [
            (form.target, *row)
            for form in MONTHLY_FORMS
            for row in expected_replacements
        ],
    )
    for form in MONTHLY_FORMS:
        expected_figures = [
            make_change_row("A", "1", 1, 1.0),
            make_change_row("A", "12", 1, 2.0),
            make_change_row("B", "1", 3, 5.0),
        ]
        assert_same_rows(warehouse.read(get_figures_table_name(form)), expected_figures)
        assert [
            warehouse.read(table).count()
            for table in (form.table, f"{form.target}_quarantine")
        ] == [3, 3]


def test_clean_and_correct_copies_facts_without_shuffling_them(
    nothing_is_small, tmp_path
):
    facts = [
        (1, "1", 1.0),
        (1, "1", None),
        (2, "1", 3.0),
        (2, "1", 3.0),
        (3, "1", 5.0),
        (3, "2", None),
    ]
    warehouse = make_history_warehouse(
        nothing_is_small,
        tmp_path / "in",
        facts,
        staged_history=[(1, 1, "MM_Bil", None, '{"C11": 1}')],
    )
    destination = Warehouse(nothing_is_small, tmp_path / "destination")
    with recorded_shuffles(nothing_is_small) as shuffles:
        changes_df = clean_and_correct(warehouse, destination)
    fact_shuffles = [
        shuffle.columns
        for shuffle in shuffles
        if {"monat", "value_data", "staged_id"} <= shuffle.columns
    ]
    assert shuffles and not fact_shuffles

    common_changes = [(2, "replaced", 2, 1, 1, 0, 3.0), (3, "kept", 2, 2, 0, 0, 5.0)]
    form_specific_changes = [
        ("balance", 1, "replaced", 2, 120, 1, 119, 1.0),
        ("switching", 1, "kept", 2, 2, 0, 0, 1.0),
    ]
    assert_same_rows(
        changes_df,
        form_specific_changes
        + [
            (form.target, *change)
            for form in MONTHLY_FORMS
            for change in common_changes
        ],
    )
    # Ledgers persist across code versions, so the digest must remain the plain sum of the row hashes.
    facts_df = (
        destination.read("balance_history").filter("file_data_id = 1").drop("staged_id")
    )
    row_hashes = facts_df.select(
        F.xxhash64(*facts_df.columns, *map(F.isnull, facts_df.columns))
    ).collect()
    ledger_entry = (
        get_latest_ledger_entries(destination)
        .filter("target = 'balance' AND file_id = 1")
        .first()
    )
    assert ledger_entry.held_digest == sum(row_hash for (row_hash,) in row_hashes) % (
        1 << 62
    )


def test_large_batch_merges_into_stored_figures_with_single_join(
    nothing_is_small, tmp_path
):
    facts = [
        (1, "1", 1.0),
        (2, "2", 2.0),
        (3, "1", 3.0),
        (2, "1", 4.0),
        (1, "2", 5.0),
        (1, "3", 6.0),
    ]
    warehouse = make_history_warehouse(nothing_is_small, tmp_path, facts)
    history_df = warehouse.read("switching_history")
    merge_switching(warehouse, history_df.filter("value_data <= 3"))
    with recorded_shuffles(nothing_is_small) as shuffles:
        commit = merge_switching(warehouse, history_df.filter("value_data > 3"))
    assert (
        sum({"operator_code", "monat"} <= shuffle.columns for shuffle in shuffles) == 2
    )

    upserted_rows = [
        make_change_row("A", "1", 2, 4.0, "inserted"),
        make_change_row("A", "3", 1, 6.0, "inserted"),
    ]
    unchanged_rows = [
        make_change_row("A", "2", 2, 2.0, "inserted"),
        make_change_row("B", "1", 3, 3.0, "inserted"),
    ]
    assert_same_rows(commit.rows("current_switching"), upserted_rows)
    assert_same_rows(
        warehouse.read("current_switching"), upserted_rows + unchanged_rows
    )
