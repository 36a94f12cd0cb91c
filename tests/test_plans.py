"""Physical plan tests with broadcast joins disabled to simulate large tables."""

import re

import pytest

from formflow.operators.forms import FORMS, extract_form_facts
from formflow.operators.layouts import Layouts
from formflow.quality import values
from formflow.reports import balance, switching
from formflow.sources import csv_files, workbooks
from formflow.sources.staging import get_registered_sheets
from formflow.storage.warehouse import Warehouse
from tests.support.plans import executed_plan, session_without_broadcast_or_coalesce


@pytest.fixture
def cluster_like(spark):
    return session_without_broadcast_or_coalesce(spark)


@pytest.mark.parametrize("form", FORMS, ids=lambda form: form.target)
def test_form_extraction_runs_in_jvm_without_shuffling_cells(
    cluster_like, sample_dir, form
):
    warehouse = Warehouse(cluster_like, sample_dir)
    sheets_df = get_registered_sheets(
        warehouse.read("staged_sheets"), warehouse.read("file_registry")
    )
    plan = executed_plan(
        extract_form_facts(form, sheets_df, Layouts(warehouse.read("form_layouts")))
    )
    after_registry_join = plan[: plan.index("SortMergeJoin")]
    assert "Generate" in after_registry_join and "Exchange" not in after_registry_join
    assert "Python" not in plan
    assert f"EqualTo(sheet_name,{form.sheet_name})" in plan


def test_cell_filtering_typing_and_csv_parsing_run_in_jvm(cluster_like, awkward_dir):
    cells_plan = executed_plan(workbooks.workbook_cells(cluster_like, awkward_dir))
    assert (
        re.search("Filter .*#N/A", cells_plan) and cells_plan.count("MapInArrow") == 1
    )
    assert not re.search(
        "Arrow|Python", executed_plan(csv_files.csv_records(cluster_like, awkward_dir))
    )


def test_facts_are_aggregated_before_registry_join(cluster_like, sample_dir):
    plan = executed_plan(balance.market_totals(cluster_like, sample_dir))
    assert "partial_max" in plan[plan.index("SortMergeJoin") :]
    assert "SortAggregate" not in plan and "Window" not in plan


@pytest.mark.parametrize(
    "query",
    [switching.switching_per_volume, balance.filing_gaps, values.gas_identity_check],
)
def test_key_filters_are_pushed_down(cluster_like, sample_dir, monkeypatch, query):
    # Disable materialization so the whole query appears in a single plan.
    monkeypatch.setattr(balance, "materialize", lambda df: df)
    assert re.search(
        r"PushedFilters: .*In\(key_data", executed_plan(query(cluster_like, sample_dir))
    )


def test_top_operators_applies_window_group_limit_before_shuffle(
    cluster_like, sample_dir
):
    plan = executed_plan(switching.switching_top_operators(cluster_like, sample_dir))
    assert re.search("WindowGroupLimit .*Partial", plan)
