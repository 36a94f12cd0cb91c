"""End-to-end pipeline from uploaded files through the registry and staging to the fact tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from formflow.operators.forms import LOAD_YEAR, Year
from formflow.plans.ingest import ingest_changes
from formflow.plans.transform import build_run_report, transform_pending
from formflow.storage.warehouse import Warehouse


def load_inbox(
    warehouse: Warehouse,
    inbox: str,
    skip_copies: bool = False,
    strict: bool = False,
    year: Year = LOAD_YEAR,
) -> DataFrame:
    """Ingest the ``inbox`` folder recursively, transform pending files, and report each workbook's outcome.

    The transform selects files by status, so it also processes any left pending by an interrupted run.
    """
    ingest_changes(warehouse, inbox, skip_copies)
    return build_run_report(transform_pending(warehouse, strict, year))
