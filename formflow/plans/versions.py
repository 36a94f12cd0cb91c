"""Version history of balance figures: each value, and the returns that introduced and superseded it.

An operator with very many resubmissions can produce more reports per figure than one task should hold.
Each operator's files are therefore split into blocks, and versions are computed per block. Only the few
operators with multiple blocks need their versions merged afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formflow.functions.dates import MONTHS
from formflow.operators.figures import (
    FIGURE_KEY,
    LINE_KEY,
    select_file_operators,
    pivot_facts_to_lines,
    filter_success_files,
)
from formflow.operators.ordering import with_row_number
from formflow.storage.scratch import materialize
from formflow.storage.warehouse import Warehouse, replace

FILES_PER_BLOCK = 5_000

_FIGURE_KEY_SQL = ", ".join(FIGURE_KEY)
_VERSION_COLUMNS = [
    "version_no",
    "value_data",
    "from_file_id",
    "to_file_id",
    "report_count",
]


def build_value_versions(
    facts: DataFrame, registry: DataFrame, files_per_block: int = FILES_PER_BLOCK
) -> DataFrame:
    """Return one row per run of consecutive Success files that report the same value for a figure."""
    files = select_file_operators(filter_success_files(registry))
    file_counts = files.groupBy("operator_code").count()
    skewed_operators = materialize(
        file_counts.filter(f"count > {files_per_block}").drop("count")
    )

    non_skewed_files = files.join(
        skewed_operators, "operator_code", "left_anti"
    ).selectExpr("*", "0L AS block")
    versions = _build_block_versions(facts, non_skewed_files).select(
        *FIGURE_KEY, *_VERSION_COLUMNS
    )
    if skewed_operators.isEmpty():
        return versions
    skewed_files = with_row_number(
        files.join(skewed_operators, "operator_code"), ["operator_code", "file_data_id"]
    )
    blocks = skewed_files.selectExpr("*", f"position DIV {files_per_block} AS block")
    return versions.unionByName(
        _merge_block_versions(materialize(_build_block_versions(facts, blocks)))
    )


def _build_block_versions(facts: DataFrame, files: DataFrame) -> DataFrame:
    """Compute versions per block. A line has at most one filing per file, so all twelve months fit in one row."""
    month_columns_sql = ", ".join(f"m{month}" for month in MONTHS)
    filings = F.expr(
        f"sort_array(collect_list(struct(file_data_id, array({month_columns_sql}) AS figures))) AS filings"
    )
    reports_sql = """posexplode(transform(sequence(0, 11), place -> filter(
        transform(filings, filing -> struct(filing.file_data_id AS file_id, filing.figures[place] AS value)),
        report -> report.value IS NOT NULL))) AS (place, reports)"""
    version_starts_sql = """array_compact(transform(reports, (report, index) ->
        if(report.value <=> get(reports, index - 1).value, NULL, index))) AS starts"""
    versions_sql = """inline(transform(starts, (start, index) -> struct(
        index + 1 AS version_no,
        reports[start].value AS value_data,
        reports[start].file_id AS from_file_id,
        get(reports, get(starts, index + 1)).file_id AS to_file_id,
        bigint(coalesce(get(starts, index + 1), size(reports)) - start) AS report_count)))"""
    return (
        pivot_facts_to_lines(facts)
        .join(files, "file_data_id")
        .groupBy(*LINE_KEY, "block")
        .agg(filings)
        .selectExpr(*LINE_KEY, "block", reports_sql)
        .selectExpr("*", "string(place + 1) AS monat", version_starts_sql)
        .selectExpr(*FIGURE_KEY, "block", versions_sql)
    )


def _merge_block_versions(versions: DataFrame) -> DataFrame:
    """Renumber the versions across blocks, and merge those that span a block boundary."""
    window_sql = f"OVER (PARTITION BY {_FIGURE_KEY_SQL} ORDER BY block)"
    block_stats = versions.groupBy(*FIGURE_KEY, "block").agg(
        F.expr("count(*) AS versions"),
        F.expr("min(from_file_id) AS first_file_id"),
        F.expr("min_by(value_data, version_no) AS opening"),
        F.expr("max_by(value_data, version_no) AS closing"),
    )
    offsets = block_stats.selectExpr(
        "*", f"int(opening <=> lag(closing) {window_sql}) AS carried_over"
    ).selectExpr(
        *FIGURE_KEY,
        "block",
        f"sum(versions - carried_over) {window_sql} - versions AS versions_before",
        f"lead(first_file_id) {window_sql} AS next_file_id",
    )
    return (
        versions.join(offsets, [*FIGURE_KEY, "block"])
        .groupBy(
            *FIGURE_KEY,
            F.expr("int(versions_before + version_no) AS version_no"),
            "value_data",
        )
        .agg(
            F.expr("min(from_file_id) AS from_file_id"),
            F.expr("max_by(coalesce(to_file_id, next_file_id), block) AS to_file_id"),
            F.expr("sum(report_count) AS report_count"),
        )
    )


def balance_value_versions(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the versions of all balance figures to the ``balance_versions`` table, and return it."""
    warehouse = Warehouse.starting_from(
        spark, data_dir, ["balance_history", "file_registry"], warehouse_dir
    )
    versions = build_value_versions(
        warehouse.read("balance_history"), warehouse.read("file_registry")
    )
    warehouse.commit(replace("balance_versions", versions))
    return warehouse.read("balance_versions")
