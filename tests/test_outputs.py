from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from formflow.operators.forms import GRID_LEVEL, SWITCHING
from formflow.plans import exchange, publish
from formflow.sources.tables import read_table, read_tables
from formflow.storage.warehouse import Warehouse
from tests.support import brute_force
from tests.support.compare import assert_same_rows
from tests.support.tables import EXPORTS, inbox_rows, write_files, write_tables

# Sorted by code point, which puts the emoji last, unlike UTF-16 order.
NAMES = [
    " ra ",
    "Kira",
    "Kira",
    "Ze;ra",
    "Ära",
    "\N{HALFWIDTH WHITE CIRCLE}ra",
    "\N{GRINNING FACE}ra",
]


@pytest.fixture
def exports(tmp_path):
    return write_files(
        tmp_path / "exports",
        inbox_rows({path: text.encode() for path, text in EXPORTS.items()}),
    )


def test_grid_levels_round_trip_through_database(spark, tmp_path, awkward_dir):
    database = publish.trial_database(spark, "levels")
    publish.publish_facts(
        GRID_LEVEL,
        *read_tables(spark, awkward_dir, GRID_LEVEL.table, "file_registry"),
        database,
    )
    commit = publish.import_table(
        Warehouse(spark, tmp_path), GRID_LEVEL.table, database
    )
    statuses = {
        file["id"]: file["file_events"]
        for file in brute_force.read_table_rows(awkward_dir, "file_registry")
    }
    records = brute_force.read_table_rows(awkward_dir, GRID_LEVEL.table)
    expected = [
        record.values()
        for record in records
        if statuses.get(record["file_id"]) == "Success"
    ]
    assert_same_rows(commit.rows(GRID_LEVEL.table), expected)


def test_import_resolves_column_aliases_and_casts_types(spark, tmp_path):
    database = publish.trial_database(spark, "switches")
    columns = (
        "2.5D AS value_data",
        "7 AS FILE_DATA_ID",
        "2024 AS `jähr`",
        "'1' AS monat",
        "'17' AS key_data",
    )
    database.append(spark.range(1).selectExpr(*columns))
    commit = publish.import_table(Warehouse(spark, tmp_path), SWITCHING.table, database)
    assert_same_rows(commit.rows(SWITCHING.table), [(7, "2024", "1", "17", 2.5, None)])


def test_staging_export_writes_tsv_with_header_in_each_file(spark, tmp_path):
    staged = [
        (1, 10, " MM_Bil ", datetime(2024, 3, 31, 2, 30), '{"A2": "\\"ä\\"\\n\x00"} '),
        (2, 10, None, datetime(2024, 1, 1, 0, 0, 0, 250_000), '"#cut'),
        (3, 11, "", None, ""),
        (4, 11, "a\tb", None, "{}"),
        (5, 11, None, None, "[\r]"),
    ]
    df = read_table(
        spark, write_tables(tmp_path / "data", staged_sheets=staged), "staged_sheets"
    )
    folder = tmp_path / "export"
    assert exchange.export_staging(df, str(folder)) == exchange.ExportReport(
        str(folder), exported=3, left_out=2
    )
    files = [
        path.read_text(encoding="utf-8").splitlines()
        for path in folder.glob("part-*")
        if path.stat().st_size
    ]
    assert {lines[0] for lines in files} == {
        "id\tfile_id\tsheet_name\ttime_created\tjson_data"
    }
    assert sorted(line for lines in files for line in lines[1:]) == [
        '1\t10\t MM_Bil \t2024-03-31 02:30:00\t{"A2": "\\"ä\\"\\n\x00"} ',
        '2\t10\t\t2024-01-01 00:00:00.25\t"#cut',
        "3\t11\t\t\t",
    ]
    assert_same_rows(
        exchange.read_staging_export(spark, str(folder)),
        [*staged[:2], (3, 11, None, None, None)],
    )
