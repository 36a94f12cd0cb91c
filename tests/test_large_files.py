"""Sheets, string tables and files have no size limit. Most tests reduce the chunk size instead of using large files."""

import json
import random
from pathlib import Path

import pytest

from formflow.plans import (
    flow,
    form_loads,
    ingest,
    meter_readings,
    reconcile,
    repairs,
    restore,
    stored,
)
from formflow.sources import csv_files, inbox, staging, user_exports, workbooks
from formflow.storage.warehouse import Warehouse
from tests.support import brute_force
from tests.support.compare import assert_same_rows, to_sorted_rows
from tests.support.plans import session_with_small_chunks, recorded_shuffles
from tests.support.tables import (
    EXPORTS,
    GRID_SHEET_NAME,
    inbox_rows,
    write_files,
    write_tables,
)
from tests.support.workbooks import build_workbook


def canonical_json(payload):
    return json.dumps(
        json.loads(payload, parse_int=float) if isinstance(payload, str) else payload,
        sort_keys=True,
    )


def test_loads_facts_from_80_mb_balance_sheet(spark, tmp_path):
    padding_cell = f'<c t="inlineStr"><is><t>{"x" * 4000}</t></is></c>'
    rows_xml = "".join(
        f'<row r="{row}">{padding_cell}<c/><c><v>{row}</v></c></row>'
        for row in range(2, 20_002)
    )
    content = build_workbook({"Deckblatt": {"A2": "cover"}, "MM_Bil": rows_xml})
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    report_df = flow.load_inbox(
        warehouse, write_files(tmp_path / "inbox", inbox_rows({"A_Gas_.xlsx": content}))
    )
    assert_same_rows(
        report_df.select("file_events", "balance_rows"), [("Success", 120)]
    )
    values_df = warehouse.read("balance_history").select("value_data").dropna()
    assert_same_rows(
        values_df, [(float(row),) for row in (11, 12, 13, 14, 29, 30, 31, 32, 34, 35)]
    )
    staged_df = warehouse.read("staged_sheets").select("sheet_name", "json_data")
    assert_same_rows(staged_df, [("Deckblatt", '{"A2":"cover"}'), ("MM_Bil", None)])
    assert (
        staging.staged_sheet_scan(spark, warehouse.location).count() == 1 + 2 * 20_000
    )


def test_reads_all_cells_with_300_mb_of_shared_strings(spark, tmp_path):
    content = build_workbook(
        {"notes": {f"A{row}": f"{row:06}" * 5000 for row in range(2, 10_002)}}
    )
    cells_df = workbooks.workbook_cells(
        spark, write_tables(tmp_path, inbox_objects=inbox_rows({"a.xlsx": content}))
    )
    assert (
        cells_df.filter(
            "text_value = repeat(lpad(string(row_no), 6, '0'), 5000)"
        ).count()
        == 10_000
    )


@pytest.mark.parametrize(
    "query", [workbooks.workbook_cells, csv_files.csv_records, ingest.reject_unusable]
)
def test_results_are_independent_of_chunk_size(spark, data_dir, sample_dir, query):
    chunked_spark = session_with_small_chunks(
        spark, 1500 if data_dir == sample_dir else 5
    )
    assert_same_rows(query(chunked_spark, data_dir), query(spark, data_dir))


def test_multiline_csv_parsing_is_independent_of_split_count(spark, tmp_path):
    """The malformed files in this test are synthetic."""
    rng = random.Random(0)
    fields = [
        "",
        "ä",
        '5" nail',
        '"a,b"',
        '"x\r\n""y""\n"',
        '"\n\n"',
        '"a"b"',
        '"\n,""\n,""\n"',
    ]
    fields.append('"' + "z\n" * 60 + '"')

    def generate_csv() -> bytes:
        lines = (",".join(rng.choices(fields, k=rng.randint(0, 3))) for _ in range(20))
        return (
            "\N{BOM}\n\n"
            + ",".join(rng.choices(fields, k=3))
            + "\r\n"
            + "\n".join(lines)
        ).encode()

    files = {f"{i}.csv": generate_csv() for i in range(12)}
    files |= {
        f"bad {suffix}.csv": generate_csv() + suffix
        for suffix in (b'\n"open', b"\n1,2,3,4", b"\xff")
    }
    files |= {
        f"noise {i}.csv": b"a,b,c,d\n" + bytes(rng.choices(b'""\n\n,a', k=60))
        for i in range(30)
    }
    parsed = {
        path: brute_force.read_csv(content, ",") for path, content in files.items()
    }
    expected = [
        (path, record_no, column_no, name, value)
        for path, csv in parsed.items()
        for record_no, record in enumerate(csv[1] if csv else [], start=1)
        for column_no, (name, value) in enumerate(zip(csv[0], record), start=1)
    ]
    folder = write_files(tmp_path, inbox_rows(files))
    for num_splits in (1, 50):
        session = session_with_small_chunks(
            spark, max(map(len, files.values())) // num_splits
        )
        actual_df = csv_files.explode_fields(
            csv_files.parse_folder(session, folder, ",")
        )
        assert_same_rows(actual_df.filter("record_no IS NOT NULL"), expected)


def test_chunked_exports_preserve_types_and_record_numbers(spark, tmp_path):
    folder = write_files(
        tmp_path, inbox_rows({path: text.encode() for path, text in EXPORTS.items()})
    )
    chunked_spark = session_with_small_chunks(spark, 16)
    assert_same_rows(
        user_exports.read_user_exports(chunked_spark, folder),
        user_exports.read_user_exports(spark, folder),
    )
    assert_same_rows(
        inbox.scan_inbox(chunked_spark, folder), inbox.scan_inbox(spark, folder)
    )


def test_large_files_are_staged_loaded_archived_and_restored_like_small_ones(
    spark, tmp_path, awkward_dir
):
    chunked_spark = session_with_small_chunks(spark, 12)
    warehouse = Warehouse.starting_from(chunked_spark, awkward_dir, ["file_registry"])
    with recorded_shuffles(chunked_spark) as shuffles:
        flow.load_inbox(warehouse, write_files(tmp_path, inbox_rows()))
    assert not any("content" in shuffle.columns for shuffle in shuffles)

    uploads = brute_force.read_uploads(awkward_dir)
    registered = brute_force.read_registered_uploads(awkward_dir)
    layouts = brute_force.read_table_rows(awkward_dir, "form_layouts")
    outcomes_df = warehouse.read("intake_log").select("file_path", "outcome")
    assert_same_rows(
        outcomes_df, [(upload.file_path, upload.outcome) for upload in uploads]
    )
    originals = to_sorted_rows(
        warehouse.read("archive").select("file_path", "content", "location")
    )
    archived = {
        path: content or Path(uri.removeprefix("file:")).read_bytes()
        for path, content, uri in originals
    }
    assert archived == {
        u.file_path: u.content
        for u in uploads
        if u.outcome in ("registered", "duplicate")
    }

    restored_warehouse = Warehouse.starting_from(
        chunked_spark, warehouse.location, ["file_registry", "archive"]
    )
    restore.restore_files(restored_warehouse)
    facts = [
        (u.file_path, *fact[:3], "2024", fact[3])
        for u in registered
        for fact in u.monthly_facts(layouts)
    ]
    payloads = [
        (u.file_path, name, canonical_json(payload))
        for u in registered
        for name, payload in u.payloads
    ]
    for target in (warehouse, restored_warehouse):
        assert_same_rows(stored.read_facts_with_paths(target), facts)
        rows = (
            stored.summarise_staged_workbooks(target).collect()
            + stored.summarise_staged_csv_files(target).collect()
        )
        assert_same_rows(
            [
                (row.file_path, row.sheet_name, canonical_json(row.json_data))
                for row in rows
            ],
            payloads,
        )


def test_maintenance_jobs_read_large_sheets(spark, tmp_path):
    padding = {f"AB{row}": row for row in range(40, 90)}
    sheets = {
        "MM_Bil": {"C9": "Jänner", "C11": 5},
        "mm_wechsel": {"E11": 2},
        "MM_Ausfall": {"W6": 3},
    }
    sheets[GRID_SHEET_NAME], readings = {
        "E3": 1.5
    }, b"zaehlpunkt,monat,menge\n" + b"AT1,1,2\n" * 80
    files = {
        "A_2023_.xlsx": build_workbook(
            {name: cells | padding for name, cells in sheets.items()}
        ),
        "b.csv": readings,
    }
    warehouse = Warehouse(session_with_small_chunks(spark, 400), tmp_path / "warehouse")
    flow.load_inbox(warehouse, write_files(tmp_path / "inbox", inbox_rows(files)))
    repairs.correct_energy(warehouse)
    repairs.restore_tab_names(warehouse)
    assert warehouse.read("staged_sheets").filter("json_data IS NULL").count() == 5
    non_null_facts_df = (
        stored.monthly_facts(warehouse).select("key_data", "value_data").dropna()
    )
    assert_same_rows(non_null_facts_df, [("2022", 5.0), ("1652", 2.0)])
    outages_df = form_loads.load_custom_form(warehouse, form_loads.OUTAGES).rows(
        "outage_history"
    )
    assert_same_rows(
        outages_df.select("key_data", "value_data").dropna(), [("5001", 3.0)]
    )
    assert (
        meter_readings.load_meter_readings(warehouse).row_counts["meter_readings"] == 80
    )
    assert_same_rows(
        reconcile.clear_year(warehouse, "2023").select("outcome"),
        [("cleared",), ("not_loaded",)],
    )
    assert warehouse.read("staged_items").count() == 80
