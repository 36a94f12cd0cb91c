import io
import re

import pytest

from formflow.functions.payloads import is_sound
from formflow.plans.ingest import ingest_objects
from formflow.sources import csv_files, inbox, staging, user_exports, workbooks
from formflow.sources.tables import read_table
from formflow.storage.warehouse import Warehouse
from tests.support import brute_force
from tests.support.compare import assert_same_rows
from tests.support.tables import GAS_WORKBOOK, inbox_rows, write_files, write_tables
from tests.support.workbooks import (
    AMOUNT,
    CUSTOM_DATE,
    DATE,
    DURATION,
    RawCell,
    styled_cell,
    build_workbook,
)


def test_read_inbox_reads_all_objects_recursively(spark, tmp_path):
    inbox_dir = write_files(tmp_path / "in box #1 [a] 100%", inbox_rows())
    (tmp_path / "in box #1 [a] 100%" / "empty folder").mkdir()
    assert_same_rows(inbox.read_inbox(spark, inbox_dir).drop("location"), inbox_rows())


def test_fetch_skips_objects_deleted_after_listing(spark, tmp_path):
    inbox_dir = write_files(tmp_path, inbox_rows({"here": b"1"}))
    listing_df = inbox.list_inbox(spark, inbox_dir)
    stale_listing_df = listing_df.union(listing_df.replace("here", "gone"))
    assert_same_rows(
        inbox.fetch_objects(stale_listing_df, inbox_dir).select("file_path"),
        [("here",)],
    )


def test_missing_directory_or_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        inbox.read_inbox(spark, str(tmp_path / "typo"))
    with pytest.raises(FileNotFoundError):
        read_table(spark, str(tmp_path), "file_registry")


def test_scan_inbox_returns_object_metadata(spark, tmp_path, awkward_dir):
    expected = [
        (
            u.file_path,
            u.file_name,
            u.extension,
            len(u.content),
            u.hash,
            u.energy,
            u.route,
        )
        for u in brute_force.read_uploads(awkward_dir)
    ]
    assert_same_rows(
        inbox.scan_inbox(spark, write_files(tmp_path, inbox_rows())), expected
    )


def test_workbook_cells_match_brute_force(spark, data_dir):
    def to_typed_fields(value):
        if isinstance(value, bool):
            return "boolean", None, str(value).lower()
        if isinstance(value, float):
            return "number", value, None
        return (
            "datetime" if isinstance(value, brute_force.IsoText) else "string",
            None,
            str(value),
        )

    expected = [
        (
            upload.file_path,
            index,
            name,
            address,
            *brute_force.parse_cell_address(address),
            *to_typed_fields(value),
        )
        for upload in brute_force.read_uploads(data_dir)
        for index, (name, cells) in enumerate(upload.sheets or [], start=1)
        for address, value in cells.items()
    ]
    assert_same_rows(workbooks.workbook_cells(spark, data_dir), expected)


def test_parses_all_cell_storage_formats(spark, tmp_path):
    cells = {
        "A2": RawCell(
            't="inlineStr"',
            "<is><r><t>ri</t></r><r><rPr/><t>ch</t></r><rPh><t>hint</t></rPh></is>",
        ),
        "B2": RawCell('t="str"', "<f>A2</f><v> text </v>"),
        "C2": RawCell("", "<f>1/10</f><v>0.10000000000000001</v>"),
        "D2": RawCell("", "<f>never calculated</f>"),
        "E2": RawCell('t="d"', "<v>2024-02-29T10:00:00.25</v>"),
        "F2": styled_cell(1.5, DATE),
        "G2": styled_cell(2, CUSTOM_DATE),
        "H2": styled_cell(0.5, DURATION),
        "I2": styled_cell(2, AMOUNT),
        "J2": RawCell(f's="{DATE}"', ""),
        "XFD2": " ",
    }
    implicit_positions_xml = '<row/><row><c><v>1</v></c><c r="Z2"/><c><v>2</v></c></row><row r="7"><c/><c><v>3</v></c></row>'
    content = build_workbook(
        {"one": cells, "two": implicit_positions_xml}, date1904=True
    )
    cells_df = workbooks.workbook_cells(
        spark, write_tables(tmp_path, inbox_objects=inbox_rows({"a.xlsx": content}))
    )
    assert_same_rows(
        cells_df.select(
            "sheet_index", "address", "value_type", "number_value", "text_value"
        ),
        [
            (1, "A2", "string", None, "rich"),
            (1, "B2", "string", None, " text "),
            (1, "C2", "number", 0.1, None),
            (1, "E2", "datetime", None, "2024-02-29T10:00:00.250000"),
            (1, "F2", "datetime", None, "1904-01-02T12:00:00"),
            (1, "G2", "datetime", None, "1904-01-03T00:00:00"),
            (1, "H2", "datetime", None, "12:00:00"),
            (1, "I2", "number", 2.0, None),
            (1, "XFD2", "string", None, " "),
            (2, "A2", "number", 1.0, None),
            (2, "AA2", "number", 2.0, None),
            (2, "B7", "number", 3.0, None),
        ],
    )


def test_drops_workbook_with_corrupt_archive_or_part(spark, tmp_path):
    """The corrupt workbooks are synthetic test data."""
    sheets = {"sound": {"A2": 1}}
    corrupt_workbooks = {
        "unused part.xlsx": build_workbook(
            sheets, parts={"docProps/app.xml": "<open>"}
        ),
        "unbound prefix.xlsx": build_workbook({**sheets, "other": "<x:row/>"}),
        "unknown encoding.xlsx": build_workbook(
            sheets, parts={"a.xml": '<?xml version="1.0" encoding="none"?><a/>'}
        ),
        "no sheet part.xlsx": build_workbook(
            sheets, parts={"xl/_rels/workbook.xml.rels": "<Relationships/>"}
        ),
        "no main part.xlsx": build_workbook(
            sheets, parts={"_rels/.rels": "<Relationships/>"}
        ),
        "overwritten.xlsx": GAS_WORKBOOK[:300] + bytes(20) + GAS_WORKBOOK[320:],
    }
    data_dir = write_tables(
        tmp_path,
        inbox_objects=inbox_rows(
            {**corrupt_workbooks, "sound.xlsx": build_workbook(sheets)}
        ),
    )
    assert_same_rows(
        workbooks.workbook_cells(spark, data_dir).select("file_path"), [("sound.xlsx",)]
    )


def test_skips_malformed_cells_and_reads_out_of_range_dates_as_numbers(spark, tmp_path):
    """The malformed cells are synthetic test data."""
    invalid_values = [
        ("", "1,5"),
        ('t="s"', "9"),
        ('t="s"', "-1"),
        ('t="b"', "2"),
        ('t="d"', "soon"),
        ('t="?"', "1"),
    ]
    invalid_cells = {
        f"B{row}": RawCell(type_attr, f"<v>{text}</v>")
        for row, (type_attr, text) in enumerate(invalid_values, start=2)
    }
    invalid_positions_xml = (
        '<row r="x"><c r="A2&quot;"><v>1</v></c><c r="C2"><v>2</v></c></row>'
    )
    content = build_workbook(
        {
            "one": {"A2": "kept", **invalid_cells, "A9": styled_cell(3_500_000, DATE)},
            "two": invalid_positions_xml,
        }
    )
    cells_df = workbooks.workbook_cells(
        spark, write_tables(tmp_path, inbox_objects=inbox_rows({"a.xlsx": content}))
    )
    expected = [
        ("A2", "string", None),
        ("A9", "number", 3_500_000.0),
        ("C2", "number", 2.0),
    ]
    assert_same_rows(cells_df.select("address", "value_type", "number_value"), expected)


def test_highly_compressed_workbook_does_not_block_other_files(spark, tmp_path):
    large_sheet = {
        f"A{row}": RawCell('t="s"', "<v>0</v>") for row in range(3, 2502)
    } | {"A2": "x" * 32_000}
    objects = {
        "a.xlsx": build_workbook({"flood": large_sheet, "sound": {"A2": 1}}),
        "b.xlsx": build_workbook({"flood": large_sheet, "-": {}}),
    }
    data_dir = write_tables(
        tmp_path, inbox_objects=inbox_rows({**objects, "c.xlsx": GAS_WORKBOOK})
    )
    assert len(objects["a.xlsx"]) * 1000 < 2500 * 32_000

    cells_df = workbooks.workbook_cells(spark, data_dir).filter("file_path = 'b.xlsx'")
    assert cells_df.selectExpr("count(*)", "sum(length(text_value))").first() == (
        2500,
        2500 * 32_000,
    )
    assert (
        max(
            size
            for _, size in workbooks._decode_workbook(
                io.BytesIO(objects["b.xlsx"]), 4 << 20
            )
        )
        < 5 << 20
    )

    commit = ingest_objects(
        Warehouse(spark, tmp_path / "warehouse"),
        read_table(spark, data_dir, "inbox_objects"),
    )
    rejects_df = commit.rows("rejects").select("file_path", "sheet_name", "reason")
    assert_same_rows(
        rejects_df, [("b.xlsx", "-", "empty_sheet"), ("c.xlsx", "Leer", "empty_sheet")]
    )
    assert (commit.row_counts["staged_sheets"], commit.row_counts["staged_items"]) == (
        2 + 1 + 3,
        2 * 2500,
    )


def test_payload_validation_rejects_json_injection(spark, tmp_path):
    """The malformed payloads are synthetic test data."""
    suffixes = [
        ",null]} junk",
        '],"items":[{"A2":2}',
        ',null],"x":[1',
        ",{}]}",
        ",null",
        "",
    ]
    staged_rows = [
        (staged_id, 1, "tab", None, '{"A2":1}' + suffix)
        for staged_id, suffix in enumerate(suffixes)
    ]
    data_dir = write_tables(
        tmp_path,
        staged_sheets=[*staged_rows, (8, 2, None, None, '[{"a":"1"}],null]} junk')],
    )
    assert_same_rows(
        staging.staged_sheet_scan(spark, data_dir).select("staged_id"), [(5,)]
    )
    staged_df = read_table(spark, data_dir, "staged_sheets")
    assert_same_rows(staged_df.filter(is_sound("json_data")).select("id"), [(5,)])
    assert staging.parse_csv_payloads(staged_df).isEmpty()


def test_csv_records_match_brute_force(spark, data_dir):
    expected = [
        (upload.file_path, record_no, column_no, name, value)
        for upload in brute_force.read_uploads(data_dir)
        if upload.csv
        for record_no, record in enumerate(upload.csv[1], start=1)
        for column_no, (name, value) in enumerate(
            zip(brute_force.column_names(upload.csv[0]), record), start=1
        )
    ]
    assert_same_rows(csv_files.csv_records(spark, data_dir), expected)


def test_user_exports_match_brute_force(spark, data_dir):
    records_df = user_exports.to_typed_records(
        csv_files.parse_files(read_table(spark, data_dir, "user_exports"), ";")
    )
    assert_same_rows(
        records_df.drop("record_no"), brute_force.read_user_records(data_dir)
    )


def test_column_types_match_brute_force(spark, data_dir):
    def infer_narrowest_type(values):
        type_checks = {
            "empty": lambda value: False,
            "bigint": lambda value: brute_force.as_integer(value) is not None,
            "double": lambda value: re.fullmatch("[-+.eE0-9]+", value)
            and brute_force.as_number(value) is not None,
            "boolean": lambda value: value.lower() in ("true", "false"),
        }
        return next(
            (
                name
                for name, predicate in type_checks.items()
                if all(map(predicate, values))
            ),
            "string",
        )

    expected = []
    for path, header, records in brute_force.user_exports(data_dir):
        for index, name in enumerate(header):
            non_null_values = [
                record[index] for record in records if record[index] is not None
            ]
            expected.append(
                (
                    path,
                    index + 1,
                    name,
                    infer_narrowest_type(non_null_values),
                    len(records),
                    len(records) - len(non_null_values),
                )
            )
    assert_same_rows(user_exports.csv_column_types(spark, data_dir), expected)


def test_infers_undeclared_column_types_across_files(spark, tmp_path):
    exports = [
        ("a", "id;share;on;note\n1;1;true;\nNA;2;FALSE;\n"),
        ("b", "share;first.name\n0.5;Kira\n"),
    ]
    files_df = read_table(
        spark, write_tables(tmp_path, user_exports=exports), "user_exports"
    )
    files_df = csv_files.parse_files(files_df, ";")
    records_df = user_exports.to_typed_records(
        files_df, user_exports.infer_columns(files_df)
    ).drop("file_path", "record_no")
    expected_types = {
        "id": "bigint",
        "share": "double",
        "first.name": "string",
        "on": "boolean",
        "note": "string",
    }
    assert records_df.dtypes == list(expected_types.items())
    expected = [
        (1, 1.0, None, True, None),
        (None, 2.0, None, False, None),
        (None, 0.5, "Kira", None, None),
    ]
    assert_same_rows(records_df, expected)
    with pytest.raises(ValueError, match="More than 4"):
        user_exports.infer_columns(files_df, max_columns=4)
