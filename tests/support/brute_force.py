"""Naive reference parsers for CSV files and workbooks, implemented independently of the library under test."""

from __future__ import annotations

import hashlib
import io
import math
import re
import zlib
from dataclasses import dataclass, field
from datetime import datetime, timedelta
from xml.dom import minidom
from xml.parsers.expat import ExpatError
from zipfile import BadZipFile, ZipFile

import pyarrow.parquet as pq
from pandas.io.parsers.readers import STR_NA_VALUES as MISSING


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def read_csv(
    content: bytes, delimiter: str
) -> tuple[list[str], list[list[str | None]]] | None:
    """Return the header and padded records, with None for missing fields. Return None if the file is malformed."""
    try:
        text = content.decode("utf-8-sig")
    except UnicodeDecodeError:
        return None
    lines, fields, value, state = [], [], "", "line start"
    for index, char in enumerate(text):
        if state == "quoted":
            state, value = ("closed", value) if char == '"' else (state, value + char)
        elif char == '"' and state != "plain":
            state, value = "quoted", value + '"' * (state == "closed")
        elif char == delimiter:
            fields, value, state = [*fields, value], "", "field start"
        elif char == "\n":
            lines += [[*fields, value]] * (state != "line start")
            fields, value, state = [], "", "line start"
        elif text[index : index + 2] != "\r\n":
            state, value = "plain", value + char
    lines += [[*fields, value]] * (state != "line start")
    header, *records = lines or [[]]
    if state == "quoted" or any(len(record) > len(header) for record in records):
        return None
    padded = (record + [""] * (len(header) - len(record)) for record in records)
    return header, [
        [None if value in MISSING else value for value in record] for record in padded
    ]


def column_names(header: list[str]) -> list[str]:
    base_names = [name or f"Unnamed: {index}" for index, name in enumerate(header)]
    unique_names: list[str] = []
    for name in base_names:
        candidate, suffix = name, 0
        while candidate in unique_names or (suffix and candidate in base_names):
            suffix += 1
            candidate = f"{name}.{suffix}"
        unique_names.append(candidate)
    return unique_names


class IsoText(str):
    """A date or time formatted as an ISO 8601 string."""


def read_workbook(content: bytes) -> list[tuple[str, dict[str, object]]] | None:
    """Return each sheet's name and non-null cells below the header row, or None if the workbook is corrupt."""
    try:
        archive = ZipFile(io.BytesIO(content))
        parts = {
            name: minidom.parseString(archive.read(name)) for name in archive.namelist()
        }
    except (BadZipFile, ExpatError, zlib.error):
        return None

    def get_text(node: minidom.Element, tag: str) -> str:
        return "".join(
            text.data
            for element in node.getElementsByTagName(tag)
            for text in element.childNodes
        )

    def find_elements(tag: str) -> list[minidom.Element]:
        return [
            element
            for part in parts.values()
            for element in part.getElementsByTagName(tag)
        ]

    def is_date_style(style: str) -> bool:
        format_id = format_ids[int(style or 0)]
        return int(format_id) in range(14, 23) or "yyyy" in format_codes.get(
            format_id, ""
        )

    def serial_to_iso(serial: float) -> IsoText:
        day, fraction = divmod(serial, 1)
        value = epoch + timedelta(days=day, milliseconds=round(fraction * 86_400_000))
        return IsoText(value.time().isoformat() if serial < 1 else value.isoformat())

    def parse_cell(cell: minidom.Element) -> object:
        cell_type = cell.getAttribute("t")
        raw_value = get_text(cell, "v") or get_text(cell, "t")
        if (
            cell_type == "e"
            or not raw_value
            or re.fullmatch("[A-Z]+1", cell.getAttribute("r"))
        ):
            return None
        if cell_type == "b":
            return raw_value == "1"
        if not cell_type:
            return (
                serial_to_iso(float(raw_value))
                if is_date_style(cell.getAttribute("s"))
                else float(raw_value)
            )
        text = shared_strings[int(raw_value)] if cell_type == "s" else raw_value
        return None if text in MISSING or text.lower() == "null" else text

    shared_strings = [get_text(item, "t") for item in find_elements("si")]
    format_codes = {
        fmt.getAttribute("numFmtId"): fmt.getAttribute("formatCode")
        for fmt in find_elements("numFmt")
    }
    format_ids = [
        style.getAttribute("numFmtId")
        for style in find_elements("cellXfs")[0].childNodes
    ]
    date1904 = find_elements("workbookPr")[0].getAttribute("date1904") == "1"
    epoch = datetime(1904, 1, 1) if date1904 else datetime(1899, 12, 30)
    rels = parts["xl/_rels/workbook.xml.rels"].getElementsByTagName("Relationship")
    targets = {
        rel.getAttribute("Id"): "xl/" + rel.getAttribute("Target").removeprefix("/xl/")
        for rel in rels
    }
    sheets = []
    for sheet in find_elements("sheet"):
        cells = parts[targets[sheet.getAttribute("r:id")]].getElementsByTagName("c")
        values = {cell.getAttribute("r"): parse_cell(cell) for cell in cells}
        sheets.append(
            (
                sheet.getAttribute("name"),
                {key: value for key, value in values.items() if value is not None},
            )
        )
    return sheets


def parse_cell_address(address: str) -> tuple[int, int]:
    letters, row = re.fullmatch("([A-Z]+)([0-9]+)", address).groups()
    return int(row), sum(
        (ord(letter) - 64) * 26**position
        for position, letter in enumerate(reversed(letters))
    )


def as_number(value: object) -> float | None:
    try:
        return float(value)
    except (TypeError, ValueError):
        return None


@dataclass
class Upload:
    """An inbox object and its expected ingestion result."""

    file_path: str
    modified_at: datetime
    content: bytes
    loaded_hashes: set[str] = field(repr=False)

    def __post_init__(self) -> None:
        self.file_name = self.file_path.split("/")[-1]
        self.extension = self.file_name.split(".")[-1].lower()
        self.hash = hashlib.sha256(self.content).hexdigest()
        self.energy = next(
            (
                word
                for word in self.file_name.split("_")[1:-1]
                if word in ("Gas", "Strom")
            ),
            "Unknown",
        )
        self.route = {"xlsx": "workbook", "xls": "workbook", "csv": "csv"}.get(
            self.extension, "unsupported"
        )
        self.sheets = read_workbook(self.content) if self.route == "workbook" else None
        self.csv = read_csv(self.content, ",") if self.route == "csv" else None

    @property
    def payloads(self) -> list[tuple[str | None, dict | list]]:
        if self.csv and self.csv[1]:
            return [
                (
                    None,
                    [
                        dict(zip(column_names(self.csv[0]), record))
                        for record in self.csv[1]
                    ],
                )
            ]
        return [(name, cells) for name, cells in self.sheets or [] if cells]

    @property
    def usability(self) -> str:
        if self.route == "unsupported":
            return "unsupported"
        if self.sheets is None and self.csv is None:
            return "unreadable"
        return "registered" if self.payloads else "empty"

    @property
    def outcome(self) -> str:
        return "duplicate" if self.hash in self.loaded_hashes else self.usability

    def monthly_facts(
        self, layouts: list[dict]
    ) -> list[tuple[str, str, str, float | None]]:
        """Return the expected monthly facts as (sheet name, key, month, value) tuples."""
        facts = []
        for name, cells in self.payloads if self.sheets else []:
            cells_by_position = {
                parse_cell_address(address): value for address, value in cells.items()
            }
            for layout in layouts:
                if (layout["sheet_name"], layout["energy_variant"] == "Gas") != (
                    name,
                    self.energy == "Gas",
                ):
                    continue
                for row, key in enumerate(
                    range(layout["first_key"], layout["last_key"] + 1),
                    layout["first_row"],
                ):
                    for month in range(1, 13):
                        value = cells_by_position.get(
                            (row, layout["first_col"] + month - 1)
                        )
                        if name == "MM_Bil" or value is not None:
                            facts.append((name, str(key), str(month), as_number(value)))
        return facts

    def fact_totals(self, layouts: list[dict]) -> tuple[int, int, int, float | None]:
        """Return the balance, switching and grid level row counts, and the sum of the finite values."""
        facts = self.monthly_facts(layouts)
        finite = [
            value for *_, value in facts if value is not None and math.isfinite(value)
        ]
        counts = (
            sum(fact[0] == name for fact in facts) for name in ("MM_Bil", "MM_Wechsel")
        )
        return (
            *counts,
            14 * ("Mengen für NV und Blindstrom" in dict(self.payloads)),
            sum(finite) if finite else None,
        )


def read_uploads(data_dir: str) -> list[Upload]:
    """Return the inbox objects in upload order."""
    hashes = {
        file["hash"]
        for file in read_table_rows(data_dir, "file_registry")
        if file["file_events"] == "Success"
    }
    uploads = [
        Upload(**row, loaded_hashes=hashes)
        for row in read_table_rows(data_dir, "inbox_objects")
    ]
    return sorted(uploads, key=lambda upload: (upload.modified_at, upload.file_path))


def read_registered_uploads(data_dir: str) -> list[Upload]:
    return [
        upload for upload in read_uploads(data_dir) if upload.outcome == "registered"
    ]


def user_exports(data_dir: str) -> list[tuple[str, list[str], list[list[str | None]]]]:
    """Return the path, header and records of each user export, skipping malformed files."""
    exports = read_table_rows(data_dir, "user_exports")
    parsed = (
        (row["file_path"], read_csv(row["content"].encode(), ";")) for row in exports
    )
    return [(path, *csv) for path, csv in parsed if csv]


def as_integer(text: str | None) -> int | None:
    is_int64 = (
        text and re.fullmatch("[+-]?[0-9]+", text) and -(2**63) <= int(text) < 2**63
    )
    return int(text) if is_int64 else None


def read_user_records(data_dir: str) -> list[tuple]:
    """Return (path, username, identifier, first name, last name) for every exported record."""
    rows = []
    for path, header, records in user_exports(data_dir):
        for record in records:
            fields = dict(reversed(list(zip(header, record))))
            identifier = as_integer(fields.get(" Identifier"))
            rows.append(
                (
                    path,
                    fields.get("Username"),
                    identifier,
                    fields.get("First name"),
                    fields.get("Last name"),
                )
            )
    return rows
