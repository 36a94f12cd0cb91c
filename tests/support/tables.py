"""Small test tables covering edge cases. All names, submissions and corrupt files are synthetic."""

from __future__ import annotations

import hashlib
import json
import math
import os
import random
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support.workbooks import (
    AMOUNT,
    CUSTOM_DATE,
    DATE,
    TIME,
    RawCell,
    styled_cell,
    build_workbook,
)

GRID_SHEET_NAME = "Mengen für NV und Blindstrom"
START_TIME = datetime(2025, 2, 14, 12)

_TEXT = pa.string()
_LONG = pa.int64()
_TIME = pa.timestamp("us")
_FACT_COLUMNS = {
    "file_data_id": _LONG,
    "jahr": _TEXT,
    "monat": _TEXT,
    "key_data": _TEXT,
    "value_data": pa.float64(),
}
_GRID_TEXT_COLUMNS = [
    "ckey",
    "ebene",
    "ebene_titel",
    "endverbraucher_wv",
    "einspeiser",
    "pumpspeicher",
    "kommentar",
]
_OBJECT_COLUMNS = {"file_path": _TEXT, "modified_at": _TIME, "content": pa.binary()}
_STAGING_COLUMNS = {
    "id": _LONG,
    "file_id": _LONG,
    "sheet_name": _TEXT,
    "time_created": _TIME,
    "json_data": _TEXT,
}
TABLE_SCHEMAS = {
    "inbox_objects": _OBJECT_COLUMNS,
    "inbox_updates": _OBJECT_COLUMNS,
    "user_exports": {"file_path": _TEXT, "content": _TEXT},
    "inbox_listings": {
        "polled_at": _TIME,
        "file_path": _TEXT,
        "size_bytes": _LONG,
        "etag": _TEXT,
    },
    "file_registry": {
        "id": _LONG,
        **dict.fromkeys(["file_name", "hash", "file_events", "energy"], _TEXT),
    },
    "staged_sheets": _STAGING_COLUMNS,
    "staged_history": _STAGING_COLUMNS,
    "form_layouts": {
        "layout_id": _LONG,
        **dict.fromkeys(["sheet_name", "energy_variant"], _TEXT),
        **dict.fromkeys(
            ["first_key", "last_key", "first_row", "first_col"], pa.int32()
        ),
    },
    "balance_history": _FACT_COLUMNS,
    "switching_history": _FACT_COLUMNS,
    "grid_level_history": {
        "file_id": _LONG,
        **dict.fromkeys(_GRID_TEXT_COLUMNS, _TEXT),
    },
}
LAYOUTS = [
    (1, "MM_Bil", "Gas", 2022, 2025, 11, 3),
    (2, "MM_Bil", "Gas", 2026, 2029, 29, 3),
    (3, "MM_Bil", "Gas", 2031, 2032, 34, 3),
    (4, "MM_Bil", "other", 1633, 1651, 11, 4),
    (5, "MM_Wechsel", "Gas", 1652, 1665, 11, 5),
    (6, "MM_Wechsel", "Gas", 1666, 1860, 35, 5),
    (7, "MM_Wechsel", "other", 1, 16, 11, 6),
    (8, "MM_Wechsel", "other", 17, 903, 43, 6),
]

GAS_WORKBOOK = build_workbook(
    {
        "Leer": {"A1": "only a heading"},
        "MM_Bil": {
            "C9": "Jänner",
            "C11": 1.5,
            "D11": "1,5",
            "E11": True,
            "N35": " 2 ",
            "C33": 7,
            "O11": 2.5,
        },
        "MM_Wechsel": {
            "E11": 0,
            "P24": "k.A.",
            "E35": styled_cell(45000, DATE),
            "P229": False,
            "Q11": 3,
            "E25": 1,
        },
        GRID_SHEET_NAME: {
            "D3": "Ebene 1",
            "E3": 12500000,
            "F9": 12345678.91,
            "H19": True,
            "H3": 1,
        },
    }
)
LOADED_WORKBOOK = build_workbook({"MM_Bil": {"D11": 1}})
FAILED_WORKBOOK = build_workbook(
    {"MM_Wechsel": {"F11": 4, "Q929": 5, "F930": 6}}, date1904=True
)
COVER_WORKBOOK = build_workbook(
    {
        'Fragen & "Antworten"': {
            "B2": styled_cell(45351.5000005, CUSTOM_DATE),
            "B3": styled_cell(0.34375, TIME),
            "B4": styled_cell(12.5, AMOUNT),
            "AA2": 'back\\slash "quote"\ttab\nline \N{GRINNING FACE}',
            "C2": "007",
            "C3": "NuLl",
            "C4": "N/A",
            "C5": RawCell('t="e"', "<v>#DIV/0!</v>"),
        }
    }
)
OBJECTS = {
    "NB1/Stand #2 [neu] 100%+/NB1_Gas_2024_08.xlsx": GAS_WORKBOOK,
    "NB1/_a/.b/c/Meldungen, geprüft/_NB1_Gas_2024_08.XLSX": GAS_WORKBOOK,
    "NB2/NB2_Strom_2024_01.xlsx": LOADED_WORKBOOK,
    "NB2/copy.pdf": LOADED_WORKBOOK,
    "NB2_Strom_Gas_2024_02.xls": FAILED_WORKBOOK,
    "x_Gas_y/.cover_gas_.xlsx": COVER_WORKBOOK,
    "bad/cut.xlsx": GAS_WORKBOOK[:-30],
    "bad/cut again.xlsx": GAS_WORKBOOK[:-30],
    "bad/xml.xlsx": build_workbook({"MM_Bil": {"C11": 1}, "Notizen": "<row><c></row>"}),
    "bad/binary.xls": b"\xd0\xcf\x11\xe0\xa1\xb1\x1a\xe1",
    "bad/~$zero.xlsx": b"",
    "bad/blank.xlsx": build_workbook({"MM_Bil": {"A1": 1, "A2": "null"}}),
    "bad/notes.txt.gz": b"a,b\n1,2\n",
    "csv/csv": '\N{BOM}a,a,,a.1\r\n007,"x\r\n""y""",NA\r\n\r\n007,"x\r\n""y""",NA\r\n ,\\,"",ä'.encode(),
    "csv/NB3_Strom_2024.CSV": b"\n\nb,a\n1,2\n",
    "csv/header.csv": b"a,b\n",
    "csv/zero.csv": b"",
    "csv/long.csv": b"a\n1\n1,2\n",
    "csv/open.csv": b'a\n"1\n',
    "csv/latin.csv": "a\nä\n".encode("latin-1"),
    "NB4/late copy without energy.xlsx": GAS_WORKBOOK,
}
UPDATES = {
    "csv/NB3_Strom_2024.CSV": b"\n\nb,a\n1,3\n",
    "x_Gas_y/.cover_gas_.xlsx": COVER_WORKBOOK,
    "bad/cut.xlsx": GAS_WORKBOOK,
    "NB2_Strom_Gas_2024_02.xls": FAILED_WORKBOOK[:-30],
    "NB2/NB2_Strom_2024_01.xlsx": FAILED_WORKBOOK,
    "NB4/late copy without energy.xlsx": LOADED_WORKBOOK,
    "NB5/new.xlsx": COVER_WORKBOOK,
}
EXPORTS = {
    "a.csv": (
        "Username; Identifier;First name;Last name\nu1;007;Kira;A\nu2;NA;Ramon;B\nu3;+5;;C\nu1;007;Kira;A\nu4\n"
    ),
    "b/_b.csv": (
        '\N{BOM}First name;First name; Identifier\r\n"Ze;ra";ra;9223372036854775807\r\n'
        "\N{GRINNING FACE}ra;x;-1\r\n\N{HALFWIDTH WHITE CIRCLE}ra\r\n"
    ),
    "c.csv": "First name; Identifier;q;on;none\n ra ;9223372036854775808;.5;TRUE;\nÄra; 1;1e3;false;null\n",
    "renamed.csv": "Vorname;Identifier\nCora;1.0\n",
    "header.csv": "Username;First name\n",
    "nothing.csv": "",
    "long.csv": "First name\nNora;x\n",
}


def write_tables(folder: Path, **tables: Iterable[tuple]) -> str:
    """Write all tables to ``folder`` as Parquet. Omitted tables are empty, except for the default form layouts."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, columns in TABLE_SCHEMAS.items():
        rows = [
            dict(zip(columns, row, strict=True))
            for row in {"form_layouts": LAYOUTS, **tables}.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(columns)), folder / f"{name}.parquet"
        )
    return str(folder)


def inbox_rows(
    objects: dict[str, bytes] = OBJECTS,
) -> list[tuple[str, datetime, bytes]]:
    return [
        (path, START_TIME + timedelta(hours=hour), content)
        for hour, (path, content) in enumerate(objects.items())
    ]


def write_files(folder: Path, rows: Iterable[tuple[str, datetime, bytes]]) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    for path, modified_at, content in rows:
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_bytes(content)
        os.utime(folder / path, (modified_at.replace(tzinfo=UTC).timestamp(),) * 2)
    return str(folder)


def sha256(content: bytes) -> str:
    return hashlib.sha256(content).hexdigest()


def write_edge_case_tables(folder: Path, seed: int = 7) -> str:
    """Write all tables with low-cardinality values, so that ties, duplicates and collisions are common."""
    rng = random.Random(seed)
    registry = _generate_registry_rows(rng)
    # Include IDs that a double cannot represent exactly, plus two that are missing from the registry.
    file_ids = [row[0] for row in registry] + [5, 2**60 + 1000]
    listings = [
        (START_TIME + timedelta(hours=poll**2), path, poll, rng.choice("eE"))
        for poll in range(9)
        for path in ("a, b", "A, b", "csv/csv", "NB2/copy.pdf")
        if rng.random() < 0.7
    ]
    return write_tables(
        folder,
        inbox_objects=inbox_rows(),
        inbox_updates=[
            (path, START_TIME + timedelta(days=30), content)
            for path, content in UPDATES.items()
        ],
        user_exports=EXPORTS.items(),
        inbox_listings=listings + listings[::3],
        file_registry=registry,
        staged_sheets=_generate_staged_sheet_rows(rng, file_ids[6:]),
        balance_history=_generate_fact_rows(
            rng, file_ids[3::2], ["2022", "2025", "2028", "2031", "2032", "1633"]
        ),
        switching_history=_generate_fact_rows(
            rng, file_ids[3::3], ["1", "1652", "17"], undated=True
        ),
        grid_level_history=_generate_grid_level_rows(rng, file_ids[3::2]),
    )


def _generate_registry_rows(rng: random.Random) -> list[tuple]:
    rows = [
        (1, "NB2_Strom_2023_01.xlsx", sha256(LOADED_WORKBOOK), "Success", "Strom"),
        (2, "NB2_Strom_2023_01.xlsx", sha256(LOADED_WORKBOOK), "Failed", "Strom"),
        (3, "NB2_Strom_2023_02.xlsx", sha256(FAILED_WORKBOOK), "Failed", "Strom"),
        (4, "NB9_Gas_2023_02.xlsx", sha256(GAS_WORKBOOK), "Processing", "Gas"),
    ]
    for index in range(120):
        operator = rng.choice(
            ["NB0"] * 6
            + ["Kopie von NB0", "nb0", "Ä", *(f"NB{n}" for n in range(1, 12))]
        )
        energy_token = rng.choice(["Gas", "Strom", "Netz"])
        name = (
            f"{operator}_{energy_token}_{rng.choice(['2022', '2023', '20234'])}_01.xlsx"
            if index % 20
            else operator
        )
        status = rng.choice(
            ["Success", "Success", "Success", "Processing", "Processing", "Failed"]
        )
        energy = energy_token if energy_token != "Netz" and index % 20 else "Unknown"
        rows.append(
            (
                2**60 + 3 * index + 1,
                name,
                sha256(bytes([rng.randrange(150)])),
                status,
                energy,
            )
        )
    return rows


def _generate_staged_sheet_rows(rng: random.Random, file_ids: list[int]) -> list[tuple]:
    numbers = [
        "0",
        "-0.0",
        "1",
        "1.0",
        "1.50",
        "1e3",
        "12345678.9",
        "0.1234567890123456789",
        "9007199254740993",
    ]
    numeric_strings = [" 2 ", "\N{NO-BREAK SPACE}1_000", "inf", "-nan"]
    strings = [
        "1,5",
        *numeric_strings,
        "12d",
        "0x1p3",
        "true",
        "k.A.",
        "",
        '": 5, \\',
        "2024-01-31T00:00:00",
    ]
    labels = {
        "A4": [" K1", "k1", "", "netz ag", 17, *(f"K{n}" for n in range(200))],
        "A6": ["Meldung 2023", "Nr. 12345 für 2024", "ohne Jahr", 2022],
        "B7": ["Netz AG", "NETZ AG ", " ", True, *(f"Werk {n}" for n in range(200))],
        "A11": ["Abgabe", "Abgabe", "Verluste", 1],
        "A12": ["Verluste", "Abgabe"],
        **dict.fromkeys(
            ["C9", "D9", "E9", "W5"], ["Jänner", "Jänner", " JANUAR ", "Summe"]
        ),
    }
    addresses = "C11 D11 E11 F11 N11 O11 P11 Q11 R11 C33 O33 N35 P229 Q929 F930".split()
    addresses += "D3 E3 G9 H3 D13 E13 H19 W6 AH9 AAA2".split()

    def generate_sheet_payload() -> str:
        values = (
            numbers
            if rng.random() < 0.6
            else [*numbers, "true", "false", *map(json.dumps, strings)]
        )
        cells = {address: rng.choice(values) for address in rng.sample(addresses, 14)}
        for address in rng.sample(list(labels), 6):
            cells[address] = json.dumps(
                rng.choice(labels[address]), ensure_ascii=rng.random() < 0.5
            )
        entries = (f'"{key}" : {value}' for key, value in cells.items())
        return "{" + rng.choice([",", ", ", ", ", ",\n\t"]).join(entries) + "}"

    def generate_csv_payload() -> str:
        headers = [
            ["zaehlpunkt", "monat", "menge"],
            [" ZÄHLPUNKT", "Monat ", "menge", "Menge"],
            ["monat"],
            [],
        ]
        header = rng.choice(headers)
        values = ["007", "1e3", None, *strings]
        return json.dumps(
            [
                {name: rng.choice(values) for name in header}
                for _ in range(rng.randrange(5))
            ]
        )

    def corrupt_payload(payload: str) -> str:
        return rng.choice(
            [
                payload[:-1],
                f"[{payload}]",
                json.dumps(payload),
                payload + "}",
                "",
                "null",
                "[null]",
            ]
        )

    names = (
        ["MM_Bil"] * 4
        + ["MM_Wechsel"] * 4
        + [
            GRID_SHEET_NAME,
            GRID_SHEET_NAME,
            None,
            None,
            "MM_Ausfall",
            "Deckblatt",
            "",
            " mm_bil (2)",
        ]
    )
    names += [
        "MENGEN FU\N{COMBINING DIAERESIS}R NV UND BLINDSTROM",
        "MM_Bil\N{COMBINING ACUTE ACCENT}",
    ]
    # The first files cover identical cells serialized or split differently, near-duplicates, and empty sheets.
    sheets_per_file = [
        [("Notizen", '{"A2": 1, "B2": "x", "C2": 0}')],
        [("Notizen", '{"C2": -0.0, "\\u00422": "\\u0078", "A2": 1.0}')] * 2,
        [
            ("Notizen", '{"A2": 1e0, "B2": "x"}'),
            ("Notizen", '{"B2": "x", "C2": 0}'),
            (None, "["),
        ],
        [("Notizen", '{"A2": "1", "B2": "x", "C2": 0}')],
        [("Notizen", '{"A2": 1, "B2": "x", "C2": false}')],
        [("Notizen", '{"A2": 1, "B2": "x", "C2": 0}'), ("Deckblatt", "{")],
        [("MM_Bil", " {} ")],
        [
            (GRID_SHEET_NAME, "{}"),
            (GRID_SHEET_NAME, "{}"),
            ("MM_Wechsel", "{}"),
            (None, '{"monat": "1"}'),
        ],
    ]
    while len(sheets_per_file) < len(file_ids):
        payloads = [
            (name, generate_csv_payload() if name is None else generate_sheet_payload())
            for name in rng.choices(names, k=rng.randint(1, 4))
        ]
        sheets_per_file.append(
            [
                (name, corrupt_payload(text) if rng.random() < 0.12 else text)
                for name, text in payloads
            ]
        )
    rows = [
        (file_id, *row)
        for file_id, sheets in zip(file_ids, sheets_per_file)
        for row in sheets
    ]
    times = [
        None,
        START_TIME,
        START_TIME + timedelta(hours=11, minutes=59, microseconds=500),
        datetime(2024, 3, 31, 2, 30),
    ]
    return [
        (7 * index, file_id, name, rng.choice(times), text)
        for index, (file_id, name, text) in enumerate(rows)
    ]


def _generate_fact_rows(
    rng: random.Random, file_ids: list[int], keys: list[str], undated: bool = False
) -> list[tuple]:
    values = [
        0.0,
        1.0,
        1.0,
        1.0,
        2.0,
        2.0,
        -1.0,
        3.005,
        1000.25,
        None,
        math.nan,
        math.inf,
        -math.inf,
    ]
    rows = []
    for file_id in file_ids:
        for year in rng.sample(["2020", "2022", "2023", *[None] * undated], 2):
            for month in rng.sample(["1", "2", "3", "10", "12"], 4):
                rows += [
                    (file_id, year, month, key, rng.choice(values)) for key in keys
                ]
    duplicates = rng.sample(rows, len(rows) // 10)
    single_row = (2, "2023", "1", keys[0], 1.0)
    return [
        single_row,
        *rows,
        *duplicates,
        *((*row[:4], rng.choice(values)) for row in duplicates[::2]),
    ]


def _generate_grid_level_rows(rng: random.Random, file_ids: list[int]) -> list[tuple]:
    values = [None, None, "1", "2.5", " 1e2", "1,5", "folgt", "inf", "nan", "true"]
    rows = [
        (file_id, ckey, ckey[-1], None, *rng.choices(values, k=3), None)
        for file_id in file_ids
        for ckey in rng.choices(["B.2.8.1", "B.2.8.2", "B.2.9.7"], k=2)
    ]
    return rows + rows[::5]
