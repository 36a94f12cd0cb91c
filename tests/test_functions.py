import itertools
import json
import math
import random
from datetime import datetime
from string import ascii_uppercase

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from formflow.functions import (
    addresses,
    dates,
    delimited,
    files,
    numbers,
    payloads,
    text,
)
from formflow.functions.base import let
from tests.support import brute_force
from tests.support.compare import same_value


@pytest.fixture
def evaluate(spark):
    """Apply a column function to each value of a list."""

    def run(function, values):
        rows = (
            spark.createDataFrame(pa.table({"value": values}))
            .select(function("value").alias("result"))
            .collect()
        )
        return [row.asDict(recursive=True)["result"] for row in rows]

    return run


def generate_all_strings(alphabet, max_length):
    return [
        "".join(parts)
        for size in range(max_length + 1)
        for parts in itertools.product(alphabet, repeat=size)
    ]


def test_cell_addresses_round_trip_for_all_columns(evaluate):
    names = generate_all_strings(ascii_uppercase, 3)[1:16385]
    positions = list(range(1, 16385))
    cells = evaluate(lambda n: addresses.cell_address(n, n), positions)
    assert cells == [f"{name}{position}" for name, position in zip(names, positions)]
    assert (
        evaluate(addresses.address_column, cells)
        == evaluate(addresses.address_row, cells)
        == positions
    )


def test_number_parsing_matches_python(evaluate):
    texts = generate_all_strings(["1", "_", ".", "e", "-", " ", "nan", "INF"], 5)
    texts += ["+Infinity", "infinit", "1,5", "12d", "1f", "0x1p3", "true", "1e999"]
    texts += [
        "\N{NO-BREAK SPACE}1\N{EM SPACE}",
        "\x851\n",
        "\x1c1",
        "\N{ZERO WIDTH SPACE}1",
    ]
    mismatches = [
        (value, number)
        for value, number in zip(texts, evaluate(numbers.text_as_number, texts))
        if not same_value(number, brute_force.as_number(value))
    ]
    assert mismatches == []


def test_number_parsing_rejects_non_ascii_digits(evaluate):
    digits = ["\N{ARABIC-INDIC DIGIT ONE}", "\N{FULLWIDTH DIGIT ONE}", None]
    assert evaluate(numbers.text_as_number, digits) == [None] * 3


def test_integer_parsing_rejects_int64_overflow_and_whitespace(evaluate):
    texts = [
        "007",
        "+5",
        "-9223372036854775808",
        "9223372036854775808",
        "0" * 30 + "1",
        " 1",
        "1\n",
        "1.0",
        "",
        None,
    ]
    assert evaluate(numbers.text_as_integer, texts) == list(
        map(brute_force.as_integer, texts)
    )


def test_non_finite_values_become_null(evaluate):
    assert (
        evaluate(numbers.finite_or_null, [0.0, math.nan, math.inf, -math.inf, None])
        == [0.0] + [None] * 4
    )


def test_extracts_metadata_from_file_name(evaluate):
    expected = {
        "a_Gas_2023_b.XLSX": ["xlsx", "Gas", "a", "2023"],
        "a_Strom_Gas_b.v2.xls": ["xls", "Strom", "a", None],
        "a_gas_12345_2020_.csv": ["csv", "Unknown", "a", "2020"],
        "Gas_2023.": ["", "Unknown", "Gas", None],
        "_a_Gas.csv": ["csv", "Unknown", "", None],
        "CSV": ["csv", "Unknown", "CSV", None],
    }
    parsers = (
        files.extension,
        files.energy_type,
        files.operator_code,
        files.year_in_name,
    )
    assert evaluate(
        lambda name: F.array(*(fn(name) for fn in parsers)), list(expected)
    ) == list(expected.values())


def test_out_of_range_months_have_null_name_and_address(evaluate):
    months = [-1, 0, 1, 3, 12, 13, None]
    assert evaluate(dates.month_name, months) == [
        None,
        None,
        "Jänner",
        "März",
        "Dezember",
        None,
        None,
    ]
    cells = evaluate(lambda month: dates.month_cell_address(month, 11, 3), months)
    assert cells == [None, None, "C11", "E11", "N11", None, None]


def test_iso_timestamps_ignore_the_time_zone(evaluate):
    timestamps = [
        datetime(2024, 3, 31, 2, 30),
        datetime(1899, 12, 31, 0, 0, 0, 500_000),
        datetime(2024, 1, 1, 0, 0, 0, 1),
    ]
    actual = evaluate(
        lambda col: dates.format_iso_timestamp(F.to_timestamp_ntz(col)),
        [str(ts) for ts in timestamps],
    )
    assert actual == [ts.isoformat() for ts in timestamps]


@pytest.mark.parametrize(
    ("date1904", "expected"),
    [
        (
            False,
            {
                1: "1900-01-01T00:00:00",
                59: "1900-02-28T00:00:00",
                61: "1900-03-01T00:00:00",
                0.5: "12:00:00",
            },
        ),
        (
            False,
            {
                45351.9999999999: "2024-03-01T00:00:00",
                0.00000579: "00:00:00.500000",
                3e6: None,
                1e300: None,
            },
        ),
        (
            True,
            {
                1: "1904-01-02T00:00:00",
                43889.25: "2024-02-29T06:00:00",
                0: "00:00:00",
                -0.25: "18:00:00",
            },
        ),
    ],
)
def test_converts_serial_dates_to_iso(evaluate, date1904, expected):
    actual = evaluate(
        lambda serial: dates.serial_to_iso(serial, F.lit(date1904)),
        list(map(float, expected)),
    )
    assert actual == list(expected.values())


def test_normalizes_unicode_to_composed_form(evaluate):
    assert evaluate(text.composed, ["für", None, "für", ""]) == ["für", None, "für", ""]


def test_payload_must_be_a_well_formed_json_object(evaluate):
    """Malformed payloads are synthetic: a valid one is duplicated, or truncated or mutated at every position."""
    valid = '{"A1": "x\\n\\u00e4", "B2": -1.5e3, "C3": true}'
    texts = [valid[:end] for end in range(len(valid) + 1)]
    texts += [valid + suffix for suffix in ("}", "]", ",", " ", valid, ",{}")]
    texts += [
        valid[:i] + char + valid[i + 1 :]
        for i in range(len(valid))
        for char in ("", "'", "\t", "\\", ",", "0")
    ]
    texts += [
        f"[{valid}]",
        json.dumps(valid),
        valid.replace('"', "'"),
        '{"A1": NaN}',
        "null",
        "{}",
    ]

    def is_json_object(payload):
        try:
            return isinstance(json.loads(payload, parse_constant=int), dict)
        except ValueError:
            return False

    expected = list(map(is_json_object, texts))
    assert evaluate(payloads.is_sound, texts) == expected
    assert (
        evaluate(
            lambda payload: F.isnotnull(payloads.parse_sheet_cells(payload)), texts
        )
        == expected
    )


def test_preserves_original_number_formatting(evaluate):
    payload = '{"A1":1.50,"\\u00421": 1E+3 ,"C1":"a \\": 5, \\\\","D1":false,"E1":-0.0}'
    expected = {
        "A1": "1.50",
        "B1": "1E+3",
        "C1": 'a ": 5, \\',
        "D1": "false",
        "E1": "-0.0",
    }
    assert dict(evaluate(payloads.spelled_cells, [payload])[0]) == expected


@pytest.mark.parametrize("separator", [",", "|"])
def test_csv_parsing_matches_reference_state_machine(evaluate, separator):
    rng = random.Random(1)
    alphabet = ["a", separator, '"', "\n", "\r"]
    texts = generate_all_strings(alphabet, 6)
    alphabet += ["\N{BOM}", "NA", "\\", " ", "\N{LINE SEPARATOR}"]
    texts += ["".join(rng.choices(alphabet, k=14)) for _ in range(3000)]
    texts += ['a\n"' + 'x""\n' * 20_000 + '"', "a" + "\nb" * 20_000]
    contents = [text.encode() for text in texts] + [b"a\n\xff"]

    def pad_records(csv):
        def pad_record(record):
            return F.transform(
                csv["header"], lambda _, index: delimited.field_at(record, index)
            )

        return csv.withField("records", F.transform(csv["records"], pad_record))

    parsed = evaluate(
        lambda content: let(delimited.parse_csv(content, separator), pad_records),
        contents,
    )
    for content, actual in zip(contents, parsed):
        assert (
            actual and (actual["header"], actual["records"])
        ) == brute_force.read_csv(content, separator), content


def test_deduplicates_column_names(evaluate):
    headers = [
        list(header)
        for header in itertools.product(["a", "a.1", "a.2", "", "Unnamed: 1"], repeat=4)
    ]
    assert evaluate(delimited.unique_names, headers) == list(
        map(brute_force.column_names, headers)
    )
    assert brute_force.column_names(["a", "a", "", "a.1"]) == [
        "a",
        "a.2",
        "Unnamed: 2",
        "a.1",
    ]
