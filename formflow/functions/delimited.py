"""Parse CSV text stored in a column, entirely within the JVM.

Spark's CSV reader applies one header to all files by position, and cannot reject an entire file.
Here each file is a row, so it is parsed with its own header and validated independently.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from formflow.functions.base import ColumnOrName, as_column, let
from formflow.functions.text import first_match, null_if_missing

_QUOTED_CONTENT_PATTERN = '(?:[^"]++|"")*+'
_QUOTED_FIELD_PATTERN = f'(?s)"({_QUOTED_CONTENT_PATTERN})"(.*)'


def parse_csv(content: ColumnOrName, separator: str = ",") -> Column:
    """Parse bytes or text into ``struct<header: array<string>, records: array<array<string>>>``.

    Lines end in LF or CRLF; empty lines and a byte-order mark are ignored. A double-quoted field may contain
    separators, line breaks and doubled quotes. Whitespace is not trimmed. The result is null if the file is
    not valid UTF-8, has an unclosed quote or has a record with more fields than the header.
    """
    return let(
        split_lines(decode_utf8(content, F.lit(True)), separator),
        _split_header_and_records,
    )


def decode_utf8(content: ColumnOrName, is_file_start: Column) -> Column:
    """Decode UTF-8, stripping the byte-order mark at the start of a file. Return null for invalid UTF-8."""
    text = F.try_validate_utf8(as_column(content).cast("string"))
    return F.when(is_file_start, F.regexp_replace(text, "\\A\ufeff", "")).otherwise(
        text
    )


def split_lines(text: Column, separator: str) -> Column:
    """Split each non-empty line into fields. Return null if the text has an unclosed quote."""
    sep_regex, field_regex, line_regex = _build_patterns(separator)

    def split_fields(text: Column) -> Column:
        raw_fields = F.regexp_extract_all(
            F.concat(text, F.lit(separator)), F.lit(rf"\G({field_regex}){sep_regex}"), 1
        )
        return F.when(text.contains('"'), F.transform(raw_fields, _unquote)).otherwise(
            F.split(text, sep_regex)
        )

    def split_records(text: Column) -> Column:
        lines = F.array_remove(
            F.regexp_extract_all(text, F.lit(rf"\G({line_regex})(?:\r?\n|\z)"), 1), ""
        )
        return F.when(
            has_balanced_quotes(text, separator), F.transform(lines, split_fields)
        )

    return let(text, split_records)


def has_balanced_quotes(text: Column, separator: str) -> Column:
    """Check that all quoted fields are closed. Only a quote at the start of a field opens a quoted field."""
    *_, line_regex = _build_patterns(separator)
    return ~text.contains('"') | text.rlike(rf"\A(?:{line_regex}\r?\n)*+{line_regex}\z")


def first_line(text: Column, separator: str) -> Column:
    """Return the text up to and including the first unquoted line break, or the entire text if there is none."""
    *_, line_regex = _build_patterns(separator)
    return F.coalesce(first_match(text, rf"\A({line_regex}\r?\n)"), text)


def _build_patterns(separator: str) -> tuple[str, str, str]:
    """Build regular expressions for the separator, a field, and a line without its terminator."""
    if len(separator) != 1 or separator in '"\r\n':
        raise ValueError(f"{separator!r} cannot separate CSV fields")
    sep_regex = re.escape(separator)
    field_regex = (
        rf'(?:"{_QUOTED_CONTENT_PATTERN}"|(?!"))(?:[^{sep_regex}\r\n]++|\r(?!\n))*+'
    )
    return sep_regex, field_regex, f"{field_regex}(?:{sep_regex}{field_regex})*+"


def _unquote(field: Column) -> Column:
    unescaped = F.replace(
        F.regexp_extract(field, _QUOTED_FIELD_PATTERN, 1), F.lit('""'), F.lit('"')
    )
    suffix = F.regexp_extract(field, _QUOTED_FIELD_PATTERN, 2)
    return F.when(field.startswith('"'), F.concat(unescaped, suffix)).otherwise(field)


def _split_header_and_records(lines: Column) -> Column:
    header = F.coalesce(F.get(lines, 0), F.array())
    fits_header = F.forall(lines, lambda fields: F.size(fields) <= F.size(header))
    return F.when(
        fits_header,
        F.struct(
            header.alias("header"), F.slice(lines, 2, F.size(lines)).alias("records")
        ),
    )


def unique_names(header: ColumnOrName) -> Column:
    """Make column names unique for use as map keys: ``a,a,,a.1`` becomes ``a, a.2, Unnamed: 2, a.1``."""

    def suffix_duplicates(names: Column) -> Column:
        def rename(name: Column, index: Column) -> Column:
            prior_count = index - F.size(F.array_remove(F.slice(names, 1, index), name))
            candidates = F.transform(
                F.sequence(F.lit(1), F.size(names)), lambda n: F.concat_ws(".", name, n)
            )
            return F.when(prior_count == 0, name).otherwise(
                F.element_at(F.array_except(candidates, names), prior_count)
            )

        return F.when(F.array_distinct(names) == names, names).otherwise(
            F.transform(names, rename)
        )

    def fill_empty_name(name: Column, index: Column) -> Column:
        return F.when(name == "", F.concat(F.lit("Unnamed: "), index)).otherwise(name)

    return let(F.transform(header, fill_empty_name), suffix_duplicates)


def field_at(record: ColumnOrName, index: ColumnOrName) -> Column:
    """Return the field at a 0-based index, or null if it is a missing marker or the index is out of bounds."""
    return null_if_missing(F.get(record, index))
