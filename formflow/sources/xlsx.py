"""Unzip XLSX workbooks and parse their XML, the only step of reading a workbook that Spark cannot do.

Cells and shared strings are streamed as raw values, so no part is ever fully loaded into memory.
``formflow.functions.cells`` filters, casts and formats them.
"""

from __future__ import annotations

import lzma
import posixpath
import re
import struct
import zlib
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from string import digits
from typing import BinaryIO
from xml.etree.ElementTree import Element, TreeBuilder, XMLParser
from xml.parsers import expat
from zipfile import BadZipFile, ZipFile

_CHUNK_BYTES = 1 << 16
_XML_SUFFIXES = (".xml", ".rels")
_ADDRESS_PATTERN = re.compile("[A-Z]{1,3}[1-9][0-9]{0,8}")
# IDs of the built-in XLSX date and time number formats.
_DATE_FORMAT_IDS = {*range(14, 23), 45, 46, 47}
# Parts of a format code to ignore in date detection: quoted text, escaped and padding characters, colours and locales.
_FORMAT_LITERALS = re.compile(r'"[^"]*"|[\\_*].|\[(?![hms]+\])[^\]]*\]', re.IGNORECASE)
# Raised by the zip, compression and XML libraries for corruption, encryption, and unsupported methods or encodings.
_FORMAT_ERRORS = (BadZipFile, struct.error, zlib.error, lzma.LZMAError, expat.error)
_CORRUPTION_ERRORS = (
    *_FORMAT_ERRORS,
    EOFError,
    OSError,
    OverflowError,
    LookupError,
    RuntimeError,
    ValueError,
)

# Address, type code, raw value, and whether the cell has a date or time format.
Cell = tuple[str, str, str, bool]


class CorruptWorkbookError(Exception):
    """Raised when the archive or its XML is corrupt, or a part is missing."""


class Workbook:
    """A validated workbook. ``tabs`` lists the (name, part) pair of each sheet, in order."""

    def __init__(self, source: BinaryIO):
        with _wrap_corruption_errors():
            self._archive = ZipFile(source)
        for name in self._archive.namelist():
            self._check(name, as_xml=name.endswith(_XML_SUFFIXES))
        workbook_part = self._well_formed(
            dict(self._related_parts("").values()).get("officeDocument")
        )
        self.tabs, self.date1904, rels = [], False, self._related_parts(workbook_part)
        for parent, children in self._families(workbook_part, depth=2):
            self.date1904 |= _has_local_name(parent, "workbookPr") and parent.get(
                "date1904"
            ) in ("1", "true")
            for sheet in children if _has_local_name(parent, "sheets") else ():
                targets = (
                    rels[value][1]
                    for name, value in sheet.items()
                    if name.endswith("}id") and value in rels
                )
                self.tabs.append(
                    (sheet.get("name", ""), self._well_formed(next(targets, None)))
                )

        styles, self._strings = map(
            dict(rels.values()).get, ("styles", "sharedStrings")
        )
        self._date_styles = (
            self._styles_with_dates(self._well_formed(styles)) if styles else set()
        )
        self.string_bytes = (
            self._archive.getinfo(self._well_formed(self._strings)).file_size
            if self._strings
            else 0
        )

    def shared_strings(self) -> Iterator[str]:
        for _, items in self._families(self._strings, depth=1) if self._strings else ():
            yield from map(_extract_text, items)

    def cells(self, part: str) -> Iterator[Cell]:
        """Yield a sheet's non-empty cells. A row or cell without a reference directly follows the previous one."""
        row, row_number = None, "0"
        for parent, cells in self._families(part, depth=3):
            if not _has_local_name(parent, "row"):
                continue
            if parent is not row:
                row, address, row_ref = parent, "", parent.get("r", "")
                row_number = (
                    row_ref
                    if _ADDRESS_PATTERN.fullmatch(f"A{row_ref}")
                    else str(int(row_number) + 1)
                )
                cell_tag, value_tag, text_tag = (
                    row.tag.removesuffix("row") + name for name in ("c", "v", "is")
                )
            for cell in cells:
                cell_ref = (
                    cell.get("r") or _next_column(address.rstrip(digits)) + row_number
                )
                if cell.tag != cell_tag or not _ADDRESS_PATTERN.fullmatch(cell_ref):
                    continue
                address = cell_ref
                type_code = cell.get("t", "n")
                raw_value = cell.findtext(value_tag)
                if type_code == "inlineStr":
                    raw_value = "".join(map(_extract_text, cell.iter(text_tag)))
                if raw_value:
                    yield address, type_code, raw_value, cell.get(
                        "s", "0"
                    ) in self._date_styles

    def _check(self, part: str, as_xml: bool) -> None:
        """Verify a part's checksum, and optionally its XML, by streaming it to the end with bounded memory."""
        with _wrap_corruption_errors(), self._archive.open(part) as stream:
            if as_xml:
                expat.ParserCreate(namespace_separator="}").ParseFile(stream)
            while stream.read(_CHUNK_BYTES):
                pass

    def _well_formed(self, part: str | None) -> str:
        if part not in self._archive.NameToInfo:
            raise CorruptWorkbookError(f"The part {part} is missing.")
        if not part.endswith(_XML_SUFFIXES):
            self._check(part, as_xml=True)
        return part

    def _related_parts(self, part: str) -> dict[str, tuple[str, str]]:
        """Map each of a part's relationship IDs to the relationship type and target part name."""
        directory, name = posixpath.split(part)
        return {
            rel.get("Id"): (
                rel.get("Type", "").rpartition("/")[2],
                posixpath.normpath(
                    posixpath.join(directory, rel.get("Target", ""))
                ).lstrip("/"),
            )
            for _, rels in self._families(
                self._well_formed(posixpath.join(directory, "_rels", f"{name}.rels")),
                depth=1,
            )
            for rel in rels
        }

    def _styles_with_dates(self, part: str) -> set[str]:
        is_date_format, format_ids = dict.fromkeys(map(str, _DATE_FORMAT_IDS), True), []
        for parent, children in self._families(part, depth=2):
            format_ids += (
                [style.get("numFmtId") for style in children]
                if _has_local_name(parent, "cellXfs")
                else []
            )
            for custom_format in children if _has_local_name(parent, "numFmts") else ():
                first_section = _FORMAT_LITERALS.sub(
                    "", custom_format.get("formatCode", "")
                ).partition(";")[0]
                is_date_format[custom_format.get("numFmtId")] = not set(
                    "ymdhs"
                ).isdisjoint(first_section.lower())
        return {
            str(index)
            for index, format_id in enumerate(format_ids)
            if is_date_format.get(format_id)
        }

    def _families(
        self, part: str, depth: int
    ) -> Iterator[tuple[Element, list[Element]]]:
        """Yield (element, children) pairs at ``depth`` (root is 1). An element's children may span several pairs."""
        builder = TreeBuilder()
        document = builder.start("document", {})
        parser = XMLParser(target=builder)
        with self._archive.open(part) as stream:
            while chunk := stream.read(_CHUNK_BYTES):
                yield from _pop_completed_elements(document, depth, may_go_on=True)
                parser.feed(chunk)
        parser.close()
        yield from _pop_completed_elements(document, depth, may_go_on=False)


def largest_part_size(source: BinaryIO) -> int:
    """Return the uncompressed size of the largest part according to the zip directory, or 0 if that is unreadable."""
    with suppress(CorruptWorkbookError), _wrap_corruption_errors():
        return max(part.file_size for part in ZipFile(source).infolist())
    return 0


def _pop_completed_elements(
    parent: Element, depth: int, may_go_on: bool
) -> Iterator[tuple[Element, list[Element]]]:
    """Remove and yield fully parsed elements from a partial tree. Only a last child can continue in the next chunk."""
    children = parent[:]
    completed = children[:-1] if may_go_on else children
    del parent[: len(completed)]
    if not depth:
        yield parent, completed
    for index, child in enumerate(children) if depth else ():
        yield from _pop_completed_elements(child, depth - 1, index == len(completed))


@contextmanager
def _wrap_corruption_errors() -> Iterator[None]:
    """Re-raise read and parse errors as ``CorruptWorkbookError``.

    Wrap only library calls on the file's bytes, so that decoder bugs are not reported as corruption.
    """
    try:
        yield
    except _CORRUPTION_ERRORS as error:
        raise CorruptWorkbookError(str(error)) from error


def _has_local_name(element: Element, name: str) -> bool:
    return element.tag.rpartition("}")[2] == name


def _extract_text(item: Element) -> str:
    """Return the content of a plain or rich text element, excluding phonetic hints."""
    namespace = item.tag[: item.tag.find("}") + 1]
    return "".join(
        [
            run.findtext(namespace + "t", "")
            for run in (item, *item.findall(namespace + "r"))
        ]
    )


def _next_column(letters: str) -> str:
    if letters.endswith("Z"):
        return _next_column(letters[:-1]) + "A"
    return letters[:-1] + chr(ord(letters[-1]) + 1) if letters else "A"
