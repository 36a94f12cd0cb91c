"""Build small XLSX workbooks with synthetic test data."""

from __future__ import annotations

import io
import re
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import groupby
from xml.sax.saxutils import escape, quoteattr
from zipfile import ZIP_DEFLATED, ZipFile, ZipInfo

MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
DOCUMENT_RELS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PACKAGE_RELS_NS = "http://schemas.openxmlformats.org/package/2006/relationships"

DATE, CUSTOM_DATE, TIME, AMOUNT, DURATION = range(1, 6)
STYLES_XML = (
    f'<styleSheet xmlns="{MAIN_NS}"><numFmts>'
    r'<numFmt numFmtId="164" formatCode="[$-C07]dd\.mm\.yyyy"/>'
    r'<numFmt numFmtId="165" formatCode="[Red]#,##0\ &quot;MWh&quot;\s_m"/>'
    '<numFmt numFmtId="166" formatCode="[h]"/>'
    '</numFmts><cellStyleXfs><xf numFmtId="14"/></cellStyleXfs><cellXfs>'
    '<xf numFmtId="0"/><xf numFmtId="22"/><xf numFmtId="164"/><xf numFmtId="21"/><xf numFmtId="165"/>'
    '<xf numFmtId="166"/></cellXfs></styleSheet>'
)


@dataclass(frozen=True)
class RawCell:
    """A cell defined by the attributes and content of its XML element."""

    attributes: str
    content: str


def styled_cell(value: float, style_id: int) -> RawCell:
    return RawCell(f's="{style_id}"', f"<v>{value}</v>")


def build_workbook(
    sheets: Mapping[str, Mapping[str, object] | str],
    date1904: bool = False,
    parts: Mapping[str, str] | None = None,
) -> bytes:
    """Build a workbook from each sheet's cells by address or raw row XML. ``parts`` adds or replaces ZIP entries."""
    shared_strings: list[str] = []

    def render_cell(address: str, value: object) -> str:
        if isinstance(value, bool):
            value = RawCell('t="b"', f"<v>{value:d}</v>")
        elif isinstance(value, str):
            shared_strings.append(
                f'<si><t xml:space="preserve">{escape(value)}</t></si>'
            )
            value = RawCell('t="s"', f"<v>{len(shared_strings) - 1}</v>")
        elif not isinstance(value, RawCell):
            value = RawCell("", f"<v>{value}</v>")
        return f'<c r="{address}" {value.attributes}>{value.content}</c>'

    def get_row_number(address: str) -> int:
        return int(re.sub("[A-Z]", "", address))

    def render_rows(cells: Mapping[str, object]) -> str:
        return "".join(
            f'<row r="{row}">{"".join(render_cell(address, cells[address]) for address in addresses)}</row>'
            for row, addresses in groupby(
                sorted(cells, key=get_row_number), get_row_number
            )
        )

    def render_relationships(targets: list[tuple[str, str]]) -> str:
        entries = (
            f'<Relationship Id="r{n}" Type="{DOCUMENT_RELS_NS}/{rel_type}" Target="{target}"/>'
            for n, (rel_type, target) in enumerate(targets)
        )
        return f'<Relationships xmlns="{PACKAGE_RELS_NS}">{"".join(entries)}</Relationships>'

    # Number the files in reverse sheet order, so readers must resolve them through the relationships.
    files = {
        f"xl/worksheets/sheet{len(sheets) - index}.xml": (
            f'<worksheet xmlns="{MAIN_NS}">'
            f"<sheetData>{cells if isinstance(cells, str) else render_rows(cells)}</sheetData></worksheet>"
        )
        for index, cells in enumerate(sheets.values())
    }
    sheets_xml = "".join(
        f'<sheet name={quoteattr(name)} state="hidden" r:id="r{n}"/>'
        for n, name in enumerate(sheets)
    )
    targets = [("worksheet", f"/{name}") for name in files]
    targets += [("styles", "styles.xml"), ("sharedStrings", "strings.xml")]
    files |= {
        "_rels/.rels": render_relationships([("officeDocument", "xl/workbook.xml")]),
        "xl/_rels/workbook.xml.rels": render_relationships(targets),
        "xl/workbook.xml": (
            f'<workbook xmlns="{MAIN_NS}" xmlns:r="{DOCUMENT_RELS_NS}">'
            f'<workbookPr date1904="{date1904:d}"/><sheets>{sheets_xml}</sheets></workbook>'
        ),
        "xl/styles.xml": STYLES_XML,
        "xl/strings.xml": f'<sst xmlns="{MAIN_NS}">{"".join(shared_strings)}</sst>',
        **(parts or {}),
    }
    buffer = io.BytesIO()
    with ZipFile(buffer, "w") as archive:
        for name, text in files.items():
            archive.writestr(ZipInfo(name), text, ZIP_DEFLATED)
    return buffer.getvalue()
