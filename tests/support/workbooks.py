"""Build small ``.xlsx`` workbooks for tests."""

import io
import zipfile
from string import ascii_uppercase
from xml.sax.saxutils import escape, quoteattr

from tallyard.schema import SHEET_HEADERS, SHEET_COLUMN_NAMES

SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
DOCUMENT_RELS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PACKAGE_RELS_NS = "http://schemas.openxmlformats.org/package/2006/relationships"

_COLUMN_LETTERS = [
    first + second for first in ["", *ascii_uppercase] for second in ascii_uppercase
]


class RawCell(str):
    """The XML of a cell from after its address, such as ``t="e"><v>#N/A</v>``."""


def make_incident_sheet(incidents: list[dict]) -> list[list]:
    """Convert incidents to a header row followed by data rows."""
    return [
        list(SHEET_HEADERS),
        *([row.get(name) for name in SHEET_COLUMN_NAMES] for row in incidents),
    ]


def make_workbook(
    sheets: dict[str, list[list] | str], shared_strings: bool = True
) -> bytes:
    """Build a workbook from a mapping of sheet names to rows of values or raw row XML."""
    string_table = [] if shared_strings else None
    # Number the parts in reverse sheet order so readers must resolve them through the relationships.
    parts = {
        name: f"worksheets/sheet{len(sheets) - index}.xml"
        for index, name in enumerate(sheets)
    }
    sheets_xml = "".join(
        f'<sheet name={quoteattr(name)} sheetId="{index + 1}" r:id="rId{index}"/>'
        for index, name in enumerate(sheets)
    )
    relationships = [("worksheet", part) for part in parts.values()]
    members = {
        "_rels/.rels": _build_relationships_xml(
            [("officeDocument", "xl/workbook.xml")]
        ),
        "xl/workbook.xml": (
            f'<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{DOCUMENT_RELS_NS}"><sheets>{sheets_xml}</sheets></workbook>'
        ),
    }
    for name, rows in sheets.items():
        rows_xml = rows if isinstance(rows, str) else _rows(rows, string_table)
        members[f"xl/{parts[name]}"] = (
            f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData>{rows_xml}</sheetData></worksheet>'
        )
    if shared_strings:
        relationships.append(("sharedStrings", "/xl/sharedStrings.xml"))
        members["xl/sharedStrings.xml"] = (
            f'<sst xmlns="{SPREADSHEET_NS}">{"".join(string_table)}</sst>'
        )
    members["xl/_rels/workbook.xml.rels"] = _build_relationships_xml(relationships)

    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for member, text in members.items():
            archive.writestr(member, text)
    return buffer.getvalue()


def _build_relationships_xml(relationships: list[tuple[str, str]]) -> str:
    entries_xml = "".join(
        f'<Relationship Id="rId{index}" Type="{DOCUMENT_RELS_NS}/{rel_type}" Target="{target}"/>'
        for index, (rel_type, target) in enumerate(relationships)
    )
    return f'<Relationships xmlns="{PACKAGE_RELS_NS}">{entries_xml}</Relationships>'


def _rows(rows: list[list], string_table: list[str] | None) -> str:
    row_elements = []
    for row_no, row in enumerate(rows, 1):
        cells = (
            f'<c r="{letters}{row_no}" {_build_cell_xml(value, string_table)}</c>'
            for letters, value in zip(_COLUMN_LETTERS, row)
            if value is not None
        )
        row_elements.append(f'<row r="{row_no}">{"".join(cells)}</row>')
    return "".join(row_elements)


def _build_cell_xml(value, string_table: list[str] | None) -> str:
    if isinstance(value, RawCell):
        return value
    if not isinstance(value, str):
        return f"><v>{value}</v>"
    text = escape(value, {"\r": "&#13;"})
    if string_table is None:
        return f't="inlineStr"><is><t>{text}</t></is>'
    string_table.append(f"<si><t>{text}</t></si>")
    return f't="s"><v>{len(string_table) - 1}</v>'
