"""Read cell text from one sheet of an ``.xlsx`` file (ECMA-376), which Spark has no reader for.

This module is pickled by value for the executors, so it must not import the rest of the package.
"""

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree

_CHUNK_BYTES = 1 << 15
_MAX_COLUMNS = 16_384

# Escape sequences for characters that XML cannot hold, such as _x000D_. Surrogates stay escaped.
_ESCAPE_PATTERN = re.compile(r"_x(?![Dd][89A-Fa-f])([0-9A-Fa-f]{4})_")

Cells = dict[int, str]


class UnreadableWorkbookError(Exception):
    """Raised when the content is corrupt or is not a workbook."""


class MissingSheetError(Exception):
    """Raised when the workbook has no sheet with the requested name."""


def iter_sheet_rows(
    content: bytes, sheet_name: str | None
) -> Iterator[tuple[int, Cells]]:
    """Yield the row number and cells of each non-empty row in the named or first sheet.

    Cells map a zero-based column index to the stored text. Empty and error cells are omitted.
    """
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            sheet_part, strings_part = _locate_parts(archive, sheet_name)
            items = (
                _iter_children(archive, strings_part, "{*}sst") if strings_part else ()
            )
            shared_strings = [_parse_rich_text(item) for item in items]
            row_no = 0
            for row in _iter_children(archive, sheet_part, "*/{*}sheetData"):
                row_no = int(row.get("r", row_no + 1))
                if cells := _parse_cells(row, shared_strings):
                    yield row_no, cells
    except (MissingSheetError, MemoryError):
        raise
    except Exception as error:
        # A corrupt file can raise many different exceptions from the zip, zlib and XML layers.
        raise UnreadableWorkbookError(f"{type(error).__name__}: {error}") from error


def _locate_parts(
    archive: zipfile.ZipFile, sheet_name: str | None
) -> tuple[str, str | None]:
    """Return the archive paths of the sheet and the shared strings table."""
    workbook_part = _read_relationships(archive, "")["officeDocument"]
    relationships = _read_relationships(archive, workbook_part)
    sheet_rel_ids = {
        element.get("name"): next(
            value for key, value in element.items() if key.endswith("}id")
        )
        for element in _iter_children(archive, workbook_part, "*/{*}sheets")
    }
    name = next(iter(sheet_rel_ids), None) if sheet_name is None else sheet_name
    if name not in sheet_rel_ids:
        raise MissingSheetError(f"no sheet {name!r} among {list(sheet_rel_ids)}")
    return relationships[sheet_rel_ids[name]], relationships.get("sharedStrings")


def _read_relationships(archive: zipfile.ZipFile, part: str) -> dict[str, str]:
    """Return the archive paths that a part references, keyed by both relationship ID and type."""
    directory, name = posixpath.split(part)
    targets = {}
    for rel in _iter_children(
        archive, posixpath.join(directory, "_rels", f"{name}.rels"), "*"
    ):
        member = posixpath.normpath(
            posixpath.join(directory, rel.get("Target"))
        ).lstrip("/")
        targets[rel.get("Id")] = targets[posixpath.basename(rel.get("Type"))] = member
    return targets


def _iter_children(
    archive: zipfile.ZipFile, member: str, path: str
) -> Iterator[ElementTree.Element]:
    """Stream the children of the element at ``path``, keeping only one XML chunk in memory.

    ``iterparse`` would do the same, but calls back into Python for every cell and value.
    """
    builder = ElementTree.TreeBuilder()
    document = builder.start("document", {})
    parser = ElementTree.XMLParser(target=builder)
    with archive.open(member) as stream:
        while chunk := stream.read(_CHUNK_BYTES):
            parser.feed(chunk)
            for parent in document.findall(path):
                # The last child may still be incomplete.
                yield from parent[:-1]
                del parent[:-1]
    parser.close()
    yield from document.iterfind(f"{path}/*")


def _parse_cells(row: ElementTree.Element, shared_strings: list[str]) -> Cells:
    namespace = row.tag.removesuffix("row")
    value_tag = f"{namespace}v"
    inline_tag = f"{namespace}is"
    cells, column = {}, -1
    for cell in row:
        cell_ref, cell_type = cell.get("r"), cell.get("t")
        column = (
            _column_index(cell_ref.rstrip("0123456789")) if cell_ref else column + 1
        )
        if cell_type == "inlineStr":
            text = "".join(map(_parse_rich_text, cell.findall(inline_tag)))
        else:
            text = cell.findtext(value_tag)
            if text and cell_type == "s":
                text = shared_strings[int(text)]
        if text and cell_type != "e":
            cells[column] = text
    return cells


def _parse_rich_text(item: ElementTree.Element) -> str:
    """Return the plain text or concatenated runs of a string item, excluding phonetic hints."""
    text = ""
    for child in item:
        if child.tag.endswith("}t"):
            text += child.text or ""
        elif child.tag.endswith("}r"):
            text += child.findtext("{*}t", "")
    return (
        _ESCAPE_PATTERN.sub(lambda match: chr(int(match[1], 16)), text)
        if "_x" in text
        else text
    )


def _column_index(letters: str) -> int:
    number = 0
    for letter in letters:
        number = number * 26 + ord(letter) - ord("A") + 1
    if not 1 <= number <= _MAX_COLUMNS:
        raise ValueError(f"no such column: {letters!r}")
    return number - 1
