"""Parse one xlsx file into cell strings. Runs on executors; all business rules are applied in Spark."""

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from string import digits
from xml.etree.ElementTree import Element, ParseError, TreeBuilder, XMLParser

# Exceptions raised when a file is truncated, corrupt or not a workbook.
DAMAGE = (
    zipfile.BadZipFile,
    zlib.error,
    EOFError,
    OSError,
    RuntimeError,
    ParseError,
    LookupError,
    ValueError,
)

# Cell values that are treated as null.
NULL_TEXTS = frozenset(
    {"", "N/A", "n/a", "NA", "#N/A", "NULL", "null", "NaN", "nan", "None"}
)

_ESCAPED_CHARACTER = re.compile(r"_x(?![Dd][89A-Fa-f])([0-9A-Fa-f]{4})_")
_MAX_COLUMNS = 16_384
_CHUNK_BYTES = 16_384

Row = tuple[int, list[str | None]]


class _ColumnIndexCache(dict):
    """A lazily populated mapping from column letters to 1-based column numbers."""

    def __missing__(self, letters: str) -> int:
        column_no = sum(
            (ord(letter) - 64) * 26**power
            for power, letter in enumerate(reversed(letters))
        )
        if not 0 < column_no <= _MAX_COLUMNS:
            raise ValueError(f"no such column: {letters}")
        self[letters] = column_no
        return column_no


def read_sheets(content: bytes) -> Iterator[tuple[str, Iterator[Row]]]:
    """Yield each sheet's name and its non-empty rows as (row number, cells), in tab order."""
    archive = zipfile.ZipFile(io.BytesIO(content))
    workbook_part = dict(_links(archive, "").values())["officeDocument"]
    relationships = _links(archive, workbook_part)
    strings_part = dict(relationships.values()).get("sharedStrings")
    shared_strings = (
        list(map(_join_text_runs, _iter_children(archive, strings_part)))
        if strings_part
        else []
    )
    for sheet in _iter_children(archive, workbook_part, "{*}sheets"):
        (rel_id,) = [value for name, value in sheet.items() if name.endswith("}id")]
        yield sheet.attrib["name"], _rows(
            archive, relationships[rel_id][1], shared_strings
        )


def uses_1904_date_system(content: bytes) -> bool:
    """Return whether the workbook uses the 1904 rather than the 1900 date system."""
    archive = zipfile.ZipFile(io.BytesIO(content))
    elements = _iter_children(
        archive, dict(_links(archive, "").values())["officeDocument"]
    )
    return any(
        item.tag.endswith("}workbookPr") and item.get("date1904") in ("1", "true")
        for item in elements
    )


def _iter_children(
    archive: zipfile.ZipFile, part: str, path: str = "."
) -> Iterator[Element]:
    """Stream the children of the element at `path` in an XML part, keeping only a few in memory at a time."""
    builder = TreeBuilder()
    document = builder.start("document", {})
    parser, parent = XMLParser(target=builder), None
    with archive.open(part) as xml:
        while chunk := xml.read(_CHUNK_BYTES):
            parser.feed(chunk)
            if parent is None:
                parent = document.find(f"*/{path}")
            else:
                # The last child may still be incomplete.
                yield from parent[:-1]
                del parent[:-1]
    parser.close()
    yield from document.iterfind(f"*/{path}/*")


def _links(archive: zipfile.ZipFile, part: str) -> dict[str, tuple[str, str]]:
    """Return a part's relationships as (type, target path), keyed by relationship id."""
    folder, name = posixpath.split(part)
    return {
        rel.attrib["Id"]: (
            posixpath.basename(rel.attrib["Type"]),
            posixpath.normpath(posixpath.join(folder, rel.attrib["Target"])).lstrip(
                "/"
            ),
        )
        for rel in _iter_children(
            archive, posixpath.join(folder, "_rels", name + ".rels")
        )
    }


def _rows(
    archive: zipfile.ZipFile, part: str, shared_strings: list[str]
) -> Iterator[Row]:
    row_no, column_numbers = 0, _ColumnIndexCache()
    for row in _iter_children(archive, part, "{*}sheetData"):
        row_no = int(row.get("r", row_no + 1))
        value_tag = row.tag.removesuffix("row") + "v"
        text_by_column, column_no = {}, 0
        for cell in row:
            address = cell.get("r")
            column_no = (
                column_numbers[address.rstrip(digits)] if address else column_no + 1
            )
            text = _cell_text(cell, value_tag, shared_strings)
            if text not in NULL_TEXTS:
                text_by_column[column_no] = text
        if text_by_column:
            yield row_no, list(
                map(text_by_column.get, range(1, max(text_by_column) + 1))
            )


def _cell_text(cell: Element, value_tag: str, shared_strings: list[str]) -> str:
    cell_type = cell.get("t")
    if cell_type == "inlineStr":
        return "".join(map(_join_text_runs, cell))
    raw_value = cell.findtext(value_tag)
    if not raw_value or cell_type == "e":
        return ""
    if cell_type == "s":
        return shared_strings[int(raw_value)]
    if cell_type == "b":
        return str(raw_value in ("1", "true"))
    return raw_value


def _join_text_runs(item: Element) -> str:
    """Return the plain text of a string item, ignoring formatting and phonetic guides."""
    text = ""
    for child in item:
        if child.tag.endswith("}t"):
            text += child.text or ""
        elif child.tag.endswith("}r"):
            text += child.findtext("{*}t", "")
    return (
        _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)
        if "_x" in text
        else text
    )
