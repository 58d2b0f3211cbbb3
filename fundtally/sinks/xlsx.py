"""Streaming xlsx writer for sorted rows. Runs on executors and buffers only a small batch of rows at a time."""

import re
import zipfile
from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from itertools import batched
from string import ascii_uppercase
from typing import BinaryIO

_MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_PACKAGE = "http://schemas.openxmlformats.org/package/2006"
_LINKS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
_CONTENT = "application/vnd.openxmlformats-officedocument.spreadsheetml"

# Cell style indexes. Highlight styles come last, in the same order as their colours.
_HEADING_STYLE = 1
_DOLLAR_STYLE = 2
_FIRST_HIGHLIGHT_STYLE = 3

# Matches markup, characters that XML cannot preserve, and underscores that would be parsed as an _xHHHH_ escape.
_UNSAFE = re.compile(
    r"[&<>\x00-\x08\x0b-\x1f\U0000fffe\U0000ffff]|_(?=x[0-9A-Fa-f]{4})"
)
_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;"}

Row = Sequence[str | None]


def write_workbook(
    target: BinaryIO,
    headers: Mapping[str, Sequence[str]],
    sheets: Iterable[tuple[str, Iterable[Row]]],
    amount_headers: Collection[str],
    highlights: Mapping[tuple[str, str], str],
) -> None:
    """Write one sheet of up to 26 columns per entry in `headers`, with filters and a frozen first row and column.

    `sheets` yields (name, rows) for each non-empty sheet in turn. Columns in `amount_headers` are
    formatted as dollars. `highlights` maps (header, cell text) to a fill colour.
    """
    sheet_parts = {
        name: f"worksheets/sheet{number}" for number, name in enumerate(headers, 1)
    }
    sheets_xml = "".join(
        f'<sheet name="{name}" sheetId="{n}" r:id="rId{n}"/>'
        for n, name in enumerate(headers, 1)
    )
    part_types = {
        **dict.fromkeys(sheet_parts.values(), "worksheet"),
        "styles": "styles",
    }
    styles = {
        cell: style_id
        for style_id, cell in enumerate(highlights, _FIRST_HIGHLIGHT_STYLE)
    }

    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED, compresslevel=2) as archive:

        def write_part(name: str, chunks: Iterable[str]) -> None:
            # Sheet size is not known in advance and may exceed the 2 GiB limit of a non-ZIP64 entry.
            with archive.open(name, "w", force_zip64="/worksheets/" in name) as part:
                part.writelines(
                    "".join(batch).encode() for batch in batched(chunks, 1_000)
                )

        write_part(
            "[Content_Types].xml",
            _content_types_xml({"workbook": "sheet.main", **part_types}),
        )
        write_part("_rels/.rels", _links({"xl/workbook": "officeDocument"}))
        write_part(
            "xl/workbook.xml",
            [
                f'<workbook xmlns="{_MAIN}" xmlns:r="{_LINKS}"><sheets>{sheets_xml}</sheets></workbook>'
            ],
        )
        write_part("xl/_rels/workbook.xml.rels", _links(part_types))
        write_part("xl/styles.xml", _styles_xml(list(highlights.values())))
        for name, rows in sheets:
            write_part(
                f"xl/{sheet_parts.pop(name)}.xml",
                _sheet_xml(headers[name], rows, amount_headers, styles),
            )
        for name, empty_sheet_part in sheet_parts.items():
            write_part(
                f"xl/{empty_sheet_part}.xml",
                _sheet_xml(headers[name], [], amount_headers, styles),
            )


def _content_types_xml(part_types: Mapping[str, str]) -> Iterator[str]:
    yield f'<Types xmlns="{_PACKAGE}/content-types">'
    yield '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
    for part, part_type in part_types.items():
        yield f'<Override PartName="/xl/{part}.xml" ContentType="{_CONTENT}.{part_type}+xml"/>'
    yield "</Types>"


def _links(part_types: Mapping[str, str]) -> Iterator[str]:
    yield f'<Relationships xmlns="{_PACKAGE}/relationships">'
    for rel_id, (part, part_type) in enumerate(part_types.items(), 1):
        yield f'<Relationship Id="rId{rel_id}" Type="{_LINKS}/{part_type}" Target="{part}.xml"/>'
    yield "</Relationships>"


def _styles_xml(colours: Sequence[str]) -> Iterator[str]:
    yield f'<styleSheet xmlns="{_MAIN}"><numFmts><numFmt numFmtId="164" formatCode="&quot;$&quot;#,##0"/></numFmts>'
    font = '<sz val="11"/><name val="Calibri"/>'
    yield f"<fonts><font>{font}</font><font><b/>{font}</font></fonts>"
    yield '<fills><fill><patternFill patternType="none"/></fill><fill><patternFill patternType="gray125"/></fill>'
    for colour in colours:
        yield f'<fill><patternFill patternType="solid"><fgColor rgb="FF{colour}"/></patternFill></fill>'
    yield "</fills><borders><border/></borders><cellStyleXfs><xf/></cellStyleXfs>"
    yield '<cellXfs><xf/><xf fontId="1" applyFont="1"/><xf numFmtId="164" applyNumberFormat="1"/>'
    for fill_id in range(2, len(colours) + 2):
        yield f'<xf fillId="{fill_id}" applyFill="1"/>'
    yield "</cellXfs></styleSheet>"


def _sheet_xml(
    headers: Sequence[str],
    rows: Iterable[Row],
    amount_headers: Collection[str],
    styles: Mapping[tuple[str, str], int],
) -> Iterator[str]:
    column_letters = ascii_uppercase[: len(headers)]
    yield f'<worksheet xmlns="{_MAIN}"><sheetViews><sheetView workbookViewId="0">'
    yield '<pane xSplit="1" ySplit="1" topLeftCell="B2" activePane="bottomRight" state="frozen"/>'
    yield f'</sheetView></sheetViews><cols><col min="1" max="{len(headers)}" width="25" customWidth="1"/></cols>'
    yield '<sheetData><row r="1">'
    for letter, header in zip(column_letters, headers, strict=True):
        yield _text_cell_xml(f"{letter}1", header, _HEADING_STYLE)
    yield "</row>"
    row_no = 1
    for row_no, row in enumerate(rows, 2):
        cells = [
            (
                f'<c r="{letter}{row_no}" s="{_DOLLAR_STYLE}"><v>{value}</v></c>'
                if header in amount_headers
                else _text_cell_xml(
                    f"{letter}{row_no}", value, styles.get((header, value), 0)
                )
            )
            for letter, header, value in zip(column_letters, headers, row)
            if value is not None
        ]
        yield f'<row r="{row_no}">{"".join(cells)}</row>'
    yield f'</sheetData><autoFilter ref="A1:{column_letters[-1]}{row_no}"/></worksheet>'


def _text_cell_xml(cell_ref: str, text: str, style_id: int) -> str:
    escaped_text = _UNSAFE.sub(_escape, text)
    return f'<c r="{cell_ref}" s="{style_id}" t="inlineStr"><is><t xml:space="preserve">{escaped_text}</t></is></c>'


def _escape(unsafe: re.Match) -> str:
    return _ENTITIES.get(unsafe[0]) or f"_x{ord(unsafe[0]):04X}_"
