"""Edge cases in the workbook and JSON formats. All test files, including the corrupt ones, are synthetic."""

import io
import re
import zipfile

import pytest

from fundtally.sources import workbooks, xlsx
from tests.tables import RawCell, values, make_workbook


def rewrite_sheet_xml(content, transform):
    """Return a copy of the workbook with `transform` applied to each worksheet's XML."""
    source = zipfile.ZipFile(io.BytesIO(content))
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name in source.namelist():
            xml = source.read(name).decode()
            archive.writestr(name, transform(xml) if "worksheets" in name else xml)
    return buffer.getvalue()


def read_rows(content):
    return [row for _, rows in xlsx.read_sheets(content) for row in rows]


@pytest.mark.parametrize(
    ("cell", "text"),
    [
        (
            ' t="inlineStr"><is><r><rPr><b/></rPr><t>Alder</t></r><r><t> Fund</t></r></is>',
            "Alder Fund",
        ),
        (
            ' t="inlineStr"><is><t>東京</t><rPh sb="0" eb="2"><t>とうきょう</t></rPh></is>',
            "東京",
        ),
        (' t="inlineStr"><is><t>a_x000D_b _x005F_x0041_</t></is>', "a\rb _x0041_"),
        (' t="str"><f>A1&amp;"x"</f><v> ax</v>', " ax"),
        ("><f>1/3</f><v>0.33333333333333331</v>", "0.33333333333333331"),
        (' t="b"><v>0</v>', "False"),
        (' t="inlineStr"><is><t> NA</t></is>', " NA"),
        (' t="inlineStr"><is><t>NA</t></is>', None),
        (' t="e"><v>#REF!</v>', None),
        ("><f>NOW()</f>", None),
    ],
)
def test_reads_cell_as_text(cell, text):
    assert read_rows(make_workbook({"Sheet": [[], [RawCell(cell), 7]]})) == [
        (2, [text, "7"])
    ]


@pytest.mark.parametrize(
    "change",
    [
        lambda xml: re.sub(r' r="\w+"', "", xml),
        lambda xml: re.sub("(</?)", r"\1x:", xml).replace("xmlns=", "xmlns:x="),
        lambda xml: xml.replace("><", ">\n  <"),
    ],
    ids=["without addresses", "with a prefix", "indented"],
)
def test_equivalent_xml_variants_parse_to_same_rows(change):
    content = make_workbook(
        {"Sheet": [[f"row {row_no}", row_no] for row_no in range(1, 2_001)]}
    )
    assert read_rows(rewrite_sheet_xml(content, change)) == [
        (n, [f"row {n}", str(n)]) for n in range(1, 2_001)
    ]


def test_preserves_column_positions_beyond_z():
    ((_, cells),) = read_rows(
        rewrite_sheet_xml(
            make_workbook({"Sheet": [[1, 2]]}), lambda xml: xml.replace('"B1"', '"AB1"')
        )
    )
    assert cells == ["1", *[None] * 26, "2"]
