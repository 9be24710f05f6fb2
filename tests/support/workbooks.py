"""Helpers for building xlsx files cell by cell."""

import io
import zipfile
from typing import NamedTuple
from xml.sax.saxutils import escape

SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
DOCUMENT_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
PACKAGE_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/package/2006/relationships"
)
HEADER = ["ID_MARCA", "MARCA", "ID_LINHA", "LINHA", "DATA_VENDA", "QTD_VENDA"]


class Cell(NamedTuple):
    """A worksheet cell defined by its type attribute and inner XML."""

    kind: str
    xml: str


def text_xml(text):
    return f'<t xml:space="preserve">{escape(text, {"\r": "&#13;"})}</t>'


def inline(text):
    return Cell("inlineStr", f"<is>{text_xml(text)}</is>")


def rich(text):
    return Cell(
        "inlineStr",
        f"<is><r><rPr><b/></rPr>{text_xml(text[:2])}</r><r>{text_xml(text[2:])}</r></is>",
    )


def make_formula_cell(value):
    return Cell("n", f"<f>1+1</f><v>{value}</v>")


def make_workbook(rows, use_1904_dates=False, addresses=True):
    """Build an xlsx file with ``rows`` in its first tab. Strings become shared strings; None marks a missing cell.

    The first tab is stored as ``sheet2.xml``, with decoy data in ``sheet1.xml``.
    """
    shared_strings = {}

    def build_cell_xml(value, address):
        if isinstance(value, str):
            value = Cell(
                "s", f"<v>{shared_strings.setdefault(value, len(shared_strings))}</v>"
            )
        elif not isinstance(value, Cell):
            value = Cell("n", "" if value is None else f"<v>{value}</v>")
        return f'<c {f'r="{address}"' if addresses else ""} t="{value.kind}">{value.xml}</c>'

    def build_row_xml(row_number, row):
        cells = (
            build_cell_xml(
                value, f"{'A' * (index // 26)}{chr(65 + index % 26)}{row_number}"
            )
            for index, value in enumerate(row)
            if value is not None or not addresses
        )
        return f'<row {f'r="{row_number}"' if addresses else ""}>{"".join(cells)}</row>'

    def build_sheet_xml(sheet_rows):
        data = "".join(
            build_row_xml(row_number, row)
            for row_number, row in enumerate(sheet_rows, 1)
            if row or not addresses
        )
        return f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData>{data}</sheetData></worksheet>'

    def build_relationships_xml(*targets):
        relationships = (
            f'<Relationship Id="r{n}" Type="{DOCUMENT_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
            for n, (rel_type, target) in enumerate(targets)
        )
        return f'<Relationships xmlns="{PACKAGE_RELATIONSHIPS_NS}">{"".join(relationships)}</Relationships>'

    parts = {
        "_rels/.rels": build_relationships_xml(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": (
            f'<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{DOCUMENT_RELATIONSHIPS_NS}"><workbookPr date1904="{int(use_1904_dates)}"/><sheets>'
            '<sheet name="Data" sheetId="2" r:id="r1"/><sheet name="Notes" sheetId="1" r:id="r0"/></sheets></workbook>'
        ),
        "xl/_rels/workbook.xml.rels": build_relationships_xml(
            ("worksheet", "worksheets/sheet1.xml"),
            ("worksheet", "/xl/worksheets/sheet2.xml"),
            ("sharedStrings", "sharedStrings.xml"),
        ),
        "xl/worksheets/sheet1.xml": build_sheet_xml(
            [HEADER, [9, "decoy", 9, "decoy", 42737, 9]]
        ),
        "xl/worksheets/sheet2.xml": build_sheet_xml(rows),
    }
    parts["xl/sharedStrings.xml"] = (
        f'<sst xmlns="{SPREADSHEET_NS}">{"".join(f"<si>{text_xml(s)}</si>" for s in shared_strings)}</sst>'
    )
    return zip_parts(parts)


def replace_workbook_xml(content, replacements):
    """Return a copy of the workbook with the string replacements applied to every XML part."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        parts = {name: archive.read(name).decode() for name in archive.namelist()}
    for old, new in replacements.items():
        parts = {name: text.replace(old, new) for name, text in parts.items()}
    return zip_parts(parts)


def zip_parts(parts):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, text in parts.items():
            archive.writestr(zipfile.ZipInfo(name), text, zipfile.ZIP_DEFLATED)
    return buffer.getvalue()
