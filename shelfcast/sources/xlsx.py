"""Extract the cells of a workbook's first sheet from its zipped XML, the only step with no Spark built-in.

Cells are returned as strings. Column mapping, type casting and validation are done in Spark.
"""

import io
import lzma
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple
from xml.etree import ElementTree

XML_BLOCK_BYTES = 1 << 16

# Exceptions raised by corrupt workbooks. The bytes are in memory, so an OSError comes from decompression, not I/O.
CORRUPT_WORKBOOK_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)
ESCAPED_CHARACTER = re.compile(r"_x([0-9A-Fa-f]{4})_")


class SheetRow(NamedTuple):
    """A row's displayed number, plus the zero-based column index, text and numeric flag of each non-empty cell."""

    sheet_row: int
    columns: list[int]
    cells: list[str]
    is_number: list[bool]


class Sheet(NamedTuple):
    """The non-empty rows of a sheet, and whether it uses the 1904 date system."""

    rows: Iterator[SheetRow]
    from_1904: bool


def read_first_sheet(content: bytes) -> Sheet:
    """Read the first sheet in tab order.

    Invalid workbooks raise one of ``CORRUPT_WORKBOOK_ERRORS``, either immediately or while iterating over the rows.
    """
    archive = zipfile.ZipFile(io.BytesIO(content))
    workbook_part = _read_relationships(archive, "")["officeDocument"]
    workbook = ElementTree.fromstring(archive.read(workbook_part))
    parts = _read_relationships(archive, workbook_part)
    sheet_attrs = {
        key.rpartition("}")[2]: value
        for key, value in workbook.findall("{*}sheets/{*}sheet")[0].items()
    }
    shared_strings = []
    if "sharedStrings" in parts:
        shared_strings = [
            _text(item)
            for item in _iter_children(archive, parts["sharedStrings"], "{*}sst")
        ]
    from_1904 = any(
        settings.get("date1904") in ("1", "true")
        for settings in workbook.findall("{*}workbookPr")
    )
    return Sheet(
        _iter_rows(archive, parts[sheet_attrs["id"]], shared_strings), from_1904
    )


def _read_relationships(archive: zipfile.ZipFile, part: str) -> dict[str, str]:
    """Return the archive members referenced by ``part``, keyed by both relationship id and type."""
    folder, name = posixpath.split(part)
    targets = {}
    for relationship in ElementTree.fromstring(
        archive.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    ):
        member = posixpath.normpath(
            posixpath.join("/", folder, relationship.attrib["Target"])
        ).lstrip("/")
        targets[relationship.attrib["Id"]] = targets[
            posixpath.basename(relationship.attrib["Type"])
        ] = member
    return targets


def _iter_children(
    archive: zipfile.ZipFile, part: str, path: str
) -> Iterator[ElementTree.Element]:
    """Stream the children of the element at ``path``, removing each from the tree once it is fully parsed."""
    builder = ElementTree.TreeBuilder()
    document = builder.start("document", {})
    parser = ElementTree.XMLParser(target=builder)
    with archive.open(part) as stream:
        while block := stream.read(XML_BLOCK_BYTES):
            parser.feed(block)
            for parent in document.findall(path):
                yield from parent[:-1]
                del parent[:-1]
    parser.close()
    yield from document.findall(f"{path}/*")


def _iter_rows(
    archive: zipfile.ZipFile, part: str, shared_strings: list[str]
) -> Iterator[SheetRow]:
    get_column_index = cache(_column_index)
    row_number = 0
    for row in _iter_children(archive, part, "*/{*}sheetData"):
        row_number = int(row.get("r", row_number + 1))
        namespace = row.tag.removesuffix("row")
        value_tag = namespace + "v"
        cells_by_column, column = {}, -1
        for cell in row.findall(namespace + "c"):
            address = cell.get("r")
            cell_type = cell.get("t", "n")
            raw_value = cell.findtext(value_tag)
            column = (
                get_column_index(address.rstrip("0123456789"))
                if address
                else column + 1
            )
            if value := (
                raw_value
                if cell_type == "n"
                else _cell_text(cell, cell_type, raw_value, shared_strings)
            ):
                cells_by_column[column] = column, value, cell_type == "n"
        if cells_by_column:
            yield SheetRow(
                row_number,
                *map(list, zip(*sorted(cells_by_column.values()), strict=True)),
            )


def _column_index(letters: str) -> int:
    if not letters.isalpha():
        raise ValueError("a cell's address names no column")
    return (
        sum(
            (int(letter, 36) - 9) * 26**exponent
            for exponent, letter in enumerate(reversed(letters))
        )
        - 1
    )


def _cell_text(
    cell: ElementTree.Element,
    cell_type: str,
    raw_value: str | None,
    shared_strings: list[str],
) -> str | None:
    """Return the text of a non-numeric cell. Formula cells use the cached result in ``raw_value``."""
    if cell_type == "inlineStr":
        return "".join(_text(item) for item in cell if item.tag.endswith("is"))
    if not raw_value:
        return None
    if cell_type == "s":
        return shared_strings[int(raw_value)]
    if cell_type == "b":
        return "FALSE" if raw_value == "0" else "TRUE"
    return raw_value.partition("T")[0] if cell_type == "d" else raw_value


def _text(item: ElementTree.Element) -> str:
    """Extract plain text or concatenated rich text runs, ignoring phonetic hints."""
    namespace = item.tag[: item.tag.find("}") + 1]
    text = item.findtext(namespace + "t", "")
    for run in item.findall(namespace + "r"):
        text += run.findtext(namespace + "t", "")
    return _unescape(text) if "_x" in text else text


def _unescape(text: str) -> str:
    """Decode ``_xHHHH_`` escapes. Each is a UTF-16 code unit, so two may form a surrogate pair."""
    code_units = ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)
    return code_units.encode("utf-16-le", "surrogatepass").decode(
        "utf-16-le", "replace"
    )
