"""Pure-Python reference implementations that compute the expected output of the workbook and CSV jobs."""

import io
import re
import zipfile
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from functools import cache
from operator import itemgetter
from xml.dom import minidom

from shelfcast.schemas import SALE_SCHEMA
from tests.support.tables import table_rows
from tests.support.workbooks import HEADER

LANDING_SORT_KEY = itemgetter("landed_at", "file_id")
INVALID_VALUE = object()


class NumericCell(str):
    """The raw text of a numeric cell, with its workbook's epoch for serial dates."""

    day_zero: date


def integer(text):
    is_valid = (
        re.fullmatch(r"-?[0-9]+(\.0)?", text)
        and -(2**63) <= int(text.removesuffix(".0")) < 2**63
    )
    return int(text.removesuffix(".0")) if is_valid else INVALID_VALUE


def day(text):
    try:
        if isinstance(text, NumericCell):
            return (
                text.day_zero + timedelta(int(float(text)))
                if float(text) >= 0
                else INVALID_VALUE
            )
        if re.fullmatch(
            r"[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?", text
        ):
            return datetime.strptime(
                f"{text} 00:00:00"[:19], "%Y-%m-%d %H:%M:%S"
            ).date()
    except (ValueError, OverflowError):
        return INVALID_VALUE
    return INVALID_VALUE


def release_date(text):
    return day(f"{text}-01-01"[:10]) if len(text) in (4, 7, 10) else INVALID_VALUE


SALE_PARSERS = dict(
    zip(HEADER, [integer, str, integer, str, day, integer], strict=True)
)


@cache
def sheet(content):
    """Return the first sheet's non-empty rows as {row number: {column index: text}}, or None if not a workbook."""

    def read_elements(part, tag):
        return minidom.parseString(archive.read(part)).getElementsByTagName(tag)

    def get_text(parent, tag):
        return "".join(
            node.data
            for element in parent.getElementsByTagName(tag)
            for node in element.childNodes
        )

    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        sheet_rel_id = read_elements("xl/workbook.xml", "sheet")[0].getAttribute("r:id")
    except (zipfile.BadZipFile, KeyError):
        return None
    relationships = read_elements("xl/_rels/workbook.xml.rels", "Relationship")
    (target,) = (
        rel.getAttribute("Target")
        for rel in relationships
        if rel.getAttribute("Id") == sheet_rel_id
    )
    uses_1904_epoch = (
        read_elements("xl/workbook.xml", "workbookPr")[0].getAttribute("date1904")
        == "1"
    )
    shared_strings = (
        read_elements("xl/sharedStrings.xml", "si")
        if "xl/sharedStrings.xml" in archive.namelist()
        else []
    )
    rows = defaultdict(dict)
    for position, row in enumerate(
        read_elements("xl/" + target.removeprefix("/xl/"), "row"), 1
    ):
        for index, cell in enumerate(row.getElementsByTagName("c")):
            cell_type = cell.getAttribute("t")
            cell_ref = cell.getAttribute("r")
            if cell_type in ("", "n"):
                text = NumericCell(get_text(cell, "v"))
                text.day_zero = (
                    date(1904, 1, 1) if uses_1904_epoch else date(1899, 12, 30)
                )
            else:
                text = get_text(
                    (
                        shared_strings[int(get_text(cell, "v"))]
                        if cell_type == "s"
                        else cell
                    ),
                    "t",
                )
            if text:
                rows[int(row.getAttribute("r") or position)][
                    ord(cell_ref[0]) - 65 if cell_ref else index
                ] = text
    return dict(rows)


def validate_workbook(content):
    """Return a workbook's valid rows as (sheet row, *sale) and its errors as (error type, sheet row, column, text)."""
    rows = sheet(content)
    if rows is None:
        return [], [("cannot_open", None, None, None)]
    (_, header), *data = rows.items() or [(1, {})]
    header_errors = [
        ("header", None, name, None)
        for name in HEADER
        if list(header.values()).count(name) != 1
    ]
    if header_errors:
        return [], header_errors
    column_index = {name: index for index, name in header.items()}
    valid_rows, errors = [], []
    for row_number, cells in data:
        values = {
            name: (text := cells.get(column_index[name])) and parse(text)
            for name, parse in SALE_PARSERS.items()
        }
        row_errors = [
            ("value", row_number, name, str(cells[column_index[name]]))
            for name in HEADER
            if values[name] is INVALID_VALUE
        ]
        errors += row_errors
        valid_rows += [] if row_errors else [(row_number, *values.values())]
    return valid_rows, errors


def validate_uploads(data_dir):
    """Return (upload, valid rows, errors) for each upload, ordered by landing time."""
    uploads = sorted(table_rows(data_dir, "workbook_files"), key=LANDING_SORT_KEY)
    return [(upload, *validate_workbook(upload["file_bytes"])) for upload in uploads]


def total(quantities):
    non_null = [quantity for quantity in quantities if quantity is not None]
    return sum(non_null) if non_null else None


def workbook_rows_salvage(data_dir):
    return [
        (upload["file_id"], *row)
        for upload, rows, _ in validate_uploads(data_dir)
        for row in rows
    ]


def valid_workbook_rows(data_dir):
    return [
        (upload["file_id"], *row)
        for upload, rows, errors in validate_uploads(data_dir)
        if not errors
        for row in rows
    ]


def workbook_error_report(data_dir):
    return [
        (upload["file_id"], *error)
        for upload, _, errors in validate_uploads(data_dir)
        for error in errors
    ]


def repeated_workbook_uploads(data_dir):
    originals = {}
    for upload, rows, errors in validate_uploads(data_dir):
        if rows and not errors:
            original = originals.setdefault(
                frozenset(Counter(row[1:] for row in rows).items()), upload
            )
            if original is not upload:
                match_flags = (
                    upload[name] == original[name]
                    for name in ("object_path", "file_bytes")
                )
                yield upload["file_id"], original["file_id"], len(rows), *match_flags


def sales_job_restart(data_dir):
    loaded_paths = set()
    for upload, rows, errors in validate_uploads(data_dir):
        file_id = upload["file_id"]
        path = upload["object_path"]
        if errors or path in loaded_paths:
            yield file_id, path, "refused" if errors else "skipped", 0, None
        else:
            loaded_paths.add(path)
            yield file_id, path, "loaded", len(rows), total(row[-1] for row in rows)


def delivery_paths(data_dir):
    paths_by_delivery = defaultdict(set)
    for expected_file in table_rows(data_dir, "expected_files"):
        paths_by_delivery[expected_file["delivery_id"]].add(
            expected_file["object_path"]
        )
    return paths_by_delivery.values()


def totals_of_ready_deliveries(data_dir):
    latest_by_path = {
        upload["object_path"]: [] if errors else rows
        for upload, rows, errors in validate_uploads(data_dir)
    }
    ready_paths = {
        path
        for paths in delivery_paths(data_dir)
        if paths <= latest_by_path.keys()
        for path in paths
    }
    return totals(row for path in ready_paths for row in latest_by_path[path])


def totals_of_released_deliveries(data_dir):
    uploads = validate_uploads(data_dir)
    release_times = defaultdict(list)
    rows_by_path = {}
    first_landed_at = {
        upload["object_path"]: upload["landed_at"] for upload, _, _ in reversed(uploads)
    }
    for paths in delivery_paths(data_dir):
        for path in paths if paths <= first_landed_at.keys() else ():
            release_times[path].append(max(map(first_landed_at.get, paths)))
    for upload, rows, errors in uploads:
        if upload["landed_at"] <= min(
            release_times[upload["object_path"]], default=datetime.min
        ):
            rows_by_path[upload["object_path"]] = [] if errors else rows
    return totals(row for rows in rows_by_path.values() for row in rows)


def restated_brand_months(data_dir):
    uploads = validate_uploads(data_dir)
    first_uploads = {
        result[0]["object_path"]: result for result in reversed(uploads)
    }.values()
    before, after = (
        dict(
            {
                upload["object_path"]: (upload["file_id"], rows)
                for upload, rows, errors in run
                if not errors
            }.values()
        )
        for run in (first_uploads, uploads)
    )

    def sum_by_brand_month(rows):
        return {
            tuple(group[4:8]): group[8]
            for group in totals(rows)
            if group[0] == "brand_month"
        }

    old, new = (
        sum_by_brand_month(row for rows in files.values() for row in rows)
        for files in (before, after)
    )
    removed, added = (
        sum_by_brand_month(
            (*row[:-1], 1)
            for file_id in files.keys() - other.keys()
            for row in files[file_id]
        )
        for files, other in ((before, after), (after, before))
    )
    return [
        (*key, old.get(key), new.get(key), removed.get(key, 0), added.get(key, 0))
        for key in old | new
    ]


def totals(rows):
    """Aggregate rows in the ``validate_workbook`` format and yield the union of the four totals tables."""
    groups = defaultdict(list)
    for _, brand_id, brand_name, line_id, line_name, sale_date, quantity in rows:
        month, year = (sale_date.month, sale_date.year) if sale_date else (None, None)
        period = sale_date and f"{month:02d}{year:04d}"
        groups["month", (period,), None, None, None, None, month, year].append(quantity)
        groups[
            "line_brand",
            (line_id, brand_id),
            line_id,
            line_name,
            brand_id,
            brand_name,
            None,
            None,
        ].append(quantity)
        groups[
            "brand_month",
            (brand_id, period),
            None,
            None,
            brand_id,
            brand_name,
            month,
            year,
        ].append(quantity)
        groups[
            "line_month", (line_id, period), line_id, line_name, None, None, month, year
        ].append(quantity)
    for (name, id_parts, *keys), quantities in groups.items():
        group_id = None if None in id_parts else integer("".join(map(str, id_parts)))
        if group_id is not INVALID_VALUE:
            yield name, group_id, *keys, total(quantities)


def converted_workbooks(data_dir):
    def format_field(name, text):
        if (
            name == "DATA_VENDA"
            and isinstance(text, NumericCell)
            and day(text) is not INVALID_VALUE
        ):
            return day(text).isoformat()
        return (
            '"' + text.replace('"', '""') + '"'
            if set(text) & set(',"\r\n')
            else str(text)
        )

    for upload in table_rows(data_dir, "workbook_files"):
        rows = list((sheet(upload["file_bytes"]) or {}).values())
        for record_no, cells in enumerate(rows):
            fields = (
                format_field(rows[0].get(index), cells.get(index, ""))
                for index in range(max(rows[0]) + 1)
            )
            yield upload["file_id"], record_no, ",".join(fields)


def parse_csv_records(body):
    """Parse CSV character by character, skipping blank lines. Return the records and whether a quote is unclosed."""
    text = body.removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}")
    records = [[""]]
    state = "start"
    blank_flags = [True]
    for position, char in enumerate(text):
        blank_flags[-1] &= text.startswith(("\n", "\r\n"), position)
        if state == "quoted":
            state = "closing" if char == '"' else state
            records[-1][-1] += "" if char == '"' else char
        elif char == '"' and state != "plain":
            records[-1][-1] += '"' if state == "closing" else ""
            state = "quoted"
        elif char == ",":
            records[-1].append("")
            state = "start"
        elif char == "\n":
            records.append([""])
            blank_flags.append(True)
            state = "start"
        elif not text.startswith("\r\n", position):
            records[-1][-1] += char
            state = "plain"
    return [
        record
        for record, is_blank in zip(records, blank_flags, strict=True)
        if not is_blank
    ], state == "quoted"


def cast_records(records, num_columns, parsers):
    """Cast records using (position, parser) pairs. Return None if any has the wrong length or an invalid value."""
    if any(len(record) != num_columns for record in records):
        return None
    rows = [
        tuple(
            parse(record[index]) if record[index] else None for index, parse in parsers
        )
        for record in records
    ]
    return None if any(INVALID_VALUE in row for row in rows) else rows


def valid_sales_csv_rows(data_dir):
    for file in table_rows(data_dir, "sales_csv_files"):
        records, has_unclosed_quote = parse_csv_records(file["body"])
        records = list(filter(any, records))
        if (
            records
            and not has_unclosed_quote
            and all(records[0].count(name) == 1 for name in HEADER)
        ):
            parsers = [
                (records[0].index(name), parse) for name, parse in SALE_PARSERS.items()
            ]
            yield from (
                (file["file_id"], *row)
                for row in cast_records(records[1:], len(records[0]), parsers) or []
            )


def latest_valid_catalog_rows(data_dir, kind, schema):
    parsers_by_type = {"string": str, "bigint": integer, "date": release_date}
    parsers_by_type["boolean"] = lambda text: {"true": True, "false": False}.get(
        text.lower(), INVALID_VALUE
    )
    parsers = [
        (index, parsers_by_type[sql_type])
        for index, sql_type in enumerate(schema.values())
    ]
    rows_by_path = {}
    for file in sorted(table_rows(data_dir, "catalog_csv_files"), key=LANDING_SORT_KEY):
        records, has_unclosed_quote = parse_csv_records(file["body"])
        rows = cast_records(list(filter(any, records[1:])), len(schema), parsers)
        if file["kind"] == kind and rows is not None and not has_unclosed_quote:
            rows_by_path[file["object_path"]] = [
                (file["object_path"], file["file_id"], *row) for row in rows
            ]
    return [row for rows in rows_by_path.values() for row in rows]


def csv_schema_inference(data_dir):
    type_checks = {
        "bigint": lambda text: "." not in text and integer(text) is not INVALID_VALUE,
        "double": lambda text: re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text),
        "date": lambda text: len(text) == 10 and day(text) is not INVALID_VALUE,
        "timestamp": lambda text: day(text) is not INVALID_VALUE,
        "string": lambda text: True,
    }
    for file in table_rows(data_dir, "sales_csv_files"):
        records, has_unclosed_quote = parse_csv_records(file["body"])
        header, data = records[0] if records else [], (
            records[1:-1] if has_unclosed_quote else records[1:]
        )
        for index, name in enumerate(header):
            values = [
                record[index]
                for record in data
                if len(record) == len(header) and record[index]
            ]
            inferred_type = (
                next(
                    sql_type
                    for sql_type, check in type_checks.items()
                    if all(map(check, values))
                )
                if values
                else None
            )
            declared_type = SALE_SCHEMA[name.lower()] if name in HEADER else None
            has_drift = declared_type is None or inferred_type not in (
                None,
                declared_type,
            )
            yield file["file_id"], index + 1, name or None, len(
                values
            ), inferred_type, declared_type, has_drift
