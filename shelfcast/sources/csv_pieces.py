"""Read staged CSV files of any size as splits that start with the file's header and end on a record boundary.

Whether a line break ends a record depends on all preceding quotes, so a single task scans each large file for split
offsets. Only the offsets are shuffled. The splits are then read in parallel, and parsed and cast in the JVM.
"""

import codecs
import re
from collections.abc import Iterator
from functools import partial

from pyspark.sql import DataFrame

from shelfcast.sources.csv_files import CsvLayout
from shelfcast.sources.landing import MAX_VALUE_BYTES, Landing, FileOpener

PIECE_BYTES = 4 << 20
# Matches a record and its line feed. A quote opens a quoted field only at the field's start; elsewhere it is a literal.
LINE_PATTERN = rb'(?:[^"\n]++|(?<![^,\n])"(?:[^"]++|"")*+"|(?<=[^,\n])")*+\n'
SPLIT_OFFSETS_SCHEMA = {
    "header_end": "bigint",
    "start": "bigint",
    "end": "bigint",
    "records_before": "bigint",
}


def read_csv_splits(
    staging: Landing, layout: CsvLayout, receipts_df: DataFrame | None = None
) -> DataFrame:
    """Read the files in ``receipts_df`` (default: all) as one row per split, with ``body`` and ``records_before``.

    If a single record exceeds ``MAX_VALUE_BYTES``, for example after an unclosed quote, the rest of the file becomes
    one split with a null body.
    """
    files_df, num_partitions = staging.dealt_out(receipts_df)
    passthrough_schema = {
        name: sql_type for name, sql_type in files_df.dtypes if name != "byte_count"
    }
    offsets_df = staging.map_files(
        files_df,
        partial(_compute_split_offsets, layout),
        passthrough_schema | SPLIT_OFFSETS_SCHEMA,
    )
    repartitioned_df = offsets_df.repartition(
        num_partitions, staging.kind.id_column, "start"
    )
    splits_df = staging.map_files(
        repartitioned_df,
        _read_split,
        passthrough_schema | SPLIT_OFFSETS_SCHEMA | {"body": "binary"},
    )
    return splits_df.selectExpr(
        *passthrough_schema,
        "start = 0 AS is_first_piece",
        "records_before",
        "string(body) AS body"
    )


def _compute_split_offsets(
    layout: CsvLayout, receipt: dict, open_file: FileOpener
) -> Iterator[dict]:
    """Yield the offsets of each split in a file. The first already includes the header, so its ``header_end`` is 0."""
    header_regex = re.compile(
        rb"(?:(?:%s)\r?\n)*+%s" % (layout.no_header.encode(), LINE_PATTERN)
    )
    record_regex = re.compile(
        rb"(?:%s)\r?\n|(?=(?s:(.)))%s" % (layout.no_data.encode(), LINE_PATTERN)
    )
    offsets = {"header_end": 0, "start": 0, "records_before": 0}
    length = PIECE_BYTES
    while (
        length < receipt["byte_count"] - offsets["start"] and length <= MAX_VALUE_BYTES
    ):
        with open_file() as file:
            block = file.read_at(length, offsets["start"])
        text = block if offsets["start"] else block.removeprefix(codecs.BOM_UTF8)
        base_offset = offsets["start"] + len(block) - len(text)
        split_end = re.match(rb"(?:%s)*+" % LINE_PATTERN, text).end()
        header_match = re.match(b"" if offsets["start"] else header_regex, text)
        if not split_end or not header_match:
            length *= 2
            continue
        yield receipt | offsets | {"end": base_offset + split_end}
        record_markers = record_regex.findall(text, header_match.end(), split_end)
        records_before = (
            offsets["records_before"] + len(record_markers) - record_markers.count(b"")
        )
        header_end = offsets["header_end"] or base_offset + header_match.end()
        offsets = {
            "header_end": header_end,
            "start": base_offset + split_end,
            "records_before": records_before,
        }
        length = PIECE_BYTES
    yield receipt | offsets | {"end": receipt["byte_count"]}


def _read_split(place: dict, open_file: FileOpener) -> list[dict]:
    length = place["end"] - place["start"]
    if place["header_end"] + length > MAX_VALUE_BYTES:
        return [place | {"body": None}]
    with open_file() as file:
        return [
            place
            | {
                "body": file.read_at(place["header_end"], 0)
                + file.read_at(length, place["start"])
            }
        ]
