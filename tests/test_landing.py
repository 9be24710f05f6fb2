"""Tests that files round-trip through landing zones and that readers handle large, unusual and malformed files."""

import os
import random
from datetime import date, datetime

import pytest

from shelfcast.plans.csv_staging import (
    append_sales_csv,
    convert_workbooks,
    read_staged_records,
)
from shelfcast.plans.workbook_loads import salvage_rows
from shelfcast.schemas import INPUT_TABLE_SCHEMAS, SHOW
from shelfcast.session import create_small_df
from shelfcast.sources import csv_pieces, landing
from shelfcast.sources.csv_files import (
    CATALOG_LAYOUT,
    SALES_LAYOUT,
    parse_catalog_csv,
    parse_csv_files,
    explode_csv_records,
)
from shelfcast.sources.folders import Folder
from shelfcast.sources.landing import (
    CSV_FILES,
    WORKBOOKS,
    Landing,
    UnreachableFolderError,
)
from shelfcast.sources.workbooks import ROWS_PER_CHUNK
from shelfcast.sources.xlsx import CORRUPT_WORKBOOK_ERRORS, read_first_sheet
from tests.support.tables import assert_rows, collect_rows
from tests.support.workbooks import (
    HEADER,
    Cell,
    replace_workbook_xml,
    make_formula_cell,
    inline,
    rich,
    make_workbook,
)

JANUARY = datetime(2020, 1, 31, 23, 59)
FEBRUARY = datetime(2020, 2, 1)
FILES = [
    (1, "a.csv", JANUARY, "ç,🌿\r\n"),
    (-2, "a.csv", FEBRUARY, "later"),
    (3, "empty.csv", FEBRUARY, ""),
]


@pytest.fixture
def staging(spark, tmp_path):
    return Landing(spark, str(tmp_path / "staged files"), CSV_FILES)


def staged(staging, bodies):
    files = [(n, f"{n}.csv", JANUARY, body) for n, body in enumerate(bodies)]
    staging.put(
        create_small_df(staging.spark, INPUT_TABLE_SCHEMAS["sales_csv_files"], files)
    )
    return staging


def convert_and_read_records(staging, namespace, tmp_path, content):
    landing_zone = Landing(staging.spark, str(tmp_path / "landing"), WORKBOOKS)
    landing_zone.put(
        create_small_df(
            staging.spark,
            INPUT_TABLE_SCHEMAS["workbook_files"],
            [(1, "a.xlsx", JANUARY, content)],
        )
    )
    convert_workbooks(landing_zone, staging, namespace)
    return read_staged_records(staging).drop("file_id")


def test_files_round_trip_unchanged(spark, staging):
    schema = INPUT_TABLE_SCHEMAS["sales_csv_files"]
    staging.put(create_small_df(spark, schema, FILES))
    assert_rows(staging.read().select(*schema), FILES)


def test_filtered_read_opens_only_selected_file_and_shuffles_only_metadata(
    staging, spark_settings, tmp_path
):
    spark_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    receipts_df = staged(staging, ["wanted"]).receipts()
    other_receipts_df = receipts_df.selectExpr(
        "explode(sequence(1L, 999L)) AS file_id", *receipts_df.columns[1:]
    )
    other_receipts_df.write.parquet(staging.folder / "receipts", mode="append")
    # These symlinks point to themselves, so opening any of them would fail.
    for file_id in range(1, 1_000):
        (tmp_path / "staged files/files/2020-01" / f"{file_id}.csv").symlink_to(
            f"{file_id}.csv"
        )
    selected_df = staging.read(staging.receipts().filter("file_id = 0"))
    assert staging.receipts().count() == 1_000 and selected_df.select(
        "body"
    ).collect() == [("wanted",)]
    downstream_plan, _, upstream_plan = (
        selected_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("MapInArrow")
    )
    assert (
        "Exchange" not in downstream_plan
        and "body" not in upstream_plan.partition("Exchange")[2]
    )


def test_oversized_file_reads_as_null_without_affecting_other_files(
    staging, monkeypatch
):
    monkeypatch.setattr(landing, "MAX_VALUE_BYTES", 5)
    assert_rows(
        staged(staging, ["small", "too large"]).read().select("file_id", "body"),
        [(0, "small"), (1, None)],
    )


def test_landing_zone_fails_fast_on_hadoop_only_filesystem(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(Folder, "uri", "swift://container/landing")
    with pytest.raises(UnreachableFolderError, match="swift"):
        Landing(spark, str(tmp_path), CSV_FILES)


@pytest.mark.parametrize(
    "layout", [SALES_LAYOUT, CATALOG_LAYOUT], ids=["sales", "catalog"]
)
def test_split_and_whole_file_reads_produce_same_records(staging, monkeypatch, layout):
    monkeypatch.setattr(csv_pieces, "PIECE_BYTES", 6)
    rng = random.Random(1)
    tokens = [
        "a",
        "é",
        ",",
        ",",
        '"',
        '""',
        '"x\n"',
        "\n",
        "\n",
        "\r\n",
        "\r",
        "\ufeff",
    ]
    staged(
        staging, ["".join(rng.choices(tokens, k=rng.randrange(40))) for _ in range(400)]
    )
    splits_df = csv_pieces.read_csv_splits(staging, layout)

    def parse_records(files_df):
        records_df = explode_csv_records(parse_csv_files(files_df, layout)).filter(
            "record_no IS NOT NULL OR quote_stays_open"
        )
        return records_df.select(
            "file_id", "header", "record_no", "quote_stays_open", "cells"
        )

    assert splits_df.count() > 1_000
    assert_rows(parse_records(splits_df), collect_rows(parse_records(staging.read())))


def test_large_csv_loads_and_only_file_with_oversized_record_is_rejected(
    staging, namespace, monkeypatch
):
    monkeypatch.setattr(csv_pieces, "PIECE_BYTES", 200)
    monkeypatch.setattr(csv_pieces, "MAX_VALUE_BYTES", 1_000)
    header = ",".join(HEADER)
    records = [f"1,a,2,b,,{units}" for units in range(300)]
    staged(
        staging,
        [
            "\n".join([header, *lines])
            for lines in (records, ['1,"a', *records], records[:1])
        ],
    )
    loaded_df = (
        append_sales_csv(namespace, staging).read().select("file_id", "qtd_venda")
    )
    assert_rows(loaded_df, [*((0, units) for units in range(300)), (2, 0)])
    assert_rows(
        namespace.read("staged_sales_refused_files"), [(1, None, "record_too_large")]
    )
    assert_rows(
        read_staged_records(staging).filter("file_id = 0").drop("file_id"),
        enumerate([header, *records]),
    )


def test_catalog_csv_accepts_comma_only_header(spark):
    files_df = create_small_df(
        spark,
        {"file_id": "bigint", "body": "string"},
        [(1, "\ufeff\n,,,\nA,d,i1,1\n,,,\nB,d,i2,2")],
    )
    assert_rows(
        parse_catalog_csv(files_df, SHOW),
        [(1, 1, "A", "d", "i1", 1, None), (1, 2, "B", "d", "i2", 2, None)],
    )


def test_converted_records_keep_blank_lines_and_a_leading_byte_order_mark(
    staging, namespace, tmp_path
):
    content = make_workbook(
        [["\ufeffonly"], [None, "beyond the header"], ["last"], [None, "again"]]
    )
    assert_rows(
        convert_and_read_records(staging, namespace, tmp_path, content),
        [(0, "\ufeffonly"), (1, ""), (2, "last"), (3, "")],
    )


def test_gaps_between_cells_become_empty_fields(staging, namespace, tmp_path):
    header = [None, "a", None, "DATA_VENDA", "z"]
    content = make_workbook(
        [header, [1, None, None, 42737], [None, None, "x,", None, 42737, 9]]
    )
    expected = [",a,,DATA_VENDA,z", "1,,,2017-01-02,", ',,"x,",,42737']
    assert_rows(
        convert_and_read_records(staging, namespace, tmp_path, content),
        enumerate(expected),
    )


def test_cells_beyond_excel_limits_load_and_invalid_rows_are_quarantined(
    spark, namespace
):
    content = make_workbook(
        [HEADER, [1, "a", 2, "b", None, "many"], [1, "a", 2, "b", None, 3, "note"]]
    )
    out_of_range_content = replace_workbook_xml(
        content,
        {
            '<row r="3">': '<row r="1048577">',
            'r="G3"': 'r="ZZZZZZZ3"',
            'r="F': 'r="XFE',
        },
    )
    valid_df = salvage_rows(
        namespace,
        create_small_df(
            spark,
            {"file_id": "bigint", "file_bytes": "binary"},
            [(7, out_of_range_content)],
        ),
    )
    assert_rows(valid_df, [(7, 1_048_577, 1, "a", 2, "b", None, 3)])
    assert_rows(
        namespace.read("bad_workbook_rows"),
        [(7, 2, "misfit qtd_venda", "1", "a", "2", "b", None, "many")],
    )


def test_ingests_only_new_and_modified_files(staging, tmp_path):
    def write_and_ingest(name, text, mtime):
        path = tmp_path / "drop here" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(text)
        os.utime(path, (mtime, mtime))
        return staging.take_in(str(tmp_path / "drop here"))

    assert write_and_ingest("sales/Vendas 2017 (2).CSV", "first", 86_400) == 1
    assert write_and_ingest("notes.txt", "no CSV file", 86_400) == 0
    assert write_and_ingest("sales/Vendas 2017 (2).CSV", "corrected", 2 * 86_400) == 1
    assert_rows(
        staging.read().select("object_path", "landed_at", "body"),
        [
            ("sales/Vendas 2017 (2).CSV", datetime(1970, 1, 2), "first"),
            ("sales/Vendas 2017 (2).CSV", datetime(1970, 1, 3), "corrected"),
        ],
    )


def test_multi_chunk_workbook_round_trips_through_csv(
    spark, staging, namespace, tmp_path
):
    rows = [
        [n, f'brand "{n}",\r\n', n % 7, " line ", 42737, n % 3 or None]
        for n in range(2 * ROWS_PER_CHUNK + 1)
    ]
    uploads = [
        (1, "large.xlsx", JANUARY, make_workbook([HEADER, *rows])),
        (2, "text.xlsx", JANUARY, b"no workbook"),
    ]
    landing_zone = Landing(spark, str(tmp_path / "landing"), WORKBOOKS)
    landing_zone.put(
        create_small_df(spark, INPUT_TABLE_SCHEMAS["workbook_files"], uploads)
    )
    for _ in range(2):
        convert_workbooks(landing_zone, staging, namespace)
    assert_rows(staging.receipts().select("object_path"), [("large.csv",)])
    assert_rows(namespace.read("unopened_workbooks").select("file_id"), [(2,)])
    expected = [(1, *row[:4], date(2017, 1, 2), row[5]) for row in rows]
    assert_rows(append_sales_csv(namespace, staging).read(), expected)


def test_megabyte_csv_field_is_not_truncated(spark):
    text = 'say "hi",\r\n🌿' * 80_000
    body = 'header\nname,"' + text.replace('"', '""') + '",id,3\n'
    records_df = parse_catalog_csv(
        create_small_df(spark, {"file_id": "bigint", "body": "string"}, [(1, body)]),
        SHOW,
    )
    assert_rows(records_df, [(1, 1, "name", text, "id", 3, None)])


@pytest.mark.parametrize("addresses", [True, False])
def test_all_cell_types_are_read_as_text(addresses):
    phonetic_cell = Cell("inlineStr", "<is><t>name</t><rPh><t>hint</t></rPh></is>")
    escaped = "a_x000D_b_x2013__xD83C__xDF3F__x005F_x0041__xD800_"
    cells = [
        escaped,
        None,
        inline(" in "),
        rich("rich"),
        phonetic_cell,
        1.5,
        make_formula_cell(2),
        Cell("b", "<v>1</v>"),
    ]
    (row,) = read_first_sheet(make_workbook([[], cells], addresses=addresses)).rows
    assert row.sheet_row == 2
    assert row.cells == [
        "a\rb–🌿_x0041_\ufffd",
        " in ",
        "rich",
        "name",
        "1.5",
        "2",
        "TRUE",
    ]
    assert row.columns == [0, *range(2, 8)]
    assert [
        column
        for column, is_number in zip(row.columns, row.is_number, strict=True)
        if is_number
    ] == [5, 6]


def test_corrupt_workbook_raises_or_returns_original_rows():
    def try_read_rows(content):
        try:
            return list(read_first_sheet(content).rows)
        except CORRUPT_WORKBOOK_ERRORS:
            return None

    # Simulate corruption by truncating at every length and flipping one bit in each byte in turn.
    original = make_workbook([HEADER, [1, "a", 2, "b", 42737, 3]])
    assert all(
        try_read_rows(original[:length]) is None for length in range(len(original))
    )
    for position, byte in enumerate(original):
        corrupted = (
            original[:position] + bytes([byte ^ 0x04]) + original[position + 1 :]
        )
        assert try_read_rows(corrupted) in (None, try_read_rows(original))
