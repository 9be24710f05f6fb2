"""Tests that a Python task's peak memory does not grow with the number of files it processes."""

import tracemalloc
from datetime import datetime

import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from shelfcast.plans.catalog_job import CatalogJob, CatalogSettings
from shelfcast.schemas import INPUT_TABLE_SCHEMAS
from shelfcast.session import create_small_df
from shelfcast.sources import landing, workbooks
from shelfcast.sources.landing import EPISODE_PAGES, WORKBOOKS, Landing
from tests.support.tables import assert_rows
from tests.support.workbooks import HEADER, make_workbook

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
MB = 1 << 20
FILES, FILE_BYTES = 256, MB // 4


@pytest.fixture(autouse=True)
def no_batch_size_chosen(spark, spark_settings):
    spark_settings({BATCH_BYTES_SETTING: str(MB)})
    spark.conf.unset(BATCH_BYTES_SETTING)


@pytest.fixture
def watch(monkeypatch, tmp_path):
    """Trace a task generator's memory. ``watch(module, name)`` returns a getter for peak Python bytes in any task."""

    def trace_memory(module, name):
        original_func = getattr(module, name)
        log_path = tmp_path / f"{name}.peaks"

        def wrapper(*args):
            tracemalloc.start()
            try:
                yield from original_func(*args)
                with log_path.open("a") as log_file:
                    print(tracemalloc.get_traced_memory()[1], file=log_file)
            finally:
                tracemalloc.stop()

        monkeypatch.setattr(module, name, wrapper)
        return lambda: max(map(int, log_path.read_text().split()))

    return trace_memory


@pytest.fixture
def uploads(spark):
    """Return 64 MB of synthetic uploads in a single partition. The payloads are not valid workbooks."""
    return spark.range(FILES, numPartitions=1).selectExpr(
        "id AS file_id",
        "concat(id, '.xlsx') AS object_path",
        "TIMESTAMP_NTZ '2020-01-31' AS landed_at",
        f"binary(concat(id, repeat('x', {FILE_BYTES}))) AS file_bytes",
    )


def test_landing_workbooks_uses_bounded_memory(spark, tmp_path, watch, uploads):
    peak_bytes = watch(landing, "_write_files")
    zone = Landing(spark, str(tmp_path / "landing"), WORKBOOKS)
    zone.put(uploads)
    assert FILE_BYTES < peak_bytes() < 16 * MB
    digest_exprs = ["file_id", "md5(file_bytes)"]
    assert (
        sorted(zone.read().selectExpr(*digest_exprs).collect())
        == uploads.selectExpr(*digest_exprs).collect()
    )


def test_unzipping_workbooks_uses_bounded_memory(watch, uploads):
    peak_bytes = watch(workbooks, "_unpack")
    assert [
        chunk.file_id for chunk in workbooks.read_sheet_chunks(uploads).collect()
    ] == list(range(FILES))
    assert FILE_BYTES < peak_bytes() < 16 * MB


def test_landed_workbook_is_read_and_unzipped_in_same_worker(
    spark, tmp_path, monkeypatch, capsys
):
    content = make_workbook([HEADER, [1, "a", 2, "b", None, 3]])
    monkeypatch.setattr(landing, "MAX_VALUE_BYTES", len(content))
    files = [
        (n, f"{n}.xlsx", datetime(2020, 1, 31), body)
        for n, body in enumerate([content, b"", content + b" "])
    ]
    zone = Landing(spark, str(tmp_path / "landing"), WORKBOOKS)
    zone.put(create_small_df(spark, INPUT_TABLE_SCHEMAS["workbook_files"], files))
    records_df = workbooks.parse_workbook_records(zone.receipts(), zone).select(
        "file_id", "qtd_venda", "problem"
    )
    records_df.explain()
    plan = capsys.readouterr().out
    assert plan.count("MapInArrow") == 1 and "file_bytes" not in plan
    assert_rows(
        records_df, [(0, 3, None), (1, None, "cannot_open"), (2, None, "cannot_open")]
    )


def test_unpack_yields_small_arrow_batches_for_large_sheets(spark):
    content = make_workbook([HEADER, *([n, "x" * 16_384] for n in range(64))])
    empty_df = create_small_df(spark, {"file_id": "bigint", "file_bytes": "binary"}, [])
    files = ({"file_id": file_id, "file_bytes": content} for file_id in range(40))
    batches = list(
        workbooks._unpack(
            to_arrow_schema(workbooks.read_sheet_chunks(empty_df).schema), files
        )
    )
    assert [len(rows) for batch in batches for rows in batch["rows"]] == [64] * 40
    assert max(batch.nbytes for batch in batches) < 6 * MB


def test_landing_page_with_emoji_preserves_content_with_bounded_memory(
    spark, tmp_path, watch
):
    # Synthetic episode page.
    body = '{"items": [], "note": "🌿' + "x" * 4 * MB + '"}'
    page = (1, 1, "show", "https://podcasts.example/1", datetime(2020, 1, 31), body)
    peak_bytes = watch(landing, "_write_files")
    zone = Landing(spark, str(tmp_path / "pages"), EPISODE_PAGES)
    zone.put(create_small_df(spark, INPUT_TABLE_SCHEMAS["episode_pages"], [page]))
    assert len(body) < peak_bytes() < 3 * len(body)
    assert (tmp_path / "pages/files/2020-01/1.json").read_bytes() == body.encode()
    assert_rows(zone.receipts().select("byte_count"), [(len(body.encode()),)])


def test_load_shows_loads_all_search_responses_with_bounded_memory(
    spark, tmp_path, watch
):
    # Synthetic search responses.
    response_template = (
        '{"shows": {"items": [{"id": "show %d", "name": "🌿"}]}, "note": "%s"}'
    )
    responses_df = spark.range(FILES, numPartitions=1).selectExpr(
        "id AS reply_id",
        "string(id) AS search_text",
        "TIMESTAMP_NTZ '2020-01-31' AS fetched_at",
        f"format_string('{response_template}', id, repeat('x', {FILE_BYTES // 2})) AS body",
    )
    peak_bytes = watch(landing, "_in_batches")
    job = CatalogJob(
        spark,
        CatalogSettings(
            str(tmp_path / "landing"), str(tmp_path / "warehouse"), "long_replies"
        ),
    )
    job.landing.searches.put(responses_df)
    shows_df = (
        job.load_shows().read().select("search_text", "result_rank", "id", "name")
    )
    assert_rows(shows_df, [(str(n), 1, f"show {n}", "🌿") for n in range(FILES)])
    assert FILE_BYTES < peak_bytes() < 16 * MB
