"""Tests that streaming output matches a single uninterrupted batch, regardless of batch boundaries or failures."""

import os
from collections.abc import Callable
from datetime import datetime
from itertools import count
from typing import NamedTuple

import pytest
from pyspark.errors import StreamingQueryException

from shelfcast.functions.keys import hash_bucket
from shelfcast.schemas import INPUT_TABLE_SCHEMAS
from shelfcast.session import create_small_df
from shelfcast.sources.appends import AppendTable
from shelfcast.sources.datasets import read_table
from shelfcast.sources.folders import Folder
from shelfcast.sources.namespaces import Namespace
from shelfcast.streaming.catalog import CrawlStream, NewEpisodeStream, PhraseStream
from shelfcast.streaming.jobs import read_parquet_stream
from shelfcast.streaming.sales import DailyTotalsStream, RollupStream
from shelfcast.streaming.uploads import DeliveryGateStream, WorkbookStream
from tests.support.awkward import PHRASE
from tests.support.plain_files import validate_uploads
from tests.support.service import page
from tests.support.tables import assert_rows, collect_rows, stop, table_rows

MONDAY = datetime(2020, 1, 6)


class StreamCase(NamedTuple):
    """A streaming job with its source table, output DataFrames and any static input tables."""

    job: type
    source: str
    results: Callable
    standing: tuple[str, ...] = ()


CASES = [
    StreamCase(
        RollupStream, "sales_fact", lambda job: [job.stacked(), job.rejected.read()]
    ),
    StreamCase(
        DailyTotalsStream, "sales_fact", lambda job: [job.days(), job.undated.read()]
    ),
    StreamCase(
        WorkbookStream,
        "workbook_files",
        lambda job: [job.sales.read(), job.unsound.read()],
    ),
    StreamCase(
        PhraseStream,
        "episode_loads",
        lambda job: [job.episodes(), job.without_id.read()],
    ),
    StreamCase(
        NewEpisodeStream,
        "episode_loads",
        lambda job: [job.register(), job.feed.read().select("id")],
    ),
    StreamCase(CrawlStream, "episode_pages", lambda job: [job.progress()]),
    StreamCase(
        DeliveryGateStream,
        "workbook_files",
        lambda job: [job.status(), job.releases.read().select("delivery_id")],
        standing=("expected_files",),
    ),
]


def stop_after_the_batch(patch, job):
    """Inject a failure after the batch is written to all tables but before Spark commits it to the checkpoint."""
    original_apply = job.apply

    def apply_then_fail(batch_df, batch_id):
        original_apply(batch_df, batch_id)
        raise InterruptedError

    patch.setattr(job, "apply", apply_then_fail)


def stop_between_tables(patch, job):
    """Inject a failure after the first table commits the batch, or before any commit for a single-table job."""
    original_write_new = Folder.write_new
    write_counter = count(1 if isinstance(job, CrawlStream) else 0)

    def write_or_fail(folder, name, text):
        if next(write_counter):
            raise InterruptedError
        original_write_new(folder, name, text)

    patch.setattr(Folder, "write_new", write_or_fail)


@pytest.mark.parametrize("case", CASES, ids=lambda case: case.job.name)
def test_output_after_failures_and_replays_matches_uninterrupted_run(
    spark, awkward_dir, tmp_path, monkeypatch, case
):
    source_df = read_table(spark, awkward_dir, case.source)
    input_dir = str(tmp_path / "feed")

    def create_job(dir_name):
        static_dfs = (read_table(spark, awkward_dir, name) for name in case.standing)
        return case.job(Namespace(spark, str(tmp_path / dir_name)), *static_dfs)

    def run_job(job):
        job.catch_up(
            read_parquet_stream(spark, input_dir, INPUT_TABLE_SCHEMAS[case.source])
        )
        return job

    for batch_id, inject_failure in enumerate(
        [stop_after_the_batch, stop_between_tables]
    ):
        source_df.filter(hash_bucket(source_df.columns, 2) == batch_id).write.parquet(
            f"{input_dir}/wave_{batch_id}"
        )
        job = create_job("broken")
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="InterruptedError"
        ):
            inject_failure(patch, job)
            run_job(job)
        resumed = run_job(create_job("broken"))

    for actual_df, expected_df in zip(
        case.results(resumed),
        case.results(run_job(create_job("unbroken"))),
        strict=True,
    ):
        expected = collect_rows(expected_df)
        assert expected
        assert_rows(actual_df, expected)


def test_stream_processes_files_with_old_modification_time(
    spark, namespace, awkward_dir, tmp_path
):
    sales_df = read_table(spark, awkward_dir, "sales_fact")
    input_dir = tmp_path / "feed"
    job = DailyTotalsStream(namespace)
    for batch_name, file_times in (
        ("recent", None),
        ("moved_in_from_an_archive", (86_400, 86_400)),
    ):
        sales_df.write.parquet(str(input_dir / batch_name))
        for file in (input_dir / batch_name).iterdir():
            os.utime(file, file_times)
        job.catch_up(
            read_parquet_stream(
                spark, str(input_dir), INPUT_TABLE_SCHEMAS["sales_fact"]
            )
        )
    assert (
        job.undated.read().count() == 2 * sales_df.filter("data_venda IS NULL").count()
    )


def test_quarantine_tables_contain_exactly_the_invalid_rows(
    spark, namespace, awkward_dir
):
    sources = {
        WorkbookStream: "workbook_files",
        DailyTotalsStream: "sales_fact",
        PhraseStream: "episode_loads",
    }
    for job_cls, source in sources.items():
        job_cls(namespace).apply(read_table(spark, awkward_dir, source), 0)
    invalid_uploads = [
        [upload["file_id"]]
        for upload, _, errors in validate_uploads(awkward_dir)
        if errors
    ]
    undated_sales = [
        row.values()
        for row in table_rows(awkward_dir, "sales_fact")
        if row["data_venda"] is None
    ]
    episode_loads = table_rows(awkward_dir, "episode_loads")
    null_id_rows = [
        row.values()
        for row in episode_loads
        if row["id"] is None and PHRASE in (row["name"] or "")
    ]
    assert invalid_uploads and undated_sales and null_id_rows
    assert_rows(namespace.read("unsound_uploads").select("file_id"), invalid_uploads)
    assert_rows(namespace.read("undated_sales"), undated_sales)
    assert_rows(namespace.read("phrase_rows_without_id"), null_id_rows)


def test_groups_with_non_numeric_ids_are_aggregated_separately(spark, namespace):
    sale = (1, "a.xlsx", MONDAY, -2, "brand", 1, "line", None, 4)
    for batch_id in range(2):
        RollupStream(namespace).apply(
            create_small_df(spark, INPUT_TABLE_SCHEMAS["sales_fact"], [sale]), batch_id
        )
    assert_rows(
        namespace.read("rejected_groups"),
        [("line_brand", "1-2", 1, "line", -2, "brand", None, None, 8)],
    )


PHRASE_EPISODE_DETAILS = (PHRASE, *[None] * 6)
UNIQUE_KEY_CASES = {
    "phrase_versions": (
        PhraseStream,
        "episode_loads",
        lambda n, key: (n, n, "s", MONDAY, f"{key}", *PHRASE_EPISODE_DETAILS),
    ),
    "crawl_progress": (
        CrawlStream,
        "episode_pages",
        lambda n, key: (n, key, "s", "?offset=0", MONDAY, page("a")),
    ),
    "delivery_statuses": (
        DeliveryGateStream,
        "workbook_files",
        lambda n, key: (n, f"{key}", MONDAY, b""),
    ),
}


@pytest.mark.parametrize("table_name", UNIQUE_KEY_CASES)
def test_small_batch_does_not_read_or_rewrite_existing_data(
    spark, namespace, tmp_path, monkeypatch, table_name
):
    job_cls, source, make_row = UNIQUE_KEY_CASES[table_name]
    manifest_df = create_small_df(
        spark,
        INPUT_TABLE_SCHEMAS["expected_files"],
        [(key, "x", f"{key}") for key in range(500)],
    )
    job = (
        job_cls(namespace, manifest_df)
        if job_cls is DeliveryGateStream
        else job_cls(namespace)
    )

    def run_batch(batch_id, num_keys):
        df = create_small_df(
            spark,
            INPUT_TABLE_SCHEMAS[source],
            [make_row(batch_id * 1_000 + key, key) for key in range(num_keys)],
        )
        df.write.parquet(str(tmp_path / f"feed/{batch_id}"))
        job.catch_up(
            read_parquet_stream(
                spark, str(tmp_path / "feed"), INPUT_TABLE_SCHEMAS[source]
            )
        )

    run_batch(0, num_keys=500)
    with monkeypatch.context() as patch:
        patch.setattr(AppendTable, "_read", stop)
        patch.setattr(AppendTable, "_numbered", stop)
        run_batch(1, num_keys=12)
    paths = AppendTable.open(spark, namespace.folder / table_name).paths()
    assert [spark.read.parquet(path).count() for path in paths] == [500, 12]
