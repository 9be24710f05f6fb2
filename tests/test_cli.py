"""End-to-end CLI tests that load local files and mock API responses into tables."""

import shutil
from datetime import date
from functools import partial

import pytest

from shelfcast import commands
from shelfcast.cli import main
from shelfcast.session import unique_name
from shelfcast.sources.datasets import read_table
from shelfcast.sources.service import CatalogService
from tests.support.service import BASE_URL, GOOD_TOKEN, transport
from tests.support.tables import assert_rows, write_tables
from tests.support.workbooks import HEADER, make_workbook


@pytest.fixture
def zone():
    return unique_name("zone")


@pytest.fixture
def run(spark, tmp_path, zone):
    """Return a CLI runner that turns each keyword argument into an option with a path under ``tmp_path``."""
    (tmp_path / "jobs.toml").write_text(f"""
        [sales]
        landing_folder = "{tmp_path}/landing"
        warehouse_folder = "{tmp_path}"
        processing_namespace = "{zone}"
        refined_namespace = "{zone}_refined"
        [catalog]
        landing_folder = "{tmp_path}/replies"
        warehouse_folder = "{tmp_path}"
        namespace = "{zone}"
        phrase = "Episode c"
        [service]
        base_url = "{BASE_URL}"
    """)
    (tmp_path / "drop").mkdir()
    for name, line_id, brand_id in [
        ("Vendas 2017 (2).xlsx", 1, 11),
        ("Vendas_2018.xlsx", 11, 1),
    ]:
        (tmp_path / "drop" / name).write_bytes(
            make_workbook(
                [HEADER, [brand_id, "Flor", line_id, "Solar", 42737, line_id]]
            )
        )

    def run_command(*args, **path_options):
        return main(
            [
                *args,
                *(
                    f"--{option}={tmp_path / path}"
                    for option, path in path_options.items()
                ),
            ],
            spark,
        )

    return run_command


def test_sales_job_aggregates_workbooks_and_rejected_merge_sets_exit_code(
    spark, run, zone, tmp_path
):
    run("land", "workbooks", source="drop", landing="landing")
    assert (
        run(
            "sales-job",
            "--expect",
            "Vendas 2017 (2).xlsx",
            "Vendas_2018.xlsx",
            settings="jobs.toml",
        )
        == 0
    )
    assert_rows(spark.table(f"{zone}_refined.month_totals"), [(12017, 12, 1, 2017)])
    assert (
        run("call", "month", "line_brand", settings="jobs.toml")
        == commands.MERGE_REFUSED
    )
    run("query", "rollup_key_audit", data=zone, out="audit")
    assert_rows(
        spark.read.parquet(str(tmp_path / "audit")),
        [("line_brand", "111", "collision", 2, 2)],
    )


def test_csv_and_streaming_workbook_loads_produce_same_rows(spark, run, tmp_path):
    run("land", "workbooks", source="drop", landing="landing")
    run("convert", landing="landing", staging="staging", tables="tables")
    for _ in range(2):
        run("load-csv", "sales", staging="staging", tables="tables")
    run("stream", "workbooks", "--max-files", "1", source="landing", tables="tables")
    for name in ("staged_sales", "streamed_sales"):
        loaded_df = read_table(spark, str(tmp_path / "tables"), name).select(
            "data_venda", "qtd_venda"
        )
        assert_rows(loaded_df, [(date(2017, 1, 2), 1), (date(2017, 1, 2), 11)])


@pytest.mark.parametrize(
    ("stream", "source", "table"),
    [
        ("rollups", "sales_fact", "month_totals"),
        ("daily-totals", "sales_fact", "daily_totals"),
        ("phrase", "episode_loads", "phrase_versions"),
        ("new-episodes", "episode_loads", "episode_feed"),
    ],
)
def test_parquet_streams_populate_target_tables(
    spark, run, awkward_dir, tmp_path, stream, source, table
):
    (tmp_path / "feed").mkdir()
    shutil.copy(f"{awkward_dir}/{source}.parquet", tmp_path / "feed")
    assert run("stream", stream, source="feed", tables="tables") == 0
    assert not read_table(spark, str(tmp_path / "tables"), table).isEmpty()


def test_delivery_gate_releases_only_complete_deliveries(spark, run, tmp_path):
    write_tables(
        tmp_path,
        expected_files=[
            (1, "2018", "Vendas_2018.xlsx"),
            (2, "2019", "Vendas_2019.xlsx"),
        ],
    )
    run("land", "workbooks", source="drop", landing="landing")
    run(
        "stream",
        "delivery-gate",
        source="landing",
        tables="tables",
        **{"expected-files": "expected_files.parquet"},
    )
    assert_rows(
        read_table(spark, str(tmp_path / "tables"), "released_deliveries"), [(1, 0)]
    )


def test_deliveries_stream_aggregates_only_complete_deliveries(spark, run, tmp_path):
    write_tables(
        tmp_path,
        expected_files=[
            (1, "2018", "Vendas_2018.xlsx"),
            (2, "2019", "Vendas_2019.xlsx"),
        ],
    )
    run("land", "workbooks", source="drop", landing="landing")
    run(
        "stream",
        "deliveries",
        source="landing",
        tables="tables",
        **{"expected-files": "expected_files.parquet"},
    )
    assert_rows(
        read_table(spark, str(tmp_path / "tables"), "month_totals"),
        [(12017, 11, 1, 2017)],
    )


def test_fetches_search_results_tracks_crawl_progress_and_loads_catalog(
    spark, run, zone, tmp_path, monkeypatch
):
    monkeypatch.setenv(commands.TOKEN_VARIABLE, GOOD_TOKEN)
    monkeypatch.setattr(
        commands, "CatalogService", partial(CatalogService, transport=transport())
    )
    run("fetch", "--search", "data & café", "--crawl-id", "1", settings="jobs.toml")
    run("stream", "crawls", source="replies", tables="watch")
    progress_df = read_table(spark, str(tmp_path / "watch"), "crawl_progress")
    assert_rows(
        progress_df.selectExpr("show_id", "completed_at IS NOT NULL"),
        [("long", True), ("loop", False)],
    )
    assert run("catalog-job", settings="jobs.toml") == 0
    for table, ids in {
        "shows": ["long", "loop"],
        "episodes": "abcd",
        "phrase_episodes": "c",
    }.items():
        assert_rows(spark.table(f"{zone}.{table}").select("id"), zip(ids))


def test_missing_settings_token_or_table_exits_with_error_message(
    run, monkeypatch, capsys
):
    monkeypatch.delenv(commands.TOKEN_VARIABLE, raising=False)
    with pytest.raises(SystemExit):
        run("fetch", "--crawl-id", "1", settings="jobs.toml")
    assert commands.TOKEN_VARIABLE in capsys.readouterr().err
    with pytest.raises(SystemExit):
        run("catalog-job", settings="absent.toml")
    assert "cannot use [catalog]" in capsys.readouterr().err
    with pytest.raises(SystemExit):
        run("call", "month", settings="jobs.toml")
    assert "there is no table" in capsys.readouterr().err


def test_query_rejects_table_with_missing_column(
    spark, run, awkward_dir, tmp_path, capsys
):
    sales_df = read_table(spark, awkward_dir, "sales_fact").withColumnRenamed(
        "qtd_venda", "quantity"
    )
    sales_df.write.parquet(str(tmp_path / "data" / "sales_fact.parquet"))
    with pytest.raises(SystemExit):
        run("query", "sales_by_month", data="data")
    assert "lacks the columns qtd_venda" in capsys.readouterr().err


def test_help_lists_every_query(run, capsys):
    with pytest.raises(SystemExit):
        run("query", "--help")
    assert set(capsys.readouterr().out.split()) >= commands.named_queries().keys()
