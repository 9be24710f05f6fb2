"""Tests for the sales jobs across multiple runs: deferred loads, error reporting, recovery and idempotency."""

from dataclasses import replace
from datetime import date, datetime

import pytest
from pyspark.errors import StreamingQueryException

from shelfcast.operators.rollups import (
    BRAND_MONTH,
    LINE_BRAND,
    MONTH,
    STACKED_SCHEMA,
    group_sales,
)
from shelfcast.plans import sales_job, sales_upkeep, totals_upkeep
from shelfcast.plans.csv_staging import append_sales_csv
from shelfcast.plans.pair_totals import PAIR_TOTALS_SCHEMA, merge_by_pair
from shelfcast.plans.sales_job import SalesJob, SalesSettings
from shelfcast.plans.totals import (
    TotalsMismatchError,
    TotalsTables,
    require_equal_grand_totals,
)
from shelfcast.plans.workbook_loads import WorkbookLoader
from shelfcast.schemas import (
    BRAND_MONTH_TOTALS_SCHEMA,
    EXPECTED_FILES_SCHEMA,
    INPUT_TABLE_SCHEMAS,
    SALES_FACT_SCHEMA,
)
from shelfcast.session import create_small_df, unique_name
from shelfcast.sources.landing import CSV_FILES, WORKBOOKS, Landing
from shelfcast.sources.namespaces import Namespace
from shelfcast.sources.tables import MissingTableError, Table
from shelfcast.streaming.deliveries import DeliveryStream
from tests.support.tables import (
    assert_rows,
    get_unchanged_partitions,
    list_pointer_files,
    stop,
)
from tests.support.workbooks import HEADER, make_workbook

JANUARY_2017_SERIAL = 42737


def uploads(spark, *specs):
    """Build a DataFrame with a single-sale workbook for each (file_id, object_path, landing day, quantity) tuple."""
    rows = [
        (
            file_id,
            path,
            datetime(2020, 1, day),
            make_workbook(
                [HEADER, [1, "Flor", 2, "Solar", JANUARY_2017_SERIAL, quantity]]
            ),
        )
        for file_id, path, day, quantity in specs
    ]
    return create_small_df(spark, INPUT_TABLE_SCHEMAS["workbook_files"], rows)


def sales(spark, *specs):
    """Build a DataFrame with one sale for each (id_linha, id_marca, year, quantity) tuple."""
    rows = [
        (
            1,
            "a.xlsx",
            datetime(2020, 1, 1),
            brand,
            "Flor",
            line,
            "Solar",
            year and date(year, 1, 5),
            quantity,
        )
        for line, brand, year, quantity in specs
    ]
    return create_small_df(spark, SALES_FACT_SCHEMA, rows)


@pytest.fixture
def settings(tmp_path):
    dirs = str(tmp_path / "landing"), str(tmp_path / "warehouse")
    return SalesSettings(
        *dirs,
        unique_name("raw"),
        unique_name("refined"),
        totals_tables={"month": "monthly"},
    )


def test_delivery_loads_once_after_all_workbooks_arrive(spark, settings):
    manifest_df = create_small_df(
        spark,
        EXPECTED_FILES_SCHEMA,
        [(1, "x", "a"), (1, "y", "b"), (2, "x", "c"), (2, "y", "d")],
    )

    def run_and_get_units(job):
        job.run(manifest_df)
        return spark.table(f"{settings.refined_namespace}.monthly").first().qtd_venda

    job = SalesJob(spark, settings)
    job.landing.put(
        uploads(
            spark, (1, "a", 1, 9), (2, "a", 2, 1), (3, "b", 1, "many"), (4, "c", 1, 100)
        )
    )
    assert run_and_get_units(job) == 1
    assert_rows(
        job.processing.read("held_deliveries").select("delivery_id", "landed_paths"),
        [(2, 1)],
    )
    assert_rows(
        job.processing.read("unsound_workbooks"), [(3, "b", 1, "misfit qtd_venda")]
    )

    job.landing.put(uploads(spark, (5, "b", 3, 10), (6, "d", 3, 1000)))
    assert run_and_get_units(job) == 1111
    assert_rows(job.processing.read("held_deliveries"), [])
    assert run_and_get_units(SalesJob(spark, settings)) == 1111
    assert (
        run_and_get_units(SalesJob(spark, replace(settings, reload_paths=True))) == 2222
    )


def test_sales_are_aggregated_once_when_job_fails_before_merge(
    spark, settings, monkeypatch
):
    job = SalesJob(spark, settings)
    job.landing.put(uploads(spark, (1, "a", 1, 5)))
    monkeypatch.setattr(job.totals, "merge_fresh", stop)
    with pytest.raises(InterruptedError):
        job.run(create_small_df(spark, EXPECTED_FILES_SCHEMA, [(1, "x", "a")]))

    def group_sales_spy(df, **kwargs):
        row_counts.append(df.count())
        return group_sales(df, **kwargs)

    row_counts = []
    monkeypatch.setattr(sales_job, "group_sales", group_sales_spy)
    SalesJob(spark, settings).call(["month"])
    assert row_counts == [0]
    assert_rows(job.refined.read("monthly"), [(12017, 5, 1, 2017)])


def test_corrected_workbook_is_reported_but_applied_only_when_enabled(spark, settings):
    manifest_df = create_small_df(spark, EXPECTED_FILES_SCHEMA, [(1, "x", "a")])
    job = SalesJob(spark, settings)
    for upload in ((1, "a", 1, 5), (2, "a", 2, 50)):
        job.landing.put(uploads(spark, upload))
        job.run(manifest_df)
    assert_rows(job.refined.read("monthly"), [(12017, 5, 1, 2017)])
    assert_rows(
        job.processing.read("corrected_workbooks").select("file_id", "status"),
        [(2, "ignored")],
    )

    SalesJob(spark, replace(settings, replace_corrected=True)).run(manifest_df)
    assert_rows(job.refined.read("monthly"), [(12017, 50, 1, 2017)])
    assert_rows(
        job.processing.read("corrected_workbooks").select("file_id", "status"),
        [(2, "applied")],
    )
    assert_rows(
        spark.table(f"{settings.processing_namespace}.sales_fact").select("load_id"),
        [(2,)],
    )


def test_corrections_survive_failure_keep_other_appends_and_drop_empty_groups(
    spark, settings, tmp_path, monkeypatch
):
    job = SalesJob(spark, replace(settings, replace_corrected=True))
    for upload in ((1, "a", 1, 5), (2, "b", 1, None)):
        job.landing.put(uploads(spark, upload))
        job.run()
    other_files = set(
        job.processing.read("sales_fact")
        .filter("load_id = 2")
        .select("_metadata.file_path")
        .collect()
    )

    job.landing.put(
        uploads(spark, (3, "a", 2, 7), (4, "a", 3, 50), (5, "a", 4, "many"))
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Namespace, "report", stop)
        job.run()
    assert_rows(job.processing.read("sales_fact").select("load_id"), [(2,), (4,)])
    job.run()
    assert_rows(job.refined.read("monthly"), [(12017, 50, 1, 2017)])
    statuses = [(3, "superseded"), (4, "applied"), (5, "refused")]
    assert_rows(
        job.processing.read("corrected_workbooks").select("file_id", "status"), statuses
    )
    assert other_files <= set(
        job.processing.read("sales_fact").select("_metadata.file_path").collect()
    )
    pointer_files = list_pointer_files(tmp_path)
    job.run()
    assert list_pointer_files(tmp_path) == pointer_files

    for file_id, path, expected_totals in (
        (6, "a", [(12017, None, 1, 2017)]),
        (7, "b", []),
    ):
        header_only = (file_id, path, datetime(2020, 1, 9), make_workbook([HEADER]))
        job.landing.put(
            create_small_df(spark, INPUT_TABLE_SCHEMAS["workbook_files"], [header_only])
        )
        job.run()
        assert_rows(job.refined.read("monthly"), expected_totals)


def test_delivery_stream_loads_each_released_path_once_across_restarts(
    spark, namespace, tmp_path, monkeypatch
):
    delivery_paths = [
        (1, "a"),
        (1, "shared"),
        (2, "shared"),
        (2, "b"),
        (2, "bad"),
        (3, "c"),
        (3, "never"),
    ]
    manifest_df = create_small_df(
        spark,
        EXPECTED_FILES_SCHEMA,
        [(key, path, path) for key, path in delivery_paths],
    )
    landing = Landing(spark, str(tmp_path / "landing"), WORKBOOKS)

    def upload_and_create_job(*specs):
        if specs:
            landing.put(uploads(spark, *specs))
        return DeliveryStream(namespace, manifest_df, landing)

    first_delivery = [
        (1, "a", 1, 9),
        (2, "a", 2, 1),
        (3, "shared", 3, 10),
        (4, "a", 4, 9),
    ]
    upload_and_create_job(*first_delivery, (5, "c", 4, 9), (6, "b", 4, 9)).catch_up()
    assert_rows(namespace.read("month_totals"), [(12017, 11, 1, 2017)])
    failing_job = upload_and_create_job(
        (7, "b", 5, 100), (8, "bad", 6, "many"), (9, "bad", 7, 9)
    )
    monkeypatch.setattr(failing_job.totals, "apply", stop)
    with pytest.raises(StreamingQueryException, match="InterruptedError"):
        failing_job.catch_up()
    assert_rows(namespace.read("sales_fact").select("load_id"), [(2,), (3,), (7,)])

    upload_and_create_job().catch_up()
    pointer_files = list_pointer_files(tmp_path)
    upload_and_create_job().catch_up()
    assert list_pointer_files(tmp_path) == pointer_files
    assert_rows(namespace.read("sales_fact").select("load_id"), [(2,), (3,), (7,)])
    assert_rows(namespace.read("month_totals"), [(12017, 111, 1, 2017)])
    assert_rows(namespace.read("released_deliveries"), [(1, 0), (2, 1)])
    assert_rows(
        namespace.read("waiting_deliveries").select("delivery_id", "landed_paths"),
        [(3, 1)],
    )
    assert_rows(
        namespace.read("unsound_workbooks"), [(8, 1, "misfit qtd_venda", "bad")]
    )
    assert_rows(
        namespace.read("late_uploads").selectExpr("file_id", "day(released_at)"),
        [(4, 3), (9, 6)],
    )


def test_conflicting_rows_are_quarantined(spark, namespace):
    totals = TotalsTables(namespace)
    totals.merge(sales(spark, (1, 11, 2017, 1)), [LINE_BRAND])
    totals.merge_holding_conflicts(
        sales(spark, (1, 11, 2017, 4), (11, 1, 2017, 2), (5, 5, 2017, 8)), LINE_BRAND
    )
    assert_rows(
        namespace.read("line_brand_totals_held_rows").select("id", "qtd_venda"),
        [(111, 4), (111, 2)],
    )
    assert_rows(
        totals.table(LINE_BRAND).read().select("id", "qtd_venda"), [(111, 1), (55, 8)]
    )


def test_single_year_merge_counts_all_rows_and_preserves_other_years_rejections(
    spark, namespace
):
    totals = TotalsTables(namespace, by_year=True)
    oversized_id = 10**15
    totals.merge(
        sales(
            spark,
            (1, 1, 2017, 1),
            (1, oversized_id, 2017, 2),
            (1, oversized_id, 2018, 4),
        ),
        [BRAND_MONTH],
    )
    (result,) = totals.merge(
        sales(spark, (1, 1, 2018, 8), (1, oversized_id, 2018, 16)), [BRAND_MONTH]
    )
    assert result.stored_rows == 2
    rejected_df = namespace.read("brand_month_totals_rejected_groups")
    assert_rows(rejected_df.select("ano_venda", "qtd_venda"), [(2017, 2), (2018, 16)])


def test_procedures_require_known_name_and_existing_sales_table(
    spark, settings, namespace
):
    with pytest.raises(MissingTableError):
        SalesJob(spark, settings).call(["month"])
    with pytest.raises(MissingTableError):
        TotalsTables(namespace).call(["month"], "no_such_table")
    with pytest.raises(ValueError, match="weekly"):
        TotalsTables(namespace).call(["month", "weekly"], "no_such_table")


def test_id_collision_rejects_second_merge_only_for_affected_rollup(spark, namespace):
    totals = TotalsTables(namespace)
    initial_sales = [(1, 11, 2017, 1), (11, 1, 2017, 2), (1, -2, 2017, 4)]
    totals.merge(sales(spark, *initial_sales), [MONTH, LINE_BRAND])
    results = totals.merge(
        sales(spark, *initial_sales, (1, 11, 2017, 8)), [MONTH, LINE_BRAND]
    )
    assert results == [
        ("month", "merged", 1, 0, 1, 0, 1),
        ("line_brand", "refused", 3, 1, 0, 0, 2),
    ]
    assert_rows(totals.table(MONTH).read(), [(12017, 15, 1, 2017)])
    assert_rows(
        totals.table(LINE_BRAND).read().select("id", "qtd_venda"), [(111, 1), (111, 2)]
    )
    assert_rows(namespace.read("line_brand_totals_refused_ids"), [(111, 2, 2)])
    assert_rows(
        namespace.read("line_brand_totals_rejected_groups").select(
            "id_text", "qtd_venda"
        ),
        [("1-2", 4)],
    )


def test_merge_by_pair_is_idempotent(spark, namespace):
    table = namespace.table("pairs", PAIR_TOTALS_SCHEMA)
    for merge_no in (1, 2):
        merge_by_pair(
            table,
            sales(spark, (1, 11, 2017, 1), (11, 1, 2017, 2), (None, 1, None, 4)),
            merge_no,
        )
    assert_rows(
        table.read().drop("linha", "marca"),
        [(1, 11, 1, 1), (11, 1, 2, 1), (None, 1, 4, 1)],
    )


def test_refresh_preserves_unaffected_partitions_and_is_idempotent(spark, namespace):
    old_sales = [(1, 1, 2017, 1), (1, 1, 2018, 2), (1, 1, None, 4)]
    new_sales = [(1, 1, 2018, 8), (1, 1, None, 16)]
    table = namespace.table(
        "by_year", totals_upkeep.YEARLY_TOTALS_SCHEMA, ["ano_venda"]
    )
    table.replace(totals_upkeep.compute_yearly_totals(sales(spark, *old_sales)))
    old_paths = table.paths()
    for _ in range(2):
        totals_upkeep.refresh_affected_years(
            table, sales(spark, *old_sales, *new_sales), sales(spark, *new_sales)
        )
    assert get_unchanged_partitions(old_paths, table) == ["ano_venda=2017"]
    assert_rows(
        table.read().select("ano_venda", "qtd_venda"),
        [(2017, 1), (2018, 10), (None, 20)],
    )


def test_merge_affected_years_preserves_unaffected_partitions(spark, namespace):
    old_df = sales(spark, (1, 1, 2017, 1), (1, 1, 2018, 2))
    new_df = sales(spark, (1, 1, 2018, 8))
    totals = TotalsTables(namespace, by_year=True)
    totals.merge(old_df, [MONTH])
    old_paths = totals.table(MONTH).paths()
    totals_upkeep.merge_affected_years(totals, [MONTH], old_df.union(new_df), new_df)
    assert get_unchanged_partitions(old_paths, totals.table(MONTH)) == [
        "ano_venda=2017"
    ]
    assert_rows(totals.table(MONTH).read(), [(12017, 1, 1, 2017), (12018, 10, 1, 2018)])
    with pytest.raises(ValueError, match="all time"):
        totals_upkeep.merge_affected_years(
            totals, [LINE_BRAND], old_df.union(new_df), new_df
        )


def test_sync_brand_month_is_idempotent(spark, namespace):
    table = namespace.table("brand_month", BRAND_MONTH_TOTALS_SCHEMA)
    stale_row = (7012017, 7, "old label", 1, 2017, 1)
    table.replace(
        create_small_df(spark, BRAND_MONTH_TOTALS_SCHEMA, [stale_row, stale_row])
    )
    sales_df = sales(spark, (1, 7, 2017, 3))
    changes = [("remove", *stale_row, 2), ("add", 7012017, 7, "Flor", 1, 2017, 3, 1)]
    assert_rows(totals_upkeep.sync_brand_month(table, sales_df), changes)
    assert_rows(totals_upkeep.sync_brand_month(table, sales_df), [])


def test_compaction_overwrites_previous_output_unless_rows_are_lost(
    spark, namespace, monkeypatch
):
    sales_df = sales(spark, (1, 1, 2017, 1), (1, 1, None, 2))
    for _ in range(2):
        table = sales_upkeep.compact_sales(namespace, sales_df)
    original_draft = Table.draft
    monkeypatch.setattr(
        Table,
        "draft",
        lambda self, df: original_draft(self, df.filter("qtd_venda = 1")),
    )
    with pytest.raises(sales_upkeep.LossyRewriteError):
        sales_upkeep.compact_sales(namespace, sales_df)
    assert_rows(table.read().select("ano_venda", "qtd_venda"), [(2017, 1), (None, 2)])


def test_compaction_splits_large_month_across_tasks(
    spark, namespace, tmp_path, spark_settings
):
    spark_settings({sales_upkeep.TASK_BYTES_SETTING: "200k"})
    quantities_df = spark.range(80_000, numPartitions=8).toDF("qtd_venda")
    sales_df = quantities_df.crossJoin(
        sales(spark, (1, 1, 2017, 1)).drop("qtd_venda").hint("broadcast")
    )
    sales_upkeep.compact_sales(namespace, sales_df)
    assert 4 <= len(list(tmp_path.rglob("part-*.parquet"))) <= 8


def test_failed_compaction_leaves_session_config_unchanged(
    spark, namespace, spark_settings, monkeypatch
):
    spark_settings({sales_upkeep.TASK_BYTES_SETTING: "10m"})
    original_conf = spark.conf.getAll
    monkeypatch.setattr(Table, "draft", stop)
    with pytest.raises(InterruptedError):
        sales_upkeep.compact_sales(namespace, sales(spark, (1, 1, 2017, 1)))
    assert spark.conf.getAll == original_conf


def test_mismatched_grand_totals_raise_error(spark):
    units = {"month": 5, "line_brand": 5, "brand_month": 5, "line_month": 4}
    stacked_df = create_small_df(
        spark,
        STACKED_SCHEMA,
        [(name, *[None] * 7, quantity) for name, quantity in units.items()],
    )
    with pytest.raises(TotalsMismatchError):
        require_equal_grand_totals(stacked_df)


def test_restarted_loader_skips_earlier_upload_of_already_loaded_path(spark, namespace):
    WorkbookLoader(namespace).append_new(uploads(spark, (2, "a", 5, 20)))
    restarted_loader = WorkbookLoader(namespace)
    uploads_df = uploads(spark, (1, "a", 4, 10), (2, "a", 5, 20), (3, "b", 6, "many"))
    restarted_loader.run(uploads_df)
    versions = restarted_loader.sales.version(), restarted_loader.handled.version()
    restarted_loader.run(uploads_df)
    assert (
        restarted_loader.sales.version(),
        restarted_loader.handled.version(),
    ) == versions
    expected = [
        (1, "a", "skipped", 0, None),
        (2, "a", "loaded", 1, 20),
        (3, "b", "refused", 0, None),
    ]
    assert_rows(restarted_loader.account(), expected)


def test_rejected_csv_files_are_reported_with_first_error(spark, namespace, tmp_path):
    # The malformed records are synthetic test data.
    header = ",".join(HEADER)
    valid_row = "1,a,2,b,2017-01-02,5.0"
    suffixes = ["", "1,a", '1,"a,2,b,,', "1,a,2,b,2017-02-30,x\n1,a"]
    bodies = [
        *(f"{header}\n{valid_row}\n{suffix}" for suffix in suffixes),
        f"{header.lower()}\n{valid_row}",
        "",
    ]
    files = [
        (n, f"{n}.csv", datetime(2020, 1, 1), body) for n, body in enumerate(bodies)
    ]
    staging = Landing(spark, str(tmp_path / "staging"), CSV_FILES)
    staging.put(create_small_df(spark, INPUT_TABLE_SCHEMAS["sales_csv_files"], files))
    table = append_sales_csv(namespace, staging)
    assert_rows(table.read(), [(0, 1, "a", 2, "b", date(2017, 1, 2), 5)])
    bad_records = [
        (1, 2, "field_count"),
        (2, 2, "open_quote"),
        (3, 2, "misfit data_venda"),
    ]
    assert_rows(
        namespace.read("staged_sales_refused_files"),
        [*bad_records, (4, 1, "header"), (5, None, "header")],
    )
