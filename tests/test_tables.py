"""Tests for atomic table writes, idempotent batch appends and schema enforcement."""

from pathlib import Path

import pytest

from shelfcast.schemas import SchemaMismatchError
from shelfcast.session import create_small_df, unique_name
from shelfcast.sources import appends
from shelfcast.sources.datasets import read_table
from shelfcast.sources.folders import Folder
from shelfcast.sources.namespaces import Namespace
from shelfcast.sources.tables import MissingTableError
from tests.support.tables import assert_rows

ID_SCHEMA = {"id": "bigint"}


def test_new_table_is_empty_and_enforces_schema(spark, namespace):
    table = namespace.table("numbers", ID_SCHEMA)
    assert table.read().dtypes == [("id", "bigint")] and table.read().isEmpty()
    with pytest.raises(SchemaMismatchError):
        namespace.table("numbers", {"id": "string"})
    with pytest.raises(SchemaMismatchError):
        table.replace(spark.range(1).selectExpr("id / 2 AS id"))
    with pytest.raises(MissingTableError):
        namespace.read("other")


def test_failed_write_preserves_existing_rows(spark, namespace):
    table = namespace.table("numbers", ID_SCHEMA)
    table.replace(spark.range(2))
    with pytest.raises(Exception, match="stopped midway"):
        table.replace(
            spark.range(8).selectExpr(
                "if(id = 7, raise_error('stopped midway'), id) AS id"
            )
        )
    assert_rows(table.read(), [(0,), (1,)])


def test_self_overwrite_preserves_existing_reader_snapshot(spark, namespace):
    table = namespace.table("numbers", ID_SCHEMA)
    table.replace(spark.range(2))
    old_df, old_paths = table.read(), table.paths()
    table.replace(old_df.selectExpr("id + 5 AS id"))
    assert_rows(table.read(), [(5,), (6,)])
    assert_rows(old_df, [(0,), (1,)])
    assert table.unused_paths() == old_paths


def test_append_skips_replayed_batches(spark, namespace):
    for batch_id in (0, 0, 1, 0, 1):
        namespace.append_table("numbers", ID_SCHEMA).append(
            spark.range(batch_id, batch_id + 1), batch_id
        )
    assert_rows(namespace.read("numbers"), [(0,), (1,)])
    assert_rows(namespace.append_table("numbers", ID_SCHEMA).read_after(1), [(1,)])


def test_replace_partitions_overwrites_null_partition(spark, namespace):
    schema = {"year": "bigint", "units": "bigint"}
    table = namespace.table("years", schema, ["year"])
    table.replace(create_small_df(spark, schema, [(2017, 1), (2018, 2), (None, 3)]))
    table.replace_partitions(create_small_df(spark, schema, [(None, 4), (2019, 5)]))
    table.replace_partitions(create_small_df(spark, schema, []))
    assert_rows(table.read(), [(2017, 1), (2018, 2), (None, 4), (2019, 5)])


def test_named_namespace_exposes_current_rows_in_catalog(spark, tmp_path):
    namespace = Namespace(spark, str(tmp_path / "it's a folder"), unique_name("zone"))
    replaced = namespace.table("replaced", ID_SCHEMA)
    appended = namespace.append_table("appended", ID_SCHEMA)
    for row_count in (1, 2):
        replaced.replace(spark.range(row_count))
        appended.append(spark.range(row_count))
        assert spark.table(f"{namespace.name}.replaced").count() == row_count
    assert_rows(spark.table(f"{namespace.name}.appended"), [(0, 1), (0, 2), (1, 2)])
    with pytest.raises(ValueError, match="is kept at"):
        Namespace(spark, str(tmp_path / "elsewhere"), namespace.name)


def test_report_logs_warning_and_overwrites_previous_findings(spark, namespace, caplog):
    namespace.report("odd_numbers", spark.range(1, 6, 2))
    assert "odd numbers: 3" in caplog.text
    assert_rows(namespace.read("odd_numbers"), [(1,), (3,), (5,)])
    namespace.report("odd_numbers", spark.range(9), known_empty=True)
    assert_rows(namespace.read("odd_numbers"), [])


def test_pointer_file_is_never_overwritten(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.write_new("pointer", "first")
    with pytest.raises(FileExistsError):
        folder.write_new("pointer", "second")
    assert folder.read_text("pointer") == "first"


@pytest.fixture
def zone(spark, tmp_path, monkeypatch):
    """Return a named namespace whose append tables are compacted three folders at a time."""
    monkeypatch.setattr(appends, "FOLDERS_PER_COMPACTION", 3)
    return Namespace(spark, str(tmp_path), unique_name("zone"))


def test_empty_append_commits_batch_without_adding_folder(spark, zone, tmp_path):
    table = zone.append_table("numbers", ID_SCHEMA)
    table.append(spark.range(5).filter("id > 9"), batch_id=4)
    assert (
        table.has_batch(4)
        and not table.paths()
        and not list(Path(tmp_path, "numbers").glob("rows_*"))
    )


def test_compaction_bounds_metadata_and_preserves_incremental_reads_and_idempotency(
    spark, zone, tmp_path
):
    table = zone.append_table("numbers", ID_SCHEMA)
    versions = []
    for batch_id in range(28):
        versions.append(table.version().number)
        table.append(spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id)
        assert len(table.paths()) <= 6
    assert (
        max(
            pointer.stat().st_size
            for pointer in Path(tmp_path, "numbers").glob("_version_*")
        )
        < 600
    )
    reopened = zone.append_table("numbers", ID_SCHEMA)
    reopened.append(spark.range(99), batch_id=27)
    assert reopened.version() == table.version() and len(reopened.paths()) == 2
    for batch_id in (0, 1, 13, 26, 27):
        assert_rows(reopened.read_after(versions[batch_id]), zip(range(batch_id, 28)))
    assert_rows(spark.table(f"{zone.name}.numbers").select("id"), zip(range(28)))


def test_compaction_skips_large_folders(spark, zone, monkeypatch):
    monkeypatch.setattr(appends, "LARGE_FOLDER_BYTES", 10_000)
    table = zone.append_table("numbers", ID_SCHEMA)
    for row_count in (1, 50_000, 2):
        table.append(spark.range(row_count, numPartitions=1))
    large_path = table.paths()[1]
    table.append(spark.range(3, numPartitions=1))
    assert len(table.paths()) == 2 and large_path in table.paths()
    assert [table.read_after(version).count() for version in range(5)] == [
        50_006,
        50_005,
        5,
        3,
        0,
    ]


def test_append_registers_only_new_partition(spark, zone, monkeypatch):
    table = zone.append_table("numbers", ID_SCHEMA)
    statements = []
    original_sql = spark.sql
    table.append(spark.range(1))
    monkeypatch.setattr(
        spark,
        "sql",
        lambda statement: statements.append(statement) or original_sql(statement),
    )
    table.append(spark.range(1))
    assert "".join(statements).count("PARTITION") == 1


def test_restate_rewrites_only_selected_appends_and_reopen_refreshes_catalog(
    spark, zone
):
    table = zone.append_table("numbers", ID_SCHEMA)
    table.append(spark.range(0, 3))
    table.append(spark.range(10, 12))
    unchanged_path = table.paths()[1]
    appends.AppendTable.open(spark, table.folder.path).restate(
        [1], lambda df: df.filter("id <> 1"), spark.range(0)
    )
    assert unchanged_path in table.paths()
    added_df, removed_df = table.changes_after(2)
    assert_rows(added_df, [(0,), (2,)])
    assert_rows(removed_df, [(0,), (1,), (2,)])
    zone.append_table("numbers", ID_SCHEMA)
    assert_rows(spark.table(f"{zone.name}.numbers"), [(0, 1), (2, 1), (10, 2), (11, 2)])


def test_keyed_log_returns_latest_row_per_key_and_compacts_superseded_rows(spark, zone):
    schema = {"id": "bigint", "position": "bigint"}
    log = zone.keyed_log("versions", schema, ["id"], ["position"])
    for rows in ([(1, 5), (None, 1)], [(1, 4), (2, 1)], [(None, 2)], [(2, 0)]):
        log.append(create_small_df(spark, schema, rows))
    assert_rows(log.read(), [(1, 5), (2, 1), (None, 2)])
    assert zone.read("versions").count() == 4


def test_read_table_requires_declared_columns_and_ansi_mode(
    spark, spark_settings, awkward_dir, tmp_path
):
    read_table(spark, awkward_dir, "sales_fact").drop("qtd_venda").write.parquet(
        str(tmp_path / "sales_fact.parquet")
    )
    with pytest.raises(SchemaMismatchError, match="qtd_venda"):
        read_table(spark, str(tmp_path), "sales_fact")
    spark_settings({"spark.sql.ansi.enabled": "false"})
    with pytest.raises(RuntimeError, match="ansi"):
        read_table(spark, awkward_dir, "sales_fact")
