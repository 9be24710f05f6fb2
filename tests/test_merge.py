"""Tests that merge_into follows SQL MERGE semantics, including edge cases."""

import duckdb
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.operators.merge import MergeRule, merge_into, merge_outcomes
from shelfcast.schemas import SchemaMismatchError
from shelfcast.session import create_small_df
from shelfcast.sources.namespaces import Namespace
from tests.support.tables import make_arrow_table, assert_rows, get_unchanged_partitions

COLUMNS = {"id": "bigint", "label": "string", "units": "bigint"}
ID_MERGE_RULE = MergeRule(on=["id"], update=["units"])
TARGET_ROWS = [
    (1, "a", 10),
    (2, "b", 20),
    (3, "c", None),
    (4, "gone", 4),
    (None, "n", 5),
    (7, "d1", 1),
    (7, "d2", 2),
]
SOURCE_ROWS = [
    (1, "a", None),
    (2, "renamed", 99),
    (3, "c", 7),
    (9, "i1", 1),
    (9, "i2", 2),
    (None, "n", 6),
    (7, "z", 70),
]
MERGED_ROWS = [
    *[(1, "a", None), (2, "b", 99), (3, "c", 7), (7, "d1", 70), (7, "d2", 70)],
    *[(4, "gone", 4), (None, "n", 5)],
    *[(9, "i1", 1), (9, "i2", 2), (None, "n", 6)],
]


def create_table(namespace, rows, partition_by=()):
    table = namespace.table("target", COLUMNS, partition_by)
    table.replace(create_small_df(namespace.spark, COLUMNS, rows))
    return table


def test_merge_updates_matched_rows_and_keeps_or_inserts_unmatched_rows(
    spark, namespace
):
    table = create_table(namespace, TARGET_ROWS)
    result = merge_into(
        table, create_small_df(spark, COLUMNS, SOURCE_ROWS), ID_MERGE_RULE
    )
    assert (
        result.status,
        result.updated_rows,
        result.kept_rows,
        result.inserted_rows,
    ) == ("merged", 5, 2, 3)
    assert_rows(table.read(), MERGED_ROWS)


def test_merge_is_rejected_when_target_key_matches_multiple_source_rows(
    spark, namespace
):
    table = create_table(namespace, MERGED_ROWS)
    result = merge_into(
        table,
        create_small_df(spark, COLUMNS, [*SOURCE_ROWS, (8, "new", 8)]),
        ID_MERGE_RULE,
    )
    assert (
        result.status,
        result.updated_rows,
        result.kept_rows,
        result.inserted_rows,
    ) == ("refused", 0, 10, 0)
    assert_rows(result.conflicts, [(9, 2, 2)])
    assert_rows(table.read(), MERGED_ROWS)
    assert not table.unused_paths()


def test_null_keys_do_not_cause_partition_skew(spark, spark_settings):
    spark_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    df = spark.range(600, numPartitions=6).selectExpr(
        "if(id % 3 = 0, NULL, id) AS id", "'a' AS label", "1L AS units"
    )
    outcomes = (
        merge_outcomes(df, df, ID_MERGE_RULE)
        .selectExpr("id", "spark_partition_id() AS task")
        .collect()
    )
    assert len({row.task for row in outcomes if row.id is None}) == 12


def test_merge_supports_null_safe_key_matching(spark, namespace):
    table = create_table(namespace, [(None, "n", 1), (None, None, 2)])
    source_df = create_small_df(spark, COLUMNS, [(None, None, 3), (5, None, 4)])
    merge_into(
        table,
        source_df,
        MergeRule(on=["id", "label"], update=["units"], nulls_match=True),
    )
    assert_rows(table.read(), [(None, "n", 1), (None, None, 3), (5, None, 4)])


def test_merge_resolves_columns_by_name_and_enforces_target_types(spark, namespace):
    table = create_table(namespace, [(1, "a", 10)])
    source_df = create_small_df(spark, COLUMNS, [(1, "a", 2), (2, "b", 1)])
    with pytest.raises(SchemaMismatchError):
        merge_into(
            table,
            source_df.selectExpr("id", "label", "units / 4 AS units"),
            ID_MERGE_RULE,
        )
    merge_into(table, source_df.select("units", "label", "id"), ID_MERGE_RULE)
    assert_rows(table.read(), [(1, "a", 2), (2, "b", 1)])


def test_merge_rewrites_only_partitions_present_in_source(spark, namespace):
    table = create_table(namespace, TARGET_ROWS, partition_by=["id"])
    old_paths = table.paths()
    merge_into(table, create_small_df(spark, COLUMNS, SOURCE_ROWS), ID_MERGE_RULE)
    assert get_unchanged_partitions(old_paths, table) == ["id=4"]
    assert_rows(table.read(), MERGED_ROWS)


def test_merge_outcomes_marks_conflicting_source_rows_as_held(spark):
    target_df = create_small_df(
        spark, COLUMNS, [(1, "a", 1), (2, "b", 2), (None, "n", 3)]
    )
    source_df = create_small_df(
        spark,
        COLUMNS,
        [(1, "a", 5), (1, "A", 6), (2, "b", 7), (None, "n", 8), (None, "m", 9)],
    )
    expected = [
        ("kept", 1, "a", 1),
        ("held", 1, "a", 5),
        ("held", 1, "A", 6),
        ("updated", 2, "b", 7),
    ]
    expected += [
        ("kept", None, "n", 3),
        ("inserted", None, "n", 8),
        ("inserted", None, "m", 9),
    ]
    assert_rows(merge_outcomes(target_df, source_df, ID_MERGE_RULE), expected)


KEY_STRATEGY = st.sampled_from([None, *range(6)])
ROWS_STRATEGY = st.lists(
    st.tuples(
        KEY_STRATEGY, st.sampled_from([None, "a", "b"]), st.none() | st.integers(-9, 9)
    ),
    max_size=6,
)


@settings(max_examples=20, deadline=None, derandomize=True, database=None)
@given(
    stored=ROWS_STRATEGY,
    source=ROWS_STRATEGY,
    update=st.sampled_from([["units"], ["label", "units"]]),
)
def test_merge_matches_duckdb(spark, stored, source, update):
    source_keys = [key for key, _, _ in source if key is not None]
    has_conflict = any(source_keys.count(key) > 1 for key, _, _ in stored)
    with duckdb.connect() as connection:
        connection.from_arrow(make_arrow_table(COLUMNS, stored)).create("stored")
        connection.from_arrow(make_arrow_table(COLUMNS, source)).create("fresh")
        if not has_conflict:
            assignments = ", ".join(f"{name} = fresh.{name}" for name in update)
            connection.execute(
                "MERGE INTO stored USING fresh ON stored.id = fresh.id "
                f"WHEN MATCHED THEN UPDATE SET {assignments} WHEN NOT MATCHED THEN INSERT"
            )
        expected = connection.table("stored").fetchall()

    table = create_table(Namespace.scratch(spark, "merge"), stored)
    assert (
        merge_into(
            table, create_small_df(spark, COLUMNS, source), MergeRule(["id"], update)
        ).refused
        == has_conflict
    )
    assert_rows(table.read(), expected)
