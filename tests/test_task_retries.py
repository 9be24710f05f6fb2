"""Tests that retrying a partially completed task, e.g. after executor loss, does not affect the results."""

from datetime import datetime

from pyspark import TaskContext

from shelfcast.operators.merge import MergeRule, merge_into
from shelfcast.schemas import INPUT_TABLE_SCHEMAS
from shelfcast.session import checkpoint_with_metrics, create_small_df
from shelfcast.sources.landing import CSV_FILES, Landing
from tests.support.tables import assert_rows


def fail_first_attempt(df):
    """Pass rows through unchanged, failing each task's first attempt after it has emitted all of its rows."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise InterruptedError

    return df.mapInArrow(yield_then_fail, df.schema)


def test_landing_writes_each_file_exactly_once(spark, tmp_path):
    schema = INPUT_TABLE_SCHEMAS["sales_csv_files"]
    files = [(n, f"{n}.csv", datetime(2020, 1, 1), f"body {n}") for n in range(20)]
    landing = Landing(spark, str(tmp_path), CSV_FILES)
    landing.put(fail_first_attempt(create_small_df(spark, schema, files)))
    assert_rows(landing.read().select(*schema), files)


def test_merge_writes_and_counts_each_row_exactly_once(spark, namespace):
    table = namespace.table("target", {"id": "bigint", "units": "bigint"})
    source_df = fail_first_attempt(spark.range(1_000).selectExpr("id", "id AS units"))
    assert (
        merge_into(
            table, source_df, MergeRule(on=["id"], update=["units"])
        ).inserted_rows
        == 1_000
    )
    assert_rows(table.read(), [(n, n) for n in range(1_000)])


def test_checkpoint_stores_and_counts_each_row_exactly_once(spark):
    df, metrics = checkpoint_with_metrics(
        fail_first_attempt(spark.range(1_000)), rows="count(*)"
    )
    assert metrics["rows"] == df.count() == 1_000
