"""Tests that the most frequent labels are excluded from shuffles and every label variant is restored unchanged."""

from datetime import date, datetime
from itertools import product

import pytest

from shelfcast.operators import grouping, labels
from shelfcast.plans import queries, sales_upkeep
from shelfcast.schemas import SALE_SCHEMA, SALES_FACT_SCHEMA
from shelfcast.session import create_small_df
from shelfcast.sources.tables import Table
from tests.support.tables import assert_rows, write_tables


@pytest.mark.parametrize(
    ("most_ids", "rows_per_task"), [(0, 1_000), (1, 100), (100, 1_000)]
)
def test_distinct_sales_preserves_nulls_and_label_variants(
    spark, monkeypatch, most_ids, rows_per_task
):
    monkeypatch.setattr(labels, "MOST_IDS", most_ids)
    monkeypatch.setattr(grouping, "ROWS_PER_TASK", rows_per_task)
    ids = [None, 0, -7]
    label_variants = [None, "", "Flor", "flor", "Flor ", "Flor" * 50]
    day = date(2019, 5, 2)
    edge_case_rows = list(
        product(ids, label_variants, ids, label_variants, [None, day], [None, 3])
    )
    frequent_rows = [
        (0, "Flor", 0, "", day, 3),
        (-7, "", -7, "flor", day, 3),
        (5, None, 5, None, None, None),
    ]
    rows = edge_case_rows * 2 + frequent_rows * 50
    assert_rows(
        sales_upkeep.distinct_sales(create_small_df(spark, SALE_SCHEMA, rows)),
        set(rows),
    )
    assert_rows(
        sales_upkeep.distinct_sales(create_small_df(spark, SALE_SCHEMA, [])), []
    )


def test_only_short_labels_of_the_most_frequent_ids_are_broadcast(spark, monkeypatch):
    monkeypatch.setattr(labels, "MOST_IDS", 2)
    rows = (
        [(1, "Flor")] * 3
        + [(1, "FLOR"), (2, "Sol"), (2, "Sol"), (3, "Mar")]
        + [(4, "Lua" * 50)] * 9
    )
    frequent_labels = labels.MostFrequentLabels(
        create_small_df(spark, {"id": "bigint", "label": "string"}, rows), "id", "label"
    )
    assert_rows(frequent_labels.lookup, [(1, "Flor"), (2, "Sol")])


def test_month_totals_deduplication_excludes_most_frequent_labels_from_shuffle(
    spark, tmp_path, monkeypatch
):
    shuffle_inputs = []

    def spy_group_in_pieces(df, *args):
        shuffle_inputs.append(df)
        return grouping.group_in_pieces(df, *args)

    monkeypatch.setattr(sales_upkeep, "group_in_pieces", spy_group_in_pieces)
    rows = [
        (1, "a", None, 7, label, 2, "Solar", date(2019, 5, 2), 3)
        for label in ("Flor", "Flor", "FLOR")
    ]
    totals_df = queries.deduplicated_month_totals(
        spark, write_tables(tmp_path, sales_fact=rows)
    )
    assert_rows(totals_df, [(2019, 5, 3, 2, 9, 6)])
    assert_rows(
        shuffle_inputs[0].select("marca", "linha"),
        [(None, None), (None, None), ("FLOR", None)],
    )


@pytest.mark.parametrize("months", [2, 3 * sales_upkeep.MAX_OPEN_PARTITIONS])
def test_compaction_preserves_edge_case_rows_and_writes_one_file_per_month(
    spark, namespace, tmp_path, months
):
    loads = [(1, "a", datetime(2020, 1, 1)), (None, None, None)]
    label_variants = [None, "", "Flor", "Flor", "flor "]
    days = [None, *(date(1990 + year_offset, 5, 2) for year_offset in range(months))]
    rows = [
        (*load, key, brand, key, line, day, quantity)
        for load, key, brand, line, quantity, day in product(
            loads, [None, 7], label_variants, label_variants, [None, 3], days
        )
    ]
    table = sales_upkeep.compact_sales(
        namespace, create_small_df(spark, SALES_FACT_SCHEMA, rows)
    )
    assert_rows(
        table.read(),
        [(*row, *((row[7].year, 5) if row[7] else (None, None))) for row in rows],
    )
    assert len(list(tmp_path.rglob("part-*.parquet"))) == len(days)
    assert_rows(
        sales_upkeep.compact_sales(
            namespace, create_small_df(spark, SALES_FACT_SCHEMA, [])
        ).read(),
        [],
    )


def test_compaction_excludes_most_frequent_labels_from_shuffle(
    spark, namespace, monkeypatch
):
    shuffle_inputs = []
    original_clustered = Table.clustered

    def spy_clustered(table, df):
        shuffle_inputs.append(df)
        return original_clustered(table, df)

    monkeypatch.setattr(Table, "clustered", spy_clustered)
    rows = [
        (1, "a", None, 7, label, 2, "Solar", date(2019, 5, 2), 3)
        for label in ("Flor", "Flor", "FLOR")
    ]
    sales_upkeep.compact_sales(
        namespace, create_small_df(spark, SALES_FACT_SCHEMA, rows)
    )
    assert_rows(
        shuffle_inputs[0].select("marca", "linha"),
        [(None, None), (None, None), ("FLOR", None)],
    )
