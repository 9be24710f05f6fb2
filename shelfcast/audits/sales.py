"""Data quality checks on the sales table for issues that would break, split or inflate the rollups."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.aggregates import value_with_max_weight, sale_rows, units
from shelfcast.functions.nulls import all_not_null
from shelfcast.functions.periods import PERIOD_COLUMNS
from shelfcast.operators.grouping import group_in_pieces
from shelfcast.operators.keyed import SizedLookup, lookup_join
from shelfcast.operators.ordered import with_previous
from shelfcast.operators.rollups import group_sales
from shelfcast.operators.twins import fingerprint, hash_sums, find_duplicate_sets
from shelfcast.schemas import SALE_SCHEMA
from shelfcast.session import checkpoint


def rollup_key_audit(sales: DataFrame) -> DataFrame:
    """Find concatenated rollup ids that are not valid merge keys.

    A 'null_id' is reinserted by every merge and 'not_bigint' is rejected. A 'collision' between different
    keys, or 'label_drift' within one key, causes every merge after the first to be rejected.
    """
    collision_sql = " OR ".join(
        f"min({name}) <> max({name})"
        for name in ("id_linha", "id_marca", *PERIOD_COLUMNS)
    )
    problem_sql = f"""CASE
        WHEN id_text IS NULL THEN 'null_id'
        WHEN count(id) = 0 THEN 'not_bigint'
        WHEN {collision_sql} THEN 'collision'
        WHEN count(*) > 1 THEN 'label_drift'
    END AS problem"""
    return (
        group_sales(sales)
        .withColumn("id_text", F.expr("coalesce(string(id), id_text)"))
        .groupBy("rollup_name", "id_text")
        .agg(
            F.expr(problem_sql),
            F.count("*").alias("group_count"),
            F.sum("sale_rows").alias("sale_rows"),
        )
        .filter("problem IS NOT NULL")
    )


def label_drift_audit(sales: DataFrame) -> DataFrame:
    """List all labels, including null, of brand and line ids that have several. ``is_main`` flags the most frequent."""
    member_key = ["dimension", "member_id"]
    labels = sales.selectExpr(
        "stack(2, 'brand', id_marca, marca, 'line', id_linha, linha) AS (dimension, member_id, label)",
        "data_venda",
    )
    label_stats = checkpoint(
        labels.filter("member_id IS NOT NULL")
        .groupBy(*member_key, "label")
        .agg(
            sale_rows(),
            F.min("data_venda").alias("first_sale"),
            F.max("data_venda").alias("last_sale"),
        )
    )
    drifted_members = (
        label_stats.groupBy(*member_key)
        .agg(
            value_with_max_weight("label", "sale_rows").alias("main_label"),
            F.count("*").alias("spellings"),
        )
        .filter("spellings > 1")
    )
    is_main = F.expr("(label = main_label) IS TRUE AS is_main")
    return lookup_join(label_stats, drifted_members, member_key).select(
        *label_stats.columns, is_main
    )


def repeated_load_audit(sales: DataFrame) -> DataFrame:
    """Find loads that exactly duplicate an earlier load, regardless of file name, and report the units they added."""
    # Also grouping by file keeps strings out of the first aggregation buffer, which avoids sorting the sales.
    first_loaded_at = F.min("loaded_at").alias("loaded_at")
    loads = (
        sales.groupBy("load_id", "source_file")
        .agg(*hash_sums(SALE_SCHEMA), first_loaded_at, units())
        .groupBy("load_id")
        .agg(
            fingerprint(),
            first_loaded_at,
            F.min("source_file").alias("source_file"),
            units(),
        )
    )
    return find_duplicate_sets(
        checkpoint(loads), by=["loaded_at", "load_id"]
    ).selectExpr(
        "load_id",
        "original.load_id AS original_load_id",
        "source_file = original.source_file AS same_file",
        "fingerprint.row_count AS sale_rows",
        "qtd_venda AS surplus_qtd",
    )


def restated_loads(sales: DataFrame) -> DataFrame:
    """Report the row and unit changes between each reload of a file and its previous load.

    Rows from the two loads are counted with opposite signs, so unchanged rows cancel out. An updated
    row counts as one removed and one added. Rows of files loaded only once are never shuffled.
    """
    load_key = ["source_file", "load_id"]
    loads = sales.groupBy(*load_key).agg(F.min("loaded_at").alias("loaded_at"))
    reloads = with_previous(
        loads, ["source_file"], ["loaded_at", "load_id"], "load_id", "prev_load_id"
    )
    signed_loads = reloads.filter("prev_load_id IS NOT NULL").selectExpr(
        "source_file",
        "load_id AS later_load_id",
        "prev_load_id",
        "stack(2, load_id, 1, prev_load_id, -1) AS (load_id, sign)",
    )
    return (
        SizedLookup(signed_loads)
        .join_onto(sales, load_key)
        .groupBy("source_file", "later_load_id", "prev_load_id", *SALE_SCHEMA)
        .agg(F.sum("sign").alias("gain"))
        .groupBy("source_file", F.col("later_load_id").alias("load_id"), "prev_load_id")
        .agg(
            F.expr("sum(greatest(gain, 0)) AS added_rows"),
            F.expr("sum(greatest(-gain, 0)) AS removed_rows"),
            F.expr("coalesce(sum(gain * qtd_venda), 0) AS qtd_change"),
        )
    )


def mistyped_sale_years(sales: DataFrame, max_years_late: int = 4) -> DataFrame:
    """Count rows and units for sale dates after the load date or more than ``max_years_late`` years before it.

    ``likely_date`` is the latest date with the same month and day on or before the load date. It is null for
    1970-01-01, which results from reading a blank as zero.
    """
    date_in_load_year_sql = (
        "add_months(data_venda, 12 * (year(load_day) - year(data_venda)))"
    )
    likely_date_sql = f"""CASE
        WHEN data_venda = DATE '1970-01-01' THEN NULL
        WHEN {date_in_load_year_sql} <= load_day THEN {date_in_load_year_sql}
        ELSE add_months(data_venda, 12 * (year(load_day) - year(data_venda) - 1))
    END AS likely_date"""
    return (
        sales.withColumn("load_day", F.to_date("loaded_at"))
        .filter(
            f"data_venda NOT BETWEEN add_months(load_day, {-12 * max_years_late}) AND load_day"
        )
        .groupBy("load_id", "data_venda", F.expr(likely_date_sql))
        .agg(sale_rows(), units())
    )


def load_quality_profile(sales: DataFrame) -> DataFrame:
    """Count each load's duplicates and rows with a null key, label or quantity, negative quantity or future date."""
    rows = sales.selectExpr(
        "load_id", *SALE_SCHEMA, "data_venda > date(loaded_at) AS is_future"
    )
    counts = F.count("*").alias("copies"), F.count_if("is_future").alias("future_rows")
    distinct_rows = group_in_pieces(rows, ["load_id"], list(SALE_SCHEMA), *counts)
    quality_checks = {
        "null_key_rows": "id_marca IS NULL OR id_linha IS NULL OR data_venda IS NULL",
        "null_label_rows": "marca IS NULL OR linha IS NULL",
        "null_quantity_rows": "qtd_venda IS NULL",
        "negative_rows": "qtd_venda < 0",
    }
    return distinct_rows.groupBy("load_id").agg(
        F.expr("sum(copies) AS sale_rows"),
        F.expr("sum(copies - 1) AS repeated_rows"),
        *(
            F.expr(f"sum(if({condition}, copies, 0)) AS {name}")
            for name, condition in quality_checks.items()
        ),
        F.expr("sum(future_rows) AS future_rows"),
        F.expr("min(data_venda) AS first_sale"),
        F.expr("max(data_venda) AS last_sale"),
    )


def daily_sales_outliers(
    sales: DataFrame,
    lookback_days: int = 28,
    min_history_days: int = 14,
    factor: float = 5,
) -> DataFrame:
    """Find days on which a brand sold more than ``factor`` times its rolling median, ignoring days without sales.

    The window runs over daily totals, so its frame holds at most ``lookback_days`` values.
    """
    lookback_window = (
        Window.partitionBy("id_marca")
        .orderBy(F.unix_date("data_venda"))
        .rangeBetween(-lookback_days, -1)
    )
    median_sql = "get(history, int((size(history) - 1) div 2)) / 2 + get(history, int(size(history) div 2)) / 2"
    return (
        sales.filter(all_not_null("id_marca", "data_venda", "qtd_venda"))
        .groupBy("id_marca", "data_venda")
        .agg(units())
        .withColumn(
            "history", F.sort_array(F.collect_list("qtd_venda").over(lookback_window))
        )
        .withColumns(
            {
                "history_days": F.size("history").cast("bigint"),
                "median_qtd": F.expr(median_sql),
            }
        )
        .drop("history")
        .filter(F.col("history_days") >= min_history_days)
        .filter(
            (F.col("median_qtd") > 0)
            & (F.col("qtd_venda") > F.col("median_qtd") * factor)
        )
    )
