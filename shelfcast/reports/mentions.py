"""Reports that join episodes mentioning a brand or tracked phrase to sales from the same period."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.aggregates import sum_or_zero, units
from shelfcast.functions.nulls import all_not_null
from shelfcast.functions.text import DEFAULT_PHRASE, names_phrase
from shelfcast.operators.episodes import current_rows
from shelfcast.operators.keyed import lookup_join
from shelfcast.operators.substrings import find_contained_labels
from shelfcast.operators.unions import union_sizes
from shelfcast.session import checkpoint


def brand_mentions_by_month(loads: DataFrame, sales: DataFrame) -> DataFrame:
    """Count current episodes whose name contains any of a brand's labels, by brand and month, alongside units sold."""
    monthly_label_totals = checkpoint(
        sales.filter(all_not_null("id_marca"))
        .groupBy(
            "id_marca", "marca", F.trunc("data_venda", "month").alias("release_month")
        )
        .agg(units())
    )
    labels = checkpoint(
        monthly_label_totals.filter("trim(marca) <> ''")
        .selectExpr("marca AS label", "id_marca")
        .distinct()
    )
    episode_names = _get_dated_episodes(loads).selectExpr(
        "name AS text", "release_date", "id", "show_id"
    )
    mentions = find_contained_labels(episode_names, labels).selectExpr(
        "label AS set_name",
        "trunc(release_date, 'month') AS release_month",
        "stack(2, 'episode', id, 'show', show_id) AS (counted, member)",
    )
    mention_counts = (
        union_sizes(
            mentions, labels.toDF("set_name", "owner"), per=["release_month", "counted"]
        )
        .groupBy(F.col("owner").alias("id_marca"), "release_month")
        .agg(
            F.expr("sum(size) FILTER (WHERE counted = 'episode') AS episode_count"),
            F.expr("sum(size) FILTER (WHERE counted = 'show') AS show_count"),
        )
    )
    monthly_sales = monthly_label_totals.groupBy("id_marca", "release_month").agg(
        units()
    )
    return mention_counts.join(monthly_sales, ["id_marca", "release_month"], "left")


def sales_around_mentions(
    loads: DataFrame,
    sales: DataFrame,
    phrase: str = DEFAULT_PHRASE,
    window_days: int = 7,
) -> DataFrame:
    """Sum each product line's units over the ``window_days`` before and after each date an episode mentioned ``phrase``.

    The release date counts as the first day of the after period. Both sides are pre-aggregated by day and each
    release date is exploded into its surrounding dates, turning the range join into an equi-join with a fixed fan-out.
    """
    release_windows = (
        _get_dated_episodes(loads)
        .filter(names_phrase(phrase))
        .groupBy("release_date")
        .agg(F.count_distinct("id").alias("episode_count"))
        .withColumn(
            "offset", F.explode(F.sequence(F.lit(-window_days), F.lit(window_days - 1)))
        )
        .withColumn("data_venda", F.date_add("release_date", "offset"))
    )
    valid_sales = sales.filter(all_not_null("id_linha", "data_venda", "qtd_venda"))
    daily_line_sales = valid_sales.groupBy("data_venda", "id_linha").agg(units())
    return (
        lookup_join(daily_line_sales, release_windows, ["data_venda"])
        .groupBy("release_date", "id_linha", "episode_count")
        .agg(
            sum_or_zero(F.expr("if(offset < 0, qtd_venda, NULL)")).alias("qtd_before"),
            sum_or_zero(F.expr("if(offset >= 0, qtd_venda, NULL)")).alias("qtd_after"),
        )
    )


def _get_dated_episodes(loads: DataFrame) -> DataFrame:
    return current_rows(loads).filter(all_not_null("id", "release_date", "name"))
