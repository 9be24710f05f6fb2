"""Reports on changes to the podcast catalog across runs and searches."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.aggregates import value_with_max_weight
from shelfcast.functions.keys import hash_if_long
from shelfcast.operators.episodes import (
    current_rows,
    episode_timeline,
    deduplicate_episodes,
)
from shelfcast.operators.ordered import with_previous
from shelfcast.schemas import EPISODE_DETAIL_COLUMNS, SEARCH_REQUEST_SCHEMA
from shelfcast.session import checkpoint
from shelfcast.sources.replies import extract_show_ids, parse_searches


def episode_run_changes(loads: DataFrame) -> DataFrame:
    """Derive a change feed from full-refresh loads: episodes added, removed or edited since a show's previous run."""
    changed_fields_sql = ", ".join(
        f"if(details.{name} <=> prev_details.{name}, NULL, '{name}')"
        for name in EPISODE_DETAIL_COLUMNS
    )
    diffs = episode_timeline(
        loads.withColumn("description", hash_if_long("description"))
    ).selectExpr(
        "*",
        "CASE WHEN prev_details IS NULL THEN 'added' WHEN details <> prev_details THEN 'edited' END AS on_arrival",
        f"if(prev_details IS NULL, NULL, concat_ws(',', {changed_fields_sql})) AS edits",
        "if(next_details IS NULL, 'removed', NULL) AS afterwards",
    )
    changes = diffs.selectExpr(
        "show_id",
        """stack(2,
            run_no,      id, prev_run_no, on_arrival, edits,
            next_run_no, id, run_no,      afterwards, NULL
        ) AS (run_no, id, prev_run_no, change_type, changed_fields)""",
    )
    return changes.filter(
        "change_type IS NOT NULL AND run_no IS NOT NULL AND prev_run_no IS NOT NULL"
    )


def episode_versions(loads: DataFrame) -> DataFrame:
    """Return every episode version, valid from ``from_run`` (inclusive) to ``to_run`` (exclusive, null if current)."""
    remaining_runs_window = Window.partitionBy("show_id", "id").orderBy(
        F.desc("run_no")
    )
    superseding_run = F.expr("if(details <=> next_details, NULL, next_run_no)")
    return (
        episode_timeline(loads)
        .withColumn("to_run", F.min(superseding_run).over(remaining_runs_window))
        .filter("NOT details <=> prev_details")
        .selectExpr("show_id", "id", "details.*", "run_no AS from_run", "to_run")
    )


def show_release_profile(loads: DataFrame) -> DataFrame:
    """Summarize each show's current catalog in one row: episode counts, duration, main language and release cadence.

    The window and median run over distinct release dates, so their input is bounded to one row per show per day.
    """
    episode_stats = checkpoint(
        deduplicate_episodes(
            current_rows(loads.drop("name", "description", "type", "loaded_at"))
        )
        .groupBy("show_id", "language", "release_date")
        .agg(
            F.count("*").alias("episode_count"),
            F.count_if("explicit").alias("explicit_count"),
            F.sum("duration_ms").alias("total_duration_ms"),
        )
    )
    sum_exprs = [
        F.sum(name).alias(name)
        for name in ("episode_count", "explicit_count", "total_duration_ms")
    ]
    show_totals = (
        episode_stats.groupBy("show_id", "language")
        .agg(*sum_exprs)
        .groupBy("show_id")
        .agg(
            *sum_exprs,
            value_with_max_weight("language", "episode_count").alias("main_language"),
        )
    )
    release_dates = (
        episode_stats.filter("release_date IS NOT NULL")
        .select("show_id", "release_date")
        .distinct()
    )
    prev_release_date = F.lag("release_date").over(
        Window.partitionBy("show_id").orderBy("release_date")
    )
    release_cadence = (
        release_dates.withColumn("gap", F.datediff("release_date", prev_release_date))
        .groupBy("show_id")
        .agg(
            F.min("release_date").alias("first_release"),
            F.max("release_date").alias("last_release"),
            F.median("gap").alias("median_gap_days"),
        )
    )
    return show_totals.join(release_cadence, "show_id", "left")


def search_rank_changes(searches: DataFrame) -> DataFrame:
    """Return shows that entered, left or changed rank on a search's first page since its previous usable response."""
    responses = parse_searches(searches).filter("usable")
    search_results = checkpoint(
        responses.select(*SEARCH_REQUEST_SCHEMA, extract_show_ids())
    )
    result_pairs = with_previous(
        search_results,
        ["search_text"],
        ["fetched_at", "reply_id"],
        "show_ids",
        "old_ids",
    )
    positions = result_pairs.filter("old_ids IS NOT NULL").selectExpr(
        "reply_id",
        "search_text",
        "size(old_ids) AS old_size",
        "posexplode(concat(old_ids, show_ids)) AS (offset, show_id)",
    )
    ranks = (
        positions.filter("show_id IS NOT NULL")
        .groupBy("reply_id", "show_id", "search_text")
        .agg(
            F.expr("min(offset + 1L) FILTER (WHERE offset < old_size) AS old_rank"),
            F.expr(
                "min(offset + 1L - old_size) FILTER (WHERE offset >= old_size) AS new_rank"
            ),
        )
    )
    movement = """CASE
        WHEN old_rank IS NULL THEN 'entered'
        WHEN new_rank IS NULL THEN 'left'
        WHEN new_rank < old_rank THEN 'up'
        ELSE 'down'
    END"""
    return ranks.filter("NOT old_rank <=> new_rank").withColumn(
        "movement", F.expr(movement)
    )
