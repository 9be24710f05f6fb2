"""Data quality checks on the loaded episodes and the phrase table they are merged into."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.keys import hash_if_long
from shelfcast.functions.text import DEFAULT_PHRASE, normalize_text, names_phrase
from shelfcast.operators.episodes import current_rows
from shelfcast.operators.keyed import SizedLookup, latest_per_key
from shelfcast.schemas import EPISODE_DETAIL_COLUMNS, SHOW
from shelfcast.sources.replies import parse_searches, explode_typed_items


def repeated_episode_ids(loads: DataFrame, phrase: str = DEFAULT_PHRASE) -> DataFrame:
    """Find duplicate episode ids within a run. Two copies with the phrase in their name cause its merge to be rejected.

    Duplicates are detected from the key columns alone, so descriptions are compared only for those ids.
    """
    key_columns = ["run_no", "id"]
    duplicate_keys = (
        loads.filter("id IS NOT NULL")
        .groupBy(*key_columns)
        .count()
        .filter("count > 1")
        .select(*key_columns)
    )
    return (
        SizedLookup(duplicate_keys)
        .join_onto(loads, key_columns, "left_semi")
        .withColumn("description", hash_if_long("description"))
        .groupBy(*key_columns)
        .agg(
            F.count("*").alias("copies"),
            F.count_distinct("show_id").alias("show_count"),
            F.count_distinct(F.struct(*EPISODE_DETAIL_COLUMNS)).alias("versions"),
            F.count_if(names_phrase(phrase)).alias("phrase_copies"),
        )
        .withColumn("breaks_merge", F.col("phrase_copies") > 1)
    )


def phrase_near_misses(loads: DataFrame, phrase: str = DEFAULT_PHRASE) -> DataFrame:
    """Find current episodes that mention the phrase in their name or description.

    ``match_kind`` is 'exact' if the episode qualifies for the phrase table, 'folded' if the name matches after
    normalizing case, accents and whitespace, and 'description' if only the description matches.
    """
    normalized_phrase = (
        loads.sparkSession.range(1, numPartitions=1)
        .select(normalize_text(F.lit(phrase)))
        .scalar()
    )
    match_kind = (
        F.when(names_phrase(phrase), "exact")
        .when(normalize_text(F.col("name")).contains(normalized_phrase), "folded")
        .when(
            normalize_text(F.col("description")).contains(normalized_phrase),
            "description",
        )
    )
    matched = current_rows(loads).select(
        "row_id", "show_id", "id", "name", match_kind.alias("match_kind")
    )
    return matched.filter("match_kind IS NOT NULL")


def stale_phrase_episodes(
    phrase_table: DataFrame, loads: DataFrame, phrase: str = DEFAULT_PHRASE
) -> DataFrame:
    """Find phrase table ids that no merge will update, with the reason: 'renamed', 'removed' or 'null_id'."""
    stored_counts = phrase_table.groupBy("id").agg(F.count("*").alias("stored_rows"))
    latest_runs = SizedLookup(
        loads.groupBy("show_id").agg(F.max("run_no").alias("current_run_no"))
    )
    stored_ids = SizedLookup(stored_counts.select("id").filter("id IS NOT NULL"))
    episode_runs = (
        stored_ids.join_onto(
            loads.select("id", "show_id", "run_no", "row_id", "name"),
            ["id"],
            "left_semi",
        )
        .groupBy("id", "show_id", "run_no")
        .agg(
            F.bool_or(names_phrase(phrase)).alias("names_phrase"),
            F.max(F.struct("row_id", "name")).alias("last_row"),
        )
    )
    is_current = F.col("run_no") == F.col("current_run_no")
    episodes = (
        latest_runs.join_onto(episode_runs, ["show_id"])
        .groupBy("id")
        .agg(
            F.bool_or(is_current & F.col("names_phrase")).alias("is_live"),
            F.max(F.when(is_current, F.col("last_row"))).alias("current_row"),
            F.max("run_no").alias("last_run_no"),
        )
    )
    return (
        stored_counts.join(episodes, "id", "left")
        .filter("is_live IS NOT TRUE")
        .selectExpr(
            "id",
            "CASE WHEN id IS NULL THEN 'null_id' WHEN current_row IS NULL THEN 'removed' ELSE 'renamed' END AS reason",
            "stored_rows",
            "current_row.name AS current_name",
            "last_run_no",
        )
    )


def show_episode_reconciliation(searches: DataFrame, loads: DataFrame) -> DataFrame:
    """Reconcile each show's loaded episode count with the total reported by the latest search that returned it."""
    responses = parse_searches(searches).select("reply_id", "fetched_at", "items")
    items = explode_typed_items(responses, SHOW).filter("is_good AND id IS NOT NULL")
    search_results = items.selectExpr(
        "id AS show_id",
        "name AS show_name",
        "total_episodes",
        "fetched_at",
        "reply_id",
        "-item_no AS earliness",
    )
    latest_results = latest_per_key(
        search_results, ["show_id"], ["fetched_at", "reply_id", "earliness"]
    )
    run_counts = loads.groupBy("show_id", "run_no").agg(
        F.count_distinct("id").alias("loaded_episodes")
    )
    status_sql = """CASE
        WHEN reply_id IS NULL THEN 'not_listed'
        WHEN run_no IS NULL THEN 'not_loaded'
        WHEN total_episodes IS NULL THEN 'no_total'
        WHEN loaded_episodes < total_episodes THEN 'short'
        WHEN loaded_episodes > total_episodes THEN 'over'
        ELSE 'equal'
    END AS status"""
    shows = latest_results.join(
        latest_per_key(run_counts, ["show_id"], ["run_no"]), "show_id", "full"
    )
    return shows.selectExpr(
        "show_id", "show_name", "total_episodes", "loaded_episodes", status_sql
    )
