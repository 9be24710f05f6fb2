"""Streaming jobs for episode loads and landed episode pages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.text import DEFAULT_PHRASE, names_phrase
from shelfcast.operators.crawls import CRAWL_KEY, summarize_crawl_urls, crawl_progress
from shelfcast.operators.keyed import earliest, latest_per_key
from shelfcast.schemas import EPISODE_SCHEMA, EPISODE_LOADS_SCHEMA, PAGE_REQUEST_SCHEMA
from shelfcast.session import checkpoint, run_concurrently
from shelfcast.sources.namespaces import Namespace
from shelfcast.sources.replies import parse_pages
from shelfcast.streaming.jobs import StreamJob, stream_updated_key_history

POSITION_SORT_COLUMNS = ["run_no", "row_id"]
LOAD_SORT_COLUMNS = ["loaded_at", "row_id"]

PHRASE_VERSION_SCHEMA = {**EPISODE_SCHEMA, "run_no": "bigint", "row_id": "bigint"}
EPISODE_OCCURRENCE_SCHEMA = {
    name: EPISODE_LOADS_SCHEMA[name]
    for name in (
        "id",
        "show_id",
        "run_no",
        "name",
        "release_date",
        "loaded_at",
        "row_id",
    )
}
CRAWL_PROGRESS_SCHEMA = {
    "show_id": "string",
    "crawl_id": "bigint",
    "completed_at": "timestamp_ntz",
    "usable_urls": "bigint",
    "failed_replies": "bigint",
}


class PhraseStream(StreamJob):
    """Track the latest version of each episode that matches the phrase, ordered by ``run_no``, then ``row_id``.

    Each batch appends only its own latest versions, and reads deduplicate using the same ordering, so a late-arriving
    older snapshot never overwrites newer data. Matching rows with a null id go to ``phrase_rows_without_id``.
    """

    name = "phrase"

    def __init__(self, namespace: Namespace, phrase: str = DEFAULT_PHRASE):
        super().__init__(namespace)
        self.phrase = phrase
        self.versions = namespace.keyed_log(
            "phrase_versions", PHRASE_VERSION_SCHEMA, ["id"], POSITION_SORT_COLUMNS
        )
        self.without_id = namespace.append_table(
            "phrase_rows_without_id", EPISODE_LOADS_SCHEMA
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        matched_df = checkpoint(batch_df.filter(names_phrase(self.phrase)))
        latest_df = latest_per_key(
            matched_df.filter("id IS NOT NULL").select(*PHRASE_VERSION_SCHEMA),
            ["id"],
            POSITION_SORT_COLUMNS,
        )
        run_concurrently(
            self.spark,
            lambda: self.versions.append(latest_df, batch_id),
            lambda: self.without_id.append(matched_df.filter("id IS NULL"), batch_id),
        )

    def episodes(self) -> DataFrame:
        """Return the stored episodes, each with its source run number."""
        return self.versions.read().drop("row_id")


class NewEpisodeStream(StreamJob):
    """Deduplicate full episode snapshots into ``episode_feed``, appending each id once, when it first arrives.

    A late-arriving earlier row for a known id goes to ``earlier_sightings`` instead. The state store holds the
    earliest row per id, so a batch reads neither table and writes only changes.
    """

    name = "new_episodes"

    def __init__(self, namespace: Namespace):
        super().__init__(namespace)
        self.feed = namespace.append_table("episode_feed", EPISODE_OCCURRENCE_SCHEMA)
        self.corrections = namespace.append_table(
            "earlier_sightings", EPISODE_OCCURRENCE_SCHEMA
        )

    def changes(self, stream_df: DataFrame) -> DataFrame:
        """Emit the earliest row per id if it arrived in the current batch, flagging unseen ids with ``is_new``."""
        # In a stream, current_timestamp() is the batch timestamp, even on replay, so it identifies the batch.
        occurrences_df = stream_df.filter("id IS NOT NULL").withColumn(
            "batch_time", F.current_timestamp()
        )
        state_df = occurrences_df.groupBy("id").agg(
            F.min_by(
                F.struct(*EPISODE_OCCURRENCE_SCHEMA, "batch_time"),
                F.struct(*LOAD_SORT_COLUMNS),
            ).alias("earliest"),
            F.expr("min(batch_time) = max(batch_time) AS is_new"),
        )
        return state_df.filter("earliest.batch_time = current_timestamp()").select(
            "earliest.*", "is_new"
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # State only advances if the batch is evaluated, so materialize it even on a replay that both tables skip.
        changes_df = checkpoint(batch_df)
        run_concurrently(
            self.spark,
            lambda: self.feed.append(
                changes_df.filter("is_new").select(*EPISODE_OCCURRENCE_SCHEMA), batch_id
            ),
            lambda: self.corrections.append(
                changes_df.filter("NOT is_new").select(*EPISODE_OCCURRENCE_SCHEMA),
                batch_id,
            ),
        )

    def register(self) -> DataFrame:
        """Return the earliest row for every id seen so far, regardless of arrival order."""
        earliest_df = earliest(
            self.feed.read().union(self.corrections.read()), ["id"], LOAD_SORT_COLUMNS
        )
        return earliest_df.drop("row_id").withColumnRenamed(
            "loaded_at", "first_seen_at"
        )


class CrawlStream(StreamJob):
    """Maintain ``crawl_progress``, which records when each crawl first completed so that its load can start.

    The input stream contains pages with their ``body``. Each page is parsed once, and only its metadata is kept in
    the state store. Each batch recomputes and appends the progress of the affected crawls.
    """

    name = "crawls"

    def __init__(self, namespace: Namespace):
        super().__init__(namespace)
        self.log = namespace.keyed_log(
            "crawl_progress",
            {**CRAWL_PROGRESS_SCHEMA, "batch_id": "bigint"},
            CRAWL_KEY,
            ["batch_id"],
        )

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return stream_updated_key_history(
            parse_pages(stream_df.select(*PAGE_REQUEST_SCHEMA, "body")).drop("items"),
            CRAWL_KEY,
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # State only advances if the batch is evaluated, so materialize it even on a replay that the table skips.
        url_summary_df = checkpoint(summarize_crawl_urls(batch_df))
        self.log.append(
            crawl_progress(url_summary_df).selectExpr("*", f"{batch_id}L AS batch_id"),
            batch_id,
        )

    def progress(self) -> DataFrame:
        """Return the latest progress row for each crawl."""
        return self.log.read().drop("batch_id")
