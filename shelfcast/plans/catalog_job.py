"""End-to-end catalog job: load landed API responses into the shows, episodes and phrase tables."""

from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession

from shelfcast.functions.text import DEFAULT_PHRASE
from shelfcast.operators.merge import MergeResult
from shelfcast.plans.catalog_lists import EpisodeLoader, ShowLoader
from shelfcast.plans.episode_files import EpisodeFileStore
from shelfcast.plans.phrase_episodes import PhraseTable
from shelfcast.schemas import EPISODE_SCHEMA, SHOW
from shelfcast.session import run_concurrently
from shelfcast.sources.landing import EPISODE_PAGES, SEARCH_RESPONSES, Landing
from shelfcast.sources.namespaces import Namespace
from shelfcast.sources.tables import Table


@dataclass(frozen=True)
class CatalogSettings:
    """Input and output settings for the catalog job. The namespace is a warehouse subfolder of the same name.

    If ``staging_folder`` is set, one episode CSV file per show is written to it. With ``refuse_vanished_fields``, a
    list is rejected if a declared field is missing from every item, so that nulls do not overwrite stored values.
    """

    landing_folder: str
    warehouse_folder: str
    namespace: str = "podcasts"
    shows_table: str = "shows"
    episodes_table: str = "episodes"
    phrase_table: str = "phrase_episodes"
    phrase: str = DEFAULT_PHRASE
    staging_folder: str | None = None
    refuse_vanished_fields: bool = False


class ReplyLanding:
    """Landing zones for the catalog API's search responses and episode pages."""

    def __init__(self, spark: SparkSession, path: str):
        self.searches = Landing(spark, f"{path}/searches", SEARCH_RESPONSES)
        self.pages = Landing(spark, f"{path}/pages", EPISODE_PAGES)


class CatalogJob:
    """Loads the catalog, creating its namespace and tables if needed. A failed fetch never overwrites valid rows.

    Runs are incremental: only new responses and those of newly selected lists are read. Invalid input is recorded
    in the ``unusable_searches``, ``bad_show_items``, ``unusable_pages``, ``incomplete_crawls`` and
    ``bad_episode_items`` reports, and lists with a missing field in ``<table>_vanished_fields``.
    """

    def __init__(self, spark: SparkSession, settings: CatalogSettings):
        self.spark = spark
        self.settings = settings
        self.landing = ReplyLanding(spark, settings.landing_folder)
        self.namespace = Namespace(
            spark,
            f"{settings.warehouse_folder}/{settings.namespace}",
            settings.namespace,
        )

    @cached_property
    def shows(self) -> ShowLoader:
        """The loader for search responses."""
        settings = self.settings
        return ShowLoader(
            self.namespace,
            self.landing.searches,
            settings.shows_table,
            settings.refuse_vanished_fields,
        )

    @cached_property
    def episodes(self) -> EpisodeLoader:
        """The loader for episode pages."""
        settings = self.settings
        pages = self.landing.pages
        files = (
            EpisodeFileStore(self.spark, settings.staging_folder)
            if settings.staging_folder
            else None
        )
        return EpisodeLoader(
            self.namespace,
            pages,
            settings.episodes_table,
            settings.refuse_vanished_fields,
            files,
        )

    def run(self) -> MergeResult:
        """Load shows and episodes concurrently and return the phrase table's merge result."""
        return run_concurrently(self.spark, self.refresh_episodes, self.load_shows)[0]

    def load_shows(self) -> Table:
        """Update the shows table and its ``<table>_csv`` export from each search's latest usable response."""
        return self.shows.load()

    def load_episodes(self) -> Table:
        """Update the episodes table from all usable pages of each show's latest complete crawl."""
        return self.episodes.load()

    def refresh_episodes(self) -> MergeResult:
        """Load the episodes table, then merge its matching episodes into the phrase table."""
        phrase_table = PhraseTable(
            self.namespace, self.settings.phrase, self.settings.phrase_table
        )
        return phrase_table.merge(self.load_episodes().read())

    def stacked(self) -> DataFrame:
        """Return the union of the three tables; ``source_key`` is the search or show that each row came from."""
        read = self.namespace.read
        settings = self.settings
        dfs = [
            read(settings.shows_table).selectExpr(
                "'shows' AS table_name", "search_text AS source_key", *SHOW
            ),
            read(settings.episodes_table).selectExpr(
                "'episodes' AS table_name", "show_id AS source_key", *EPISODE_SCHEMA
            ),
            read(settings.phrase_table).selectExpr(
                "'phrase_episodes' AS table_name", *EPISODE_SCHEMA
            ),
        ]
        combined = reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
        )
        return combined.select(
            "table_name", "source_key", *EPISODE_SCHEMA, "total_episodes"
        )
