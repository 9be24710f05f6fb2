"""Ingest responses from the remote service into the catalogue job's landing zones."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.crawls import CRAWL_KEY, summarize_crawl_urls, pending_requests
from shelfcast.operators.keyed import latest_per_key
from shelfcast.plans.catalog_job import ReplyLanding
from shelfcast.schemas import SHOW
from shelfcast.sources.landing import Landing
from shelfcast.sources.replies import parse_pages, parse_searches, explode_typed_items
from shelfcast.sources.service import CatalogService


def extract_show_ids(search_replies: DataFrame) -> DataFrame:
    """Return the distinct ``show_id`` values from the latest usable response to each search."""
    usable = (
        parse_searches(search_replies)
        .filter("usable")
        .select("search_text", "fetched_at", "reply_id", "items")
    )
    items = explode_typed_items(
        latest_per_key(usable, ["search_text"], ["fetched_at", "reply_id"]).select(
            "items"
        ),
        SHOW,
    )
    return (
        items.filter("is_good AND id IS NOT NULL")
        .selectExpr("id AS show_id")
        .distinct()
    )


class CatalogFetcher:
    """Sends requests from the executors and lands every response as a JSON file, including errors."""

    def __init__(self, service: CatalogService, landing: ReplyLanding):
        self.service = service
        self.landing = landing

    def search(self, searches: DataFrame) -> None:
        """Fetch and land only the first page of shows for each ``search_text``."""
        requests = (
            searches.select("search_text")
            .distinct()
            .withColumn("url", self.service.search_url("search_text"))
        )
        _write_replies(
            self.service.fetch(requests, follow_links=False), self.landing.searches
        )

    def crawl(self, shows: DataFrame, crawl_id: int) -> None:
        """Fetch and land every episode page for each ``show_id``, following pagination links from the first page.

        Pagination for a show stops at the first failure, such as an expired token. Calling this again with the
        same ``crawl_id`` starts any unstarted shows and resumes the others from their pending URLs.
        """
        receipts = self.landing.pages.receipts().filter(F.col("crawl_id") == crawl_id)
        pending = pending_requests(
            summarize_crawl_urls(parse_pages(self.landing.pages.read(receipts)))
        ).select(*CRAWL_KEY, "url")
        started_shows = receipts.select("show_id").distinct()
        new_shows = (
            shows.select("show_id")
            .distinct()
            .join(started_shows, "show_id", "left_anti")
        )
        start_requests = new_shows.select(
            "show_id",
            F.lit(crawl_id).cast("bigint"),
            self.service.episodes_url("show_id"),
        )
        _write_replies(
            self.service.fetch(pending.union(start_requests), follow_links=True),
            self.landing.pages,
        )


def _write_replies(replies: DataFrame, landing: Landing) -> None:
    """Write each response under a hash of its request and time, so a task retry cannot overwrite a committed file."""
    reply_id = F.shiftrightunsigned(
        F.xxhash64(*(name for name in replies.columns if name != "body")), 1
    )
    landing.put(replies.withColumn(landing.kind.id_column, reply_id))
