"""Data quality checks on the pagination chains of landed episode pages."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.operators.chains import walk_chains
from shelfcast.operators.crawls import (
    CRAWL_KEY,
    summarize_crawl_urls,
    crawl_status,
    is_start_url,
    pending_requests,
)
from shelfcast.operators.keyed import latest_per_key, lookup_join
from shelfcast.schemas import PAGE_REQUEST_SCHEMA
from shelfcast.session import checkpoint
from shelfcast.sources.replies import parse_pages

FETCH_ORDER_COLUMNS = ["fetched_at", "page_id"]


def page_chain_check(pages: DataFrame) -> DataFrame:
    """Check that each crawl landed all of its pages and that its item count matches the total reported by the API."""
    return crawl_status(summarize_crawl_urls(parse_pages(pages))).selectExpr(
        *CRAWL_KEY,
        "fetched_pages",
        "usable_pages",
        "usable_pages - usable_urls AS repeated_pages",
        "has_start",
        "has_end",
        "missing_links",
        "is_complete",
        "item_count",
        "announced_total",
        "item_count <=> announced_total AS count_agrees",
    )


def crawl_resume_requests(pages: DataFrame) -> DataFrame:
    """Return each crawl's requested or linked URLs that have not returned a usable page."""
    return pending_requests(summarize_crawl_urls(parse_pages(pages)))


def page_chain_walk(pages: DataFrame) -> DataFrame:
    """Traverse each crawl's links from its latest start page, returning each page with its step and item offset.

    Duplicate URLs resolve to the latest usable page. The last step's ``ending`` is 'end' if it has no link,
    'broken' if the linked page is missing, or 'loop' if the link forms a cycle.
    """
    usable = (
        parse_pages(pages)
        .filter("usable")
        .select(*PAGE_REQUEST_SCHEMA, "link", "item_count")
    )
    latest = checkpoint(
        latest_per_key(usable, [*CRAWL_KEY, "url"], FETCH_ORDER_COLUMNS)
    )
    starts = latest_per_key(
        latest.filter(is_start_url()).select(*CRAWL_KEY, *FETCH_ORDER_COLUMNS),
        CRAWL_KEY,
        FETCH_ORDER_COLUMNS,
    )
    link_targets = latest.selectExpr(*CRAWL_KEY, "url AS link", "page_id AS successor")
    nodes = checkpoint(
        lookup_join(latest, link_targets, [*CRAWL_KEY, "link"], "left")
        .join(starts.selectExpr("page_id", "true AS is_start"), "page_id", "left")
        .withColumn("is_end", F.isnull("link"))
        .selectExpr(
            *CRAWL_KEY,
            "page_id AS node",
            "successor",
            "item_count AS weight",
            "is_start",
            "is_end",
        )
    )
    steps = checkpoint(nodes.join(walk_chains(nodes), "node"))
    last_steps = steps.groupBy(*CRAWL_KEY).agg(
        F.max_by("node", "step_no").alias("node")
    )
    ending_sql = "CASE WHEN is_end THEN 'end' WHEN successor IS NULL THEN 'broken' ELSE 'loop' END"
    return steps.join(
        last_steps.selectExpr("node", "true AS is_last"), "node", "left"
    ).selectExpr(
        *CRAWL_KEY,
        "step_no",
        "node AS page_id",
        "weight AS item_count",
        "weight_before AS items_before",
        f"if(is_last, {ending_sql}, NULL) AS ending",
    )


def fetch_outages(pages: DataFrame, max_gap_minutes: int = 60) -> DataFrame:
    """Sessionize failed page requests into outages by ``status``, such as 401 (expired token) or 429 (rate limit).

    An outage ends when no failure with that status follows within ``max_gap_minutes`` clock minutes. Failures are
    pre-aggregated per minute, so window size is bounded by the time range rather than the number of failures.
    """
    unusable = parse_pages(pages).filter("NOT usable")
    failures = unusable.selectExpr(
        "status",
        "1440L * unix_date(date(fetched_at)) + 60 * hour(fetched_at) + minute(fetched_at) AS minute",
        "fetched_at AS started_at",
        "fetched_at AS ended_at",
        "1 AS failed_replies",
    )
    aggregations = [
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("failed_replies").alias("failed_replies"),
    ]
    status_window = Window.partitionBy("status").orderBy("minute")
    return (
        failures.groupBy("status", "minute")
        .agg(*aggregations)
        .withColumn(
            "after_quiet",
            F.col("minute") - F.lag("minute").over(status_window) > max_gap_minutes,
        )
        .withColumn("spell", F.count_if("after_quiet").over(status_window))
        .groupBy("status", "spell")
        .agg(*aggregations)
        .drop("spell")
    )
