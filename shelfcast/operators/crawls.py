"""Completeness checks for crawls. A crawl is the set of pages fetched for one show in one run.

A crawl is complete when it has a usable start page, a usable page without a link, and a usable page
for every link. All checks use per-URL aggregates, so no task has to hold a crawl's pages in memory.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.ordered import running_sums

CRAWL_KEY = ["show_id", "crawl_id"]
START_SUFFIX = "offset=0"

CRAWL_STATUS_SCHEMA = {
    "show_id": "string",
    "crawl_id": "bigint",
    "fetched_pages": "bigint",
    "usable_pages": "bigint",
    "usable_urls": "bigint",
    "has_start": "boolean",
    "has_end": "boolean",
    "missing_links": "bigint",
    "item_count": "bigint",
    "announced_total": "bigint",
    "last_fetched_at": "timestamp_ntz",
    "is_complete": "boolean",
}


def is_start_url() -> Column:
    """Return a predicate that is true when ``url`` points to a show's first page."""
    return F.col("url").endswith(START_SUFFIX)


def summarize_crawl_urls(pages: DataFrame) -> DataFrame:
    """Aggregate parsed ``pages`` into fetch statistics per crawl and requested or linked URL.

    ``usable_at``, ``ended_at`` and ``linked_at`` record when the URL first returned a usable page, first
    returned a usable page without a link, and was first linked to, respectively.
    """
    url_refs = pages.selectExpr(
        "*", "explode(if(link IS NULL, array(true), array(true, false))) AS requested"
    )
    return _merge_url_stats(
        url_refs.selectExpr(
            *CRAWL_KEY,
            "if(requested, url, link) AS url",
            "if(requested, 1, 0) AS attempts",
            "if(requested AND usable, 1, 0) AS usable_pages",
            "if(requested AND usable, item_count, 0) AS item_count",
            "if(requested, total, NULL) AS announced_total",
            "if(requested, struct(fetched_at, page_id, status), NULL) AS last_attempt",
            "if(requested AND usable, fetched_at, NULL) AS usable_at",
            "if(usable AND link IS NULL, fetched_at, NULL) AS ended_at",
            "if(requested, NULL, fetched_at) AS linked_at",
        )
    )


def _merge_url_stats(url_stats: DataFrame) -> DataFrame:
    """Combine statistics per crawl and URL. The result does not depend on page arrival order."""
    return url_stats.groupBy(*CRAWL_KEY, "url").agg(
        *(
            F.sum(name).alias(name)
            for name in ("attempts", "usable_pages", "item_count")
        ),
        *(F.max(name).alias(name) for name in ("announced_total", "last_attempt")),
        *(F.min(name).alias(name) for name in ("usable_at", "ended_at", "linked_at")),
    )


def crawl_status(url_stats: DataFrame) -> DataFrame:
    """Return one ``CRAWL_STATUS_SCHEMA`` row per crawl, with page counts, missing links and ``is_complete``."""
    crawls = url_stats.groupBy(*CRAWL_KEY).agg(
        F.expr("sum(attempts) AS fetched_pages"),
        F.expr("sum(usable_pages) AS usable_pages"),
        F.expr("count(usable_at) AS usable_urls"),
        F.bool_or(F.isnotnull("usable_at") & is_start_url()).alias("has_start"),
        F.expr("count(ended_at) > 0 AS has_end"),
        F.expr(
            "count_if(linked_at IS NOT NULL AND usable_at IS NULL) AS missing_links"
        ),
        F.expr("sum(item_count) AS item_count"),
        F.expr("max(announced_total) AS announced_total"),
        F.expr("max(last_attempt.fetched_at) AS last_fetched_at"),
    )
    return crawls.withColumn(
        "is_complete", F.expr("has_start AND has_end AND missing_links = 0")
    )


def pending_requests(url_stats: DataFrame) -> DataFrame:
    """Return the URLs that have no usable page yet, with their last attempt, if any."""
    return url_stats.filter("usable_at IS NULL").selectExpr(
        *CRAWL_KEY,
        "url",
        "attempts",
        "last_attempt.fetched_at AS last_attempt_at",
        "last_attempt.status AS last_status",
    )


def crawl_progress(url_stats: DataFrame) -> DataFrame:
    """Return one row per crawl with ``completed_at``, the time it first became complete, or null if it never did.

    A later page may link to one that never arrives, so events are accumulated in time order: a link
    increments the count of pending URLs, and the first usable page for that URL decrements it.
    """
    flagged_urls = url_stats.withColumns(
        {
            "is_start": is_start_url().cast("int"),
            "was_owed": F.expr(
                "int(linked_at IS NOT NULL AND (usable_at IS NULL OR linked_at < usable_at))"
            ),
        }
    )
    events = flagged_urls.selectExpr(
        *CRAWL_KEY,
        """stack(4,
            linked_at,               was_owed,  0,        0, 0, 0L,
            usable_at,               -was_owed, is_start, 0, 1, 0L,
            ended_at,                0,         0,        1, 0, 0L,
            last_attempt.fetched_at, 0,         0,        0, 0, attempts - usable_pages
        ) AS (moment, debts, starts, ends, usable_urls, failed_replies)""",
    )
    running_sum_columns = ("debts", "starts", "ends")
    counts = [F.sum(name).alias(name) for name in ("usable_urls", "failed_replies")]
    events_by_time = (
        events.filter("moment IS NOT NULL")
        .groupBy(*CRAWL_KEY, "moment")
        .agg(*(F.sum(name).alias(name) for name in running_sum_columns), *counts)
    )
    is_complete = "debts_so_far = 0 AND starts_so_far > 0 AND ends_so_far > 0"
    return (
        running_sums(
            events_by_time,
            CRAWL_KEY,
            ["moment"],
            {f"{name}_so_far": F.col(name) for name in running_sum_columns},
        )
        .groupBy(*CRAWL_KEY)
        .agg(
            F.expr(f"min(moment) FILTER (WHERE {is_complete}) AS completed_at"), *counts
        )
    )
