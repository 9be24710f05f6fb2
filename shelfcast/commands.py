"""CLI command handlers. Each handler returns an exit code, or None on success."""

import inspect
import os
import tomllib
from argparse import Namespace as Arguments
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from shelfcast.audits import queries as audits
from shelfcast.models import queries as models
from shelfcast.plans import queries as plans
from shelfcast.plans.catalog_fetch import CatalogFetcher, extract_show_ids
from shelfcast.plans.catalog_job import CatalogJob, CatalogSettings, ReplyLanding
from shelfcast.plans.csv_staging import (
    append_new_sales_csv,
    convert_workbooks,
    replace_from_csv,
)
from shelfcast.plans.sales_job import SalesJob, SalesSettings
from shelfcast.plans.totals import ProcedureCall
from shelfcast.reports import queries as reports
from shelfcast.schemas import (
    EPISODE_SCHEMA,
    EPISODE_LOADS_SCHEMA,
    EXPECTED_FILES_SCHEMA,
    SALES_FACT_SCHEMA,
    SHOW,
)
from shelfcast.session import create_small_df
from shelfcast.sources.landing import CSV_FILES, WORKBOOKS, Landing
from shelfcast.sources.namespaces import Namespace
from shelfcast.sources.service import CatalogService
from shelfcast.streaming.catalog import CrawlStream, NewEpisodeStream, PhraseStream
from shelfcast.streaming.deliveries import DeliveryStream
from shelfcast.streaming.jobs import StreamJob, read_parquet_stream
from shelfcast.streaming.sales import DailyTotalsStream, RollupStream
from shelfcast.streaming.uploads import DeliveryGateStream, WorkbookStream

MERGE_REFUSED = 3
TOKEN_VARIABLE = "CATALOG_TOKEN"

FILE_KINDS = {"workbooks": WORKBOOKS, "csv": CSV_FILES}
CATALOG_FIELDS = {"shows": SHOW, "episodes": EPISODE_SCHEMA}
STREAMS = (
    "workbooks",
    "delivery-gate",
    "deliveries",
    "rollups",
    "daily-totals",
    "phrase",
    "new-episodes",
    "crawls",
)


class UsageError(Exception):
    """Raised when a required argument, setting or environment variable is missing or invalid."""


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all queries that run against a data directory, keyed by name."""
    return {
        name: function
        for module in (plans, reports, audits, models)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def land(spark: SparkSession, args: Arguments) -> None:
    """Ingest new workbooks or CSV files from a source directory into a landing zone."""
    count = Landing(spark, args.landing, FILE_KINDS[args.kind]).take_in(args.source)
    print(f"landed {count} files")


def sales_job(spark: SparkSession, args: Arguments) -> int | None:
    """Load the deliveries whose workbooks have all landed, and merge the four totals tables."""
    if args.expect:
        expected_df = create_small_df(
            spark, EXPECTED_FILES_SCHEMA, [(1, path, path) for path in args.expect]
        )
    else:
        expected_df = spark.read.parquet(args.expected_files)
    return _print_merge_results(
        SalesJob(spark, _load_settings(args.settings, "sales", SalesSettings)).run(
            expected_df
        )
    )


def call(spark: SparkSession, args: Arguments) -> int | None:
    """Merge aggregates from the stored sales table into the selected totals tables."""
    job = SalesJob(spark, _load_settings(args.settings, "sales", SalesSettings))
    return _print_merge_results(job.call(args.procedures))


def convert(spark: SparkSession, args: Arguments) -> None:
    """Convert each landed workbook to a CSV file in a staging directory."""
    landing = Landing(spark, args.landing, WORKBOOKS)
    staging = Landing(spark, args.staging, CSV_FILES)
    convert_workbooks(landing, staging, Namespace(spark, args.tables))


def load_csv(spark: SparkSession, args: Arguments) -> None:
    """Load staged CSV files: append new sales to staged_sales, or overwrite the shows or episodes table."""
    namespace = Namespace(spark, args.tables)
    staging = Landing(spark, args.staging, CSV_FILES)
    if args.kind == "sales":
        append_new_sales_csv(namespace, staging)
    else:
        replace_from_csv(namespace, args.kind, CATALOG_FIELDS[args.kind], staging)


def fetch(spark: SparkSession, args: Arguments) -> None:
    """Search the catalog service for shows and land all their episode pages. Rerun to resume."""
    if TOKEN_VARIABLE not in os.environ:
        raise UsageError(
            f"put the service's bearer token into the environment variable {TOKEN_VARIABLE}"
        )
    service = _load_settings(
        args.settings, "service", CatalogService, token=os.environ[TOKEN_VARIABLE]
    )
    landing = ReplyLanding(
        spark, _load_settings(args.settings, "catalog", CatalogSettings).landing_folder
    )
    fetcher = CatalogFetcher(service, landing)
    if args.search:
        fetcher.search(_create_string_df(spark, "search_text", args.search))
    show_ids_df = (
        _create_string_df(spark, "show_id", args.show)
        if args.show
        else extract_show_ids(landing.searches.read())
    )
    fetcher.crawl(show_ids_df, args.crawl_id)


def catalog_job(spark: SparkSession, args: Arguments) -> int | None:
    """Overwrite the shows and episodes tables from the landed API responses, and merge the phrase table."""
    result = CatalogJob(
        spark, _load_settings(args.settings, "catalog", CatalogSettings)
    ).run()
    print(
        f"phrase table: {result.status}, {result.updated_rows} updated, {result.inserted_rows} inserted"
    )
    return MERGE_REFUSED if result.refused else None


def stream(spark: SparkSession, args: Arguments) -> None:
    """Run a streaming job from its checkpoint until it catches up, or indefinitely with --every."""
    job, source_df = _build_stream_job(Namespace(spark, args.tables), args)
    if args.every:
        job.start(source_df, processingTime=args.every).awaitTermination()
    else:
        job.catch_up(source_df)


def query(spark: SparkSession, args: Arguments) -> None:
    """Run a named job, report, audit or model against the tables in a data directory."""
    result_df = named_queries()[args.name](spark, args.data)
    if args.out:
        result_df.write.parquet(args.out)
    else:
        result_df.show(truncate=False)


def _load_settings[Settings](
    path: str, section: str, kind: Callable[..., Settings], **further: str
) -> Settings:
    try:
        return kind(
            **tomllib.loads(Path(path).read_text(encoding="utf-8")).get(section, {}),
            **further,
        )
    except (OSError, TypeError, ValueError) as error:
        raise UsageError(f"cannot use [{section}] of {path}: {error}") from error


def _create_string_df(spark: SparkSession, column: str, values: list[str]) -> DataFrame:
    return create_small_df(spark, {column: "string"}, [(value,) for value in values])


def _print_merge_results(results: list[ProcedureCall]) -> int | None:
    for result in results:
        print(
            f"{result.rollup_name}: {result.status}, {result.updated_rows} updated, {result.inserted_rows} inserted"
        )
    return (
        MERGE_REFUSED if any(result.status == "refused" for result in results) else None
    )


def _build_stream_job(
    namespace: Namespace, args: Arguments
) -> tuple[StreamJob, DataFrame]:
    spark = namespace.spark
    source = args.source
    max_files = args.max_files
    match args.name:
        case "workbooks":
            return WorkbookStream(namespace), Landing(spark, source, WORKBOOKS).watch(
                max_files
            )
        case "delivery-gate" | "deliveries":
            if not args.expected_files:
                raise UsageError("the delivery gate needs --expected-files")
            expected_df = spark.read.parquet(args.expected_files)
            landing = Landing(spark, source, WORKBOOKS)
            if args.name == "deliveries":
                return (
                    DeliveryStream(namespace, expected_df, landing),
                    landing.watch_receipts(),
                )
            return DeliveryGateStream(namespace, expected_df), landing.watch_receipts(
                max_files
            )
        case "rollups":
            return RollupStream(namespace), read_parquet_stream(
                spark, source, SALES_FACT_SCHEMA, max_files
            )
        case "daily-totals":
            return DailyTotalsStream(namespace), read_parquet_stream(
                spark, source, SALES_FACT_SCHEMA, max_files
            )
        case "phrase":
            return PhraseStream(namespace, args.phrase), read_parquet_stream(
                spark, source, EPISODE_LOADS_SCHEMA, max_files
            )
        case "new-episodes":
            return NewEpisodeStream(namespace), read_parquet_stream(
                spark, source, EPISODE_LOADS_SCHEMA, max_files
            )
        case "crawls":
            return CrawlStream(namespace), ReplyLanding(spark, source).pages.watch(
                max_files
            )
    raise UsageError(f"there is no stream job {args.name}")
