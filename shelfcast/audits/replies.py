"""Data quality checks that compare catalogue API responses with what the tables ingest from them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.json_values import is_json_blank, json_as, json_type
from shelfcast.functions.parsing import evaluate_once
from shelfcast.schemas import EPISODE_SCHEMA
from shelfcast.session import checkpoint_with_metrics
from shelfcast.sources.replies import (
    extract_show_ids,
    parse_pages,
    parse_searches,
    explode_raw_items,
)

LEVELS_PER_PASS = 4


def search_truncation_audit(searches: DataFrame) -> DataFrame:
    """Count the reported results per search response that are ``unseen`` because only one page is fetched."""
    responses = parse_searches(searches).select("*", extract_show_ids())
    return responses.selectExpr(
        "reply_id",
        "search_text",
        "usable",
        "item_count",
        "bigint(array_size(array_distinct(array_compact(show_ids)))) AS distinct_shows",
        "total AS announced_total",
        "if(total < item_count, 0, total - item_count) AS unseen",
        "if(usable, link IS NOT NULL, NULL) AS truncated",
    )


def episode_item_validation(pages: DataFrame) -> DataFrame:
    """Report invalid items ('not_object') and fields ('missing', 'empty', 'misfit' or 'coarse_date')."""
    fields_sql = ", ".join(
        f"('{name}' AS field_name, raw.{name} AS value)" for name in EPISODE_SCHEMA
    )
    items = explode_raw_items(
        parse_pages(pages).select("page_id", "items"), EPISODE_SCHEMA
    )
    values = items.selectExpr(
        "page_id",
        "item_no",
        f"inline_outer(if(raw IS NULL, NULL, array({fields_sql})))",
    )
    findings = values.select(
        "page_id",
        "item_no",
        "field_name",
        evaluate_once(_field_validation_error()).alias("finding"),
    )
    return findings.filter("finding IS NOT NULL")


def episode_field_profile(pages: DataFrame) -> DataFrame:
    """Profile each dotted field path in the landed episode items by JSON type, and flag whether it is ``declared``.

    Items with the same schema have the same paths and types, so they are pre-aggregated. One sample per schema
    and show is then flattened, a few nesting levels per pass, until no objects remain.
    """
    items = parse_pages(pages).select(
        "show_id", "fetched_at", F.explode("items").alias("value")
    )
    fields = (
        items.groupBy("show_id", F.schema_of_variant("value"))
        .agg(
            F.count("*").alias("copies"),
            F.min("fetched_at").alias("seen_at"),
            F.any_value("value").alias("value"),
        )
        .withColumns(
            {
                "field_path": F.lit(None).cast("string"),
                "json_type": json_type(F.col("value")),
            }
        )
        .filter("json_type = 'object'")
    )
    has_objects = True
    while has_objects:
        for _ in range(LEVELS_PER_PASS):
            fields = _flatten_object_fields(fields)
        fields, metrics = checkpoint_with_metrics(
            fields, objects="count_if(json_type = 'object')"
        )
        has_objects = metrics["objects"] > 0
    return fields.groupBy("field_path", "json_type").agg(
        F.sum("copies").alias("value_count"),
        F.count_distinct("show_id").alias("show_count"),
        F.min("seen_at").alias("first_seen_at"),
        F.col("field_path").isin(*EPISODE_SCHEMA).alias("declared"),
    )


def _flatten_object_fields(fields: DataFrame) -> DataFrame:
    """Explode each JSON object into one row per member. Other fields are kept with their values set to null."""
    members = fields.selectExpr(
        "*", "explode_outer(try_cast(value AS map<string, variant>)) AS (key, member)"
    )
    return members.filter("key IS NOT NULL OR json_type <> 'object'").select(
        "show_id",
        "copies",
        "seen_at",
        F.concat_ws(".", "field_path", "key").alias("field_path"),
        F.when(F.isnull("key"), F.col("json_type"))
        .otherwise(json_type(F.col("member")))
        .alias("json_type"),
        F.col("member").alias("value"),
    )


def _field_validation_error() -> Column:
    """Return the validation error for the ``value`` of the episode field in ``field_name``, or null if it is valid."""
    name, value = F.col("field_name"), F.col("value")
    finding = (
        F.when(name.isNull(), "not_object")
        .when(value.isNull(), "missing")
        .when(is_json_blank(value), "empty")
    )
    for sql_type in sorted(set(EPISODE_SCHEMA.values())):
        has_type = name.isin(
            *(field for field in EPISODE_SCHEMA if EPISODE_SCHEMA[field] == sql_type)
        )
        finding = finding.when(has_type & json_as(value, sql_type).isNull(), "misfit")
    is_partial_date = F.length(value.try_cast("string")) < len("YYYY-MM-DD")
    return finding.when((name == "release_date") & is_partial_date, "coarse_date")
