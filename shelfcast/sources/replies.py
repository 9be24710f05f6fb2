"""Parse the catalog service's JSON responses using explicit schemas.

A response is ``usable`` if it is valid JSON with an array of items at the expected path. An item is valid (``is_good``)
if it is an object whose declared fields all convert to their types; blank fields become null and are always valid.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.json_values import is_json_blank, json_as
from shelfcast.functions.parsing import evaluate_once
from shelfcast.schemas import SHOW, Columns

# Read values as variants and cast them later, so one malformed item cannot invalidate the whole response.
LISTING_SCHEMA = {"items": "array<variant>", "next": "variant", "total": "variant"}
# A response with duplicate keys is still valid JSON; the last value is used.
DUPLICATE_KEYS_SETTING = "spark.sql.variant.allowDuplicateKeys"


def parse_pages(pages: DataFrame) -> DataFrame:
    """Replace the ``body`` of each episode page with its parsed fields.

    Adds ``usable``, ``items``, ``item_count``, ``link`` (the next page URL, if any), ``total`` and the
    error ``status``.
    """
    return _parse_responses(pages, "")


def parse_searches(replies: DataFrame) -> DataFrame:
    """Replace the ``body`` of each search response with the same columns that ``parse_pages`` adds."""
    return _parse_responses(replies, ".shows")


def explode_raw_items(replies: DataFrame, columns: Columns) -> DataFrame:
    """Explode ``items`` into rows with a 1-based ``item_no`` and a ``raw`` struct of the declared fields.

    ``raw`` is null if the item is not an object, and a field of ``raw`` is null if its key is missing.
    """
    other_cols = [name for name in replies.columns if name != "items"]
    return replies.select(
        *other_cols, F.posexplode("items").alias("offset", "item")
    ).select(
        *other_cols,
        F.expr("offset + 1L AS item_no"),
        evaluate_once(_extract_declared_fields(F.col("item"), columns)).alias("raw"),
    )


def explode_typed_items(
    replies: DataFrame, columns: Columns, text_fields: Sequence[str] = ()
) -> DataFrame:
    """Explode ``items`` into rows with ``item_no``, the typed ``columns`` and ``is_good``.

    Each field in ``text_fields`` also gets a ``<field>_text`` column with the original text from the service.
    """
    raw = F.col("raw")
    text_cols = (
        json_as(raw[name], "string").alias(f"{name}_text") for name in text_fields
    )
    items = explode_raw_items(replies, columns).select(
        "*", *text_cols, evaluate_once(_cast_fields(raw, columns)).alias("typed")
    )
    return items.select(
        "*", "typed.*", _is_valid_item(raw, F.col("typed"), columns).alias("is_good")
    ).drop("raw", "typed")


def present_fields(columns: Columns) -> Column:
    """Return a bitmask of the ``columns`` present in any of the ``items``, even if null. Bit 0 is the first column."""
    bits = (
        f"if(exists(items, item -> try_variant_get(item, '$.{name}') IS NOT NULL), {1 << index}, 0)"
        for index, name in enumerate(columns)
    )
    return F.expr(" + ".join(bits))


def vanished_fields(columns: Columns) -> Column:
    """Return the comma-separated ``columns`` missing from the ``present_fields`` bitmask, or null if there are none."""
    names = ", ".join(
        f"if(present_fields & {1 << index} = 0, '{name}', NULL)"
        for index, name in enumerate(columns)
    )
    return F.expr(f"nullif(concat_ws(',', {names}), '')")


def extract_show_ids() -> Column:
    """Return ``show_ids``, the ids of a search response's ``items`` in order, with null for each invalid item."""

    def get_id_if_valid(raw: Column) -> Column:
        typed = _cast_fields(raw, SHOW)
        return F.when(_is_valid_item(raw, typed, SHOW), typed["id"])

    return F.transform(
        F.transform("items", lambda item: _extract_declared_fields(item, SHOW)),
        get_id_if_valid,
    ).alias("show_ids")


def _extract_declared_fields(item: Column, columns: Columns) -> Column:
    return item.try_cast(
        "struct<" + ", ".join(f"`{name}`: variant" for name in columns) + ">"
    )


def _cast_fields(raw: Column, columns: Columns) -> Column:
    return F.struct(
        *(
            json_as(raw[name], sql_type).alias(name)
            for name, sql_type in columns.items()
        )
    )


def _is_valid_item(raw: Column, typed: Column, columns: Columns) -> Column:
    return reduce(
        and_,
        (typed[name].isNotNull() | is_json_blank(raw[name]) for name in columns),
        raw.isNotNull(),
    )


def _parse_responses(replies: DataFrame, listing_path: str) -> DataFrame:
    replies.sparkSession.conf.set(DUPLICATE_KEYS_SETTING, "true")
    # The parser stops after the first JSON value. To detect trailing content, parse [body, hash(body)] instead. The
    # body cannot contain its own hash, so the hash is the second element only if the body is exactly one JSON value.
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), "body", F.lit(","), "seal", F.lit("]"))
    )
    other_cols = [name for name in replies.columns if name != "body"]
    parsed = replies.withColumn("seal", F.xxhash64("body")).select(
        *other_cols, "seal", evaluate_once(wrapped).alias("parsed")
    )
    response = F.when(
        F.try_variant_get("parsed", "$[1]", "bigint") == F.col("seal"), F.col("parsed")
    )
    status = json_as(
        F.try_variant_get(response, "$[0].error.status", "variant"), "bigint"
    )
    listing = {
        name: F.try_variant_get(response, f"$[0]{listing_path}.{name}", sql_type)
        for name, sql_type in LISTING_SCHEMA.items()
    }
    is_usable = F.isnotnull("items")
    return parsed.select("*", evaluate_once(listing["items"]).alias("items")).select(
        *other_cols,
        is_usable.alias("usable"),
        "items",
        F.array_size("items").cast("bigint").alias("item_count"),
        F.when(is_usable, json_as(listing["next"], "string")).alias("link"),
        F.when(is_usable, json_as(listing["total"], "bigint")).alias("total"),
        status.alias("status"),
    )
