"""SimHash near-duplicate detection: link fingerprints within a small Hamming distance into connected components.

Texts are read once to compute fingerprints. Fingerprints are deduplicated before comparison, so exact duplicates cost
no more than a single document, and only keys and fingerprints are shuffled to find the groups.
"""

from dataclasses import dataclass
from itertools import islice, pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.columns import named, with_text_fields
from shelfcast.llm.popcount_grid import find_close_pairs
from shelfcast.llm.texts import Texts, digests
from shelfcast.operators.components import connected_components
from shelfcast.operators.keyed import SizedLookup
from shelfcast.session import checkpoint, unique_name


@dataclass(frozen=True)
class SimHashSettings:
    """``shingle_words`` and ``max_distance`` define a match; the other fields only tune ``find_close_pairs``."""

    shingle_words: int = 3
    max_distance: int = 2
    segment_bits: int = 4
    cell_capacity: int = 128


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the signed 64-bit SimHash: the bitwise majority of the shingles' XXH64 hashes, with ties set to 0.

    Words are split on ASCII whitespace, with A-Z lowercased. A text with fewer than ``shingle_words`` words forms a
    single shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, start, None)
            for start in range(min(shingle_words, len(words)))
        ),
        strict=False,
    )
    hashes = digests(map(b" ".join, shingles))
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0])


def near_duplicate_groups(
    df: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    settings: SimHashSettings = SimHashSettings(),
) -> DataFrame:
    """Return only each row's ``key`` and ``fingerprint``, and its group's ``component_id`` and ``component_size``.

    The ID is the group's minimum key, and is null only if all its keys are. The size is the row count, including
    duplicates. Null, empty and blank texts have fingerprint 0 and are matched like any other. Sharing a key does not
    make two rows match. Other columns are ignored regardless of name, and empty input gives empty output.
    """
    labelled_df = _with_groups(
        df.select(named(key).alias("key"), named(text).alias("text")), settings
    )
    return labelled_df.select(
        F.col("key").alias(key), "fingerprint", "component_id", "component_size"
    )


def drop_near_duplicates(
    df: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    settings: SimHashSettings = SimHashSettings(),
) -> DataFrame:
    """Deduplicate to exactly one unchanged row per group in ``near_duplicate_groups``, keeping the minimum key.

    Ties are broken by the lowest text hash, then arbitrarily. Null, empty and blank texts belong to one group. Other
    columns are preserved regardless of name, and empty input gives empty output. Documents without duplicates are not
    shuffled as long as the lookup table of duplicates is small enough to broadcast.
    """
    key_col, hash_col, root_col, is_min_key_col = map(
        unique_name, ("key", "text_hash", "root", "leads")
    )
    keyed_df = df.withColumns({key_col: named(key), hash_col: F.xxhash64(named(text))})
    labelled_df = _with_groups(
        keyed_df.select(
            F.col(key_col).alias("key"), hash_col, named(text).alias("text")
        ),
        settings,
    )
    duplicates_df = labelled_df.filter("component_size > 1").selectExpr(
        f"key AS {key_col}",
        hash_col,
        f"root AS {root_col}",
        f"key <=> component_id AS {is_min_key_col}",
    )
    joined_df = SizedLookup(duplicates_df.distinct()).join_onto(
        keyed_df, [key_col, hash_col], "left"
    )
    columns = [named(name) for name in df.columns]
    canonical_df = (
        joined_df.filter(is_min_key_col)
        .groupBy(root_col)
        .agg(F.min_by(F.struct(*columns), hash_col).alias("row"))
    )
    return (
        joined_df.filter(F.isnull(root_col))
        .select(*columns)
        .union(canonical_df.select("row.*"))
    )


def _with_groups(df: DataFrame, settings: SimHashSettings) -> DataFrame:
    """Replace ``text`` with fingerprint and group columns. ``root``, a group's minimum fingerprint, is unique to it."""

    def hash_batch(texts: Texts) -> dict[str, list[int]]:
        encoded_texts = (
            texts.data[start:end] for start, end in pairwise(texts.offsets)
        )
        return {
            "fingerprint": [
                fingerprint(text, settings.shingle_words) for text in encoded_texts
            ]
        }

    hashed_df = checkpoint(
        with_text_fields(df, hash_batch, {"fingerprint": "bigint"}, F.col("text")).drop(
            "text"
        )
    )
    nodes_df = checkpoint(
        hashed_df.groupBy("fingerprint").agg(
            F.min("key").alias("key"), F.count("*").alias("copies")
        )
    )
    edges_df = find_close_pairs(
        nodes_df, settings.max_distance, settings.segment_bits, settings.cell_capacity
    )
    roots_df = (
        connected_components(edges_df)
        .selectExpr("stack(2, node, root, root, root) AS (fingerprint, root)")
        .distinct()
    )
    members_df = checkpoint(
        nodes_df.join(roots_df, "fingerprint", "left")
        .filter("copies > 1 OR root IS NOT NULL")
        .withColumn("root", F.coalesce("root", "fingerprint"))
    )
    groups_df = members_df.groupBy("root").agg(
        F.min("key").alias("component_id"), F.sum("copies").alias("component_size")
    )
    lookup_df = SizedLookup(groups_df).join_onto(
        members_df.select("fingerprint", "root"), ["root"]
    )
    singleton_defaults = {
        "component_id": F.coalesce("component_id", "key"),
        "component_size": F.expr("coalesce(component_size, 1)"),
    }
    return (
        SizedLookup(lookup_df)
        .join_onto(hashed_df, ["fingerprint"], "left")
        .withColumns(singleton_defaults)
    )
