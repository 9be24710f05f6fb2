"""Detect duplicate row sets, such as loads or files, that have the same rows with the same counts in any order."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.keys import row_hash
from shelfcast.operators.keyed import earliest, lookup_join

# Two 64-bit hashes are summed in slices of this width to avoid bigint overflow on large inputs.
HASH_SLICE_BITS = 16
HASH_SLICES = {
    f"hash_{seed}_{shift}": (seed, shift)
    for seed in (1, 2)
    for shift in range(0, 64, HASH_SLICE_BITS)
}


def hash_sums(columns: Sequence[str]) -> list[Column]:
    """Return checksum aggregates for a row set: ``row_count`` and the slice sums of a 128-bit row hash.

    The sums are order-independent, count duplicates and merge across tasks, so a set is never collected or sorted.
    The collision probability is about 1 in 2**128.
    """
    hashes = {seed: row_hash(columns, seed) for seed in (1, 2)}
    sums = (
        F.sum(
            F.shiftright(hashes[seed], shift).bitwiseAND(2**HASH_SLICE_BITS - 1)
        ).alias(name)
        for name, (seed, shift) in HASH_SLICES.items()
    )
    return [F.count("*").alias("row_count"), *sums]


def fingerprint() -> Column:
    """Return an aggregate that combines a row set's partial ``hash_sums`` into its ``fingerprint``."""
    sums = ", ".join(f"sum({name}) AS {name}" for name in ("row_count", *HASH_SLICES))
    return F.expr(f"struct({sums}) AS fingerprint")


def find_duplicate_sets(row_sets: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the sets that share a ``fingerprint`` with an earlier set, with the earliest in the ``original`` struct.

    ``by`` lists the ordering columns, the last of which must uniquely identify a set.
    """
    originals = earliest(row_sets, ["fingerprint"], by).select(
        "fingerprint", F.struct("*").alias("original")
    )
    return lookup_join(row_sets, originals, ["fingerprint"]).filter(
        f"NOT {by[-1]} <=> original.{by[-1]}"
    )
