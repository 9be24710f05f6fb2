"""Consistent-hash sharding with a permutation-based lookup table, following Eisenbud et al., "Maglev" (2016).

Each key hashes to a slot in a prime-sized table that maps slots to shards. Slot counts differ by at most one between
shards, and adding or removing a shard reassigns few keys among the other shards.
"""

from collections.abc import Iterator, Sequence
from itertools import count, cycle, islice
from math import isqrt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from shelfcast.llm.columns import named
from shelfcast.session import create_small_df

DEFAULT_SLOTS = 65_537
# Cap the size of the lookup table because it is broadcast.
MAX_SLOTS = 2_000_003


def build_lookup_table(
    shards: Sequence[int], num_slots: int = DEFAULT_SLOTS, seed: int = 0
) -> list[int]:
    """Return the shard for each slot. In round-robin order, each shard takes the next free slot in its permutation."""
    if not 2 <= num_slots <= MAX_SLOTS or any(
        num_slots % divisor == 0 for divisor in range(2, isqrt(num_slots) + 1)
    ):
        raise ValueError(f"the number of slots must be a prime up to {MAX_SLOTS}")
    if not 0 < len(set(shards)) <= num_slots:
        raise ValueError(
            "there must be at least one shard, and no more shards than slots"
        )
    permutations = {
        shard: _slot_permutation(shard, num_slots, seed)
        for shard in sorted(set(shards))
    }
    table = [None] * num_slots
    for shard in islice(cycle(permutations), num_slots):
        table[next(slot for slot in permutations[shard] if table[slot] is None)] = shard
    return table


def assign_shards(
    rows: DataFrame,
    shards: int | Sequence[int],
    key: str = "doc_id",
    num_slots: int = DEFAULT_SLOTS,
    seed: int = 0,
) -> DataFrame:
    """Add ``slot`` and ``shard`` columns without a shuffle. ``shards`` is a shard count or a sequence of shard IDs.

    Assignment depends only on the key cast to a string, so equal keys share a shard across tables and runs. A null key
    is treated as an empty string. Keep ``num_slots`` and ``seed`` fixed when changing the shards. All rows are
    preserved regardless of their text, existing ``slot`` and ``shard`` columns are replaced, and empty input gives
    empty output.
    """
    slot_to_shard = build_lookup_table(
        range(shards) if isinstance(shards, int) else shards, num_slots, seed
    )
    packed_df = create_small_df(
        rows.sparkSession, {"owners": "array<int>"}, [(slot_to_shard,)]
    )
    lookup_df = packed_df.select(F.posexplode("owners").alias("slot", "shard"))
    key_hash = F.xxhash64(
        F.lit(seed).cast("bigint"), F.coalesce(named(key).cast("string"), F.lit(""))
    )
    slotted_df = rows.withColumn(
        "slot", F.pmod(key_hash, F.lit(num_slots)).cast("int")
    ).drop("shard")
    return slotted_df.join(
        F.broadcast(lookup_df), slotted_df["slot"] == lookup_df["slot"]
    ).drop(lookup_df["slot"])


def repartition_by_shard(sharded_df: DataFrame) -> DataFrame:
    """Repartition by shard and sort each partition by shard and slot.

    Spark splits a large shard, or one skewed by a hot key, into several partitions of the advisory partition size.
    """
    return sharded_df.hint("rebalance", "shard").sortWithinPartitions("shard", "slot")


def write_shards(sharded_df: DataFrame, path: str) -> DataFrame:
    """Write Parquet partitioned by shard to a new ``path``; return each ``file`` with its ``shard`` and ``n_rows``."""
    repartition_by_shard(sharded_df).write.partitionBy("shard").parquet(path)
    written_df = sharded_df.sparkSession.read.schema("slot int, shard int").parquet(
        path
    )
    return written_df.groupBy("shard", F.col("_metadata.file_path").alias("file")).agg(
        F.count("*").alias("n_rows")
    )


def _slot_permutation(shard: int, num_slots: int, seed: int) -> Iterator[int]:
    """Return a shard's slot preference order. Any stride visits every slot because ``num_slots`` is prime."""
    offset = xxh64_intdigest(f"first {shard} {seed}".encode()) % num_slots
    stride = xxh64_intdigest(f"stride {shard} {seed}".encode()) % (num_slots - 1) + 1
    return (position % num_slots for position in count(offset, stride))
