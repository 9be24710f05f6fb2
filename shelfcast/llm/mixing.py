"""Mix sources to target weights in fixed-size token blocks, using only DataFrame functions.

Each source's documents are sorted by a seeded hash to form a circular token sequence (a ring), which is split into
blocks. Sainte-Lague apportionment assigns each source an integer block quota per shard. The seed also selects the
source's first block. Shards consume their quotas from that offset, wrapping around for more epochs if the source is
upsampled. Repeat counts within a source therefore differ by at most one, and only documents on a quota boundary
are split.

Only keys and sizes are shuffled. Equal-sized range partitions spread a skewed source or hot key over many tasks.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.apportionment import cumulative_quotas, with_targets
from shelfcast.llm.columns import named, word_count
from shelfcast.operators.keyed import SizedLookup, lookup_join
from shelfcast.operators.ordered import running_sums
from shelfcast.session import (
    checkpoint,
    checkpoint_with_metrics,
    create_small_df,
    unique_name,
)

# A document's repeat count is the number of epochs that end within its source's allocated blocks, minus one if those
# blocks start after its midpoint, plus one if the final partial epoch passes its midpoint.
FULL_EPOCHS_SQL = "element_at(cuts, -1) DIV source_size"
BEFORE_START_SQL = "(ring_start + size DIV 2 < cuts[0])"
BEFORE_END_SQL = "(ring_start + size DIV 2 < element_at(cuts, -1) % source_size)"


@dataclass(frozen=True)
class MixSettings:
    """Configuration for source mixing.

    ``weights`` is either a mapping from source to weight (0 for unlisted sources) or a sequence cycled over the
    sources in code point order, nulls last. The mix contains ``scale`` times the total token count, and each source
    contributes at most ``max_repeats`` times its own. The block size is ``block_tokens``, reduced if the smallest
    target would otherwise get fewer than ``least_blocks`` blocks.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    scale: float = 1.0
    max_repeats: float = 1.0
    shards: int = 16
    block_tokens: int = 2048
    least_blocks: int = 500
    seed: int = 0

    def __post_init__(self):
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.scale, self.max_repeats) < 0:
            raise ValueError(
                "there must be a weight, and weights, scale and repeats cannot be negative"
            )
        if min(self.shards, self.block_tokens, self.least_blocks) < 1:
            raise ValueError(
                "the numbers of shards, tokens per block and blocks must be positive"
            )


class Mix:
    """Weighted mix of documents, planned eagerly on construction. Deterministic for the same rows and seed.

    Tokens are delimited by ASCII whitespace unless ``size`` supplies the token count. Null text and null or negative
    sizes count as zero tokens. A null source is treated as a separate source. Null and duplicate keys are allowed,
    and rows are not deduplicated. Empty input produces empty results.
    """

    def __init__(
        self,
        docs: DataFrame,
        settings: MixSettings,
        key: str = "doc_id",
        source: str = "source",
        text: str = "text",
        size: Column | None = None,
    ):
        self.docs = docs
        self.settings = settings
        self._key = key
        self._source = named(source).cast("string")
        self._draw = F.xxhash64(
            F.lit(settings.seed).cast("bigint"), named(key), named(text)
        )
        self._size = (
            word_count(named(text))
            if size is None
            else F.greatest(size, F.lit(0)).cast("bigint")
        )
        sizes = docs.select(
            named(key),
            self._source,
            self._draw,
            self._size,
            F.monotonically_increasing_id(),
        )
        sizes, metrics = checkpoint_with_metrics(
            sizes.toDF("key", "source", "draw", "size", "serial"),
            tokens="coalesce(sum(size), 0)",
        )
        sources = _with_weights(
            sizes.groupBy("source").agg(F.sum("size").alias("source_size")),
            settings.weights,
        )
        sources = sources.withColumn(
            "capacity", F.col("source_size") * float(settings.max_repeats)
        )
        self._sources = SizedLookup(
            _with_quotas(
                with_targets(sources, settings.scale * metrics["tokens"]), settings
            )
        )
        offsets = running_sums(
            sizes,
            ["source"],
            ["draw", "key", "size", "serial"],
            {"ring_end": F.col("size")},
        )
        self._placed = self._sources.join_onto(
            offsets.selectExpr("*", "ring_end - size AS ring_start"), ["source"]
        )

    def quotas(self) -> DataFrame:
        """Return the number of ``blocks`` allocated per ``source`` and ``shard``, along with ``block_tokens``."""
        quotas_sql = f"transform(sequence(1, {self.settings.shards}), at -> blocks_before[at] - blocks_before[at - 1])"
        return self._sources.rows.selectExpr(
            "source", f"posexplode({quotas_sql}) AS (shard, blocks)", "block_tokens"
        )

    def plan(self) -> DataFrame:
        """Return each row's key, ``source``, ``size``, ``source_size``, source ``target`` and token allocation.

        ``pieces`` lists the token ranges (end-exclusive) assigned to each shard, and ``taken`` is their total token
        count. All other input columns are dropped, regardless of name.
        """
        offset_sql = "(ring_start + lap * source_size)"
        piece_sql = f"""named_struct(
            'shard', shard,
            'start', greatest(cuts[shard] - {offset_sql}, 0),
            'end', least(cuts[shard + 1] - {offset_sql}, size))"""
        epoch_sql = (
            f"transform(sequence(0, {self.settings.shards - 1}), shard -> {piece_sql})"
        )
        all_epochs_sql = f"flatten(transform(sequence(0, {ceil(self.settings.max_repeats)}), lap -> {epoch_sql}))"
        pieces = F.expr(f"filter({all_epochs_sql}, piece -> piece.start < piece.end)")
        token_count = F.expr(
            "aggregate(pieces, 0L, (tokens, piece) -> tokens + piece.end - piece.start) AS taken"
        )
        return self._placed.withColumn("pieces", pieces).select(
            F.col("key").alias(self._key),
            "source",
            "size",
            "source_size",
            "target",
            token_count,
            "pieces",
        )

    def documents(self) -> DataFrame:
        """Return the mix as whole input rows, each emitted once per time ``plan`` covers its midpoint.

        This also applies to rows with no tokens. The start and end of each source's allocation become thresholds on
        the seeded hash, which avoids shuffling the text. Only duplicates (same key and text) that straddle a threshold
        are shuffled, to be ranked. If they differ in other columns, it is unspecified which ones get the extra copy.
        """
        source, doc_hash, epochs, start, end, ties, copies = map(
            unique_name, ("source", "draw", "laps", "from", "to", "divided", "copies")
        )
        allocated = self._placed.filter("cuts[0] < element_at(cuts, -1)")
        bounds = allocated.groupBy(F.col("source").alias(source)).agg(
            F.expr(f"max({FULL_EPOCHS_SQL}) AS {epochs}"),
            F.expr(f"{_last_draw_sql(BEFORE_START_SQL)} AS {start}"),
            F.expr(f"{_last_draw_sql(BEFORE_END_SQL)} AS {end}"),
            F.expr(
                f"array_compact(array({_boundary_draw_sql(BEFORE_START_SQL)}, {_boundary_draw_sql(BEFORE_END_SQL)})) AS {ties}"
            ),
        )
        bounds = SizedLookup(bounds, divided_sources=f"count_if(size({ties}) > 0)")
        hashed = bounds.join_onto(
            self.docs.withColumns({source: self._source, doc_hash: self._draw}),
            [source],
        )
        copy_count = F.expr(
            f"{epochs} + if({doc_hash} <= {end}, 1, 0) - if({doc_hash} <= {start}, 1, 0)"
        )
        columns = list(map(named, self.docs.columns))
        is_tied = F.array_contains(ties, F.col(doc_hash))
        with_counts = hashed.filter(~is_tied).select(*columns, copy_count.alias(copies))
        if bounds.metrics["divided_sources"]:
            offsets = bounds.join_onto(
                allocated.withColumnsRenamed({"source": source, "draw": doc_hash}),
                [source],
            )
            resolved_ties = self._count_off(
                hashed.filter(is_tied),
                offsets.filter(is_tied),
                [source, doc_hash],
                copies,
            )
            with_counts = with_counts.union(resolved_ties.select(*columns, copies))
        explode_copies = F.expr(f"explode(array_repeat(0, CAST({copies} AS int)))")
        return with_counts.withColumn(copies, explode_copies).drop(copies)

    def _count_off(
        self,
        duplicates: DataFrame,
        offsets: DataFrame,
        keys: Sequence[str],
        copies: str,
    ) -> DataFrame:
        """Add a ``copies`` column by joining ``duplicates`` to ``offsets`` on ``keys`` and row number within them."""
        size, row_id, rank = map(unique_name, ("size", "serial", "rank"))
        duplicates = checkpoint(
            duplicates.withColumns(
                {size: self._size, row_id: F.monotonically_increasing_id()}
            )
        )
        copy_counts = running_sums(
            offsets, keys, ["size", "serial"], {rank: F.lit(1)}
        ).selectExpr(
            *keys,
            rank,
            f"{FULL_EPOCHS_SQL} + if({BEFORE_END_SQL}, 1, 0) - if({BEFORE_START_SQL}, 1, 0) AS {copies}",
        )
        return lookup_join(
            running_sums(duplicates, keys, [size, row_id], {rank: F.lit(1)}),
            copy_counts,
            [*keys, rank],
        )


def _last_draw_sql(predicate: str) -> str:
    return f"max(draw) FILTER (WHERE {predicate})"


def _boundary_draw_sql(before: str) -> str:
    """Return SQL for the hash shared by rows both ``before`` and after a threshold, or null if there is none."""
    return f"if({_last_draw_sql(before)} = min(draw) FILTER (WHERE NOT {before}), {_last_draw_sql(before)}, NULL)"


def _with_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        weights_df = create_small_df(
            sources.sparkSession,
            {"source": "string", "weight": "double"},
            weights.items(),
        )
        return lookup_join(sources, weights_df, ["source"], "left").fillna(
            {"weight": 0.0}
        )
    ranked = running_sums(
        sources, [], [F.col("source").asc_nulls_last()], {"place": F.lit(1)}
    )
    weight_array = F.array(*(F.lit(float(weight)) for weight in weights))
    return ranked.withColumn(
        "weight", weight_array[((F.col("place") - 1) % len(weights)).cast("int")]
    ).drop("place")


def _with_quotas(targets: DataFrame, settings: MixSettings) -> DataFrame:
    """Add each source's cumulative block counts (``blocks_before``) and matching token offsets (``cuts``).

    Both arrays have one entry for the start of each shard and one for the end of the last shard.
    """
    n_sources, total, min_target = targets.selectExpr(
        "count(*)", "sum(target)", "min(nullif(target, 0))"
    ).first()
    block_size = int(
        max(min(settings.block_tokens, (min_target or 0) // settings.least_blocks), 1)
    )
    shares = targets.select("source", (F.col("target") / (total or 1)).alias("share"))
    quotas = cumulative_quotas(
        shares, n_sources, round((total or 0) / block_size), settings.shards
    )
    cumulative_blocks = F.expr(
        "array_prepend(sort_array(collect_list(blocks)), 0L) AS blocks_before"
    )
    source_quotas = quotas.groupBy("source").agg(cumulative_blocks)
    start = f"pmod(xxhash64({settings.seed}L, source), greatest(source_size DIV {block_size}, 1))"
    cuts = f"transform(blocks_before, blocks -> {start} * {block_size} + least(blocks * {block_size}, floor(capacity)))"
    return lookup_join(targets, source_quotas, ["source"]).selectExpr(
        "source",
        "source_size",
        "target",
        "blocks_before",
        f"{block_size}L AS block_tokens",
        f"{cuts} AS cuts",
    )
