"""Budget allocation across sources: capped weighted targets, and integer block quotas by the Sainte-Laguë method.

Both take DataFrames with one row per ``source`` and avoid single-partition stages, so they scale to many sources.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.ordered import running_sums
from shelfcast.session import checkpoint_with_metrics


def with_targets(sources_df: DataFrame, budget: float) -> DataFrame:
    """Add a ``target`` column that allocates ``budget`` in proportion to ``weight``, capped at ``capacity``.

    Any excess is redistributed to the other sources (water-filling). Sources saturate in order of capacity per weight,
    and the final level is the maximum remaining budget per remaining weight over all counts of saturated sources.
    """
    order_by = [F.try_divide("capacity", "weight").desc_nulls_first(), F.col("source")]
    sum_exprs = {"open_weight": F.col("weight"), "open_capacity": F.col("capacity")}
    sums_df = running_sums(
        sources_df, [], order_by, sum_exprs, {"all_capacity": "open_capacity"}
    )
    remaining_budget_sql = f"{float(budget)}D - (all_capacity - open_capacity)"
    sums_df, metrics = checkpoint_with_metrics(
        sums_df,
        level=f"coalesce(max(try_divide({remaining_budget_sql}, open_weight)), 0D)",
    )
    return sums_df.select(
        *sources_df.columns,
        F.least("capacity", F.col("weight") * metrics["level"]).alias("target"),
    )


def cumulative_quotas(
    shares_df: DataFrame, num_sources: int, num_blocks: int, num_shards: int
) -> DataFrame:
    """Compute the cumulative ``blocks`` allocated to each ``source`` up to and including each ``shard``.

    Each block goes to the source with the highest quotient ``share / (2 * allocated blocks + 1)``, with ties broken by
    source in code point order, nulls last. Blocks fill the shards evenly in that order. Shares must sum to 1.

    Instead of iterating over blocks, this rounds each share of a slightly smaller and a slightly larger total to get
    lower and upper bounds, then ranks only the few quotients per source between those bounds.
    """
    slack = num_sources / 2 + 1
    bounds_df = (
        shares_df.selectExpr(
            "source", "share", f"explode(sequence(0, {num_shards - 1})) AS shard"
        )
        .selectExpr("*", f"{num_blocks}L * (shard + 1) DIV {num_shards} AS total")
        .selectExpr(
            "*",
            f"floor(share * greatest(total - {slack}D, 0D) + 0.5D) AS certain",
            f"floor(share * (total + {slack}D) + 0.5D) AS possible",
        )
    )
    candidates_df = bounds_df.selectExpr(
        "*", "explode(sequence(certain, possible)) AS held"
    )
    order_by = [
        F.expr("share / (2 * held + 1)").desc(),
        F.col("source").asc_nulls_last(),
        F.col("held"),
    ]
    sum_exprs = {
        "place": F.lit(1),
        "certain_so_far": F.expr("if(held = certain, certain, 0)"),
    }
    ranked_df = running_sums(
        candidates_df, ["shard"], order_by, sum_exprs, {"all_certain": "certain_so_far"}
    )
    allocated_blocks = F.expr(
        "max(certain) + count_if(place <= total - all_certain) AS blocks"
    )
    return ranked_df.groupBy("source", "shard").agg(allocated_blocks)
