"""Exact distinct counts over set unions, where many large sets may each be shared by many owners."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.operators.keyed import SizedLookup
from shelfcast.session import checkpoint


def union_sizes(members: DataFrame, owners: DataFrame, per: Sequence[str]) -> DataFrame:
    """Compute the exact ``size`` of the union of each owner's sets, grouped by the ``per`` columns.

    ``members`` has ``set_name``, ``member`` and the ``per`` columns; ``owners`` has distinct pairs of non-null
    ``set_name`` and ``owner``. Joining them directly would pair every member of a set with every owner.
    Instead, owners are joined to the subset counts from ``partition_sets``, and a subset is counted only
    if none of the owner's larger sets contains it.
    """
    owner_lookup = SizedLookup(owners.withColumn("is_owned", F.lit(True)))
    subsets = owner_lookup.join_onto(partition_sets(members, per), ["set_name"])
    overlaps = subsets.selectExpr(
        "owner",
        *per,
        "struct(set_name, larger_sets, size) AS part",
        "explode_outer(larger_sets) AS set_name"
    )
    return (
        owner_lookup.join_onto(overlaps, ["set_name", "owner"], "left")
        .groupBy("owner", *per, "part")
        .agg(F.count("is_owned").alias("larger_owned"))
        .filter("larger_owned = 0")
        .groupBy("owner", *per)
        .agg(F.sum("part.size").alias("size"))
    )


def partition_sets(members: DataFrame, per: Sequence[str]) -> DataFrame:
    """Split each set into disjoint subsets whose members share the same ``larger_sets``, and return each ``size``.

    Larger sets have fewer possible subsets per group: the largest has one, the second at most two, the third four.
    """
    members = checkpoint(members.select("set_name", *per, "member").distinct())
    with_set_size = SizedLookup(members.groupBy("set_name").count()).join_onto(
        members, ["set_name"]
    )
    size_window = Window.partitionBy(*per, "member").orderBy(
        F.desc("count"), "set_name"
    )
    larger_sets = F.collect_list("set_name").over(
        size_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    subsets = with_set_size.withColumn("larger_sets", larger_sets).groupBy(
        "set_name", *per, "larger_sets"
    )
    return subsets.agg(F.count("*").alias("size"))
