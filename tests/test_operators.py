"""Tests that the operators match brute-force results on input skewed towards one key, chain or label."""

import random
from collections import defaultdict
from itertools import accumulate, pairwise

import pytest
from pyspark.sql import functions as F

from shelfcast.operators import keyed
from shelfcast.operators.balance import explode_balanced
from shelfcast.operators.chains import walk_chains
from shelfcast.operators.components import connected_components
from shelfcast.operators.ordered import running_sums, with_previous
from shelfcast.operators.substrings import find_contained_labels
from shelfcast.operators.unions import partition_sets, union_sizes
from shelfcast.session import create_small_df
from tests.support.tables import assert_rows


@pytest.fixture
def rng():
    return random.Random(3)


@pytest.fixture
def groups(spark, spark_settings, rng):
    """Return ordered values by group and a DataFrame of the same values in random order.

    The large groups are sized to span several partitions.
    """
    spark_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    sizes = {"hot": 300, None: 150, **{f"small {n}": 1 + n % 4 for n in range(40)}}
    values = {
        name: [rng.randint(-5, 9) for _ in range(size)] for name, size in sizes.items()
    }
    rows = [
        (name, position, value)
        for name in values
        for position, value in enumerate(values[name])
    ]
    rng.shuffle(rows)
    return values, create_small_df(
        spark, {"name": "string", "place": "bigint", "value": "bigint"}, rows
    )


def test_running_sums_and_totals_carry_across_partitions(groups):
    values, df = groups
    result_df = running_sums(
        df, ["name"], ["place"], {"so_far": F.col("value")}, totals={"total": "so_far"}
    )
    expected = [
        (name, *item, sum(values[name]))
        for name in values
        for item in enumerate(accumulate(values[name]))
    ]
    assert_rows(result_df.select("name", "place", "so_far", "total"), expected)


def test_previous_values_carry_across_partitions(groups):
    values, df = groups
    expected = [
        (name, *item)
        for name in values
        for item in enumerate([None, *values[name][:-1]])
    ]
    assert_rows(
        with_previous(df, ["name"], ["place"], "value", "previous").drop("value"),
        expected,
    )


def test_walk_chains_traverses_any_length_until_end_or_cycle(spark, rng):
    node_ids = iter(rng.sample(range(10_000), 2_000))
    nodes, expected = [], []
    for length, loops_to in [
        (1, None),
        (1, 0),
        (2, None),
        (4, 0),
        (8, None),
        (9, 8),
        (33, 5),
        (64, None),
        (300, None),
    ]:
        chain, weights = [next(node_ids) for _ in range(length)], [
            rng.randrange(3) for _ in range(length)
        ]
        successors = [*chain[1:], None if loops_to is None else chain[loops_to]]
        nodes += zip(
            chain,
            successors,
            weights,
            [node == chain[0] for node in chain],
            strict=True,
        )
        nodes.append((next(node_ids), chain[-1], 1, False))
        expected += [
            (node, step + 1, sum(weights[:step])) for step, node in enumerate(chain)
        ]
    schema = {
        "node": "bigint",
        "successor": "bigint",
        "weight": "bigint",
        "is_start": "boolean",
    }
    assert_rows(walk_chains(create_small_df(spark, schema, nodes)), expected)


def test_connected_components_handles_path_star_and_ring_graphs(spark, rng):
    nodes = rng.sample(range(-500, 500), 250)
    path = nodes[:60]
    star = nodes[60:240]
    ring = nodes[240:]
    edges = [
        *pairwise(path),
        *((star[0], node) for node in star),
        *pairwise([*ring, ring[0]]),
        (900, 900),
    ]
    expected = [
        (node, min(group))
        for group in (path, star, ring)
        for node in group
        if node != min(group)
    ]
    assert_rows(
        connected_components(
            create_small_df(spark, {"a": "bigint", "b": "bigint"}, edges)
        ),
        expected,
    )


@pytest.mark.parametrize(
    "broadcast_limit", [keyed.MAX_BROADCAST_BYTES, 0], ids=["broadcast", "shuffled"]
)
def test_labels_are_matched_at_any_offset_in_long_texts(
    spark, rng, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(keyed, "MAX_BROADCAST_BYTES", broadcast_limit)
    texts = [
        "".join(rng.choices("ab%🌿\n", k=length))
        for length in (0, 1, 5, 255, 256, 257, 1_500)
    ]
    spans = [
        (0, 1),
        (7, 3),
        (255, 2),
        (250, 16),
        (256, 7),
        (511, 400),
        (1_490, 10),
        (1_497, 3),
    ]
    labels = {
        "",
        "absent",
        texts[2] + "a",
        *(texts[-1][start : start + length] for start, length in spans),
    }
    matches_df = find_contained_labels(
        create_small_df(
            spark, {"text_no": "bigint", "text": "string"}, enumerate([*texts, None])
        ),
        create_small_df(spark, {"label": "string"}, zip([*labels, *labels, None])),
    )
    expected = [
        (text_no, label)
        for text_no, text in enumerate(texts)
        for start in range(len(text))
        for label in labels - {""}
        if text.startswith(label, start)
    ]
    assert_rows(matches_df, expected)


def test_union_sizes_counts_distinct_members_across_sets(spark, rng):
    set_names = ["hot"] * 6 + list("abcdefgh")
    members = [
        (rng.choice(set_names), rng.choice([None, 1, 2]), rng.randrange(40))
        for _ in range(300)
    ]
    members.append(("a", 3, 0))
    owners = {(rng.choice([*set_names, "empty"]), rng.randrange(30)) for _ in range(70)}
    unions = defaultdict(set)
    for set_name, month, member in members:
        for owner in (owner for owned_set, owner in owners if owned_set == set_name):
            unions[owner, month].add(member)
    sizes_df = union_sizes(
        create_small_df(
            spark,
            {"set_name": "string", "month": "bigint", "member": "bigint"},
            members,
        ),
        create_small_df(spark, {"set_name": "string", "owner": "bigint"}, owners),
        per=["month"],
    )
    assert_rows(sizes_df, [(*key, len(union)) for key, union in unions.items()])


def test_union_sizes_avoids_join_explosion_on_large_sets(spark):
    """Joining these owners to the members of any one of their sets would produce at least 400 million rows."""
    candidates_df = spark.range(120_000).selectExpr(
        "id AS member", "explode(array(2, 3, 5)) AS set_name"
    )
    members_df = candidates_df.filter("member % set_name = 0")
    owners_df = spark.range(20_000).selectExpr(
        "explode(array(2, 3, 5)) AS set_name", "id AS owner"
    )
    assert partition_sets(members_df, per=[]).count() == 1 + 2 + 4
    assert_rows(
        union_sizes(members_df, owners_df, per=[]).groupBy("size").count(),
        [(88_000, 20_000)],
    )


def test_explode_balanced_distributes_long_array_across_partitions(spark):
    arrays = {1: list(range(100, 0, -1)), 2: [7] * 4, 3: []}
    df = create_small_df(
        spark, {"id": "bigint", "numbers": "array<bigint>"}, arrays.items()
    )
    exploded_df = explode_balanced(df, "id", "numbers", "number", chunk_size=4)
    assert_rows(
        exploded_df,
        [
            (3, None, None),
            *((key, *item) for key in arrays for item in enumerate(arrays[key])),
        ],
    )
    assert (
        exploded_df.withColumn("task", F.spark_partition_id())
        .filter("id = 1")
        .select("task")
        .distinct()
        .count()
        > 4
    )
