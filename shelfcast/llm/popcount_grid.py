"""Find all pairs of 64-bit fingerprints within a small Hamming distance, using a range join on a popcount grid.

Each fingerprint is split into segments, whose popcounts are its grid coordinates. Flipping one bit changes one
coordinate by one, so the Manhattan distance on the grid is a lower bound on the Hamming distance. Any two points
within the maximum distance have a cell halfway between them. Each point is therefore replicated to all cells within
half that distance, and exact distances are computed only for candidate pairs that share a cell.

Points in oversized cells are processed recursively on a grid with half the segment width. On the finest grid, a cell
is a single fingerprint with at most 65 points within one step. This bounds the work per cell without missing any pair.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.keyed import SizedLookup
from shelfcast.session import checkpoint

FINGERPRINT_BITS = 64


def find_close_pairs(
    points: DataFrame,
    max_distance: int,
    segment_bits: int = 4,
    cell_capacity: int = 128,
) -> DataFrame:
    """Return the pairs ``low`` < ``high`` of distinct ``fingerprint`` values within Hamming distance ``max_distance``.

    A pair appears once for each cell in which it matches. Each point is replicated to at most
    ``2 * 64 / segment_bits + 1`` cells at distances 1 and 2, and about half the square of that at 3 and 4. With 4-bit
    segments, random collisions fill the cells at a few billion points. Beyond that, starting with 2-bit segments
    saves a pass and returns the same pairs.
    """
    if max_distance < 0 or segment_bits not in (1, 2, 4, 8, 16):
        raise ValueError(
            "the distance cannot be negative, and a segment has 1, 2, 4, 8 or 16 bits"
        )
    entries = _explode_neighbour_cells(points, (max_distance + 1) // 2, segment_bits)
    is_oversized = (F.col("count") > cell_capacity) & F.lit(segment_bits > 1)
    shared_cells = (
        entries.groupBy("cell")
        .count()
        .filter("count > 1")
        .select("cell", is_oversized.alias("crowded"))
    )
    shared_cells = SizedLookup(shared_cells, crowded_cells="count_if(crowded)")
    candidates = checkpoint(shared_cells.join_onto(entries, ["cell"]))
    pairs = _filter_by_hamming_distance(candidates.filter("NOT crowded"), max_distance)
    if shared_cells.metrics["crowded_cells"]:
        overflow_points = checkpoint(
            candidates.filter("crowded").select("fingerprint").distinct()
        )
        return pairs.union(
            find_close_pairs(
                overflow_points, max_distance, segment_bits // 2, cell_capacity
            )
        )
    return pairs


def grid_cell(fingerprint: Column, segment_bits: int) -> Column:
    """Compute the grid cell ID by replacing each segment of the fingerprint with its popcount."""
    segments = {
        shift: F.shiftrightunsigned(fingerprint, shift)
        for shift in range(0, FINGERPRINT_BITS, segment_bits)
    }
    popcounts = {
        shift: F.bit_count(bits.bitwiseAND((1 << segment_bits) - 1))
        for shift, bits in segments.items()
    }
    shifted_counts = (
        F.shiftleft(count.cast("bigint"), shift) for shift, count in popcounts.items()
    )
    return reduce(lambda acc, count: acc.bitwiseOR(count), shifted_counts)


def _explode_neighbour_cells(
    points: DataFrame, radius: int, segment_bits: int
) -> DataFrame:
    """Explode each ``fingerprint`` into one row per ``cell`` within ``radius``, with the grid distance as ``steps``."""
    mask = f"{(1 << segment_bits) - 1}L"
    moves = [
        (0, 0),
        *(
            (shift, delta)
            for shift in range(0, FINGERPRINT_BITS, segment_bits)
            for delta in (-1, 1)
        ),
    ]
    moves_sql = f"inline(array({', '.join(map(str, moves))})) AS (shift, change)"
    origin_cell = grid_cell(F.col("fingerprint"), segment_bits)
    entries = points.select(
        "fingerprint", origin_cell.alias("cell"), F.lit(0).alias("steps")
    )
    for step in range(radius):
        entries = (
            entries.selectExpr("*", moves_sql)
            .selectExpr(
                "*", f"(shiftrightunsigned(cell, shift) & {mask}) + change AS ones"
            )
            .filter(f"ones BETWEEN 0 AND {segment_bits}")
            .selectExpr(
                "fingerprint",
                f"(cell & ~shiftleft({mask}, shift)) | shiftleft(ones, shift) AS cell",
                "steps + abs(change) AS steps",
            )
        )
        if step:
            entries = entries.groupBy("fingerprint", "cell").agg(
                F.min("steps").alias("steps")
            )
    return entries


def _filter_by_hamming_distance(candidates: DataFrame, max_distance: int) -> DataFrame:
    low = candidates.selectExpr("cell", "fingerprint AS low", "steps AS low_steps")
    high = candidates.selectExpr("cell", "fingerprint AS high", "steps AS high_steps")
    pairs = low.join(high.hint("merge"), "cell").filter(
        f"low < high AND low_steps + high_steps <= {max_distance}"
    )
    return pairs.filter(f"bit_count(low ^ high) <= {max_distance}").select(
        "low", "high"
    )
