"""A substring join between texts and labels that scales on both sides."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.keyed import SizedLookup

# A label's anchor is its longest prefix with one of these lengths.
ANCHOR_LENGTHS = (16, 8, 4, 2, 1)
CHUNK_STRIDE = 256


def find_contained_labels(rows: DataFrame, labels: DataFrame) -> DataFrame:
    """Return one row per literal occurrence of a non-empty ``label`` in ``text``, replacing ``text`` with ``label``.

    Two equi-joins avoid a cross join. The first matches on anchors (label prefixes) to find the lengths
    of the labels that could start at each position; the second looks up the substring of that length.
    Each position yields one candidate per length, regardless of how many labels share an anchor.
    """
    label_lookup = SizedLookup(labels.select("label").filter("label <> ''").distinct())
    when_clauses = " ".join(
        f"WHEN length(label) >= {length} THEN {length}" for length in ANCHOR_LENGTHS
    )
    anchors = SizedLookup(
        label_lookup.rows.selectExpr(
            f"left(label, CASE {when_clauses} END) AS _anchor",
            "length(label) AS _length",
        ).distinct(),
        anchor_lengths="concat_ws(', ', collect_set(string(length(_anchor))))",
        longest_label="coalesce(max(_length), 1)",
    )
    other_columns = [name for name in rows.columns if name != "text"]
    positions = (
        _split_overlapping_chunks(rows, overlap=anchors.metrics["longest_label"] - 1)
        .withColumn(
            "_start",
            F.expr(f"explode(sequence(1, least(length(text), {CHUNK_STRIDE})))"),
        )
        .withColumn(
            "_anchor_length",
            F.expr(f"explode(array({anchors.metrics['anchor_lengths']})::array<int>)"),
        )
        .filter("_start + _anchor_length - 1 <= length(text)")
        .selectExpr(
            *other_columns,
            "text",
            "_start",
            "substr(text, _start, _anchor_length) AS _anchor",
        )
    )
    candidates = anchors.join_onto(positions, ["_anchor"]).filter(
        "_start + _length - 1 <= length(text)"
    )
    substrings = candidates.selectExpr(
        *other_columns, "substr(text, _start, _length) AS label"
    )
    return label_lookup.join_onto(substrings, ["label"])


def _split_overlapping_chunks(rows: DataFrame, overlap: int) -> DataFrame:
    """Split each ``text`` into overlapping chunks, so a long text is not copied in full for every position."""
    offsets = F.expr(f"explode(sequence(1, length(text), {CHUNK_STRIDE}))")
    chunk = F.expr(f"substr(text, _offset, {CHUNK_STRIDE + overlap})")
    return (
        rows.filter("text <> ''")
        .withColumn("_offset", offsets)
        .withColumn("text", chunk)
        .drop("_offset")
    )
