"""Benchmark contamination detection in training text, using an Aho-Corasick automaton in one shuffle-free scan.

Documents and benchmark items share the same normalization: A-Z is lowercased, and words are runs of digits, letters
and non-ASCII characters. The automaton consumes one symbol per word, making it several times smaller and faster
than a character-level one. Symbols can collide, so each match is verified against the exact words.
"""

from collections import defaultdict
from collections.abc import Sequence
from functools import partial, reduce

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.columns import ascii_lower, named, with_text_fields
from shelfcast.llm.texts import Runs, Texts, lengths_to_offsets
from shelfcast.operators.keyed import salted_join
from shelfcast.session import checkpoint, checkpoint_with_metrics, unique_name

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
# A small alphabet limits node fan-out; a ten-word window still gets a 50-bit fingerprint.
ALPHABET_SIZE = 32
# Each window uses about 1 KB per Python worker. A window with very long words counts as several.
MAX_AUTOMATON_WINDOWS = 400_000
WINDOW_COUNT_SQL = (
    "coalesce(sum(1 + octet_length(concat_ws('', item, words)) DIV 256), 0)"
)

SPANS_SCHEMA = (
    "array<struct<first_word: bigint, end_word: bigint, start: bigint, end: bigint>>"
)
# Merges adjacent or overlapping spans. The input does not need to be sorted.
MERGE_SPANS_SQL = f"""aggregate(array_sort(spans), CAST(array() AS {SPANS_SCHEMA}), (done, span) -> if(
    span.first_word <= try_element_at(done, -1).end_word,
    array_append(slice(done, 1, size(done) - 1), named_struct(
        'first_word', element_at(done, -1).first_word,
        'end_word', greatest(element_at(done, -1).end_word, span.end_word),
        'start', element_at(done, -1).start, 'end', greatest(element_at(done, -1).end, span.end))),
    array_append(done, span)))"""


def find_contamination(
    docs_df: DataFrame,
    items: DataFrame,
    text: str = "text",
    item_key: str = "item_id",
    item_texts: Sequence[str] = ("text",),
    window_words: int = 10,
    max_windows: int = MAX_AUTOMATON_WINDOWS,
) -> DataFrame:
    """Scan each document in full and flag all words covered by a matching benchmark window (word n-gram).

    A window is ``window_words`` consecutive words from one of the ``item_texts`` columns, such as a question or an
    answer. Shorter text forms a single window; null text or text without words forms none. Adds these columns:

    * ``n_words``, ``n_hit`` and ``contaminated``: the word count, the matched word count, and whether any matched
    * ``items``: the distinct keys of matched items, sorted as strings. Items with a null key still flag words.
    * ``spans``: the matched ranges, as word and code point offsets into the original text (end-exclusive)

    Windows are counted before broadcasting. If they exceed ``max_windows``, they are split into blocks of about that
    size, each with its own automaton and scan, without changing the result. Null and empty texts have no words.
    All rows are preserved, including duplicates. Existing output columns are overwritten. Empty input stays empty.
    """
    windows_df, metrics = checkpoint_with_metrics(
        _build_word_windows(items, item_key, item_texts, window_words),
        windows=WINDOW_COUNT_SQL,
    )
    num_blocks = max(-(-metrics["windows"] // max_windows), 1)

    def scan_block(df: DataFrame, block: int) -> DataFrame:
        block_windows = windows_df.filter(
            f"pmod(xxhash64(words, item), {num_blocks}) = {block}"
        ).toArrow()
        matcher = docs_df.sparkSession.sparkContext.broadcast(
            _build_matcher(block_windows)
        )
        fields = {"n_words": "bigint", "items": "array<string>", "spans": SPANS_SCHEMA}
        return with_text_fields(df, partial(_scan_texts, matcher), fields, named(text))

    result_df = scan_block(docs_df, 0)
    if num_blocks > 1:
        result_df = _merge_remaining_matches(
            result_df,
            [
                scan_block(docs_df.select(named(text)), block)
                for block in range(1, num_blocks)
            ],
            text,
        )
    hit_count = F.expr(
        "aggregate(spans, 0L, (words, span) -> words + span.end_word - span.first_word)"
    )
    return result_df.withColumns(
        {"n_hit": hit_count, "contaminated": F.size("spans") > 0}
    )


def _build_word_windows(
    items: DataFrame, item_key: str, texts: Sequence[str], window_words: int
) -> DataFrame:
    """Return distinct (``item``, ``words``) pairs for the sliding word windows of each benchmark item."""
    texts_df = items.select(
        named(item_key).cast("string").alias("item"),
        F.explode(F.array(*map(named, texts))).alias("text"),
    )
    words = F.regexp_extract_all(
        ascii_lower(F.make_valid_utf8("text")), F.lit(WORD_PATTERN), 0
    )
    windows_sql = f"transform(sequence(1, greatest(size(words) - {window_words - 1}, 1)), at -> slice(words, at, {window_words}))"
    tokenized_df = texts_df.select("item", words.alias("words")).filter(
        "size(words) > 0"
    )
    return tokenized_df.selectExpr(
        "item", f"explode({windows_sql}) AS words"
    ).distinct()


def _encode_symbols(word_ids: np.ndarray) -> str:
    """Encode each word ID as one character. Out-of-vocabulary words (-1) get a character that no pattern uses."""
    return (
        np.where(word_ids < 0, ord(" "), ord("A") + word_ids % ALPHABET_SIZE)
        .astype(np.uint8)
        .tobytes()
        .decode()
    )


def _build_matcher(
    windows: pa.Table,
) -> tuple[pa.Array, ahocorasick.Automaton | None, dict[bytes, set]]:
    """Build the benchmark vocabulary, an automaton that yields match lengths, and a map from exact window to items."""
    words = (
        pc.list_flatten(windows["words"])
        .cast(pa.large_string())
        .combine_chunks()
        .dictionary_encode()
    )
    word_ids = words.indices.to_numpy()
    offsets = lengths_to_offsets(
        pc.list_value_length(windows["words"]).to_numpy()
    ).tolist()
    symbols = _encode_symbols(word_ids)
    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
    items_by_window = defaultdict(set)
    for item, start, end in zip(
        windows["item"].to_pylist(), offsets, offsets[1:], strict=False
    ):
        automaton.add_word(symbols[start:end])
        items_by_window[word_ids[start:end].tobytes()].add(item)
    automaton.make_automaton()
    return (
        words.dictionary,
        automaton if items_by_window else None,
        dict(items_by_window),
    )


def _scan_texts(matcher: Broadcast, texts: Texts) -> dict[str, Sequence]:
    vocabulary, automaton, items_by_window = matcher.value
    words = Runs(texts, ~texts.among(SEPARATORS))
    word_ids = (
        pc.index_in(pc.ascii_lower(words.strings), vocabulary).fill_null(-1).to_numpy()
    )
    symbols = _encode_symbols(word_ids)
    items = []
    spans = []
    for row in range(len(texts)):
        row_start, row_end = words.offsets[row : row + 2].tolist()
        matched_windows, word_spans = set(), []
        for last_word, length in (
            automaton.iter(symbols[row_start:row_end]) if automaton else ()
        ):
            start, end = last_word + 1 - length, last_word + 1
            if (
                window := word_ids[row_start + start : row_start + end].tobytes()
            ) in items_by_window:
                matched_windows.add(window)
                while word_spans and word_spans[-1][1] >= start:
                    start = min(start, word_spans.pop()[0])
                word_spans.append((start, end))
        items.append(
            sorted(set().union(*map(items_by_window.get, matched_windows)) - {None})
        )
        spans.append(
            [
                (*span, *_original_char_offsets(texts, words, row, *span))
                for span in word_spans
            ]
        )
    return {"n_words": words.counts, "items": items, "spans": spans}


def _original_char_offsets(
    texts: Texts, words: Runs, row: int, first_word: int, end_word: int
) -> list[int]:
    """Convert a word span to start and end code point offsets in the original text."""
    row_start = words.offsets[row]
    char_offsets = texts.characters_before
    byte_offsets = [
        words.starts[row_start + first_word],
        words.ends[row_start + end_word - 1],
    ]
    return (char_offsets[byte_offsets] - char_offsets[texts.offsets[row]]).tolist()


def _merge_remaining_matches(
    result_df: DataFrame, block_dfs: list[DataFrame], text: str
) -> DataFrame:
    """Merge matches from the remaining blocks, checkpointing each in turn so a worker holds one automaton at a time."""
    digest_col, items_col, spans_col = map(unique_name, ("digest", "items", "spans"))
    text_digest = F.sha2(named(text), 256).alias(digest_col)
    match_dfs = (
        df.filter("size(spans) > 0").select(text_digest, "items", "spans").distinct()
        for df in block_dfs
    )
    matches_df = (
        reduce(DataFrame.union, map(checkpoint, match_dfs))
        .groupBy(digest_col)
        .agg(
            F.flatten(F.collect_list("items")).alias(items_col),
            F.flatten(F.collect_list("spans")).alias(spans_col),
        )
    )
    return (
        salted_join(
            checkpoint(result_df.select("*", text_digest)),
            matches_df,
            [digest_col],
            "left",
        )
        .withColumn(
            "items",
            F.expr(f"array_sort(array_union(items, coalesce({items_col}, array())))"),
        )
        .withColumn("spans", F.expr(f"concat(spans, coalesce({spans_col}, array()))"))
        .withColumn("spans", F.expr(MERGE_SPANS_SQL))
        .drop(digest_col, items_col, spans_col)
    )
