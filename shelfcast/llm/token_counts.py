"""Count tokens per document and per section by tokenizing each full document once.

Tokens merge across section boundaries, so tokenizing sections separately would not match what a model sees. Instead,
each token's character span is joined to the sections, and an attribution rule assigns tokens that cross a boundary.
Both sides of this interval join come from the same row, so it runs within the task and needs no shuffle.
"""

import base64
import os
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.columns import named, with_text_fields
from shelfcast.llm.texts import Texts, lengths_to_offsets

DEFAULT_RANK_FILE = "byte_bpe_50k.tiktoken"
MAX_RANK_FILE_BYTES = 32 * 1024 * 1024
# Pre-tokenization regex that this family of byte-level BPE vocabularies applies before merging bytes.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
ATTRIBUTION_RULES = ("first", "middle", "last", "proportional")

SECTIONS_SCHEMA = "array<struct<name: string, start: bigint, end: bigint>>"
TOKEN_COUNT_FIELDS = {
    "n_tokens": "bigint",
    "sections": "array<struct<name: string, start: bigint, end: bigint, n_tokens: double, n_crossing: bigint>>",
}


@dataclass(frozen=True)
class Tokenizer:
    """A byte-level BPE tokenizer, defined by its rank file contents (serialized with the job) and split pattern."""

    rank_file: bytes
    pattern: str = SPLIT_PATTERN

    def __post_init__(self):
        if len(self.rank_file) > MAX_RANK_FILE_BYTES:
            raise ValueError(
                f"the rank file goes to every task, and may take {MAX_RANK_FILE_BYTES} bytes"
            )

    @classmethod
    def load(cls, path: str | None = None, pattern: str = SPLIT_PATTERN) -> "Tokenizer":
        """Load a tokenizer from a rank file, defaulting to ``DEFAULT_RANK_FILE`` in ``$TOKENIZER_DIR``."""
        return cls(
            Path(
                path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE)
            ).read_bytes(),
            pattern,
        )

    def token_lengths(self, text: str) -> np.ndarray:
        """Return the byte length of each token in ``text``. Special token strings are encoded as ordinary text."""
        try:
            tokens = self._encoding.encode_to_numpy(text, disallowed_special=())
        except ValueError:
            # tiktoken's regex engine fails on a million consecutive whitespace characters, so do the same split here.
            pieces = regex.findall(self.pattern, text)
            tokens = np.concatenate(
                [self._piece_encoding.encode_to_numpy(piece) for piece in pieces]
            )
        return self._lengths[tokens]

    @cached_property
    def _ranks(self) -> dict[bytes, int]:
        return {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, self.rank_file.splitlines())
        }

    @cached_property
    def _lengths(self) -> np.ndarray:
        return np.bincount(
            list(self._ranks.values()), list(map(len, self._ranks))
        ).astype(np.int32)

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "texts",
            pat_str=self.pattern,
            mergeable_ranks=self._ranks,
            special_tokens={},
        )

    @cached_property
    def _piece_encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "pieces", pat_str="(?s).+", mergeable_ranks=self._ranks, special_tokens={}
        )


def concat_fields_with_sections(
    *fields: str, separator: str = "\n"
) -> tuple[Column, Column]:
    """Concatenate the ``fields`` columns and return the text and an array with one section per field.

    Each section includes its trailing separator. Nulls are treated as empty strings.
    """
    parts = [F.coalesce(named(field).cast("string"), F.lit("")) for field in fields]
    parts = [*(F.concat(part, F.lit(separator)) for part in parts[:-1]), parts[-1]]
    offsets = list(accumulate(map(F.length, parts), initial=F.lit(0)))
    sections = (
        F.struct(F.lit(field), offsets[index], offsets[index + 1])
        for index, field in enumerate(fields)
    )
    return F.concat(*parts), F.array(*sections)


def count_tokens(
    df: DataFrame,
    tokenizer: Tokenizer,
    text: str | Column = "text",
    sections: Column | None = None,
    rule: str = "middle",
) -> DataFrame:
    """Add ``n_tokens`` for each full text, and ``sections`` with per-section ``n_tokens`` and ``n_crossing``.

    ``sections`` is an array of (name, start, end) in code points, end exclusive. It defaults to one section per line,
    including the newline. Sections may nest, overlap and leave gaps. Depending on ``rule``, a token is attributed to
    the sections containing its ``first``, ``middle`` (rounded down) or ``last`` character. With ``proportional``, each
    token is weighted by the fraction of its bytes in the section. Counts for sections that partition a text therefore
    always sum to its ``n_tokens``. ``n_crossing`` counts the tokens that are only partly inside the section.

    A null or empty text has no tokens or lines, and a null array has no sections. Boundaries are clamped to the text,
    a null boundary defaults to the text's start or end, and a section that ends before it starts is empty. All rows
    are preserved, including duplicates. Existing output columns are replaced, and empty input gives empty output.
    """
    if rule not in ATTRIBUTION_RULES:
        raise ValueError(f"the rule must be one of {', '.join(ATTRIBUTION_RULES)}")

    def count_batch(
        texts: Texts, section_lists: pa.Array | None = None
    ) -> dict[str, np.ndarray | pa.Array]:
        lengths = [tokenizer.token_lengths(doc) for doc in texts.strings.to_pylist()]
        names, starts, ends, offsets = (
            _line_sections(texts)
            if section_lists is None
            else _explicit_sections(texts, section_lists)
        )
        n_tokens, n_crossing = _attribute_tokens(
            texts, lengths_to_offsets(np.concatenate(lengths)), starts, ends, rule
        )
        text_starts = np.repeat(texts.character_offsets[:-1], np.diff(offsets))
        structs = pa.StructArray.from_arrays(
            [names, starts - text_starts, ends - text_starts, n_tokens, n_crossing],
            ["name", "start", "end", "n_tokens", "n_crossing"],
        )
        return {
            "n_tokens": np.array(list(map(len, lengths))),
            "sections": pa.ListArray.from_arrays(offsets, structs),
        }

    extra_cols = () if sections is None else (sections.cast(SECTIONS_SCHEMA),)
    return with_text_fields(
        df,
        count_batch,
        TOKEN_COUNT_FIELDS,
        named(text) if isinstance(text, str) else text,
        *extra_cols,
    )


def _line_sections(texts: Texts) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Return line names, batch-relative starts and ends in code points, and the index of each text's first line."""
    byte_offsets = np.union1d(np.flatnonzero(texts.among(b"\n")) + 1, texts.offsets)
    char_offsets = texts.characters_before[byte_offsets]
    return (
        pa.repeat("line", len(byte_offsets) - 1),
        char_offsets[:-1],
        char_offsets[1:],
        np.searchsorted(byte_offsets, texts.offsets),
    )


def _explicit_sections(
    texts: Texts, section_lists: pa.Array
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Convert one array of sections per text to the format returned by ``_line_sections``."""
    counts = pc.list_value_length(section_lists).fill_null(0).to_numpy()
    names, starts, ends = section_lists.flatten().flatten()
    text_starts = np.repeat(texts.character_offsets[:-1], counts)
    text_lengths = np.repeat(np.diff(texts.character_offsets), counts)
    starts = np.clip(starts.fill_null(0).to_numpy(), 0, text_lengths)
    ends = np.clip(ends.fill_null(len(texts.data)).to_numpy(), starts, text_lengths)
    return names, text_starts + starts, text_starts + ends, lengths_to_offsets(counts)


def _attribute_tokens(
    texts: Texts,
    token_offsets: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    rule: str,
) -> tuple[np.ndarray, np.ndarray]:
    """Count each section's attributed and boundary-crossing tokens. Tokens are sorted, so the join uses binary search.

    If a token contains only part of a multibyte character, its span includes the whole character.
    """
    byte_to_char = texts.characters_before
    first_char = byte_to_char[token_offsets[:-1] + 1] - 1
    last_char = byte_to_char[token_offsets[1:]] - 1
    if rule == "proportional":
        byte_offsets = np.searchsorted(byte_to_char, [starts, ends], "right") - 1
        cumulative_tokens = np.interp(
            byte_offsets, token_offsets, np.arange(len(token_offsets))
        )
    else:
        anchors = (
            first_char
            if rule == "first"
            else last_char if rule == "last" else (first_char + last_char) // 2
        )
        cumulative_tokens = np.searchsorted(anchors, [starts, ends]).astype(float)
    n_overlapping = np.searchsorted(first_char, ends) - np.searchsorted(
        last_char, starts
    )
    n_contained = np.maximum(
        np.searchsorted(last_char, ends) - np.searchsorted(first_char, starts), 0
    )
    return cumulative_tokens[1] - cumulative_tokens[0], np.where(
        starts < ends, n_overlapping - n_contained, 0
    )
