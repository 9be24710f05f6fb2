"""Detect secrets using three regex patterns and a zstandard compression check on strings near sensitive keywords.

An identifier such as ``refresh_access_token`` consists of substrings found in identifier dictionaries or the
surrounding code, so it compresses well when the compressor is primed with both. A generated credential does not.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched
from typing import NamedTuple

import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame

from shelfcast.llm.columns import named, with_text_fields
from shelfcast.llm.texts import Texts

# Maps each kind to (regex, capture group containing the secret, minimum length of that group).
SECRET_PATTERNS = {
    "assign": (
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": ("[0-9a-f]{24,}", 0, 24),
}
NOVEL = "novel"
KINDS = (*SECRET_PATTERNS, NOVEL)
SENSITIVE_WORD_PATTERN = "(?i:passw|passphrase|pwd|secret|token|key|auth|bearer|credential|private|signature|session|cookie)"
CANDIDATE_CHARACTER = "[A-Za-z0-9+/_-]"
# Long capitalised words score as novel against any identifier dictionary, but generated secrets do not use that casing.
CAPITALISED_WORD = re.compile("[A-Z][a-z-]+")
# A PEM or OpenPGP block. Its label applies to the whole block, and an unterminated block runs to the end of the text.
ARMOURED_BLOCK = re.compile(
    r"-----BEGIN ([A-Z0-9 ]+)-----.*?(?=-----(?:END|BEGIN) |\Z)", re.DOTALL
)
# Delimiters between the lines or items of one value: non-word characters (e.g. quotes, commas) and escaped newlines.
CONTINUATION = re.compile(r"(?:\\[nr]|\W)*+")
WHITESPACE_RUN = re.compile(r"\s{2,}")

# Common words in identifiers and placeholders.
IDENTIFIER_WORDS = """
    access account address admin algorithm api application argument attribute authentication authorization backend
    bearer builder cache callback certificate change channel client command config configuration connection
    container content context controller cookie create credential current custom database decode default delete
    development directory domain dummy enabled encode encryption endpoint environment error example exception
    expiration factory field file filter format from function generate handler header helper here identifier
    identity index initialize insert instance interface internal invalid key length loader local location login manager
    message method middleware missing model module name network number object option parameter password path
    permission placeholder policy prefix private production profile project property provider public read redacted
    reference refresh region registry remote replace repository request required reset resource response result
    sample schema scope secret security server service session settings signature source storage store string
    system target template test timeout token type update user validate validation value variable verify version
    with write your
""".split()
NAME_WORD = "|".join(
    [*sorted(IDENTIFIER_WORDS, key=len, reverse=True), SENSITIVE_WORD_PATTERN]
)
# Two ways to split a secret from an identifier it is concatenated with: on known words, and on separators.
NAME_SPLIT_PATTERNS = (
    re.compile(f"[/_-]?(?:{NAME_WORD})[/_-]?", re.ASCII | re.IGNORECASE),
    re.compile("[/_-]"),
)
MAX_DICTIONARY_BYTES = 64 * 1024
# Below 64 bytes zstandard stores literals uncompressed, so a random chunk costs one byte per character in any alphabet.
PIECE_BYTES = 56
# A compressible prefix, so that the fixed overhead of a compressed block applies both with and without the chunk.
COMPRESSION_PREFIX = b"\0" * 32 + b"_"
COMPRESSION = {
    "compression_level": 6,
    "min_match": 4,
    "window_log": 17,
    "hash_log": 14,
    "chain_log": 14,
}

SECRETS_FIELD = {
    "secrets": "array<struct<kind: string, start: bigint, end: bigint, novelty: double>>"
}


class Span(NamedTuple):
    """A finding, with code point offsets (end exclusive) and the secret's novelty in compressed bytes per character."""

    kind: str
    start: int
    end: int
    novelty: float


@dataclass(frozen=True)
class NoveltySettings:
    """Settings for detecting secrets that the known patterns do not match.

    A candidate has at least ``least_length`` characters and a sensitive keyword in the string itself, in the label of
    its armoured block, or within the preceding ``reach`` characters (across lines, with whitespace runs collapsed). A
    string that follows a candidate with no word in between, as in a multiline encoded value, is also a candidate.

    A candidate is reported if it needs at least ``least_novelty`` compressed bytes per character, using a dictionary
    of ``context`` characters on each side, ``IDENTIFIER_WORDS`` and project-specific ``identifiers`` (up to 64 KB).
    """

    least_length: int = 16
    reach: int = 40
    context: int = 256
    least_novelty: float = 0.9
    identifiers: Sequence[str] = ()


class SecretScanner:
    """Finds secret spans in each text independently."""

    def __init__(self, settings: NoveltySettings):
        self.settings = settings
        self._shapes = {
            kind: (re.compile(pattern, re.ASCII), *rest)
            for kind, (pattern, *rest) in SECRET_PATTERNS.items()
        }
        self._sensitive = re.compile(SENSITIVE_WORD_PATTERN, re.ASCII)
        self._candidate = re.compile(
            f"{CANDIDATE_CHARACTER}{{{settings.least_length},}}"
        )
        self._identifiers = _normalize_identifier(
            "_".join(["", *settings.identifiers, *IDENTIFIER_WORDS, ""])
        )
        if len(self._identifiers) > MAX_DICTIONARY_BYTES:
            raise ValueError(
                f"the identifiers go to every task, and may take {MAX_DICTIONARY_BYTES} bytes"
            )

    def scan(self, texts: Texts) -> dict[str, list[list[Span]]]:
        """Return the ``secrets`` of each text. A linear-time regex prefilter skips texts that cannot contain any."""
        suspect_mask = pc.match_substring_regex(
            texts.strings,
            f"{SENSITIVE_WORD_PATTERN}|{SECRET_PATTERNS['access'][0]}|{SECRET_PATTERNS['hex'][0]}",
        )
        findings = iter(map(self.spans, texts.strings.filter(suspect_mask).to_pylist()))
        return {
            "secrets": [
                next(findings) if is_suspect else []
                for is_suspect in suspect_mask.to_pylist()
            ]
        }

    def spans(self, text: str) -> list[Span]:
        """Return all findings in ``text``, sorted by start offset and then in ``KINDS`` order."""
        pattern_spans = list(self._known_shapes(text))
        return sorted(
            [*pattern_spans, *self._novel_strings(text, pattern_spans)],
            key=lambda span: span.start,
        )

    def novelty(self, text: str, start: int, end: int) -> float:
        """Return compressed bytes per character of ``text[start:end]``, given its context with any copies masked."""
        secret = text[start:end]
        context_size = self.settings.context
        before = text[max(start - context_size - len(secret), 0) : start].replace(
            secret, " " * len(secret)
        )
        after = text[end : end + context_size + len(secret)].replace(
            secret, " " * len(secret)
        )
        dictionary = self._identifiers + _normalize_identifier(
            f"{after[:context_size]} {before[max(len(before) - context_size, 0) :]}"
        )
        compress = zstandard.ZstdCompressor(
            dict_data=zstandard.ZstdCompressionDict(
                dictionary, zstandard.DICT_TYPE_RAWCONTENT
            ),
            compression_params=zstandard.ZstdCompressionParameters(**COMPRESSION),
        ).compress
        chunks = (
            _normalize_identifier(secret[i : i + PIECE_BYTES])
            for i in range(0, len(secret), PIECE_BYTES)
        )
        baseline_size = len(compress(COMPRESSION_PREFIX))
        return sum(
            len(compress(COMPRESSION_PREFIX + chunk)) - baseline_size
            for chunk in chunks
        ) / len(secret)

    def _known_shapes(self, text: str) -> Iterator[Span]:
        for kind, (pattern, group, min_length) in self._shapes.items():
            for match in pattern.finditer(text):
                if len(match[group]) >= min_length:
                    yield Span(
                        kind, *match.span(), self.novelty(text, *match.span(group))
                    )

    def _novel_strings(self, text: str, pattern_spans: list[Span]) -> Iterator[Span]:
        covered_mask = bytearray(len(text))
        for span in pattern_spans:
            covered_mask[span.start : span.end] = b"\1" * (span.end - span.start)
        for match in self._candidates(text):
            for start, end in self._possible_secrets(text, *match.span()):
                if not CAPITALISED_WORD.fullmatch(text, start, end) and not all(
                    covered_mask[start:end]
                ):
                    if (
                        novelty := self.novelty(text, start, end)
                    ) >= self.settings.least_novelty:
                        yield Span(NOVEL, *match.span(), novelty)
                        break

    def _candidates(self, text: str) -> Iterator[re.Match]:
        """Yield matches for long strings in a sensitive context, as defined in ``NoveltySettings``."""
        armoured_mask = bytearray(len(text))
        for block in ARMOURED_BLOCK.finditer(text):
            if self._sensitive.search(block[1]):
                armoured_mask[block.start() : block.end()] = b"\1" * len(block[0])
        window, prev_end, is_sensitive = "", 0, False
        for match in self._candidate.finditer(text):
            gap = text[prev_end : match.start()]
            window += WHITESPACE_RUN.sub(" ", gap)
            window = window[max(len(window) - self.settings.reach, 0) :] + match[0]
            prev_end = match.end()
            is_continuation = is_sensitive and CONTINUATION.fullmatch(gap)
            if (
                is_sensitive := is_continuation
                or armoured_mask[match.start()]
                or self._sensitive.search(window)
            ):
                yield match

    def _possible_secrets(
        self, text: str, start: int, end: int
    ) -> Iterator[tuple[int, int]]:
        """Yield the candidate's span, plus the spans of its long parts if it contains a sensitive keyword.

        An identifier compresses well and would otherwise hide a secret concatenated with it.
        """
        yield start, end
        if self._sensitive.search(text, start, end):
            for pattern in NAME_SPLIT_PATTERNS:
                bounds = [
                    start,
                    *(
                        pos
                        for match in pattern.finditer(text, start, end)
                        for pos in match.span()
                    ),
                    end,
                ]
                yield from (
                    part
                    for part in batched(bounds, 2)
                    if part[1] - part[0] >= self.settings.least_length
                )


def scan_secrets(
    df: DataFrame, text: str = "text", settings: NoveltySettings = NoveltySettings()
) -> DataFrame:
    """Add or replace a ``secrets`` column listing every ``Span`` in the full text. Does not shuffle.

    Each pattern in ``SECRET_PATTERNS`` reports its full leftmost non-overlapping matches, except those whose secret is
    too short. Different kinds may overlap; spans with the same start are in ``KINDS`` order. A ``novel`` span is a
    candidate that is not covered by other spans and does not match ``CAPITALISED_WORD``.

    Null and empty texts have no spans. All rows are preserved, including duplicates. Empty input gives empty output.
    """
    return with_text_fields(
        df, SecretScanner(settings).scan, SECRETS_FIELD, named(text)
    )


def _normalize_identifier(text: str) -> bytes:
    """Lowercase ``text`` and convert separators to underscores, so identifiers match across naming conventions."""
    return text.encode().lower().translate(bytes.maketrans(b" -./", b"____"))
