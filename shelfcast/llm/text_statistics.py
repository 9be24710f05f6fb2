"""Exact counts and ratios for each text in a batch."""

import string

import numpy as np

from shelfcast.llm.texts import Runs, Texts, next_in_segment, factorize_pairs

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 3
CHARACTER_CLASSES = {
    "upper_case_share": string.ascii_uppercase.encode(),
    "digit_share": string.digits.encode(),
    "punctuation_share": string.punctuation.encode(),
    "full_stop_share": b".",
    "comma_share": b",",
    "exclamation_share": b"!?",
}


def basic_counts(texts: Texts) -> dict[str, np.ndarray]:
    """Count words, code points in words, symbols, duplicate lines and words in repeated n-grams for each text."""
    words = texts.words
    byte_to_char = texts.characters_before
    return {
        "n_words": words.counts,
        "word_chars": words.per_text(
            byte_to_char[words.ends] - byte_to_char[words.starts]
        ),
        "n_symbols": texts.count(SYMBOLS),
        "n_dup_lines": _count_repeated_lines(texts),
        "n_repeat_words": words.per_text(_in_repeated_window(words)),
    }


def profile(texts: Texts) -> dict[str, np.ndarray]:
    """Compute length statistics and character, word and line ratios. All metrics are 0 for an empty text."""
    counts, words = basic_counts(texts), texts.words
    char_counts = np.diff(texts.character_offsets)
    line_counts = texts.count(b"\n") + (char_counts > 0)
    word_frequencies = np.bincount(words.codes_in_text)[words.codes_in_text]
    return {
        "n_characters": char_counts,
        "n_words": words.counts,
        "longest_word": words.per_text(words.ends - words.starts, np.maximum),
        "mean_word_length": _safe_ratio(counts["word_chars"], words.counts),
        "mean_line_words": _safe_ratio(words.counts, line_counts),
        "symbol_share": _safe_ratio(counts["n_symbols"], char_counts),
        "repeated_line_share": _safe_ratio(counts["n_dup_lines"], line_counts),
        "repeated_window_share": _safe_ratio(counts["n_repeat_words"], words.counts),
        "repeated_word_share": _safe_ratio(
            words.per_text(words.is_repeat), words.counts
        ),
        "doubled_word_share": _safe_ratio(
            words.per_text(equals_next_word(words)), words.counts
        ),
        "top_word_share": _safe_ratio(
            words.per_text(word_frequencies, np.maximum), words.counts
        ),
    } | {
        name: _safe_ratio(texts.count(chars), char_counts)
        for name, chars in CHARACTER_CLASSES.items()
    }


def equals_next_word(words: Runs) -> np.ndarray:
    """Return a mask of the words that equal the next word in the same text."""
    return words.codes == next_in_segment(words.codes, words.offsets, end=-1)


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def _count_repeated_lines(texts: Texts) -> np.ndarray:
    lines = Runs(texts, ~texts.among(b"\n"))
    word_starts = texts.words.starts
    has_word = np.searchsorted(word_starts, lines.starts) < np.searchsorted(
        word_starts, lines.ends
    )
    return lines.per_text(lines.is_repeat & has_word)


def _in_repeated_window(words: Runs) -> np.ndarray:
    """Return a mask of the words covered by an n-gram that occurs more than once in the same text.

    An n-gram that extends past the end of its text is padded with a sentinel code, so it never matches another.
    """
    ngram_codes = words.codes_in_text
    next_codes = words.codes
    for _ in range(REPEAT_WINDOW - 1):
        next_codes = next_in_segment(next_codes, words.offsets, end=len(words.distinct))
        ngram_codes = factorize_pairs(ngram_codes, next_codes)
    repeat_starts = np.flatnonzero(np.bincount(ngram_codes)[ngram_codes] > 1)
    covered_mask = np.zeros(len(ngram_codes), bool)
    for offset in range(REPEAT_WINDOW):
        covered_mask[repeat_starts + offset] = True
    return covered_mask
