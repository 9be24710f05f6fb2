"""Phrase matching and text normalization."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_PHRASE = "Casa Verdúmia"

# Spark has no Unicode normalization function, but it bundles the ICU library for collation support.
ICU_NORMALIZER = "com.ibm.icu.text.Normalizer"
COMBINING_ACCENTS = r"[\x{0300}-\x{036F}]"
WHITESPACE_RUN = r"[ \t\r\n\x{00A0}]+"
# Normalized copy suffixes that browsers and file managers insert before the extension: " (2)", " - copy", " - copia".
COPY_SUFFIX_PATTERN = r"(?: ?\([0-9]+\)| - cop(?:y|ia))++(?=\.\w+\z)"


def names_phrase(phrase: str) -> Column:
    """Check whether ``name`` contains the exact phrase (sensitive to case, accents and whitespace; no wildcards)."""
    return F.col("name").contains(phrase)


def normalize_text(text: Column) -> Column:
    """Strip accents, convert to lowercase and collapse whitespace for lenient matching."""
    decomposed = F.when(
        text.isNotNull(),
        F.reflect(F.lit(ICU_NORMALIZER), F.lit("decompose"), text, F.lit(False)),
    )
    return F.regexp_replace(
        F.lower(F.regexp_replace(decomposed, COMBINING_ACCENTS, "")),
        WHITESPACE_RUN,
        " ",
    )


def normalize_path(path: Column) -> Column:
    """Normalize a file path to ignore accidental differences in case, accents, copy suffixes and word separators."""
    return F.translate(
        F.regexp_replace(normalize_text(path), COPY_SUFFIX_PATTERN, ""), " _-", ""
    )
