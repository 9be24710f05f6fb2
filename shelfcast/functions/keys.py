"""Key expressions: concatenated IDs for the totals tables, hash buckets and row hashes."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

DIGEST_LENGTH = 64


def concat_id_digits(id_cols: Sequence[str], with_period: bool) -> Column:
    """Concatenate ``id_cols`` without a separator, appending MMYYYY if ``with_period``. Any null input yields null.

    Keys can collide, since (1, 11) and (11, 1) both produce '111', and may be non-numeric ('1-2').
    """
    parts = [f"string({name})" for name in id_cols]
    if with_period:
        parts += [
            "lpad(mes_venda, 2, '0')",
            "lpad(ano_venda, greatest(length(ano_venda), 4), '0')",
        ]
    return F.expr(f"concat({', '.join(parts)})")


def hash_bucket(key_cols: Sequence[str], num_buckets: int) -> Column:
    """Hash ``key_cols`` to a deterministic bucket ID in ``[0, num_buckets)``."""
    return F.pmod(F.xxhash64(*key_cols), F.lit(num_buckets))


def row_hash(columns: Sequence[str], seed: int) -> Column:
    """Compute a 64-bit hash of ``columns``. Different seeds produce independent hashes.

    Spark's hash skips nulls, so each value is prefixed with a null flag to distinguish (null, 5) from (5, null).
    """
    return F.xxhash64(
        F.lit(seed),
        *(part for name in columns for part in (F.isnull(name), F.col(name))),
    )


def hash_if_long(text_col: str) -> Column:
    """Return a compact key for equality comparisons: the string itself if short, otherwise its SHA-256 digest."""
    return F.expr(
        f"if(octet_length({text_col}) < {DIGEST_LENGTH}, {text_col}, sha2({text_col}, 256))"
    )
