"""Shared column helpers, including the Arrow UDF wrapper that all operators use to process text in Python."""

import string
from collections.abc import Callable, Iterator, Mapping
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfcast.batches import limit_arrow_batch_size
from shelfcast.llm.texts import Texts, lengths_to_offsets
from shelfcast.schemas import Columns, to_ddl
from shelfcast.session import unique_name

# Intermediate arrays use tens of bytes per byte of text; slices of this size keep them in the CPU cache.
SLICE_BYTES = 256 * 1024


def named(name: str) -> Column:
    """Reference a column by its literal name, escaping dots and backticks."""
    return F.col(f"`{name.replace('`', '``')}`")


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def word_count(text: Column) -> Column:
    """Count words delimited by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast(
        "bigint"
    )


def with_text_fields(
    df: DataFrame,
    compute: Callable[..., Mapping[str, Any]],
    fields: Columns,
    text: Column,
    *extra_cols: Column,
) -> DataFrame:
    """Add ``fields`` as columns by running ``compute`` in an Arrow UDF.

    ``compute`` takes a slice of ``Texts`` and Arrow arrays for ``extra_cols``, and returns values keyed by field name.
    Only these columns are sent to Python, and there is no shuffle. A slice holds up to ``SLICE_BYTES`` of text, or a
    single oversized text. A generator unpacks the fields so that filtering on them does not re-evaluate ``compute``.
    """
    schema = StructType.fromDDL(to_ddl(fields))
    arrow_schema = to_arrow_schema(schema)

    def text_fields(*batch: pa.Array) -> pa.Array:
        results = (
            compute(Texts(batch[0][rows]), *(array[rows] for array in batch[1:]))
            for rows in _iter_slices(batch[0])
        )
        return pa.concat_arrays(
            [
                pa.record_batch(dict(result), arrow_schema).to_struct_array()
                for result in results
            ]
        )

    limit_arrow_batch_size(df.sparkSession)
    result_struct = F.arrow_udf(text_fields, schema)(
        F.make_valid_utf8(text.cast("string")), *extra_cols
    )
    renames = {unique_name(name): name for name in fields}
    return (
        df.select("*", F.inline(F.array(result_struct)).alias(*renames))
        .drop(*fields)
        .withColumnsRenamed(renames)
    )


def _iter_slices(strings: pa.Array) -> Iterator[slice]:
    offsets = lengths_to_offsets(pc.binary_length(strings).fill_null(0).to_numpy())
    start = 0
    while start < len(strings):
        end = max(
            int(np.searchsorted(offsets, offsets[start] + SLICE_BYTES, "right")) - 1,
            start + 1,
        )
        yield slice(start, end)
        start = end
