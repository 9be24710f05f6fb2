"""CSV parsing and validation that allows each file to be accepted or rejected as a whole.

Spark's CSV source cannot support this: it assumes one column order for all files, silently accepts unclosed
quotes and rewrites line endings inside quotes. Files are therefore read as text and split into
records and fields with regexes, still in the JVM. All repetition quantifiers are possessive, so matching
runs in linear time and a long field cannot overflow the stack.

The parsers take rows with a ``file_id`` and a ``body``, which is a whole file or a split from ``read_csv_splits``.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.parsing import (
    evaluate_once,
    parse_boolean,
    parse_integer,
    parse_release_date,
)
from shelfcast.operators.balance import explode_balanced
from shelfcast.schemas import SALE_SCHEMA, Columns
from shelfcast.sources.sales_files import (
    find_header_positions,
    get_cast_error,
    extract_raw_cells,
    extract_raw_sale_cells,
    parse_sale_cells,
)

# A quote is special only at the start of a field. A backslash and a CR without LF are treated as literals.
_OPEN_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:{_OPEN_QUOTED_FIELD_PATTERN}"?+)?+(?:[^,\r\n]++|\r(?!\n))*+'
RECORD_PATTERN = rf"(?!\z)({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)(?:\r?\n|\z)"
FIELD_AFTER_COMMA_PATTERN = rf",({_FIELD_PATTERN})"
EMPTY_RECORD_PATTERN = '(?:"")?+(?:,(?:"")?+)*+'
UNCLOSED_QUOTE_PATTERN = rf"\A(?:{_FIELD_PATTERN},)*+{_OPEN_QUOTED_FIELD_PATTERN}\z"

RECORDS_PER_CHUNK = 4096

CATALOG_PARSERS = {
    "string": lambda text: text,
    "bigint": parse_integer,
    "date": parse_release_date,
    "boolean": parse_boolean,
}


class CsvLayout(NamedTuple):
    """Regex patterns for the records to skip before and after the header."""

    no_header: str
    no_data: str


SALES_LAYOUT = CsvLayout(no_header=EMPTY_RECORD_PATTERN, no_data=EMPTY_RECORD_PATTERN)
# A catalog file's header is skipped without validation, so even a row of only commas counts as the header.
CATALOG_LAYOUT = CsvLayout(no_header="", no_data=EMPTY_RECORD_PATTERN)
VERBATIM_LAYOUT = CsvLayout(no_header="(?!)", no_data="(?!)")


def split_records(body: Column) -> Column:
    """Split a file body into raw records, including blank ones, without their line endings."""
    return F.regexp_extract_all(body, F.lit(RECORD_PATTERN))


def split_fields(record: Column) -> Column:
    """Split a record into field values. An empty field, quoted or not, becomes an empty string."""

    def unquote(field: Column) -> Column:
        unescaped = F.regexp_replace(field, r'\A"|"("?)', "$1")
        return F.when(field.startswith('"'), unescaped).otherwise(field)

    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(FIELD_AFTER_COMMA_PATTERN)
    )
    return F.when(record.contains('"'), F.transform(raw_fields, unquote)).otherwise(
        F.split(record, ",")
    )


def escape_csv_field(text: Column) -> Column:
    """Escape ``text`` as a CSV field, quoting it only if it contains a comma, a quote or a line break."""
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.rlike(r'[,"\r\n]'), quoted).otherwise(text)


def parse_csv_files(files_df: DataFrame, layout: CsvLayout = SALES_LAYOUT) -> DataFrame:
    """Parse each file or split into one row with its ``header`` cells, data ``records`` and ``records_before`` offset.

    ``open_record_no`` identifies the record with an unclosed quote, which can only be the last; the header is
    record 0. A null body means the size limit was exceeded and is flagged as ``too_large``.
    """

    def matches_fully(record: Column, pattern: str) -> Column:
        return record.rlike(rf"\A(?:{pattern})\z")

    preamble = F.regexp_extract(
        "body", rf"\A\x{{FEFF}}?+(?:(?:{layout.no_header})(?:\r?\n|\z))*+", 0
    )
    records = split_records(F.substr("body", F.length(preamble) + 1))
    records_before = (
        F.col("records_before")
        if "records_before" in files_df.columns
        else F.lit(0).alias("records_before")
    )
    data_records = F.filter(
        "records",
        lambda record, index: (index > 0) & ~matches_fully(record, layout.no_data),
    )
    parsed_df = files_df.select(
        "file_id", records_before, evaluate_once(records).alias("records")
    ).select(
        "file_id",
        "records_before",
        F.isnull("records").alias("too_large"),
        split_fields(F.get("records", 0)).alias("header"),
        F.try_element_at("records", F.lit(-1))
        .rlike(UNCLOSED_QUOTE_PATTERN)
        .alias("stays_open"),
        data_records.alias("records"),
    )
    open_record_no = F.expr("if(stays_open, records_before + size(records), NULL)")
    return parsed_df.withColumn("open_record_no", open_record_no).drop("stays_open")


def explode_csv_records(files_df: DataFrame, rebalance: bool = False) -> DataFrame:
    """Explode ``parse_csv_files`` output to one row per record, with ``record_no``, ``cells`` and ``quote_stays_open``.

    A file or split without data records yields one row with a null ``record_no``. With ``rebalance``, the records
    of a large file are shuffled across tasks; this is unnecessary for files that are already split.
    """
    passthrough_columns = [name for name in files_df.columns if name != "records"]
    if rebalance:
        records_df = explode_balanced(
            files_df, "file_id", "records", "record", RECORDS_PER_CHUNK
        )
    else:
        records_df = files_df.select(
            *passthrough_columns,
            F.posexplode_outer("records").alias("offset", "record"),
        )
    return records_df.select(
        *passthrough_columns,
        F.expr("records_before + offset + 1L AS record_no"),
        F.expr(
            "open_record_no <=> coalesce(records_before + offset + 1, 0) AS quote_stays_open"
        ),
        evaluate_once(split_fields(F.col("record"))).alias("cells"),
    )


def parse_sales_csv(files_df: DataFrame) -> DataFrame:
    """Parse sales files into validated records (see ``sales_files``), resolving columns from each file's header."""
    records_df = explode_csv_records(
        parse_csv_files(files_df)
        .select("*", find_header_positions(), F.size("header").alias("width"))
        .drop("header")
    )
    is_header_missing = F.expr("positions IS NULL AND NOT too_large")
    error = F.when(is_header_missing, "header").otherwise(
        _get_record_error(F.col("width"), SALE_SCHEMA)
    )
    typed_df = records_df.select("*", extract_raw_sale_cells()).withColumns(
        parse_sale_cells()
    )
    return typed_df.select("file_id", "record_no", *SALE_SCHEMA, error.alias("problem"))


def parse_catalog_csv(files_df: DataFrame, schema: Columns) -> DataFrame:
    """Parse show or episode files into validated records, skipping the header and applying ``schema`` by position."""
    return (
        explode_csv_records(parse_csv_files(files_df, CATALOG_LAYOUT).drop("header"))
        .select(
            "*", extract_raw_cells({name: index for index, name in enumerate(schema)})
        )
        .withColumns(
            {
                name: CATALOG_PARSERS[sql_type](F.col(f"raw.{name}"))
                for name, sql_type in schema.items()
            }
        )
        .select(
            "file_id",
            "record_no",
            *schema,
            _get_record_error(F.lit(len(schema)), schema).alias("problem"),
        )
    )


def _get_record_error(expected_field_count: Column, schema: Columns) -> Column:
    return (
        F.when(F.col("too_large"), "record_too_large")
        .when(F.col("quote_stays_open"), "open_quote")
        .when(F.array_size("cells") != expected_field_count, "field_count")
        .otherwise(get_cast_error(schema))
    )
