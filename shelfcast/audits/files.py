"""Data quality checks to run on landed sales files before loading them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.parsing import DAY, DIGITS, convert, parse_day
from shelfcast.functions.text import normalize_path
from shelfcast.operators.deliveries import (
    delivery_status,
    expected_paths,
    path_arrivals,
)
from shelfcast.operators.keyed import latest_per_key, lookup_join
from shelfcast.operators.twins import fingerprint, hash_sums, find_duplicate_sets
from shelfcast.schemas import SALE_SCHEMA, UPLOAD_SCHEMA
from shelfcast.session import checkpoint
from shelfcast.sources.csv_files import parse_csv_files, explode_csv_records
from shelfcast.sources.workbooks import parse_workbook_records

FINDING_SCHEMA = (
    "struct<problem: string, sheet_row: bigint, column_name: string, raw_value: string>"
)
# Column types to try before falling back to 'string', narrowest first, mapped to the value types each accepts.
COMPATIBLE_TYPES = {
    "bigint": ["bigint"],
    "double": ["bigint", "double"],
    "date": ["date"],
    "timestamp": ["date", "timestamp"],
}


def expected_input_gate(expected: DataFrame, uploads: DataFrame) -> DataFrame:
    """Classify each path as 'landed', 'missing' or 'unexpected', and flag whether its delivery is ready to load."""
    arrivals = path_arrivals(uploads)
    readiness = delivery_status(expected, arrivals).selectExpr(
        "delivery_id", "ready_at IS NOT NULL AS delivery_ready"
    )
    required = lookup_join(expected_paths(expected), arrivals, ["object_path"], "left")
    unexpected = arrivals.join(
        expected.select("object_path").distinct(), "object_path", "left_anti"
    )
    paths = lookup_join(required, readiness, ["delivery_id"], "left").unionByName(
        unexpected, allowMissingColumns=True
    )
    return paths.selectExpr(
        "delivery_id",
        "object_path",
        "CASE WHEN delivery_id IS NULL THEN 'unexpected' WHEN uploads > 0 THEN 'landed' ELSE 'missing' END AS status",
        "coalesce(uploads, 0) AS uploads",
        "landed_at AS first_landed_at",
        "delivery_ready",
    )


def misnamed_uploads(expected: DataFrame, uploads: DataFrame) -> DataFrame:
    """Match missing paths to the latest unexpected upload with the same normalized path."""
    missing = lookup_join(
        expected_paths(expected), path_arrivals(uploads), ["object_path"], "left_anti"
    )
    required = expected.select("object_path").distinct()
    unexpected = lookup_join(
        uploads.select(*UPLOAD_SCHEMA), required, ["object_path"], "left_anti"
    )
    join_key = normalize_path(F.col("object_path"))
    candidates = latest_per_key(
        unexpected.withColumn("near_name", join_key),
        ["near_name"],
        ["landed_at", "file_id"],
    )
    candidates = candidates.withColumnRenamed("object_path", "landed_as")
    matches = lookup_join(
        missing.withColumn("near_name", join_key), candidates, ["near_name"]
    )
    return matches.select(
        "delivery_id", "object_path", "landed_as", "file_id", "landed_at"
    )


def workbook_error_report(uploads: DataFrame) -> DataFrame:
    """Report workbook load errors: 'cannot_open', 'header' (missing or duplicate column) or 'value' (invalid cell)."""

    def cast_error_sql(name: str) -> str:
        finding_sql = (
            f"('value', sheet_row, '{name.upper()}', raw.{name})::{FINDING_SCHEMA}"
        )
        return f"if({name} IS NULL AND raw.{name} IS NOT NULL, {finding_sql}, NULL)"

    value_errors_sql = ", ".join(
        cast_error_sql(name)
        for name, sql_type in SALE_SCHEMA.items()
        if sql_type != "string"
    )
    # Header errors are repeated on every record of a file, so report them only for the first record.
    findings_sql = f"""CASE
        WHEN problem = 'cannot_open' THEN array((problem, NULL, NULL, NULL)::{FINDING_SCHEMA})
        WHEN problem <> 'header' THEN array_compact(array({value_errors_sql}))
        WHEN coalesce(record_no, 1) = 1 THEN transform(header_faults, name -> (problem, NULL, name, NULL)::{FINDING_SCHEMA})
    END"""
    return parse_workbook_records(uploads.select("file_id", "file_bytes")).select(
        "file_id", F.inline(F.expr(findings_sql))
    )


def repeated_workbook_uploads(uploads: DataFrame) -> DataFrame:
    """Find valid uploads whose typed sales rows duplicate an earlier upload, ignoring path, row order and raw bytes."""
    upload_columns = [*UPLOAD_SCHEMA, "digest"]
    fingerprints = (
        parse_workbook_records(
            uploads.select(
                *UPLOAD_SCHEMA, F.sha2("file_bytes", 256).alias("digest"), "file_bytes"
            )
        )
        .groupBy(*upload_columns)
        .agg(
            *hash_sums(SALE_SCHEMA),
            F.expr(
                "every(problem IS NULL AND record_no IS NOT NULL) AS has_sound_rows"
            ),
        )
        .filter("has_sound_rows")
        .groupBy(*upload_columns)
        .agg(fingerprint())
    )
    return find_duplicate_sets(
        checkpoint(fingerprints), by=["landed_at", "file_id"]
    ).selectExpr(
        "file_id",
        "original.file_id AS original_file_id",
        "fingerprint.row_count",
        "object_path = original.object_path AS same_path",
        "digest = original.digest AS same_bytes",
    )


def csv_schema_inference(files: DataFrame) -> DataFrame:
    """Infer the column types of each sales CSV file as a load without a schema would, alongside the declared types.

    A column is flagged as ``drifted`` if the two types differ or it is not in the sales schema.
    """
    records = explode_csv_records(parse_csv_files(files))
    valid_cells = F.expr(
        "if(size(cells) = size(header) AND NOT quote_stays_open, cells, array()) AS cells"
    )
    cells = records.select(
        "file_id",
        F.posexplode(F.arrays_zip("header", valid_cells)).alias("offset", "cell"),
    ).selectExpr(
        "file_id",
        "offset + 1L AS column_no",
        "nullif(cell.header, '') AS column_name",
        "nullif(cell.cells, '') AS value",
    )
    value = F.col("value")
    narrowest_type = (
        F.when(convert(value, "bigint", DIGITS).isNotNull(), "bigint")
        .when(value.rlike(rf"\A{DIGITS}(?:\.[0-9]+)?\z"), "double")
        .when(convert(value, "date", DAY).isNotNull(), "date")
        .when(parse_day(value).isNotNull(), "timestamp")
        .when(value.isNotNull(), "string")
    )
    non_null_count = F.count("value_type")
    candidates = (
        F.when(F.count_if(F.col("value_type").isin(*types)) == non_null_count, name)
        for name, types in COMPATIBLE_TYPES.items()
    )
    inferred = F.coalesce(*candidates, F.lit("string"))
    declared = F.coalesce(
        *(
            F.when(F.col("column_name") == name.upper(), sql_type)
            for name, sql_type in SALE_SCHEMA.items()
        )
    )
    return (
        cells.withColumn("value_type", narrowest_type)
        .groupBy("file_id", "column_no", "column_name")
        .agg(
            non_null_count.alias("filled_values"),
            F.when(non_null_count > 0, inferred).alias("inferred_type"),
        )
        .withColumn("declared_type", declared)
        .withColumn(
            "drifted",
            F.expr("declared_type IS NULL OR (inferred_type <> declared_type) IS TRUE"),
        )
    )
