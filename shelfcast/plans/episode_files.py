"""Export one episode CSV file per show, with a header and rows in fetch order, for downstream CSV loaders."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators.keyed import latest_per_key
from shelfcast.plans.csv_staging import read_staged_records
from shelfcast.schemas import EPISODE_SCHEMA
from shelfcast.sources.csv_files import escape_csv_field
from shelfcast.sources.landing import FileKind, Landing

SHOW_FILES = FileKind(
    "csv",
    {"file_name": "string", "show_id": "string", "export_no": "bigint"},
    subfolder="episodes",
)
# Combine the sanitized show ID with its hash so that any ID yields a safe, unique file name.
FILE_NAME_SQL = "concat('show-', left(regexp_replace(show_id, '[^A-Za-z0-9]', ''), 40), '-', left(sha2(show_id, 256), 32))"
EPISODE_SORT_COLUMNS = ["fetched_at", "page_id", "item_no"]


class EpisodeFileStore:
    """A staging directory where each show's file is fully overwritten when its episodes change."""

    def __init__(self, spark: SparkSession, path: str):
        self.staging = Landing(spark, path, SHOW_FILES)

    def write(
        self, shows_df: DataFrame, episodes_df: DataFrame, export_no: int
    ) -> None:
        """Write an episode CSV file for each show in ``shows_df``. Shows with a null ``crawl_id`` get an empty file.

        Records are formatted in parallel. A single task then sorts each show's records on disk and streams them
        to its file.
        """
        header = F.when(F.isnull("crawl_id"), "").otherwise(
            ",".join(EPISODE_SCHEMA) + "\n"
        )
        record = F.concat(
            F.array_join(F.array(*map(_format_csv_field, EPISODE_SCHEMA)), ",", ""),
            F.lit("\n"),
        )
        lines_df = episodes_df.select(
            "show_id", *EPISODE_SORT_COLUMNS, record.alias("body")
        )
        lines_df = lines_df.unionByName(
            shows_df.select("show_id", header.alias("body")), allowMissingColumns=True
        )
        sorted_df = lines_df.repartition("show_id").sortWithinPartitions(
            "show_id", *EPISODE_SORT_COLUMNS
        )
        self.staging.put(
            sorted_df.selectExpr(
                "*", f"{FILE_NAME_SQL} AS file_name", f"{export_no}L AS export_no"
            )
        )

    def records(self) -> DataFrame:
        """Read each show's latest export as ``csv_record`` rows with a zero-based ``record_no``."""
        return read_staged_records(
            self.staging,
            latest_per_key(self.staging.receipts(), ["show_id"], ["export_no"]),
            "show_id",
        )


def _format_csv_field(name: str) -> Column:
    if name == "release_date":
        return F.col("release_date_text")
    string_col = F.col(name).cast("string")
    return (
        F.initcap(string_col)
        if EPISODE_SCHEMA[name] == "boolean"
        else escape_csv_field(string_col)
    )
