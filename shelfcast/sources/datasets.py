"""Read the input tables of the named queries from a data directory, using their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.schemas import INPUT_TABLE_SCHEMAS, SchemaMismatchError, to_ddl
from shelfcast.session import require_ansi_mode
from shelfcast.sources.folders import read_parquet_columns
from shelfcast.sources.tables import StoredTable


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the stored table at ``data_dir/table_name``, falling back to ``data_dir/table_name.parquet``.

    Raises ``SchemaMismatchError`` if the Parquet data lacks a declared column, which would otherwise be read as null.
    """
    require_ansi_mode(spark)
    if stored_table := StoredTable.find(spark, f"{data_dir}/{table_name}"):
        return stored_table.read()
    path = f"{data_dir}/{table_name}.parquet"
    expected_schema = INPUT_TABLE_SCHEMAS[table_name]
    df = spark.read.schema(to_ddl(expected_schema)).parquet(path)
    actual_columns = {column.lower() for column in read_parquet_columns(df)}
    if missing_columns := [
        column for column in expected_schema if column not in actual_columns
    ]:
        raise SchemaMismatchError(
            f"{path} lacks the columns {', '.join(missing_columns)}"
        )
    return df


def read_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``sales_fact`` table."""
    return read_table(spark, data_dir, "sales_fact")


def read_episode_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``episode_loads`` table."""
    return read_table(spark, data_dir, "episode_loads")
