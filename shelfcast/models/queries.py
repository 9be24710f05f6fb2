"""Named queries that run the estimators and models on the sales table in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.models import demand, quantities, seasons, sketches
from shelfcast.sources.datasets import read_sales
from shelfcast.sources.namespaces import Namespace


def approx_active_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct brands per product line by month, year and all time from persisted monthly sketches."""
    table = Namespace.scratch(spark, "models").table(
        "brand_sketches", sketches.BRAND_SKETCH_SCHEMA
    )
    table.replace(sketches.brand_sketches(read_sales(spark, data_dir)))
    return sketches.active_brands(table.read())


def approx_quantity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate sale quantity quantiles per product line and year, for use as load validation thresholds."""
    return sketches.approx_quantity_quantiles(read_sales(spark, data_dir))


def approx_frequent_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the line-brand pairs with the most sale rows without counting every pair."""
    return sketches.approx_frequent_pairs(read_sales(spark, data_dir))


def brand_month_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each brand's last quarter and return it alongside actual sales."""
    return demand.brand_month_forecast(read_sales(spark, data_dir))


def line_brand_trend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend for each line-brand pair to identify growing and declining product ranges."""
    return demand.line_brand_trend_fit(read_sales(spark, data_dir))


def brand_season_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment brands by seasonal sales profile for inventory and campaign planning."""
    return seasons.segment_brands(
        Namespace.scratch(spark, "models"), read_sales(spark, data_dir)
    )


def missing_quantity_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the typical sale quantity by line and brand, to quantify the units missing due to null values."""
    return quantities.missing_quantity_estimate(read_sales(spark, data_dir))
