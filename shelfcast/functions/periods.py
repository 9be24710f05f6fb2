"""Column expressions for sales periods (month and year)."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

PERIOD_COLUMNS = ["ano_venda", "mes_venda"]


def sale_year() -> Column:
    """Extract the calendar year of ``data_venda`` as ``ano_venda``."""
    return F.expr("bigint(year(data_venda)) AS ano_venda")


def sale_period() -> list[Column]:
    """Extract the year and month of ``data_venda`` as ``ano_venda`` and ``mes_venda``."""
    return [sale_year(), F.expr("bigint(month(data_venda)) AS mes_venda")]


def period_level() -> Column:
    """Return the time granularity of a grouping set as ``period_level``: 'month', 'year' or 'all'."""
    level_sql = "CASE WHEN grouping(mes_venda) = 0 THEN 'month' WHEN grouping(ano_venda) = 0 THEN 'year' ELSE 'all' END"
    return F.expr(level_sql).alias("period_level")


def month_number(base_year: int = 0) -> Column:
    """Return the number of months from January of ``base_year`` to the period in ``ano_venda`` and ``mes_venda``."""
    return F.col("ano_venda") * 12 + F.col("mes_venda") - (base_year * 12 + 1)


def sold_in_years(years: Iterable[int | None]) -> Column:
    """Check whether the sale date falls in one of ``years``, where None matches null dates.

    The predicate uses date ranges so that Parquet scans can skip row groups.
    """
    predicates = [
        (
            "data_venda IS NULL"
            if year is None
            else f"data_venda >= make_date({year}, 1, 1) AND data_venda <= make_date({year}, 12, 31)"
        )
        for year in years
    ]
    return F.expr(" OR ".join(predicates) or "false")


def before(timestamp_col: str, cutoff_date: str) -> Column:
    """Check whether a ``timestamp_ntz`` column is before ``cutoff_date``, regardless of the session time zone."""
    return F.col(timestamp_col) < F.lit(cutoff_date).cast("timestamp_ntz")
