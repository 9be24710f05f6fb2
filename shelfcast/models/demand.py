"""Monthly demand models: a seasonal forecast per brand and a linear trend per product line and brand.

Both are fitted by aggregating monthly totals, so millions of series are fitted at once without Python UDFs.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.aggregates import sale_rows, sum_or_zero
from shelfcast.functions.nulls import all_not_null
from shelfcast.functions.periods import month_number, sale_period, sold_in_years
from shelfcast.session import checkpoint_with_metrics

WORKBOOK_YEARS = range(2017, 2020)
FORECAST_MONTHS = 3
# Monthly exponential decay factor for the weights used to estimate a brand's current level.
LEVEL_DECAY = 0.8
# The training row count at which a brand's own seasonality and the global seasonality are weighted equally.
SEASON_PRIOR_ROWS = 60


def brand_month_forecast(sales: DataFrame, years: range = WORKBOOK_YEARS) -> DataFrame:
    """Forecast each brand's last quarter of ``years`` from the preceding months, alongside the actual units.

    The forecast is the brand's recent level times a seasonal index. The index blends brand and global
    seasonality. The level weights recent months most, so it adapts to trends and retired ids.
    ``baseline_qtd``, the simple mean of the training months, is the benchmark for the forecast.
    """
    if len(years) < 2:
        raise ValueError("a season can only be learned from at least two years")
    training_months = 12 * len(years) - FORECAST_MONTHS
    # Decimal sums are exact, so the global seasonality does not depend on row order.
    mean_exprs = {
        f"month_{month}": f"avg(CAST(own_season[{month}] AS decimal(20, 12)))"
        for month in range(12)
    }
    histories = _brand_histories(
        _month_totals(sales, ["id_marca"], years), training_months
    )
    brands, global_seasonality = checkpoint_with_metrics(histories, **mean_exprs)
    brand_weight = F.col("training_rows") / (F.col("training_rows") + SEASON_PRIOR_ROWS)
    seasonality = F.zip_with(
        "own_season",
        F.lit([float(global_seasonality[month] or 0) for month in mean_exprs]),
        lambda brand_index, global_index: global_index
        + brand_weight * F.coalesce(brand_index - global_index, F.lit(0)),
    )
    weights = {
        month: LEVEL_DECAY ** (training_months - 1 - month)
        for month in range(training_months)
    }
    weighted_demand = " + ".join(
        f"{weight}D * demand[{month}]" for month, weight in weights.items()
    )
    weighted_seasonality = " + ".join(
        f"{weight}D * season[{month % 12}]" for month, weight in weights.items()
    )
    return (
        brands.withColumn("season", seasonality)
        .withColumn(
            "level",
            F.expr(
                f"coalesce(try_divide({weighted_demand}, {weighted_seasonality}), 0)"
            ),
        )
        .withColumn(
            "month_no",
            F.explode(F.sequence(F.lit(training_months), F.lit(12 * len(years) - 1))),
        )
        .selectExpr(
            "id_marca",
            f"add_months(make_date({years[0]}, 1, 1), month_no) AS forecast_month",
            "totals[month_no] AS actual_qtd",
            "baseline_qtd",
            "level * season[month_no % 12] AS forecast_qtd",
        )
    )


def line_brand_trend_fit(sales: DataFrame, years: range = WORKBOOK_YEARS) -> DataFrame:
    """Fit a least-squares linear trend to each line-brand pair's monthly units in ``years``.

    Months without sales count as zero. Closed-form terms account for them, so no zero-filled rows are needed.
    """
    group_keys = ["id_linha", "id_marca"]
    num_months = 12 * len(years)
    x_mean = (num_months - 1) / 2
    ss_x = num_months * (num_months**2 - 1) / 12
    regression_stats = (
        _month_totals(sales, group_keys, years)
        .groupBy(*group_keys)
        .agg(
            F.expr("count(*) AS active_months"),
            F.expr("sum(double(total)) AS y_sum"),
            F.expr(f"sum((month_no - {x_mean}D) * total) AS xy_spread"),
            F.expr("var_pop(total) * count(*) AS active_spread"),
            F.expr(
                f"min(total) = max(total) AND (count(*) = {num_months} OR max(total) = 0) AS is_constant"
            ),
        )
    )
    ss_y = f"(active_spread + y_sum * y_sum * ({num_months} - active_months) / ({num_months} * active_months))"
    return regression_stats.selectExpr(
        *group_keys,
        "active_months",
        f"xy_spread / {ss_x}D AS slope",
        f"(y_sum * {ss_x}D - xy_spread * {x_mean * num_months}D) / {ss_x * num_months}D AS intercept",
        f"if(is_constant, NULL, try_divide(xy_spread * xy_spread, {ss_x}D * {ss_y})) AS r_squared",
    )


def _month_totals(sales: DataFrame, keys: list[str], years: range) -> DataFrame:
    """Sum units and count rows per non-null key and month with sales; ``month_no`` 0 is January of the first year."""
    filtered_sales = sales.filter(all_not_null(*keys) & sold_in_years(years)).select(
        *keys, "qtd_venda", *sale_period()
    )
    return filtered_sales.groupBy(*keys, month_number(years[0]).alias("month_no")).agg(
        sum_or_zero("qtd_venda").alias("total"), sale_rows()
    )


def _brand_histories(monthly_totals: DataFrame, training_months: int) -> DataFrame:
    """Build one row of demand history for each brand with training data.

    ``totals`` covers all months, ``demand`` covers the training months with negative totals (net returns) clipped
    to 0, and ``own_season`` is each calendar month's mean demand relative to the brand's overall mean.
    """
    training_filter = f"month_no < {training_months}"
    all_months = f"sequence(0L, {training_months + FORECAST_MONTHS - 1}L)"

    def build_mean_demand_sql(months: range) -> str:
        return (
            "("
            + " + ".join(f"demand[{month}]" for month in months)
            + f") / {len(months)}"
        )

    calendar_months = (range(month, training_months, 12) for month in range(12))
    seasonal_indices = ", ".join(
        f"try_divide({build_mean_demand_sql(months)}, mean_demand)"
        for months in calendar_months
    )
    return (
        monthly_totals.groupBy("id_marca")
        .agg(
            F.expr("map_from_entries(collect_list((month_no, total))) AS sold"),
            F.expr(f"sum(sale_rows) FILTER (WHERE {training_filter}) AS training_rows"),
            F.expr(
                f"sum(total) FILTER (WHERE {training_filter}) / {training_months} AS baseline_qtd"
            ),
        )
        .filter("training_rows > 0")
        .withColumn(
            "totals",
            F.expr(
                f"transform({all_months}, month -> coalesce(try_element_at(sold, month), 0))"
            ),
        )
        .withColumn(
            "demand",
            F.expr(
                f"transform(slice(totals, 1, {training_months}), total -> greatest(total, 0D))"
            ),
        )
        .withColumn(
            "mean_demand", F.expr(build_mean_demand_sql(range(training_months)))
        )
        .withColumn("own_season", F.expr(f"array({seasonal_indices})"))
        .drop("sold", "mean_demand")
    )
