"""Brand reports: growth, sales share, label history and entity resolution.

Window functions run over each brand's pre-aggregated months, so they are unaffected by data skew, such as
one brand accounting for a third of all sales.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.aggregates import (
    value_with_max_weight,
    sale_rows,
    sum_or_zero,
    units,
)
from shelfcast.functions.nulls import all_not_null
from shelfcast.functions.periods import month_number, sale_period, sale_year
from shelfcast.operators.components import connected_components
from shelfcast.operators.keyed import lookup_join
from shelfcast.session import checkpoint


def brand_year_over_year(sales: DataFrame) -> DataFrame:
    """Compare each brand's monthly units with the previous calendar month and the same month a year earlier."""
    monthly_sales = (
        sales.filter(all_not_null("id_marca", "data_venda"))
        .groupBy("id_marca", *sale_period())
        .agg(units())
    )
    brand_window = Window.partitionBy("id_marca").orderBy("month_no")
    lag_columns = {
        name: F.max("qtd_venda").over(
            brand_window.rangeBetween(-lag_months, -lag_months)
        )
        for name, lag_months in (("prev_month_qtd", 1), ("prev_year_qtd", 12))
    }
    growth = F.expr(
        "if(prev_year_qtd > 0, (double(qtd_venda) - prev_year_qtd) / prev_year_qtd, NULL)"
    )
    with_lags = (
        monthly_sales.withColumn("month_no", month_number())
        .withColumns(lag_columns)
        .drop("month_no")
    )
    return with_lags.withColumn("yoy_growth", growth)


def brand_running_totals(sales: DataFrame) -> DataFrame:
    """Return year-to-date and trailing twelve-month units for all twelve months of each year a brand had sales."""
    units_by_month = F.array(
        *(
            F.expr(f"max(if(mes_venda = {month}, qtd_venda, NULL))")
            for month in range(1, 13)
        )
    )
    monthly_sales = (
        sales.filter(all_not_null("id_marca", "data_venda"))
        .groupBy("id_marca", *sale_period())
        .agg(sum_or_zero("qtd_venda").alias("qtd_venda"))
        .repartition("id_marca")
        .groupBy("id_marca", "ano_venda")
        .agg(units_by_month.alias("calendar"))
        .select(
            "id_marca", "ano_venda", F.posexplode("calendar").alias("offset", "sold")
        )
        .selectExpr(
            "id_marca",
            "ano_venda",
            "offset + 1L AS mes_venda",
            "sold IS NOT NULL AS has_sales",
            "coalesce(sold, 0) AS qtd_venda",
        )
    )
    ytd_window = Window.partitionBy("id_marca", "ano_venda").orderBy("mes_venda")
    trailing_window = (
        Window.partitionBy("id_marca").orderBy(month_number()).rangeBetween(-11, 0)
    )
    return monthly_sales.withColumns(
        {
            "ytd_qtd": F.sum("qtd_venda").over(ytd_window),
            "trailing_12_qtd": F.sum("qtd_venda").over(trailing_window),
        }
    )


def brand_share_of_line(sales: DataFrame) -> DataFrame:
    """Return each brand's yearly share of a product line and that line's share of the brand."""
    valid_sales = sales.filter(all_not_null("data_venda", "qtd_venda"))
    brand_line_totals = checkpoint(
        valid_sales.groupBy(sale_year(), "id_linha", "id_marca").agg(units())
    )
    shares = brand_line_totals
    # A product line may contain every brand, so join the denominators to avoid a skewed window partition.
    for share_column, group_key in (
        ("share_of_line", "id_linha"),
        ("share_of_brand", "id_marca"),
    ):
        denominators = brand_line_totals.groupBy("ano_venda", group_key).agg(
            F.sum("qtd_venda").alias("whole")
        )
        shares = lookup_join(shares, denominators, ["ano_venda", group_key], "left")
        shares = shares.withColumn(
            share_column, F.expr("if(whole > 0, qtd_venda / whole, NULL)")
        ).drop("whole")
    return shares


def brand_label_history(sales: DataFrame) -> DataFrame:
    """Build an SCD Type 2 brand dimension, with a new version whenever the most frequent monthly label changes."""
    monthly_labels = (
        sales.filter(all_not_null("id_marca", "marca", "data_venda"))
        .groupBy("id_marca", F.trunc("data_venda", "month").alias("month"), "marca")
        .agg(sale_rows())
        .groupBy("id_marca", "month")
        .agg(value_with_max_weight("marca", "sale_rows").alias("marca"))
    )
    brand_window = Window.partitionBy("id_marca").orderBy("month")
    versions = (
        monthly_labels.withColumn(
            "is_new", ~F.col("marca").eqNullSafe(F.lag("marca").over(brand_window))
        )
        .withColumn("version_no", F.count_if("is_new").over(brand_window))
        .groupBy("id_marca", "version_no", "marca")
        .agg(F.min("month").alias("valid_from"), F.count("*").alias("month_count"))
    )
    valid_to = F.lead("valid_from").over(
        Window.partitionBy("id_marca").orderBy("version_no")
    )
    return versions.select(
        "id_marca",
        "version_no",
        "marca",
        "valid_from",
        valid_to.alias("valid_to"),
        "month_count",
    )


def brand_identity_groups(sales: DataFrame) -> DataFrame:
    """Group brand ids into connected components by shared label, with the total units of each group.

    Each id is linked to the smallest id with the same label, so a label shared by n ids yields n edges, not n^2.
    """
    valid_sales = sales.filter(all_not_null("id_marca"))
    label_totals = checkpoint(
        valid_sales.groupBy("id_marca", F.trim("marca").alias("label")).agg(units())
    )
    nonblank_labels = label_totals.filter("label <> ''")
    min_ids = nonblank_labels.groupBy("label").agg(F.min("id_marca").alias("first_id"))
    components = connected_components(
        lookup_join(nonblank_labels, min_ids, ["label"]).select("id_marca", "first_id")
    )
    members = (
        label_totals.groupBy("id_marca")
        .agg(units())
        .join(components.withColumnRenamed("node", "id_marca"), "id_marca", "left")
        .withColumn("group_id", F.coalesce("root", "id_marca"))
    )
    groups = members.groupBy("group_id").agg(
        F.count("*").alias("group_size"), F.sum("qtd_venda").alias("group_qtd")
    )
    return lookup_join(members.select("id_marca", "group_id"), groups, ["group_id"])
