"""Estimates for imputing missing sale quantities."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.aggregates import sum_or_zero
from shelfcast.functions.periods import before
from shelfcast.operators.keyed import lookup_join
from shelfcast.session import checkpoint_with_metrics

# Logarithms are summed as fixed-point integers in units of 1 / LOG_UNITS, so sums do not depend on row order.
LOG_UNITS = 10_000
# An effect estimated from this many rows is shrunk to half its observed size.
EFFECT_PRIOR_ROWS = 2
PAIR_PRIOR_ROWS = 5


def missing_quantity_estimate(
    sales: DataFrame, train_before: str = "2019-07-01"
) -> DataFrame:
    """Estimate the typical sale quantity for each line-brand pair and count its rows with a null quantity.

    Fits multiplicative overall, line, brand and pair effects on rows loaded before ``train_before``.
    Effects with few rows are shrunk towards no effect, so an unseen pair falls back to its line and
    brand effects. Fitting in log space limits the influence of bulk orders. Returns and zero
    quantities are excluded because they are not typical sales.
    """
    is_training = F.isnotnull("qtd_venda") & before("loaded_at", train_before)
    log_quantity = F.when(
        is_training, F.expr(f"bigint(ln(qtd_venda) * {LOG_UNITS} + 0.5D)")
    )
    pair_stats = sales.groupBy("id_linha", "id_marca").agg(
        F.count_if(F.isnull("qtd_venda")).alias("missing_rows"),
        F.count_if(is_training).alias("training_rows"),
        F.count(log_quantity).alias("logs"),
        sum_or_zero(log_quantity).alias("log_sum"),
    )
    pair_stats, metrics = checkpoint_with_metrics(
        pair_stats, level="coalesce(sum(log_sum) div greatest(sum(logs), 1), 0)"
    )
    fitted = pair_stats.withColumn("level", F.lit(metrics["level"]))
    for key in ("id_linha", "id_marca"):
        effect = F.expr(
            f"sum(log_sum - logs * level) div (sum(logs) + {EFFECT_PRIOR_ROWS}) AS effect"
        )
        fitted = lookup_join(fitted, fitted.groupBy(key).agg(effect), [key], "left")
        fitted = fitted.withColumn("level", F.expr("level + effect")).drop("effect")
    estimate = f"exp((level + (log_sum - logs * level) / (logs + {PAIR_PRIOR_ROWS})) / {LOG_UNITS})"
    return fitted.selectExpr(
        "id_linha",
        "id_marca",
        "missing_rows",
        "training_rows",
        f"{estimate} AS estimated_qtd",
    )
