"""Tests that approximations stay within their error bounds and fitted models beat their baselines on held-out data."""

from bisect import bisect_left, bisect_right
from datetime import date, datetime

import numpy as np
import pytest

from shelfcast.models import queries as models
from shelfcast.models.seasons import segment_brands
from shelfcast.sources.datasets import read_sales
from tests.support.tables import (
    assert_matches_sql,
    collect_rows,
    run_sql,
    table_rows,
    write_tables,
)


def query_as_dict(data_dir, sql):
    """Run a query and return each row's last column, keyed by a tuple of the other columns."""
    return {
        tuple(key): value
        for *key, value in (row.values() for row in run_sql(data_dir, sql).to_pylist())
    }


def test_approx_active_brands_is_within_five_percent(spark, data_dir):
    exact_counts = query_as_dict(
        data_dir,
        """SELECT id_linha, ['all', 'year', 'month'][3 - grouping(y) - grouping(m)], y, m, count(DISTINCT id_marca)
        FROM (SELECT *, year(data_venda) AS y, month(data_venda) AS m FROM sales_fact)
        WHERE id_linha IS NOT NULL AND id_marca IS NOT NULL AND y IS NOT NULL GROUP BY id_linha, ROLLUP (y, m)""",
    )
    estimates = collect_rows(models.approx_active_brands(spark, data_dir))
    assert len(estimates) == len(exact_counts)
    for *key, estimate in estimates:
        assert abs(estimate - exact_counts[*key]) <= max(0.05 * exact_counts[*key], 2)


def test_approx_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    quantities = query_as_dict(
        data_dir,
        """SELECT id_linha, year(data_venda), list(qtd_venda ORDER BY qtd_venda)
        FROM sales_fact WHERE data_venda IS NOT NULL AND qtd_venda IS NOT NULL GROUP BY ALL""",
    )
    estimates = collect_rows(models.approx_quantity_quantiles(spark, data_dir))
    assert len(estimates) == len(quantities)
    for line, year, count, *quantiles in estimates:
        values = quantities[line, year]
        assert count == len(values) and quantiles == sorted(quantiles)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert value in values
            assert bisect_right(values, value) >= (probability - 0.002) * count - 1
            assert bisect_left(values, value) <= (probability + 0.002) * count + 1


def assert_frequent_pairs(spark, data_dir):
    exact_counts = query_as_dict(
        data_dir,
        """SELECT id_linha, id_marca, count(*) FROM sales_fact
        WHERE id_linha IS NOT NULL AND id_marca IS NOT NULL GROUP BY ALL""",
    )
    total_rows = sum(exact_counts.values())
    estimates = {
        (line, brand): count
        for line, brand, count in collect_rows(
            models.approx_frequent_pairs(spark, data_dir)
        )
    }
    assert estimates.keys() >= {
        pair for pair, count in exact_counts.items() if count >= 0.002 * total_rows
    }
    for pair, estimate in estimates.items():
        assert exact_counts[pair] >= 0.001 * total_rows
        assert abs(estimate - exact_counts[pair]) <= 0.001 * total_rows


def test_frequent_pairs_are_found(spark, data_dir):
    assert_frequent_pairs(spark, data_dir)


def test_frequent_pairs_are_found_when_cardinality_exceeds_sketch_capacity(
    spark, tmp_path
):
    pairs = (
        [(1, 11)] * 210
        + [(11, 1)] * 95
        + [(-3, 4)] * 30_000
        + [(2, brand) for brand in range(70_000)]
    )
    np.random.default_rng(0).shuffle(pairs)
    sales = [
        (1, "f", datetime(2019, 1, 1), brand, None, line, None, None, None)
        for line, brand in pairs
    ]
    assert_frequent_pairs(spark, write_tables(tmp_path, sales_fact=sales))


def test_forecast_includes_every_training_brand_with_actuals(spark, data_dir):
    forecast_df = models.brand_month_forecast(spark, data_dir)
    assert all(0 <= row[-1] < np.inf for row in collect_rows(forecast_df))
    assert_matches_sql(
        forecast_df.drop("forecast_qtd"),
        data_dir,
        """SELECT id_marca, make_date(2019, m, 1) AS forecast_month,
            coalesce(sum(qtd_venda) FILTER (year(data_venda) = 2019 AND month(data_venda) = m), 0)::BIGINT
                AS actual_qtd,
            coalesce(sum(qtd_venda) FILTER (trains), 0) / 33 AS baseline_qtd
        FROM (SELECT *, data_venda BETWEEN '2017-01-01' AND '2019-09-30' AS trains FROM sales_fact), range(10, 13) r(m)
        WHERE id_marca IS NOT NULL GROUP BY id_marca, m HAVING bool_or(trains)""",
    )


def test_forecast_beats_mean_baseline_on_held_out_quarter(spark, sample_dir):
    rows = collect_rows(models.brand_month_forecast(spark, sample_dir))
    actual, baseline, forecast = np.array([row[2:] for row in rows]).T
    assert np.abs(forecast - actual).sum() <= 0.8 * np.abs(baseline - actual).sum()


def test_quantity_is_estimated_for_every_line_brand_pair(spark, data_dir):
    estimates_df = models.missing_quantity_estimate(spark, data_dir)
    assert all(np.isfinite(row[-1]) for row in collect_rows(estimates_df))
    assert_matches_sql(
        estimates_df.drop("estimated_qtd"),
        data_dir,
        """SELECT id_linha, id_marca, count(*) - count(qtd_venda) AS missing_rows,
            count(qtd_venda) FILTER (loaded_at < '2019-07-01') AS training_rows FROM sales_fact GROUP BY ALL""",
    )


def test_quantity_estimate_beats_median_baseline_on_held_out_loads(spark, sample_dir):
    estimates = {
        row[:2]: row[-1]
        for row in collect_rows(models.missing_quantity_estimate(spark, sample_dir))
    }
    sales = [
        sale
        for sale in table_rows(sample_dir, "sales_fact")
        if sale["qtd_venda"] is not None
    ]
    median = np.median(
        [
            sale["qtd_venda"]
            for sale in sales
            if sale["loaded_at"] < datetime(2019, 7, 1)
        ]
    )
    held_out = [sale for sale in sales if sale["loaded_at"] >= datetime(2019, 7, 1)]
    abs_error = sum(
        abs(sale["qtd_venda"] - estimates[sale["id_linha"], sale["id_marca"]])
        for sale in held_out
    )
    assert abs_error <= 0.85 * sum(abs(sale["qtd_venda"] - median) for sale in held_out)


@pytest.mark.parametrize(
    ("model", "is_held_out"),
    [
        (
            models.brand_month_forecast,
            lambda sale: (sale["data_venda"] or date.max) >= date(2019, 10, 1),
        ),
        (
            models.missing_quantity_estimate,
            lambda sale: sale["loaded_at"] >= datetime(2019, 7, 1),
        ),
        (models.brand_season_segments, lambda sale: False),
    ],
    ids=["forecast", "quantity", "segments"],
)
def test_fit_is_independent_of_held_out_rows_and_row_order(
    spark, spark_settings, sample_dir, tmp_path, model, is_held_out
):
    expected = {row[:2]: row[-1] for row in collect_rows(model(spark, sample_dir))}
    sales = (
        sale | {"qtd_venda": 999} if is_held_out(sale) else sale
        for sale in table_rows(sample_dir, "sales_fact")
    )
    modified_dir = write_tables(
        tmp_path, sales_fact=[tuple(sale.values()) for sale in sales][::-1]
    )
    spark_settings(
        {
            "spark.sql.shuffle.partitions": "5",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    assert {
        row[:2]: row[-1] for row in collect_rows(model(spark, modified_dir))
    } == expected


def test_segments_converge_with_inertia_at_most_peak_quarter_baseline(
    spark, namespace, data_dir
):
    units_by_brand_month = query_as_dict(
        data_dir,
        """SELECT id_marca, month(data_venda), sum(qtd_venda)::BIGINT FROM sales_fact
        WHERE id_marca IS NOT NULL AND data_venda IS NOT NULL AND qtd_venda > 0 GROUP BY ALL""",
    )
    result = sorted(
        collect_rows(segment_brands(namespace, read_sales(spark, data_dir)))
    )
    centroids = {
        segment: centroid
        for segment, _, centroid in collect_rows(namespace.read("season_centres"))
    }
    assert [row[0] for row in result] == sorted(
        {brand for brand, _ in units_by_brand_month}
    )
    assert centroids.keys() == {row[-1] for row in result} <= set(range(5))
    if not result:
        return
    brands, peak_months, peak_shares, segments = map(
        np.array, zip(*result, strict=True)
    )
    units = np.array(
        [
            [units_by_brand_month.get((brand, month), 0) for month in range(1, 13)]
            for brand in brands
        ]
    )
    profiles = units / units.sum(axis=1, keepdims=True)
    assert (peak_months == profiles.argmax(axis=1) + 1).all()
    assert np.allclose(peak_shares, profiles.max(axis=1))

    def get_assigned_centroids(labels):
        return np.array([profiles[labels == label].mean(axis=0) for label in labels])

    assert np.allclose(
        get_assigned_centroids(segments), [centroids[segment] for segment in segments]
    )
    assigned_sq_dist = ((profiles - get_assigned_centroids(segments)) ** 2).sum(axis=1)
    nearest_sq_dist = np.min(
        [((profiles - centroid) ** 2).sum(axis=1) for centroid in centroids.values()],
        axis=0,
    )
    assert np.mean(assigned_sq_dist <= nearest_sq_dist + 1e-12) >= 0.98
    assert (
        assigned_sq_dist.sum()
        <= ((profiles - get_assigned_centroids((peak_months - 1) // 3)) ** 2).sum()
        + 1e-12
    )
