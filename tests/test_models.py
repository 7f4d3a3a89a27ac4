"""Tests that compare queries with no SQL equivalent against brute-force NumPy implementations."""

from datetime import date
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest

from seriesmill.jobs.backtest import backtest
from seriesmill.models import clustering, similarity
from seriesmill.models.shapes import build_shape_vectors
from seriesmill.plans import models, series
from seriesmill.schemas import OBSERVATIONS
from seriesmill.sources.data_folder import DataFolder
from seriesmill.sources.table import read_table
from tests.helpers import collect_sorted_rows, override_spark_conf, write_parquet

MONTHS = [date(2016 + k // 12, k % 12 + 1, 15) for k in range(108)]
HOLDOUT_RANGE = (date(2023, 1, 1), date(2024, 12, 31))


def generate_levels(n_series):
    """Generate monthly series from twelve seasonal patterns, with per-series noise and autocorrelated growth."""
    rng = np.random.default_rng(3)
    growth = np.tile(rng.normal(0, 0.02, (12, 12)), 9)[
        np.arange(n_series) % 12
    ] + rng.normal(0, 0.008, (n_series, 108))
    growth[:, 1:] += 0.4 * growth[:, :-1]
    return dict(enumerate(np.round(100 * np.exp(growth.cumsum(axis=1)), 4)))


def write_levels(output_dir, levels):
    rows = [
        (key, month, Decimal(f"{value:.4f}"))
        for key, values in levels.items()
        for month, value in zip(MONTHS, values)
        if not np.isnan(value)
    ]
    write_parquet(f"{output_dir}/observations.parquet", rows, OBSERVATIONS)
    return str(output_dir)


@pytest.fixture(scope="module")
def levels():
    levels = generate_levels(400)
    levels |= {1000 + i: levels[0] for i in range(200)}
    with_gap = levels[1].copy()
    with_zero = levels[2].copy()
    with_gap[60:67], with_zero[80] = np.nan, 0
    return levels | {
        -1: np.full(108, 5.0),
        -2: with_gap,
        -3: with_zero,
        -4: -levels[3],
        -5: levels[4][:20],
    }


@pytest.fixture(scope="module")
def data_dir(levels, tmp_path_factory):
    return write_levels(tmp_path_factory.mktemp("levels"), levels)


@pytest.fixture(scope="module")
def shapes(levels):
    changes = {
        key: values[48:] / values[47:-1] for key, values in levels.items() if key >= 0
    }
    return pd.DataFrame(
        {
            key: (change - change.mean()) / change.std()
            for key, change in changes.items()
        }
    ).T


@pytest.mark.parametrize("tile_rows", [similarity.TILE_ROWS, 16])
def test_similarity_search_has_high_recall(
    spark, data_dir, shapes, tile_rows, monkeypatch
):
    monkeypatch.setattr(similarity, "TILE_ROWS", tile_rows)
    neighbors_pdf = (
        models.similar_series(spark, data_dir)
        .toPandas()
        .sort_values(["indicator_id", "place"])
    )
    correlations = shapes @ shapes.T / 60
    assert set(neighbors_pdf.indicator_id) == set(shapes.index)
    hits = []
    for key, rows in neighbors_pdf.groupby("indicator_id"):
        exact_correlations = correlations[key].drop(key)
        assert list(rows.place) == [1, 2, 3, 4, 5] and rows.similar_id.is_unique
        assert rows.correlation.is_monotonic_decreasing
        np.testing.assert_allclose(
            rows.correlation, exact_correlations[rows.similar_id], atol=1e-9
        )
        hits += list(rows.correlation >= exact_correlations.nlargest(5).min() - 1e-9)
    assert np.mean(hits) >= 0.95


def test_search_recall_and_cluster_inertia_on_largest_sample(spark, samples):
    shapes_df = build_shape_vectors(
        DataFolder(spark, samples / "sf0.1").observations(), *models.SHAPE_YEARS
    )
    shapes = pd.DataFrame(dict(shapes_df.collect())).T
    top5_threshold = pd.Series(
        np.sort((shapes @ shapes.T).values / 60)[:, -6], shapes.index
    )
    neighbors_pdf = similarity.find_similar_series(shapes_df).toPandas()
    assert len(neighbors_pdf) == 5 * len(shapes)
    assert (
        np.mean(
            neighbors_pdf.correlation.values
            >= top5_threshold[neighbors_pdf.indicator_id].values - 1e-9
        )
        >= 0.95
    )

    clusters_pdf = clustering.cluster_shapes(shapes_df).toPandas()
    assert (clusters_pdf.distance**2).sum() <= 0.8 * (
        (shapes - shapes.mean()) ** 2
    ).values.sum()


@pytest.mark.parametrize("count", [0, 1, 3])
def test_shape_models_with_very_few_series(spark, tmp_path, count):
    folder = write_levels(tmp_path, generate_levels(count))
    assert models.similar_series(spark, folder).count() == count * (count - 1)
    assert (
        len(
            {
                row.cluster_id
                for row in models.cluster_series_shapes(spark, folder).collect()
            }
        )
        == count
    )
    assert models.common_factor_index(spark, folder).count() == (60 if count else 0)


def test_clustering_converges_deterministically_with_low_inertia(
    spark, data_dir, shapes
):
    clusters_pdf = (
        models.cluster_series_shapes(spark, data_dir)
        .toPandas()
        .set_index("indicator_id")
        .sort_index()
    )
    assert list(clusters_pdf.index) == list(shapes.index)
    centroids = shapes.groupby(clusters_pdf.cluster_id).mean()
    assert list(centroids.index) == list(range(8))
    distances = np.linalg.norm(shapes.values[:, None] - centroids.values, axis=2)
    np.testing.assert_allclose(
        clusters_pdf.distance,
        distances[np.arange(len(clusters_pdf)), clusters_pdf.cluster_id],
        atol=1e-9,
    )
    assert np.mean(distances.argmin(axis=1) == clusters_pdf.cluster_id) >= 0.99
    assert (clusters_pdf.distance**2).sum() <= 0.5 * (
        (shapes - shapes.mean()) ** 2
    ).values.sum()
    with override_spark_conf(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        rerun_assignments = collect_sorted_rows(
            models.cluster_series_shapes(spark, data_dir), "indicator_id", "cluster_id"
        )
    assert rerun_assignments == list(clusters_pdf.cluster_id.items())


def test_common_factor_matches_first_singular_vector(spark, data_dir, shapes):
    factor_pdf = (
        models.common_factor_index(spark, data_dir).toPandas().sort_values("date")
    )
    _, singular_values, (factor, *_) = np.linalg.svd(shapes.values, full_matrices=False)
    assert list(factor_pdf.date) == list(
        pd.date_range("2020-01-01", "2024-12-31", freq="ME").date
    )
    assert set(factor_pdf.n_series) == {len(shapes)}
    np.testing.assert_allclose(
        factor_pdf.factor, factor * np.sign(factor[np.abs(factor).argmax()]), atol=1e-9
    )
    np.testing.assert_allclose(
        factor_pdf.explained_share, singular_values[0] ** 2 / shapes.size
    )


@pytest.mark.parametrize("folder", ["data_dir", "awkward_dir"])
def test_trend_matches_dense_hodrick_prescott_solution(spark, request, folder):
    folder = request.getfixturevalue(folder)
    actual_by_series = dict(
        list(
            models.trend_and_cycle(spark, folder)
            .toPandas()
            .sort_values("date")
            .groupby("indicator_id")
        )
    )
    observations_pdf = pd.read_parquet(f"{folder}/observations.parquet").astype(
        {"date": "datetime64[ns]", "value": float}
    )
    assert actual_by_series
    for key, rows in (
        observations_pdf.set_index("date").sort_index().groupby("indicator_id")
    ):
        quarters = rows.value.resample("QE").last().ffill()
        if len(quarters) < 12 or quarters.min() <= 0:
            assert key not in actual_by_series
            continue
        second_diff = np.diff(np.eye(len(quarters)), 2, axis=0)
        trend = np.exp(
            np.linalg.solve(
                np.eye(len(quarters)) + 1600 * second_diff.T @ second_diff,
                np.log(quarters),
            )
        )
        assert list(actual_by_series[key].date) == list(quarters.index.date)
        np.testing.assert_allclose(actual_by_series[key].trend_value, trend, rtol=1e-9)
        np.testing.assert_allclose(
            actual_by_series[key].cycle_index, quarters / trend * 100, rtol=1e-9
        )


@pytest.mark.parametrize("folder", ["data_dir", "sample_dir"])
def test_forecasts_beat_naive_baseline_on_holdout(spark, request, folder, tmp_path):
    observations_df = DataFolder(spark, request.getfixturevalue(folder)).observations()
    backtest_pdf = (
        backtest(observations_df, *HOLDOUT_RANGE, str(tmp_path))
        .toPandas()
        .astype({"actual": float, "previous_value": float})
    )
    predictions = (backtest_pdf.forecast, backtest_pdf.previous_value)
    errors = [
        np.log(prediction / backtest_pdf.actual).abs().clip(upper=0.1).mean()
        for prediction in predictions
    ]
    assert (
        np.isfinite(backtest_pdf.forecast).all() and (backtest_pdf.forecast > 0).all()
    )
    assert errors[0] <= 0.97 * errors[1]
    np.testing.assert_allclose(
        read_table(spark, str(tmp_path)).first(), [len(backtest_pdf), *errors]
    )


def test_forecasts_cover_all_positive_months_without_lookahead(
    spark, data_dir, levels, tmp_path
):
    perturbed_levels = {
        key: values * np.where(np.arange(len(values)) >= 90, 3, 1)
        for key, values in levels.items()
    }
    forecast_dfs = [
        models.forecast_monthly_values(spark, folder)
        for folder in (data_dir, write_levels(tmp_path, perturbed_levels))
    ]
    original_rows, perturbed_rows = [
        collect_sorted_rows(df, "date", "indicator_id", "forecast")
        for df in forecast_dfs
    ]
    assert len(original_rows) == sum(
        ((values[84:] > 0) & (values[83:-1] > 0)).sum() for values in levels.values()
    )
    unaffected_rows = [row for row in original_rows if row[0] < MONTHS[91]]
    assert (
        unaffected_rows[-1][0] > MONTHS[90]
        and perturbed_rows[: len(unaffected_rows)] == unaffected_rows
    )


@pytest.mark.parametrize("folder", ["awkward_dir", "sample_dir"])
def test_approx_quantiles_are_within_rank_error_tolerance(spark, request, folder):
    folder = request.getfixturevalue(folder)
    observations_pdf = (
        pd.read_parquet(f"{folder}/observations.parquet")
        .astype({"value": float})
        .sort_values("date")
    )
    observations_pdf["change"] = (
        observations_pdf.value
        / observations_pdf.groupby("indicator_id").value.shift().replace(0, np.nan)
        - 1
    ) * 100
    observations_pdf = observations_pdf.dropna().merge(
        pd.read_parquet(f"{folder}/indicators.parquet")
    )
    changes_by_group = dict(
        list(
            observations_pdf.groupby(
                ["indicator_unit", observations_pdf.date.map(lambda day: day.year)]
            ).change
        )
    )
    quantile_rows = series.approx_change_quantiles(spark, folder).collect()
    assert {(row.indicator_unit, row.year): row.n_changes for row in quantile_rows} == {
        k: len(v) for k, v in changes_by_group.items()
    }
    for row in quantile_rows:
        changes = np.sort(changes_by_group[row.indicator_unit, row.year])
        for probability, estimate in ((0.01, row.p01), (0.5, row.p50), (0.99, row.p99)):
            ranks = np.flatnonzero(np.isclose(changes, estimate, rtol=1e-9, atol=0)) + 1
            assert (
                np.abs(ranks - probability * len(changes)).min()
                <= 0.001 * len(changes) + 1
            )
