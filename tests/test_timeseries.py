"""Test weekly analyses against brute-force versions and synthetic series with known structure."""

import numpy as np
import pytest
from shelfcast.plans import forecasting
from shelfcast.sources.storage import materialize
from tests.support import make_weekly_df

WEEKS = np.arange(210)
SEASON = 300 * np.sin(2 * np.pi * WEEKS / 52)


def make_noise(seed, size=210, deviation=20):
    return np.random.default_rng(seed).normal(0, deviation, size)


def make_ar_series(coefficient, shocks):
    values = shocks.copy()
    for t in range(1, len(values)):
        values[t] += coefficient * values[t - 1]
    return values


def collect_by_series(df):
    return dict(list(df.toPandas().sort_values("week").groupby("series")))


def roughness(values):
    return np.abs(np.diff(values, 2)).mean()


def test_stl_yields_smooth_trends_and_reduces_residuals(spark, medium_dir):
    decomposed = forecasting.stl_decompose(spark, medium_dir).toArrow().to_pandas()
    is_explained = []
    for _, components in decomposed.sort_values("week").groupby(["level", "series"]):
        assert (
            roughness(components["trend"])
            <= 0.05 * roughness(components["original"]) + 1e-6
        )
        detrended = components["original"] - components["trend"]
        is_explained.append(
            components["remainder"].abs().median() <= 0.9 * detrended.abs().median()
        )
    assert len(is_explained) >= 20 and np.mean(is_explained) >= 0.5


@pytest.fixture(scope="module")
def planted(spark):
    return make_weekly_df(
        spark,
        persistent=500 + make_ar_series(0.5, make_noise(10)),
        seasonal=1000 + SEASON + make_noise(8),
        line=100 + 3 * WEEKS[:60],
        parabola=WEEKS[:60] ** 2,
        flat=[7] * 30,
        idle=[0] * 140,
        short=[1] * 29,
    )


@pytest.fixture(scope="module")
def awkward(spark):
    """Series prone to singular matrices, overflow or empty neighbourhoods, in three lengths."""
    patterns = {
        "step": 500 * (WEEKS > 60),
        "gap": (80 + make_noise(11, deviation=2)) * (abs(WEEKS - 70) > 45),
        "first week only": 9 * (WEEKS == 0),
        "starts in test": 9 * (WEEKS > 170),
        "alternating": 1 + 40 * (WEEKS % 2),
        "summer only": 70 * (WEEKS % 52 < 13),
        "negative": -50 + make_noise(12),
        "fading to one": 1 + 1e6 * 0.7**WEEKS,
        "exploding": 1.2**WEEKS,
        "huge": 1e18 + 1e4 * make_noise(13),
        "one typo": 5 + 1e15 * (WEEKS == 20),
    }
    lengths = (30, 132, 210)
    series = {
        f"{name} {n}": values[:n] for name, values in patterns.items() for n in lengths
    }
    return make_weekly_df(spark, **series)


@pytest.mark.parametrize("job", [forecasting.arima_forecast, forecasting.ets_forecast])
def test_forecasts_meet_holdout_accuracy_and_coverage_thresholds(
    spark, medium_dir, tmp_path, job
):
    key_cols = ["level", "series"]
    weekly = forecasting.weekly_series(spark, medium_dir).toPandas().sort_values("week")
    train_stats = (
        weekly.query("split == 'train'")
        .groupby(key_cols)["total_demand"]
        .agg(["last", "size"])
    )
    forecast = job(spark, medium_dir, str(tmp_path)).toPandas()
    holdout = forecast.merge(weekly, on=[*key_cols, "week"]).join(
        train_stats, on=key_cols
    )

    assert (np.diff(forecast[["lo95", "lo80", "mean", "hi80", "hi95"]]) >= 0).all()
    assert (
        holdout["total_demand"].between(holdout["lo95"], holdout["hi95"]).mean() > 0.9
    )
    errors = holdout[["mean", "last"]].sub(holdout["total_demand"], axis=0).abs()
    mae = errors.groupby([holdout[name] for name in key_cols]).mean()
    assert (mae["mean"] <= 1.25 * mae["last"]).mean() > 0.75

    short_series_df = spark.read.csv(f"{tmp_path}/series_too_short", header=True)
    assert len(mae) == (train_stats["size"] >= 24).sum()
    assert len(mae) + short_series_df.count() == weekly.groupby(key_cols).ngroups
