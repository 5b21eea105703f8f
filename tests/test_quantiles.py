"""Test exact quantiles against NumPy."""

import numpy as np
import pytest

from shelfcast.operators import quantiles
from shelfcast.sources.small_tables import create_small_dataframe
from tests.support import collect_by_key


def test_grouped_quantiles_match_numpy(spark):
    rng = np.random.default_rng(0)
    groups = {
        "distinct": rng.normal(size=901),
        "mostly zero": np.append(np.zeros(500), rng.integers(1, 9, 40)),
        "far apart": np.array([-1e10, 1, 2, 3e12]),
        "single": np.array([4.0]),
    }
    values = [
        (name, value) for name, group in groups.items() for value in group.tolist()
    ]
    df = create_small_dataframe(
        spark, [*values, ("single", None), ("void", None)], "name string, x double"
    )
    probabilities = {"least": 0.0, "p25": 0.25, "median": 0.5, "p95": 0.95, "most": 1.0}

    counts_df = quantiles.value_counts(df, "x", by=["name"])
    actual = collect_by_key(
        quantiles.quantiles_from_counts(counts_df, ["name"], probabilities), "name"
    )

    assert actual.keys() == groups.keys()
    for name, group in groups.items():
        assert actual[name][1:] == pytest.approx(
            np.quantile(group, list(probabilities.values()))
        )


def test_column_quantiles_interpolate_and_skip_all_null_column(spark):
    df = create_small_dataframe(
        spark, [(x, None) for x in (1, 2, 3, 10)], "whole bigint, void double"
    )
    assert quantiles.column_quantiles(df, ["whole", "void"], 0.75) == {"whole": 4.75}


@pytest.mark.parametrize("size", [1, 2, 21, 30_000])
def test_binning_preserves_exact_quantile(spark, size):
    values = np.random.default_rng(size).lognormal(size=size)
    df = create_small_dataframe(spark, [(None,), *zip(values)], "x double")
    actual = quantiles.column_quantiles(df, ["x"], 0.95)["x"]
    assert actual == pytest.approx(np.quantile(values, 0.95), rel=1e-12)


def test_histogram_refinement_converges_on_clustered_and_extreme_values(spark):
    rng, size = np.random.default_rng(1), 5000
    columns = {
        "neighbours": np.append(1 + rng.integers(0, 999, size - 1) * 2.0**-52, 1.001),
        "any_scale": rng.choice([-1, 1], size) * 10 ** rng.uniform(-30, 300, size),
        "mostly_zero": np.where(rng.random(size) < 0.6, -0.0, rng.normal(size=size)),
        "with_nan": np.where(rng.random(size) < 0.3, np.nan, rng.normal(size=size)),
    }
    schema = ", ".join(f"{name} double" for name in columns)
    df = create_small_dataframe(spark, zip(*columns.values()), schema)
    probabilities = [0, 0.1, 0.5, 0.777, 1]
    actual = quantiles.select_quantiles(df, list(columns), probabilities)
    for name, values in columns.items():
        assert actual[name] == pytest.approx(
            np.nanquantile(values, probabilities), rel=1e-15, abs=0
        )
