"""Test models on holdout data and on synthetic data with known structure."""

import json

import numpy as np
import pytest

from shelfcast.operators.ml import clustering
from shelfcast.sources.small_tables import create_small_dataframe
from shelfcast.streaming.jobs import stream_anomaly_alerts


@pytest.fixture(scope="module")
def points(spark):
    """2,000 Gaussian points and ten outliers (negative IDs), with constant and all-null columns."""
    inliers = np.random.default_rng(0).normal(size=(2000, 2)).tolist()
    rows = [*enumerate(inliers), *((-i, [6.0 + i, -7.0]) for i in range(1, 11))]
    schema = "obs_id bigint, x double, y double, flat double, void double"
    return create_small_dataframe(
        spark, [(obs_id, x, y, 1.0, None) for obs_id, (x, y) in rows], schema
    )


@pytest.mark.parametrize("n_shapes", [1, 3])
def test_cluster_count_does_not_exceed_distinct_profiles(spark, n_shapes):
    rows = [(str(i), (12 * np.eye(12)[i % n_shapes]).tolist()) for i in range(9)]
    profiles_df = create_small_dataframe(
        spark, rows, "product_id string, profile array<double>"
    )
    actual = {
        (row.cluster, row.distance)
        for row in clustering.cluster_profiles(profiles_df).collect()
    }
    assert actual == {(cluster, 0) for cluster in range(n_shapes)}
