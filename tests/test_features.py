"""Tests for feature engineering, train/test splits and sampling."""

import math

import pytest
from pyspark.sql import functions as F

from shelfcast.operators import selection
from shelfcast.plans import preparation
from shelfcast.plans.inputs import load_observations
from tests.support import collect_by_key, collect_column, day, observation, write_tables


def test_lag_features_do_not_leak_current_or_future_demand(spark, tmp_path):
    def build_features(subdir, demand_on_day_9):
        demands = {0: 1, 2: 3, 8: 5, 9: demand_on_day_9, 10: 7}
        rows = [
            observation(offset, offset, demand=demand)
            for offset, demand in demands.items()
        ]
        features_df = preparation.leak_free_features(
            spark, write_tables(tmp_path / subdir, observations=rows)
        )
        return collect_by_key(features_df.drop("demand"), "date")

    before = build_features("before", 6)
    after = build_features("after", 600)
    assert [date for date in before if before[date] != after[date]] == [day(10)]
    assert (before[day(9)].mean_7d, before[day(9)].lag_7d, before[day(2)].lag_1d) == (
        4,
        3,
        None,
    )


@pytest.mark.parametrize(
    ("n_rows", "n_test"), [(1, 1), (5, 1), (6, 2), (15, 3), (29_220, 5_844)]
)
def test_split_holds_out_last_20_percent_rounded_up(spark, n_rows, n_test):
    is_test = selection.assign_split_label(F.col("id"), n_rows) == "test"
    assert spark.range(n_rows).where(is_test).agg(
        F.count("*"), F.min("id")
    ).first() == (
        n_test,
        n_rows - n_test,
    )


def test_sample_depends_on_seed_but_not_partitioning_or_duplicates(spark):
    def sample_ids(df, seed=42):
        return sorted(
            collect_column(
                selection.sample_exact_size(df, "id", 100, seed), "id", ["id"]
            )
        )

    ids_df = spark.range(2000)
    skewed_df = ids_df.union(
        spark.range(50_000).select(F.lit(7).alias("id"))
    ).repartition(5)
    assert len(set(sample_ids(ids_df))) == 100
    assert sample_ids(skewed_df) == sample_ids(ids_df) != sample_ids(ids_df, seed=1)
    assert sample_ids(spark.range(30)) == list(range(30))


@pytest.mark.parametrize("approx_rows", [1, 50_000])
def test_inaccurate_row_count_estimate_does_not_change_sample(spark, approx_rows):
    ids_df = spark.range(2000)
    sample_df = selection.sample_exact_size(ids_df, "id", 100, approx_rows=approx_rows)
    assert (
        sample_df.collect() == selection.sample_exact_size(ids_df, "id", 100).collect()
    )


def test_sampled_observations_match_population_distribution(spark, medium_dir):
    sample = preparation.sample_rows(spark, medium_dir).toPandas()
    population = (
        load_observations(spark, medium_dir)
        .select(*sample.columns)
        .distinct()
        .toPandas()
    )
    assert (
        len(sample)
        == sample["obs_id"].nunique()
        == len(sample.merge(population))
        == 20_000
    )
    for column in ("product_id", "warehouse_id"):
        expected_shares = (
            population[column]
            .value_counts(normalize=True)
            .loc[lambda share: share >= 0.01]
        )
        sample_shares = sample[column].value_counts(normalize=True)[
            expected_shares.index
        ]
        assert (
            (sample_shares - expected_shares).abs()
            < 5 * (expected_shares * (1 - expected_shares) / 20_000) ** 0.5
        ).all()
