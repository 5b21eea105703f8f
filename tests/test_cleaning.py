"""Tests for imputation and outlier handling, on inputs small enough to verify by hand."""

import math

import numpy as np
import pytest

from shelfcast.plans import preparation
from tests.support import collect_column, observation, product, write_tables


@pytest.fixture
def two_products(tmp_path):
    demands = [("A", None), ("A", 2), ("A", 10), ("B", None), ("B", 3)]
    rows = [
        observation(i, i, product_id=product_id, demand=demand, defect_rate=math.nan)
        for i, (product_id, demand) in enumerate(demands)
    ]
    rows_with_duplicates = rows + [rows[2]] * 3
    return write_tables(
        tmp_path,
        observations=rows_with_duplicates,
        products=[product("A"), product("B")],
    )


def test_forward_fill_does_not_cross_product_boundaries(spark, two_products):
    filled_df = preparation.forward_fill_by_product(spark, two_products)
    assert collect_column(filled_df, "demand") == [None, 2, 10, None, 3]
    assert collect_column(filled_df, "n_filled") == [0] * 5


def test_column_without_median_is_not_counted_as_imputed(spark, two_products):
    imputed_df = preparation.median_impute(spark, two_products)
    assert collect_column(imputed_df, "demand") == [3, 2, 10, 3, 3]
    assert collect_column(imputed_df, "n_imputed") == [1, 0, 0, 1, 0]


def test_iterative_trimming_removes_masked_outliers(spark, tmp_path):
    inliers = [9, 10, 11] * 10
    rows = [
        observation(i, i, demand=x) for i, x in enumerate([*inliers, 40, 1000, 100_000])
    ]
    (result,) = preparation.iterative_outlier_trim(
        spark, write_tables(tmp_path, observations=rows)
    ).collect()
    assert result[1:] == pytest.approx((3, 30, 3, 10, np.std(inliers, ddof=1), 9, 11))
