"""Tests for arithmetic and date column expressions."""

import datetime
import math

import pytest
from pyspark.sql import functions as F

from shelfcast.functions import arithmetic, dates
from shelfcast.sources.small_tables import create_small_dataframe
from tests.support import collect_column, day, instant


def evaluate(spark, column_fn, values, data_type="double"):
    df = create_small_dataframe(spark, enumerate(values), f"at int, x {data_type}")
    return collect_column(df.withColumn("y", column_fn(F.col("x"))), "y", ["at"])


def test_round_half_even_uses_binary_floating_point_value(spark):
    values = [0.125, 1.015, 2.675, None]
    assert evaluate(spark, arithmetic.round_half_even, values) == [
        0.12,
        1.01,
        2.68,
        None,
    ]


def test_interpolation_clamps_out_of_range_inputs(spark):
    def interpolate_column(x):
        return arithmetic.interpolate(x, [1, 2, 4], [10.0, 20.0, 0.0])

    assert evaluate(spark, interpolate_column, [0, 1.5, 2, 3, 9, None]) == [
        10,
        15,
        20,
        10,
        0,
        None,
    ]


def test_weeks_start_on_sunday(spark):
    week_starts = evaluate(spark, dates.week_start, [day(-1), day(0), day(6)], "date")
    assert week_starts == [day(-7), day(0), day(0)]


def test_utc_day_ignores_session_time_zone(spark):
    before_epoch = datetime.datetime(
        1969, 12, 31, 23, 59, 59, 999_999, tzinfo=datetime.UTC
    )
    days = evaluate(
        spark, dates.utc_day, [instant(0.999), instant(1), before_epoch], "timestamp"
    )
    assert days == [day(0), day(1), before_epoch.date()]
