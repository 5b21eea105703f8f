"""Date expressions that are independent of the session time zone."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

WEEKS_PER_YEAR = 52
_SECONDS_PER_DAY = 86_400


def week_start(day: Column | str) -> Column:
    """Return the Sunday on or before ``day``."""
    return F.date_sub(day, F.dayofweek(day) - 1)


def utc_day(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(instant) / _SECONDS_PER_DAY).cast("int")
    )


def utc_midnight(day: Column | str) -> Column:
    """Return the timestamp of midnight UTC at the start of ``day``."""
    return F.timestamp_seconds(F.unix_date(day).cast("bigint") * _SECONDS_PER_DAY)


def calendar_features(day: Column | str) -> dict[str, Column]:
    """Return the day of week (Monday is 0), month, quarter, year and a 0/1 weekend flag."""
    return {
        "day_of_week": F.weekday(day),
        "month": F.month(day),
        "quarter": F.quarter(day),
        "year": F.year(day),
        "is_weekend": (F.weekday(day) >= 5).cast("int"),
    }


def cyclical_features(day: Column | str) -> dict[str, Column]:
    """Encode the month and weekday of ``day`` with ``encode_cyclical``."""
    return encode_cyclical(F.month(day), F.weekday(day))


def encode_cyclical(month: Column, weekday: Column) -> dict[str, Column]:
    """Encode month and weekday as sine/cosine pairs, so December is adjacent to January."""
    month_angle = math.tau * month / 12
    weekday_angle = math.tau * weekday / 7
    return {
        "month_sin": F.sin(month_angle),
        "month_cos": F.cos(month_angle),
        "dow_sin": F.sin(weekday_angle),
        "dow_cos": F.cos(weekday_angle),
    }
