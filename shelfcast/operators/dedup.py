"""Deduplication of exact duplicates and restated records.

Both use aggregation, which combines rows map-side before the shuffle. Even if a record is
duplicated or restated millions of times, a task receives at most one row per input partition.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.sources.schemas import REPORT_KEY


def deduplicate_observations(rows: DataFrame, *columns: str) -> DataFrame:
    """Return ``obs_id`` and ``columns`` once per id. Rows that share an id are exact duplicates."""
    return rows.select(
        "obs_id", *(name for name in columns if name != "obs_id")
    ).distinct()


def earliest_of_equal_rows(rows: DataFrame) -> DataFrame:
    """Deduplicate on all columns except ``obs_id``, keeping the lowest id. Nulls compare equal."""
    value_columns = rows.drop("obs_id").columns
    return (
        rows.groupBy(*value_columns)
        .agg(F.min("obs_id").alias("obs_id"))
        .select(*rows.columns)
    )


def get_latest_per_key(
    rows: DataFrame, key: Sequence[str], recency: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return ``key`` and ``columns`` from the latest row per key, as ranked by ``recency``."""
    latest = F.max_by(F.struct(*columns), F.struct(*recency))
    return rows.groupBy(*key).agg(latest.alias("_latest")).select(*key, "_latest.*")


def get_latest_reports(observations: DataFrame, *columns: str) -> DataFrame:
    """Return the last received row per product, warehouse and day; highest ``obs_id`` breaks ties.

    Each product and warehouse pair then has at most one row per calendar day, so it can be used
    as a window partition key without skew, even for popular products.
    """
    return get_latest_per_key(
        observations, REPORT_KEY, ["received_at", "obs_id"], columns
    )


def latest_stock(observations: DataFrame) -> DataFrame:
    """Return the latest non-null stock level per product and warehouse. Supports streaming."""
    return get_latest_per_key(
        observations.filter(F.isnotnull("inventory_level")),
        key=["product_id", "warehouse_id"],
        recency=["date", "received_at", "obs_id"],
        columns=["obs_id", "date", "inventory_level"],
    )
