"""Data quality checks on raw observations, for issues that the fact table would mask."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.dates import utc_day
from shelfcast.sources.schemas import MEASURES

_REJECTION_REASONS = ("unknown_product", "unknown_supplier")
_QUALITY_FLAGS = (*_REJECTION_REASONS, "rejected", "incomplete", "negative")


def with_quality_flags(
    observations: DataFrame, products: DataFrame, suppliers: DataFrame
) -> DataFrame:
    """Add a non-null flag per quality check. ``rejected`` rows are excluded from the fact table."""
    known_products = products.select(
        "product_id", F.lit(False).alias("unknown_product")
    )
    known_suppliers = suppliers.select(
        "supplier_id", F.lit(False).alias("unknown_supplier")
    )
    return (
        observations.join(known_products, "product_id", "left")
        .join(known_suppliers, "supplier_id", "left")
        .fillna(True, list(_REJECTION_REASONS))
        .select(
            *observations.columns,
            *_REJECTION_REASONS,
            reduce(or_, map(F.col, _REJECTION_REASONS)).alias("rejected"),
            reduce(or_, map(F.isnull, MEASURES)).alias("incomplete"),
            (F.least(*MEASURES, F.lit(0)) < 0).alias("negative"),
        )
    )


def get_rejected_observations(flagged_df: DataFrame) -> DataFrame:
    """Return the distinct rejected rows from ``with_quality_flags``, with a ``reasons`` array."""
    reasons = F.array_compact(
        F.array(*(F.when(F.col(name), name) for name in _REJECTION_REASONS))
    )
    return (
        flagged_df.filter("rejected")
        .distinct()
        .withColumn("reasons", reasons)
        .drop(*_QUALITY_FLAGS)
    )


def summarize_quality_by_warehouse(flagged_df: DataFrame) -> DataFrame:
    """Count duplicates, restatements and flags per warehouse in ``with_quality_flags`` output."""
    delay = F.datediff(utc_day("received_at"), "date").alias("delay")
    deduplicated_df = flagged_df.groupBy(
        "obs_id", "warehouse_id", "product_id", "date", delay, *_QUALITY_FLAGS
    ).agg(F.count("*").alias("copies"))
    return deduplicated_df.groupBy("warehouse_id").agg(
        F.sum("copies").alias("n_rows"),
        (F.sum("copies") - F.count("*")).alias("n_repeats"),
        (F.count("*") - F.count_distinct("product_id", "date")).alias("n_restated"),
        *(F.count_if(name).alias(f"n_{name}") for name in _QUALITY_FLAGS),
        F.max("delay").alias("max_delay_days"),
    )
