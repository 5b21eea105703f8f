"""Three-sigma outlier detection on per-product demand, applied once or until convergence."""

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.cleaning import (
    OUTLIER_DEVIATIONS,
    clipped_demand,
    with_outlier_bounds,
)
from shelfcast.operators.groups import with_group_aggregates
from shelfcast.operators.quantiles import value_counts
from shelfcast.sources.storage import materialize

# Prevents floating-point error from removing a value that lies exactly on a bound.
_TOLERANCE = 1e-9

_TRIM_RESULT_COLUMNS = (
    "rounds",
    "n_kept",
    "n_removed",
    "mean_demand",
    "std_demand",
    "min_kept",
    "max_kept",
)


def find_outliers(demand_df: DataFrame) -> DataFrame:
    """Return rows outside their product's outlier bounds, with clipped demand and z-score."""
    demand = F.col("demand")
    is_within_bounds = demand.between(F.col("lower_bound"), F.col("upper_bound"))
    return (
        with_outlier_bounds(materialize(demand_df))
        .filter((F.col("deviation") > 0) & ~is_within_bounds)
        .select(
            *demand_df.columns,
            "lower_bound",
            "upper_bound",
            clipped_demand().alias("clipped_demand"),
            ((demand - F.col("mean")) / F.col("deviation")).alias("z_score"),
        )
    )


def trim_outliers(demand_df: DataFrame) -> DataFrame:
    """Iteratively remove outliers until none remain, and summarize retained demand per product.

    Only value frequencies are needed, so the facts are scanned once. Each iteration is one pass
    over the value counts of the products that have not yet converged.
    """
    counts = with_group_aggregates(
        value_counts(demand_df, "demand", by=["product_id"]),
        ["product_id"],
        n_rows=F.sum("frequency"),
    )
    converged_stats = reduce(
        lambda acc, df: acc.unionByName(df), _trim_outliers_distributed(counts)
    )
    return converged_stats.select("product_id", *_TRIM_RESULT_COLUMNS)


def _trim_outliers_distributed(counts: DataFrame) -> Iterator[DataFrame]:
    """Yield statistics for the products that converge (have no outliers left) in each iteration."""
    value = F.col("value")
    frequency = F.col("frequency")
    mean = F.col("mean_demand")
    threshold = OUTLIER_DEVIATIONS * F.coalesce("std_demand", F.lit(0)) + _TOLERANCE
    has_converged = (
        F.greatest(F.col("max_kept") - mean, mean - F.col("min_kept")) <= threshold
    )
    variance = F.try_divide(
        F.sum(frequency * (value - mean) ** 2), F.sum(frequency) - 1
    )
    weighted_mean = F.sum(frequency * value.cast("double")) / F.sum(frequency)

    iteration = 0
    while not iteration or not counts.isEmpty():
        product_stats = materialize(
            with_group_aggregates(counts, ["product_id"], mean_demand=weighted_mean)
            .groupBy("product_id", mean)
            .agg(
                F.sum(frequency).alias("n_kept"),
                (F.first("n_rows") - F.sum(frequency)).alias("n_removed"),
                F.sqrt(variance).alias("std_demand"),
                F.min(value).alias("min_kept"),
                F.max(value).alias("max_kept"),
            )
        )
        yield product_stats.filter(has_converged).withColumn("rounds", F.lit(iteration))
        unconverged_counts = counts.join(
            product_stats.filter(~has_converged), "product_id"
        )
        counts = materialize(
            unconverged_counts.filter(F.abs(value - mean) <= threshold).select(
                *counts.columns
            )
        )
        iteration += 1
