"""Transformations for the streaming jobs. Each gives the same result on a static DataFrame."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions import inventory
from shelfcast.functions.arithmetic import floor_at_zero, sum_or_zero
from shelfcast.functions.dates import utc_day, week_start
from shelfcast.functions.inventory import InventoryPolicy
from shelfcast.operators.accuracy import error_summary
from shelfcast.operators.features import LAGS, SPANS
from shelfcast.operators.policy import with_stock_policy

# A week closes two weeks after it ends. Measured in days from the week's start (Sunday).
_ALLOWED_LATENESS_DAYS = 21


def is_too_late() -> Column:
    """Return whether a report arrived after its week was closed."""
    return (
        F.datediff(utc_day("received_at"), week_start("date")) >= _ALLOWED_LATENESS_DAYS
    )


def compute_weekly_totals(observations: DataFrame) -> DataFrame:
    """Aggregate on-time reports and count late reports per warehouse and week."""
    demand = F.col("demand")
    stock = F.col("inventory_level")
    is_timely = F.col("is_timely")
    return (
        observations.withColumn("is_timely", ~is_too_late())
        .groupBy("warehouse_id", week_start("date").alias("week"))
        .agg(
            F.count_if(is_timely).alias("n_rows"),
            sum_or_zero(F.when(is_timely, demand)).alias("total_demand"),
            F.count_if(is_timely & inventory.is_stockout(demand, stock)).alias(
                "stockout_days"
            ),
            F.avg(F.when(is_timely, stock)).alias("avg_inventory"),
            F.count_if(~is_timely).alias("n_too_late"),
        )
    )


def with_reorder_flag(stock: DataFrame, products: DataFrame) -> DataFrame:
    """Add the current ``reorder_point`` and ``needs_reorder``, both null for unmatched products."""
    joined = stock.join(
        products.select("product_id", "reorder_point"), "product_id", "left"
    )
    return joined.withColumn(
        "needs_reorder", F.col("inventory_level") <= F.col("reorder_point")
    )


def compute_running_policy(
    observations: DataFrame, products: DataFrame, policy: InventoryPolicy
) -> DataFrame:
    """Compute the stock policy for each product in ``products`` from its raw demand to date."""
    demand_stats = (
        observations.filter(F.isnotnull("demand"))
        .groupBy("product_id")
        .agg(
            F.count("*").alias("n"),
            F.avg("demand").alias("avg_daily_demand"),
            F.stddev_samp("demand").alias("std_daily_demand"),
        )
    )
    return with_stock_policy(demand_stats.join(products, "product_id"), policy).select(
        *demand_stats.columns, "eoq", "opt_safety_stock", "opt_reorder_point"
    )


def select_demand_rows(observations: DataFrame) -> DataFrame:
    """Select the rolling feature input columns from observations with non-null demand."""
    return observations.filter(F.isnotnull("demand")).select(
        "product_id", "obs_id", "date", "demand"
    )


def compute_latest_features(demands: DataFrame) -> DataFrame:
    """Return each product's latest row with rolling features and their ``recent`` input rows.

    Spark applies the row number limit in each task before the shuffle, so hot products do not
    cause shuffle skew.
    """
    recency_window = Window.partitionBy("product_id").orderBy(
        F.desc("date"), F.desc("obs_id")
    )
    recency_rank = F.col("age")
    demand = F.col("demand")
    features = [
        F.min_by(name, recency_rank).alias(name)
        for name in ("obs_id", "date", "demand")
    ]
    for span in SPANS:
        demand_in_span = F.when(recency_rank <= span, demand)
        features += [
            F.avg(demand_in_span).alias(f"demand_rolling_mean_{span}d"),
            F.coalesce(F.stddev_samp(demand_in_span), F.lit(0.0)).alias(
                f"demand_rolling_std_{span}d"
            ),
        ]
    features += [
        sum_or_zero(F.when(recency_rank == lag + 1, demand)).alias(f"demand_lag_{lag}d")
        for lag in LAGS
    ]
    return (
        demands.distinct()
        .withColumn("age", F.row_number().over(recency_window))
        .filter(recency_rank <= max(*SPANS, max(LAGS) + 1))
        .groupBy("product_id")
        .agg(
            *features,
            F.collect_list(F.struct("obs_id", "date", "demand")).alias("recent"),
        )
    )


def refresh_features(stored: DataFrame, demands: DataFrame) -> DataFrame:
    """Update features with new rows. Duplicates either match ``recent`` or predate the window."""
    return compute_latest_features(
        stored.select("product_id", F.inline("recent")).unionByName(demands)
    )


def compute_prediction_errors(
    predictions: DataFrame, observations: DataFrame
) -> DataFrame:
    """Compute each prediction's ``error`` against non-null demand, flooring predictions at 0."""
    valid_predictions = predictions.filter(F.isnotnull("prediction")).select(
        "obs_id", "model", "prediction"
    )
    actuals = observations.filter(F.isnotnull("demand")).select(
        "obs_id", "date", "demand"
    )
    error = F.col("demand") - floor_at_zero(F.col("prediction"))
    return valid_predictions.join(actuals, "obs_id").select(
        "model", "date", error.alias("error")
    )


def aggregate_daily_errors(errors: DataFrame) -> DataFrame:
    """Aggregate prediction errors into a count and error metrics per model and day."""
    return errors.groupBy("model", "date").agg(
        F.count("*").alias("n"), *error_summary(F.col("error"))
    )


def pool_errors(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Merge two ``aggregate_daily_errors`` results, weighting metrics by prediction count."""

    def weighted_mean(mean: Column) -> Column:
        return F.sum(F.col("n") * mean) / F.sum("n")

    return (
        stored.unionByName(new)
        .groupBy("model", "date")
        .agg(
            F.sum("n").alias("n"),
            weighted_mean(F.col("me")).alias("me"),
            weighted_mean(F.col("mae")).alias("mae"),
            F.sqrt(weighted_mean(F.col("rmse") ** 2)).alias("rmse"),
        )
    )
