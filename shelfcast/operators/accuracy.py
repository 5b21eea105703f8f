"""Accuracy metrics for daily predictions and weekly plans against actual demand."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.arithmetic import (
    floor_at_zero,
    root_mean_square,
    round_half_even,
    sum_or_zero,
)
from shelfcast.functions.dates import WEEKS_PER_YEAR
from shelfcast.operators.dedup import get_latest_per_key
from shelfcast.operators.periods import SERIES_KEY
from shelfcast.operators.selection import get_top_n_rows
from shelfcast.sources.schemas import FACT_ORDER
from shelfcast.sources.storage import materialize

# Denominator for percentage errors when demand is zero.
_MIN_DENOMINATOR = 2.0**-52

_TIE_TOLERANCE = 1e-9
_INTERVAL_COLUMNS = ("lo95", "lo80", "hi80", "hi95")


def error_summary(error: Column) -> list[Column]:
    """Return the ``me``, ``mae`` and ``rmse`` aggregates of ``error`` (actual minus forecast)."""
    return [
        F.avg(error).alias("me"),
        F.avg(F.abs(error)).alias("mae"),
        root_mean_square(error).alias("rmse"),
    ]


def join_predictions_to_actuals(
    predictions: DataFrame, observations: DataFrame, *columns: str
) -> DataFrame:
    """Join each model's latest prediction, floored at 0, to the observed demand and ``columns``."""
    latest_predictions = (
        predictions.groupBy("obs_id", "model")
        .agg(floor_at_zero(F.max_by("prediction", "prediction_id")).alias("prediction"))
        .filter(F.isnotnull("prediction"))
    )
    actuals = observations.filter(F.isnotnull("demand")).select(
        "obs_id", *columns, "demand"
    )
    # Deduplicating on the id alone leaves the observations partitioned by the join key.
    return latest_predictions.join(actuals.dropDuplicates(["obs_id"]), "obs_id")


def compute_regression_metrics(scored_df: DataFrame) -> DataFrame:
    """Compute rounded regression metrics per ``model`` from ``demand`` and ``prediction``.

    A single zero-demand day hugely inflates ``mape``, so ``mape_nonzero`` excludes those days.
    """
    demand = F.col("demand")
    error = demand - F.col("prediction")
    abs_pct_error = (
        100 * F.abs(error) / F.greatest(F.abs(demand), F.lit(_MIN_DENOMINATOR))
    )
    return scored_df.groupBy("model").agg(
        F.count("*").alias("n"),
        round_half_even(F.avg(F.abs(error))).alias("mae"),
        round_half_even(root_mean_square(error)).alias("rmse"),
        round_half_even(F.avg(abs_pct_error)).alias("mape"),
        round_half_even(F.avg(F.when(demand != 0, abs_pct_error))).alias(
            "mape_nonzero"
        ),
        round_half_even(
            1 - F.try_divide(F.avg(error * error), F.var_pop(demand)), 4
        ).alias("r2"),
    )


def first_scored_observations(scored_df: DataFrame, count: int = 300) -> DataFrame:
    """Return rows for the first ``count`` observations in fact order, numbered by observation."""
    materialized_df = materialize(scored_df)
    top_df = get_top_n_rows(
        materialized_df.select(*FACT_ORDER).distinct(), FACT_ORDER, count
    )
    return materialized_df.join(
        F.broadcast(top_df.select("obs_id", "position")), "obs_id"
    ).select(
        "obs_id", "model", "position", "product_id", "date", "demand", "prediction"
    )


def with_naive_benchmarks(weekly_df: DataFrame) -> DataFrame:
    """Add the naive baselines used by the scaled accuracy metrics to each weekly series.

    ``naive_mae`` is the training MAE of the seasonal naive forecast (same week last year).
    ``previous_test_demand`` is the previous week's demand if that week is in the test split.
    """
    series_window = Window.partitionBy(*SERIES_KEY)
    week_window = series_window.orderBy("week_no")
    demand = F.col("total_demand")
    split = F.col("split")
    seasonal_error = F.abs(demand - F.lag(demand, WEEKS_PER_YEAR).over(week_window))
    previous = F.when(
        F.lag(split).over(week_window) == "test", F.lag(demand).over(week_window)
    )
    return (
        weekly_df.withColumn("previous_test_demand", previous)
        .withColumn("naive_mae", F.when(split == "train", seasonal_error))
        .withColumn("naive_mae", F.avg("naive_mae").over(series_window))
    )


def compute_forecast_metrics(
    scored_df: DataFrame, key: Sequence[str], forecast_column: str
) -> DataFrame:
    """Compute the Hyndman and Koehler (2006) accuracy metrics per ``key`` and split.

    ``scored_df`` contains weekly rows from ``with_naive_benchmarks``, at most one per key and week.
    """
    group_window = Window.partitionBy(*key, "split")
    week_window = group_window.orderBy("week_no")
    actual = F.col("total_demand")
    previous = F.col("previous_test_demand")
    error, centred = F.col("error"), F.col("centred")
    is_adjacent = F.lag("week_no").over(week_window) == F.col("week_no") - 1
    pct_error = F.try_divide(100 * error, actual)
    autocorrelation = F.try_divide(
        sum_or_zero("lagged_product"), F.sum(centred * centred)
    )
    theils_u_squared = F.try_divide(
        F.sum(F.try_divide(error, previous) ** 2),
        F.sum(F.try_divide(actual - previous, previous) ** 2),
    )
    return (
        scored_df.filter(F.isnotnull(forecast_column))
        .withColumn("error", actual - F.col(forecast_column))
        .withColumn("centred", error - F.avg(error).over(group_window))
        .withColumn(
            "lagged_product",
            F.when(is_adjacent, centred * F.lag(centred).over(week_window)),
        )
        .groupBy(*key, "split")
        .agg(
            F.count("*").alias("n"),
            F.avg(error).alias("me"),
            root_mean_square(error).alias("rmse"),
            F.avg(F.abs(error)).alias("mae"),
            F.avg(pct_error).alias("mpe"),
            F.avg(F.abs(pct_error)).alias("mape"),
            F.try_divide(F.avg(F.abs(error)), F.first("naive_mae")).alias("mase"),
            F.when(F.min(error) < F.max(error), autocorrelation).alias("acf1"),
            F.sqrt(theils_u_squared).alias("theils_u"),
        )
    )


def join_plans_to_actuals(plans: DataFrame, weekly_df: DataFrame) -> DataFrame:
    """Join the latest revision of each plan to the actuals for its product and week."""
    latest_plans = get_latest_per_key(
        plans,
        ["product_id", "model", "week"],
        ["plan_id"],
        ["planned", *_INTERVAL_COLUMNS],
    )
    actuals = weekly_df.filter(F.col("level") == "product").withColumnRenamed(
        "series", "product_id"
    )
    return latest_plans.join(actuals, ["product_id", "week"])


def choose_best_models(scored_df: DataFrame) -> DataFrame:
    """Select each product's lowest-RMSE model over the test weeks covered by all of its models."""
    product_window = Window.partitionBy("product_id")
    test_df = scored_df.filter((F.col("split") == "test") & F.isnotnull("planned"))
    candidates = (
        test_df.withColumn(
            "n_models", F.size(F.collect_set("model").over(product_window))
        )
        .withColumn(
            "n_planning", F.count("*").over(Window.partitionBy("product_id", "week"))
        )
        .filter(F.col("n_planning") == F.col("n_models"))
        .groupBy("product_id", "n_models", "model")
        .agg(
            F.count("*").cast("int").alias("n_weeks"),
            root_mean_square(F.col("total_demand") - F.col("planned")).alias("rmse"),
        )
    )
    is_tied = F.col("rmse") <= F.col("lowest") + _TIE_TOLERANCE
    is_best = F.col("model") == F.col("best_model")
    return (
        candidates.withColumn("lowest", F.min("rmse").over(product_window))
        .withColumn(
            "best_model", F.min(F.when(is_tied, F.col("model"))).over(product_window)
        )
        .groupBy("product_id", "n_models", "n_weeks", "best_model")
        .agg(
            F.min(F.when(is_best, F.col("rmse"))).alias("best_rmse"),
            F.min(F.when(~is_best, F.col("rmse"))).alias("runner_up_rmse"),
        )
    )


def compute_interval_coverage(scored_df: DataFrame) -> DataFrame:
    """Compute the coverage and mean width of the plans' prediction intervals per model and year."""
    lo95, lo80, hi80, hi95 = map(F.col, _INTERVAL_COLUMNS)
    is_usable = (lo95 <= lo80) & (lo80 <= hi80) & (hi80 <= hi95)

    def avg_if_usable(value: Column) -> Column:
        return F.avg(F.when(is_usable, value.cast("double")))

    return scored_df.groupBy("model", F.year("week").alias("year")).agg(
        F.count_if(is_usable).alias("n_usable"),
        (F.count("*") - F.count_if(is_usable)).alias("n_unusable"),
        avg_if_usable(F.col("total_demand").between(lo80, hi80)).alias("coverage80"),
        avg_if_usable(F.col("total_demand").between(lo95, hi95)).alias("coverage95"),
        avg_if_usable(hi80 - lo80).alias("avg_width80"),
        avg_if_usable(hi95 - lo95).alias("avg_width95"),
    )
