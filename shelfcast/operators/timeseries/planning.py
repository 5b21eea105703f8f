"""Select the best forecast model per product and compute reorder points for the coming weeks."""

import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions import inventory
from shelfcast.functions.arithmetic import floor_at_zero
from shelfcast.functions.dates import week_start
from shelfcast.functions.inventory import DEFAULT_POLICY, InventoryPolicy
from shelfcast.operators.periods import SERIES_KEY
from shelfcast.operators.timeseries import arima, ets, forecasts
from shelfcast.operators.timeseries.series import full_series_window
from shelfcast.session import run_concurrently
from shelfcast.sources.storage import materialize

_FITTERS = {"ARIMA": arima.fit_arima, "ETS": ets.fit_ets}
_TIE_TOLERANCE = 1e-9


def get_last_full_week(facts: DataFrame) -> datetime.date | None:
    """Return the start (Sunday) of the last complete week, or None if ``facts`` is empty."""
    return facts.agg(week_start(F.date_sub(F.max("date"), 6))).first()[0]


def select_best_models(accuracy: DataFrame) -> DataFrame:
    """Select the model with the lowest test RMSE per series in ``compare_fits``; ties go to ETS."""
    rmse_by_model = (
        accuracy.filter(F.col("split") == "test")
        .groupBy(*SERIES_KEY)
        .pivot("model", list(_FITTERS))
        .agg(F.min("rmse"))
    )
    is_arima_better = F.col("ETS") - F.col("ARIMA") > _TIE_TOLERANCE
    return rmse_by_model.select(
        *SERIES_KEY,
        F.when(is_arima_better, "ARIMA").otherwise("ETS").alias("model"),
        F.when(is_arima_better, F.col("ARIMA"))
        .otherwise(F.col("ETS"))
        .alias("test_rmse"),
    )


def forecast_from_origin(weekly: DataFrame, origin: datetime.date | None) -> DataFrame:
    """Forecast the 26 weeks after ``origin`` for each series that extends to that week.

    ARIMA and ETS are evaluated on the test split. The better family is then refitted, including
    model selection, on all weeks through ``origin``. Later weeks are excluded so that a partial
    week cannot bias the level downward.
    """
    spark = weekly.sparkSession
    origin_week = F.lit(origin).cast("date")
    with_end = weekly.withColumn("end", F.max("week").over(full_series_window()))
    active = materialize(with_end.filter(F.col("end") >= origin_week).drop("end"))
    candidates = run_concurrently(
        spark, {name: partial(fit, active) for name, fit in _FITTERS.items()}
    )
    best_models = materialize(
        select_best_models(forecasts.compare_fits(active, candidates))
    )
    history = active.filter(F.col("week") <= origin_week).withColumn(
        "split", F.lit("train")
    )

    def refit_and_forecast(name: str) -> DataFrame:
        train_df = history.join(
            best_models.filter(F.col("model") == name), list(SERIES_KEY), "semi"
        )
        return forecasts.forecast_rows(_FITTERS[name](materialize(train_df))).select(
            *SERIES_KEY, "week", "step", floor_at_zero(F.col("mean")).alias("forecast")
        )

    forecast_dfs = run_concurrently(
        spark, {name: partial(refit_and_forecast, name) for name in _FITTERS}
    )
    return reduce(DataFrame.unionByName, forecast_dfs.values()).join(
        best_models, list(SERIES_KEY)
    )


def plan_reorder_points(
    forecast_df: DataFrame, report: DataFrame, policy: InventoryPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Compute safety stock and reorder point per product and week of ``forecast_from_origin``.

    Safety stock is based on out-of-sample forecast error rather than demand variability. Both
    values are null where the lead time in ``report`` is missing or negative.
    """
    lead_weeks = F.col("lead_time_days") / 7
    safety_stock = inventory.safety_stock(
        F.col("test_rmse"), lead_weeks, policy.service_factor
    )
    return (
        forecast_df.withColumnRenamed("series", "product_id")
        .join(report.select("product_id", "lead_time_days"), "product_id", "left")
        .select(
            "product_id",
            "week",
            "step",
            "model",
            "test_rmse",
            "forecast",
            "lead_time_days",
            safety_stock.alias("safety_stock"),
            inventory.reorder_point(F.col("forecast"), lead_weeks, safety_stock).alias(
                "reorder_point"
            ),
        )
    )
