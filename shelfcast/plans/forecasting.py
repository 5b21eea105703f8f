"""Analysis and forecasting of weekly demand, in total and by category, warehouse and product."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators.dedup import get_latest_reports
from shelfcast.operators.stock_history import fit_simple_smoothing
from shelfcast.operators.timeseries import (
    arima,
    ets,
    forecasts,
    smoothing,
    stationarity,
)
from shelfcast.plans.inputs import load_observations, load_weekly_series
from shelfcast.sources.csv_files import write_csv
from shelfcast.sources.storage import materialize, resolve_output_folder


def weekly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled weekly demand series, each split into training and test weeks."""
    return load_weekly_series(spark, data_dir)


def loess_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a local quadratic (LOESS) trend to each series, with a 95% confidence band."""
    return smoothing.smooth_trends(load_weekly_series(spark, data_dir))


def stl_decompose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each sufficiently long series into yearly seasonality, trend and remainder.

    The decomposition is robust to outliers, which stay in the remainder.
    """
    return smoothing.decompose(load_weekly_series(spark, data_dir))


def adf_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each series for trend stationarity with the augmented Dickey-Fuller test."""
    return stationarity.dickey_fuller(load_weekly_series(spark, data_dir))


def demand_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the autocorrelation of each series at lags of 1 to 52 weeks."""
    return stationarity.autocorrelations(load_weekly_series(spark, data_dir))


def auto_arima(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders, coefficients and AICc of the best seasonal ARIMA model per series."""
    return arima.choose_models(materialize(load_weekly_series(spark, data_dir)))


def arima_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forecast each series' test weeks plus 26 more with ARIMA. Writes ``series_too_short``."""
    weekly = _load_series_to_forecast(spark, data_dir, output_dir)
    return forecasts.forecast_rows(arima.fit_arima(weekly))


def ets_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forecast each series' test weeks plus 26 more with ETS. Writes ``series_too_short``."""
    return forecasts.forecast_rows(
        ets.fit_ets(_load_series_to_forecast(spark, data_dir, output_dir))
    )


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the training and test accuracy of ARIMA and exponential smoothing per series."""
    weekly = materialize(load_weekly_series(spark, data_dir))
    fits = {"ARIMA": arima.fit_arima(weekly), "ETS": ets.fit_ets(weekly)}
    return forecasts.compare_fits(weekly, fits)


def forecast_residual_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each selected ARIMA model for residual autocorrelation with the Ljung-Box test."""
    fits = arima.fit_arima(materialize(load_weekly_series(spark, data_dir)))
    return stationarity.ljung_box(fits, F.expr("p + q + seasonal_p + seasonal_q"))


def baseline_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling-origin errors of three baseline forecasts, to benchmark fitted models."""
    return forecasts.backtest_baselines(load_weekly_series(spark, data_dir))


def daily_smoothing_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next-day demand per product and warehouse with simple exponential smoothing."""
    return fit_simple_smoothing(
        get_latest_reports(load_observations(spark, data_dir), "demand")
    )


def _load_series_to_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> DataFrame:
    weekly = materialize(load_weekly_series(spark, data_dir))
    folder = resolve_output_folder(spark, output_dir)
    write_csv(forecasts.too_short_to_fit(weekly), f"{folder}/series_too_short")
    return weekly
