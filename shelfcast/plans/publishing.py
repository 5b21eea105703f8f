"""Shared writers for the demand models and the statistical and time series analyses."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.operators import periods
from shelfcast.operators.ml import demand_models
from shelfcast.operators.ml.demand_models import ModelSettings
from shelfcast.operators.ml.fitted_models import FittedModels
from shelfcast.operators.ordered import OrderedRows
from shelfcast.operators.stats import describe
from shelfcast.operators.stats.anova import GroupComparison
from shelfcast.operators.stats.regression import fit_log_demand
from shelfcast.operators.timeseries import (
    arima,
    ets,
    forecasts,
    smoothing,
    stationarity,
)
from shelfcast.operators.timeseries.series import build_series
from shelfcast.session import run_concurrently
from shelfcast.sources.csv_files import publish_tables
from shelfcast.sources.metric_documents import write_metrics
from shelfcast.sources.storage import materialize


def publish_models(
    cleaned: OrderedRows, folder: str, settings: ModelSettings
) -> dict[str, DataFrame]:
    """Train and save the demand models, and write predictions, metrics and feature importances."""
    fitted, predictions = FittedModels.fit(cleaned, settings)
    fitted.save(f"{folder}/demand_models")
    tables = {
        "train_demand_models": predictions,
        "feature_importance": demand_models.rank_features(
            predictions.sparkSession, fitted.models
        ),
    }
    published = publish_tables(tables, folder)
    metrics = demand_models.measure_models(
        published["train_demand_models"], settings.target
    )
    write_metrics(metrics, f"{folder}/model_metrics")
    return published


def publish_statistics(fact_files: DataFrame, folder: str) -> dict[str, DataFrame]:
    """Write the statistical analysis tables, then read them back and return them."""
    # CSV parsing is slow, so each analysis materializes its required columns once for all passes.
    required_columns = ("obs_id", "category", "reorder_point", "is_weekend", "month")
    facts = materialize(
        fact_files.select(*required_columns, *describe.CORRELATED_COLUMNS)
    )
    tasks = {
        "fit": fit_log_demand,
        "categories": GroupComparison.of,
        "descriptive_stats": partial(describe.describe_facts, is_stored=True),
        "correlation_matrix": describe.correlate,
        "category_box_stats": describe.box_statistics,
    }
    tables = run_concurrently(
        facts.sparkSession, {name: partial(f, facts) for name, f in tasks.items()}
    )
    ols_fit = tables.pop("fit")
    category_comparison = tables.pop("categories")
    anova_f, anova_p_value = category_comparison.f_test()
    summary = ols_fit.summary().select(
        F.lit(facts.count()).cast("bigint").alias("n_facts"),
        "*",
        F.lit(anova_f).cast("double").alias("anova_f"),
        F.lit(anova_p_value).cast("double").alias("anova_p_value"),
    )
    tables |= {
        "ols_coefficients": ols_fit.coefficients(),
        "ols_diagnostics": ols_fit.diagnostics(is_stored=True),
        "category_anova": category_comparison.table(),
        "tukey_hsd": category_comparison.pairwise(),
        "statistics_summary": summary,
    }
    return publish_tables(tables, folder, compressed=["ols_diagnostics"])


def publish_weekly_study(fact_files: DataFrame, folder: str) -> dict[str, DataFrame]:
    """Write the analysis tables for total weekly demand, then read them back and return them."""
    required_columns = (
        "date",
        "year",
        "demand",
        "revenue",
        "inventory_level",
        "stockout",
    )
    facts = materialize(fact_files.select(*required_columns))
    weekly = materialize(build_series(facts, ["total"]))
    fits = run_concurrently(
        facts.sparkSession,
        {
            "ARIMA": lambda: materialize(arima.fit_arima(weekly)),
            "ETS": lambda: materialize(ets.fit_ets(weekly)),
        },
    )
    tables = {
        "weekly_rollup": periods.totals_by_week(facts),
        "seasonal_profile": periods.demand_by_year_and_month(facts),
        "loess_trend": smoothing.smooth_trends(weekly),
        "stl_decompose": smoothing.decompose(weekly),
        "adf_test": stationarity.dickey_fuller(weekly),
        "chosen_models": fits["ARIMA"]
        .select("model")
        .union(fits["ETS"].select("model")),
        "arima_forecast": forecasts.forecast_rows(fits["ARIMA"]),
        "ets_forecast": forecasts.forecast_rows(fits["ETS"]),
        "model_accuracy": forecasts.compare_fits(weekly, fits).drop(
            *periods.SERIES_KEY
        ),
    }
    return publish_tables(tables, folder)
