"""Evaluation of daily predictions and weekly plans from external tools."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import accuracy
from shelfcast.plans.inputs import load_observations, load_weekly_series
from shelfcast.sources.metric_documents import write_metrics
from shelfcast.sources.storage import materialize, resolve_output_folder
from shelfcast.sources.tables import read_table


def regression_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute MAE, RMSE, MAPE and R-squared per tool and write ``model_metrics`` as JSON."""
    metrics = materialize(
        accuracy.compute_regression_metrics(_load_prediction_pairs(spark, data_dir))
    )
    write_metrics(metrics, f"{resolve_output_folder(spark, output_dir)}/model_metrics")
    return metrics


def forecast_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual demand and each tool's prediction for the first 300 scored observations."""
    pairs = _load_prediction_pairs(spark, data_dir, "product_id", "date")
    return accuracy.first_scored_observations(pairs)


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute eight accuracy metrics for the weekly plans, per product, tool and split."""
    return accuracy.compute_forecast_metrics(
        _load_plan_pairs(spark, data_dir), ["product_id", "model"], "planned"
    )


def best_model_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the best planning tool per product, comparing all tools on the same test weeks."""
    return accuracy.choose_best_models(_load_plan_pairs(spark, data_dir))


def interval_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the yearly coverage of each tool's 80% and 95% weekly prediction intervals."""
    return accuracy.compute_interval_coverage(_load_plan_pairs(spark, data_dir))


def _load_prediction_pairs(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    predictions = read_table(spark, data_dir, "outside_predictions")
    return accuracy.join_predictions_to_actuals(
        predictions, load_observations(spark, data_dir), *columns
    )


def _load_plan_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    weekly = accuracy.with_naive_benchmarks(
        load_weekly_series(spark, data_dir, ["product"])
    )
    return accuracy.join_plans_to_actuals(
        read_table(spark, data_dir, "weekly_plans"), weekly
    )
