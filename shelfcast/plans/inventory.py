"""Inventory policy jobs: order quantities, reorder points and backtests of the current settings."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.functions.inventory import DEFAULT_POLICY, InventoryPolicy
from shelfcast.operators import replay, stock_history
from shelfcast.operators.dedup import get_latest_reports, latest_stock
from shelfcast.operators.policy import (
    filter_due_for_reorder,
    filter_overstocked,
    sweep_service_levels,
)
from shelfcast.operators.timeseries import planning
from shelfcast.plans.inputs import (
    load_facts,
    load_observations,
    load_partial_report,
    load_product_report,
    load_weekly_series,
)
from shelfcast.session import run_concurrently
from shelfcast.sources.csv_files import publish_csv
from shelfcast.sources.storage import materialize_result, resolve_output_folder
from shelfcast.sources.tables import read_table


def optimization_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: InventoryPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Report order quantity, safety stock, reorder point, service and cost metrics per product.

    Writes ``optimization_report`` as CSV and returns the DataFrame read back from that output.
    """
    report = load_product_report(spark, data_dir, policy)
    return publish_csv(
        report, f"{resolve_output_folder(spark, output_dir)}/optimization_report"
    )


def reorder_list(
    spark: SparkSession, data_dir: str, policy: InventoryPolicy = DEFAULT_POLICY
) -> DataFrame:
    """List the latest stock levels at or below the computed reorder point, with order quantities."""
    stock = latest_stock(load_observations(spark, data_dir))
    return filter_due_for_reorder(stock, load_product_report(spark, data_dir, policy))


def excess_stock(
    spark: SparkSession, data_dir: str, policy: InventoryPolicy = DEFAULT_POLICY
) -> DataFrame:
    """List the latest stock levels above the policy maximum, with the cost of the excess."""
    stock = latest_stock(load_observations(spark, data_dir))
    return filter_overstocked(stock, load_product_report(spark, data_dir, policy))


def demand_pattern_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify demand as smooth, erratic, intermittent or lumpy.

    The safety stock formula is best suited to smooth demand.
    """
    reports = get_latest_reports(load_observations(spark, data_dir), "demand")
    return stock_history.classify_demand_patterns(reports)


def service_level_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare stock and holding cost at 90%, 95% and 99% service levels with current values."""
    return sweep_service_levels(load_product_report(spark, data_dir))


def lead_time_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each product's current reorder point against historical lead time demand."""
    reports = get_latest_reports(load_observations(spark, data_dir), "demand")
    return stock_history.backtest_reorder_points(
        reports, read_table(spark, data_dir, "products")
    )


def stockout_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive stockout days per product and warehouse, with the cost of each."""
    reports = get_latest_reports(
        load_observations(spark, data_dir), "demand", "inventory_level"
    )
    return stock_history.find_stockout_runs(
        reports, read_table(spark, data_dir, "products")
    )


def policy_backtest(
    spark: SparkSession, data_dir: str, policy: InventoryPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Backtest the cost of the current and computed reorder points per product and warehouse.

    Each simulated day, due orders are received and demand is filled from stock or lost. Multiples
    of the order quantity are then ordered until the inventory position (on hand plus on order)
    exceeds the reorder point.
    """

    def load_product_settings() -> DataFrame:
        input_columns = ("unit_cost", "lead_time_days")
        policy_columns = (
            "holding_cost_pu",
            "eoq",
            "reorder_point_orig",
            "opt_reorder_point",
        )
        report = load_partial_report(
            spark, data_dir, *input_columns, "reorder_point", policy=policy
        )
        return report.select("product_id", *input_columns, *policy_columns)

    reports = get_latest_reports(load_observations(spark, data_dir), "demand")
    return replay.compare_policies(
        reports, materialize_result(spark, load_product_settings), policy
    )


def forecast_policy_plan(
    spark: SparkSession, data_dir: str, policy: InventoryPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Forecast demand, safety stock and reorder point per active product for the next 26 weeks.

    The plan starts after the last full week and is aggregated across warehouses. Each product uses
    ARIMA or exponential smoothing, whichever had the lower RMSE on its test split.
    """

    def forecast_demand() -> DataFrame:
        origin = planning.get_last_full_week(load_facts(spark, data_dir))
        return planning.forecast_from_origin(
            load_weekly_series(spark, data_dir, ["product"]), origin
        )

    def load_lead_times() -> DataFrame:
        report = load_partial_report(spark, data_dir, "lead_time_days")
        return report.select("product_id", "lead_time_days")

    tasks = {
        "ahead": forecast_demand,
        "report": lambda: materialize_result(spark, load_lead_times),
    }
    results = run_concurrently(spark, tasks)
    return planning.plan_reorder_points(results["ahead"], results["report"], policy)
