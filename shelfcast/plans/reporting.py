"""Management reporting jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators import periods, reports
from shelfcast.plans.inputs import (
    load_cleaned_facts,
    load_facts,
    load_observations,
    load_partial_report,
    load_product_report,
)
from shelfcast.sources.csv_files import publish_tables
from shelfcast.sources.metric_documents import parse_documents
from shelfcast.sources.storage import (
    materialize,
    resolve_output_folder,
    publish_parquet,
)
from shelfcast.sources.tables import read_optional_table, read_table


def executive_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the executive report and return its headline KPIs as a single row.

    Writes ``headline_figures``, ``category_summary``, ``product_scorecard`` and the latest run's
    ``model_scorecard`` as CSV. If no metrics document exists, models are listed without metrics.
    """
    report = materialize(load_product_report(spark, data_dir))
    runs = read_optional_table(spark, data_dir, "metric_files")
    latest_run = F.max_by(F.struct("run_id", "body"), F.struct("written_at", "run_id"))
    metrics, _ = parse_documents(
        runs.agg(latest_run.alias("latest")).select("latest.*")
    )
    tables = {
        "headline_figures": reports.compute_headline_kpis(report),
        "category_summary": reports.summarise_categories(report),
        "product_scorecard": reports.score_products(report),
        "model_scorecard": reports.score_models(metrics),
    }
    return publish_tables(tables, resolve_output_folder(spark, output_dir))[
        "headline_figures"
    ]


def category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue, service KPIs and supply cost by product category."""
    return reports.summarise_categories(load_product_report(spark, data_dir))


def product_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's inventory policy and KPIs, graded good, warn or bad."""
    return reports.score_products(load_product_report(spark, data_dir))


def model_scorecard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return all model runs' metrics, graded by R-squared, and write ``unreadable_documents``."""
    metrics, malformed_df = parse_documents(read_table(spark, data_dir, "metric_files"))
    publish_parquet(
        malformed_df, f"{resolve_output_folder(spark, output_dir)}/unreadable_documents"
    )
    return reports.score_models(metrics)


def supplier_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each supplier's stated reliability, on-time delivery, defects and shipping cost."""
    suppliers = read_table(spark, data_dir, "suppliers")
    return reports.score_suppliers(load_facts(spark, data_dir), suppliers)


def top_eoq(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 products by economic order quantity (EOQ)."""
    return reports.get_top_products_by_eoq(
        load_partial_report(spark, data_dir, "unit_cost")
    )


def top_supply_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 12 products by supply cost, broken down into holding and stockout cost."""
    report = load_partial_report(spark, data_dir, "holding_cost", "stockout_cost")
    return reports.get_top_products_by_supply_cost(report)


def service_vs_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's service KPIs and its revenue weight relative to the top product."""
    return reports.add_revenue_weights(load_product_report(spark, data_dir))


def revenue_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign ABC classes by cumulative revenue to show where inventory policy matters most."""
    return reports.classify_by_revenue(load_partial_report(spark, data_dir, "revenue"))


def service_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of demand, revenue, cost and service KPIs by category, warehouse and year."""
    cleaned = load_cleaned_facts(
        spark, data_dir, *reports.CUBE_DIMENSIONS, *reports.CUBE_MEASURES
    )
    return reports.build_service_cube(cleaned.rows)


def monthly_demand(
    spark: SparkSession, data_dir: str, product_id: str | None = None
) -> DataFrame:
    """Return zero-filled monthly cleaned demand, overall and per product, or for one product."""
    return periods.demand_by_month(load_cleaned_facts(spark, data_dir).rows, product_id)


def weekly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate demand, revenue, inventory and stockouts by week, with overall mean inventory."""
    return periods.totals_by_week(load_facts(spark, data_dir))


def seasonal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot mean demand by year and calendar month."""
    return periods.demand_by_year_and_month(load_facts(spark, data_dir))


def approx_active_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of active and out-of-stock products per warehouse and month."""
    return periods.estimate_active_products(load_observations(spark, data_dir))
