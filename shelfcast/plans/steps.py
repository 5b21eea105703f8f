"""Individual pipeline steps, exposed for inspection or standalone use."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.dates import calendar_features, cyclical_features
from shelfcast.operators import (
    cleaning,
    encoding,
    enrichment,
    features,
    policy,
    reports,
    selection,
)
from shelfcast.operators.ml.model_data import (
    FEATURE_SOURCES,
    model_matrix,
    split_feature_rows,
)
from shelfcast.operators.periods import SERIES_KEY, totals_by_week
from shelfcast.operators.stats.describe import CORRELATED_COLUMNS
from shelfcast.operators.stats.regression import with_logs
from shelfcast.operators.timeseries.series import collect_series_arrays, week_at
from shelfcast.plans.evaluation import regression_metrics
from shelfcast.plans.inputs import (
    load_cleaned_facts,
    load_facts,
    load_observations,
    load_ordered_facts,
    load_partial_report,
    load_product_report,
    load_weekly_series,
)
from shelfcast.sources.csv_files import publish_csv
from shelfcast.sources.metric_documents import parse_documents, read_document
from shelfcast.sources.schemas import FACT_ORDER, MEASURES
from shelfcast.sources.storage import resolve_output_folder
from shelfcast.sources.tables import read_table


def write_table_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table: str = "products",
) -> DataFrame:
    """Export an input table as CSV and read it back."""
    path = f"{resolve_output_folder(spark, output_dir)}/{table}"
    return publish_csv(read_table(spark, data_dir, table), path)


def write_metrics_json(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the external models' metrics as a JSON document and read them back."""
    folder = resolve_output_folder(spark, output_dir)
    regression_metrics(spark, data_dir, folder)
    metrics, _ = parse_documents(read_document(spark, f"{folder}/model_metrics"))
    return metrics.drop("run_id")


def scan_metrics_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid metric documents into one row per run and model."""
    metrics, _ = parse_documents(read_table(spark, data_dir, "metric_files"))
    return metrics


def join_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join observations to product attributes, dropping unmatched rows."""
    df = load_observations(spark, data_dir).select("product_id", "obs_id")
    return enrichment.join_products(df, read_table(spark, data_dir, "products"))


def join_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join observations to supplier reliability scores, dropping unmatched rows."""
    df = load_observations(spark, data_dir).select("supplier_id", "obs_id")
    return enrichment.join_suppliers(df, read_table(spark, data_dir, "suppliers"))


def fulfilment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute units sold and the stockout flag for each observation."""
    df = load_observations(spark, data_dir).select(
        "obs_id", "demand", "inventory_level"
    )
    return enrichment.with_fulfilment(df)


def cost_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, stockout cost and holding cost for each fact row."""
    return load_facts(spark, data_dir).select(
        "obs_id", "revenue", "stockout_cost", "holding_cost"
    )


def late_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and planned lead times and the late-delivery flag for each fact row."""
    facts = load_facts(spark, data_dir)
    return facts.select("obs_id", "lead_time_actual", "lead_time_days", "late_delivery")


def calendar_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive day of week, month, quarter, year and the weekend flag for each observation."""
    df = load_observations(spark, data_dir).select("obs_id", "date")
    return df.withColumns(calendar_features("date"))


def cyclical_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each observation's month and day of week as sine and cosine features."""
    df = load_observations(spark, data_dir).select("obs_id", "date")
    return df.withColumns(cyclical_features("date"))


def inventory_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the inventory-to-reorder-point ratio and fill rate for each fact row."""
    ratios = features.stock_ratios()
    return load_facts(spark, data_dir).withColumns(ratios).select("obs_id", *ratios)


def log_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-transform each observation's demand and inventory level."""
    return with_logs(
        load_observations(spark, data_dir).select("obs_id", "demand", "inventory_level")
    )


def select_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the numeric columns of the fact table."""
    facts = load_facts(spark, data_dir)
    return facts.select(*selection.get_numeric_columns(facts))


def filter_rows(
    spark: SparkSession, data_dir: str, column: str = "stockout", value: int | str = 1
) -> DataFrame:
    """Return fact rows where ``column`` equals ``value`` (stockout days by default)."""
    return load_facts(spark, data_dir).filter(F.col(column) == value)


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop fact rows with a missing value in any of the nine correlation columns."""
    return load_facts(spark, data_dir).select("obs_id", *CORRELATED_COLUMNS).dropna()


def deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop exact duplicate observations. Restatements differ from the original and are kept."""
    return load_observations(spark, data_dir).drop("received_at").distinct()


def sort_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each observation's sort position by supplier and date, with null suppliers last."""
    sort_keys = ["supplier_id", "date", "obs_id"]
    return selection.with_sort_position(
        load_observations(spark, data_dir).select(*sort_keys), sort_keys
    )


def forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing fact measures as in the cleaning stage, without clipping demand."""
    filled = cleaning.fill_missing(load_ordered_facts(spark, data_dir, *MEASURES))
    return filled.rows.select(*FACT_ORDER, *MEASURES)


def clip_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip raw demand to three standard deviations from the product mean, preserving nulls."""
    return cleaning.clip_outliers(
        load_observations(spark, data_dir).select(*FACT_ORDER, "demand")
    )


def rolling_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 7-, 14- and 30-row rolling means of cleaned demand per product."""
    return _select_demand_history_features(spark, data_dir, "demand_rolling_mean")


def rolling_std(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 7-, 14- and 30-row rolling standard deviations of cleaned demand per product."""
    return _select_demand_history_features(spark, data_dir, "demand_rolling_std")


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 1-, 7- and 14-row lags of cleaned demand per product."""
    return _select_demand_history_features(spark, data_dir, "demand_lag")


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return label codes for each product, supplier, warehouse, region and category in the facts."""
    return encoding.label_codes(load_facts(spark, data_dir))


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 23 unscaled features used by the demand models."""
    return split_feature_rows(load_cleaned_facts(spark, data_dir, *FEATURE_SOURCES))


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean and standard deviation used to scale each demand model feature."""
    _, scaler = model_matrix(load_cleaned_facts(spark, data_dir, *FEATURE_SOURCES))
    return scaler.to_table(spark)


def ordered_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number observations by product and date, holding out the last 20% as the test set."""
    df = load_observations(spark, data_dir).select(*FACT_ORDER)
    return selection.split_in_order(cleaning.sort_facts(df))


def series_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of training weeks and the first test week for each series."""
    first_test_week = week_at(F.col("n_train")).alias("first_test_week")
    series = collect_series_arrays(load_weekly_series(spark, data_dir))
    return series.select(*SERIES_KEY, "n_weeks", "n_train", first_test_week)


def product_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the cleaned facts into per-product settings, totals and means."""
    return policy.roll_up_products(
        load_cleaned_facts(spark, data_dir, *policy.REPORT_INPUT_COLUMNS).rows
    )


def eoq(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's economic order quantity (EOQ) and its inputs."""
    report = load_partial_report(spark, data_dir, "unit_cost")
    return report.select("product_id", "annual_demand", "holding_cost_pu", "eoq")


def safety_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's current and optimized safety stock."""
    report = load_partial_report(spark, data_dir, "safety_stock", "lead_time_days")
    return report.select("product_id", "safety_stock_orig", "opt_safety_stock")


def reorder_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's current and optimized reorder point."""
    report = load_partial_report(spark, data_dir, "reorder_point", "lead_time_days")
    return report.select("product_id", "reorder_point_orig", "opt_reorder_point")


def service_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's fill, stockout and on-time delivery rates and inventory turnover."""
    kpi_columns = (
        "fill_rate_pct",
        "stockout_rate_pct",
        "on_time_delivery_pct",
        "inventory_turnover",
    )
    input_columns = ("units_sold", "stockout", "late_delivery", "inventory_level")
    return load_partial_report(spark, data_dir, *input_columns).select(
        "product_id", *kpi_columns
    )


def cost_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's revenue, supply cost and gross margin."""
    report = load_partial_report(
        spark, data_dir, "revenue", "holding_cost", "stockout_cost"
    )
    return report.select(
        "product_id", "total_revenue", "total_supply_cost", "gross_margin_pct"
    )


def kpi_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count products for each combination of fill rate, stockout and margin bands."""
    banded_df = reports.add_kpi_bands(load_product_report(spark, data_dir))
    grouped = banded_df.groupBy("fill_band", "stockout_band", "margin_band")
    return grouped.agg(F.count("*").alias("n_products"))


def executive_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the executive report's headline KPIs without publishing the report."""
    return reports.compute_headline_kpis(load_product_report(spark, data_dir))


def revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per category in whole currency units."""
    summary = reports.summarise_categories(
        load_partial_report(spark, data_dir, "revenue")
    )
    return summary.select("category", "revenue_whole")


def inventory_vs_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the difference between each week's mean inventory and the overall mean."""
    excess = (F.col("avg_inventory") - F.col("overall_avg_inventory")).alias(
        "above_mean"
    )
    return totals_by_week(load_facts(spark, data_dir)).select(
        "week", "avg_inventory", excess
    )


def _select_demand_history_features(
    spark: SparkSession, data_dir: str, prefix: str
) -> DataFrame:
    history = features.with_demand_history(load_cleaned_facts(spark, data_dir)).rows
    return history.select(
        "obs_id", *(name for name in history.columns if name.startswith(prefix))
    )
