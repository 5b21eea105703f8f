"""Preprocessing of raw observations: gap filling, imputation, outliers, splits and sampling."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import cleaning, features, periods, selection
from shelfcast.operators.dedup import get_latest_reports, deduplicate_observations
from shelfcast.operators.ml.anomalies import ANOMALY_FEATURES
from shelfcast.operators.ordered import OrderedRows
from shelfcast.operators.stats import outliers
from shelfcast.plans.inputs import load_demands, load_observations
from shelfcast.sources.storage import materialize
from shelfcast.sources.tables import read_table


def calendar_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a date spine per listed product, so gaps are explicit and each row spans one day."""
    products = read_table(spark, data_dir, "products")
    return periods.build_product_day_grid(load_observations(spark, data_dir), products)


def forward_fill_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill missing measures in the observations within each product."""
    return cleaning.fill_within_products(load_observations(spark, data_dir))


def median_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five anomaly features per observation, imputing nulls with the exact median."""
    observations = materialize(
        deduplicate_observations(load_observations(spark, data_dir), *ANOMALY_FEATURES)
    )
    return cleaning.impute_medians(observations, ANOMALY_FEATURES)


def demand_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw and clipped demand for rows more than three sigma from their product's mean."""
    return outliers.find_outliers(load_demands(spark, data_dir))


def iterative_outlier_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's demand mean and standard deviation after trimming outliers.

    The three-sigma rule is applied repeatedly until no outliers remain.
    """
    return outliers.trim_outliers(load_demands(spark, data_dir))


def leak_free_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling and lagged demand per product and warehouse from prior calendar days only."""
    reports = get_latest_reports(load_observations(spark, data_dir), "demand")
    return features.with_past_day_features(reports)


def time_ordered_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number all observations chronologically and hold out exactly the last 20%."""
    observations = load_observations(spark, data_dir).select(
        "obs_id", "date", "product_id"
    )
    ordered = OrderedRows.by(
        observations, ["date", "product_id", "obs_id"], drop_copies=True
    )
    return selection.split_in_order(ordered)


def sample_rows(
    spark: SparkSession, data_dir: str, size: int = 20_000, seed: int = selection.SEED
) -> DataFrame:
    """Return a reproducible uniform sample of exactly ``size`` observations, or all if fewer."""
    observations = load_observations(spark, data_dir).select(
        "obs_id", "date", "product_id", "warehouse_id", "demand", "inventory_level"
    )
    return selection.sample_exact_size(observations, "obs_id", size, seed)
