"""Loaders for the input and derived tables shared across jobs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.inventory import DEFAULT_POLICY, InventoryPolicy
from shelfcast.operators.cleaning import clean, sort_facts
from shelfcast.operators.dedup import deduplicate_observations, get_latest_per_key
from shelfcast.operators.enrichment import (
    build_facts,
    join_products,
    join_suppliers,
    with_derived_columns,
)
from shelfcast.operators.ordered import OrderedRows
from shelfcast.operators.policy import REPORT_INPUT_COLUMNS, build_product_report
from shelfcast.operators.timeseries.series import ALL_LEVELS, build_series
from shelfcast.sources.feed import parse_feed
from shelfcast.sources.schemas import DAILY_REPORT, FACT_ORDER, FACTS, REPORT_KEY
from shelfcast.sources.storage import materialize
from shelfcast.sources.tables import read_table

FACT_INPUTS = ("observations", "products", "suppliers")


def load_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw daily reports, including duplicates and restatements."""
    return read_table(spark, data_dir, "observations")


def load_demands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load product, date and demand for the deduplicated observations with non-null demand."""
    non_null_df = load_observations(spark, data_dir).filter(F.isnotnull("demand"))
    return deduplicate_observations(non_null_df, "product_id", "date", "demand")


def load_fact_inputs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Load the observations, products and suppliers tables."""
    return [read_table(spark, data_dir, name) for name in FACT_INPUTS]


def load_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the uncleaned fact table without materializing it."""
    return build_facts(*load_fact_inputs(spark, data_dir))


def load_new_days(spark: SparkSession, data_dir: str, is_new: Column) -> DataFrame:
    """Load valid feed rows matching ``is_new`` as observations, keeping the latest per report key.

    The generated IDs increase by warehouse and only serve to order a product's rows within a day.
    """
    records = materialize(
        parse_feed(read_table(spark, data_dir, "feed_lines")).drop("line")
    )
    value_columns = [name for name in DAILY_REPORT.names if name not in REPORT_KEY]
    new_reports = get_latest_per_key(
        records.filter(F.col("is_valid") & is_new),
        REPORT_KEY,
        ["line_id"],
        value_columns,
    )
    ordered = OrderedRows.by(
        materialize(new_reports), ["warehouse_id", "product_id", "date"]
    )
    return ordered.with_position("obs_id").rows


def load_ordered_facts(
    spark: SparkSession, data_dir: str, *columns: str, appended: DataFrame | None = None
) -> OrderedRows:
    """Load the key and ``columns`` of the facts, deduplicated and sorted by ``FACT_ORDER``.

    ``appended`` holds additional observations to union with the stored ones.
    """
    observations, products, suppliers = load_fact_inputs(spark, data_dir)
    if appended is not None:
        observations = observations.unionByName(appended, allowMissingColumns=True)
    joined = join_suppliers(join_products(observations, products), suppliers)
    # Derive the sales and cost columns after sorting to keep them out of the shuffle.
    facts = sort_facts(joined, spread_like=observations).transform(with_derived_columns)
    return facts.select(
        *(name for name in FACTS.names if name in {*FACT_ORDER, *columns})
    )


def load_cleaned_facts(
    spark: SparkSession, data_dir: str, *columns: str
) -> OrderedRows:
    """Load the cleaned facts. The result is materialized, so pass only the ``columns`` you need."""
    return clean(load_ordered_facts(spark, data_dir, "demand", *columns))


def load_product_report(
    spark: SparkSession, data_dir: str, policy: InventoryPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Build the per-product report of inventory policy, service and cost metrics."""
    return build_product_report(
        load_cleaned_facts(spark, data_dir, *REPORT_INPUT_COLUMNS).rows, policy
    )


def load_partial_report(
    spark: SparkSession,
    data_dir: str,
    *input_columns: str,
    policy: InventoryPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Build the product report from only demand and ``input_columns``.

    No other measure is read, shuffled or materialized. Selecting a report column that depends on
    an omitted measure fails the job.
    """
    cleaned = load_cleaned_facts(spark, data_dir, "category", *input_columns).rows
    missing_columns = {
        name: F.raise_error(f"The partial report was loaded without {name}").cast(
            "double"
        )
        for name in REPORT_INPUT_COLUMNS
        if name not in cleaned.columns
    }
    return build_product_report(cleaned.withColumns(missing_columns), policy)


def load_weekly_series(
    spark: SparkSession, data_dir: str, levels: Sequence[str] = ALL_LEVELS
) -> DataFrame:
    """Build gap-filled weekly demand series from the uncleaned facts."""
    return build_series(load_facts(spark, data_dir), levels)
