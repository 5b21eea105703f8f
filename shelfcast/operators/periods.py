"""Daily, weekly and monthly aggregations, with or without gap filling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions import inventory
from shelfcast.functions.arithmetic import sum_or_zero
from shelfcast.functions.dates import week_start
from shelfcast.operators.dedup import get_latest_reports
from shelfcast.session import get_shuffle_partition_count
from shelfcast.sources.storage import materialize

SERIES_KEY = ("level", "series")
MONTH_NAMES = (
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
)

# The series identifier column for each aggregation level; the total has a single series, "all".
LEVEL_COLUMNS = {
    "total": None,
    "category": "category",
    "warehouse": "warehouse_id",
    "product": "product_id",
}

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_SKETCH_BITS = 14


def at_levels(rows: DataFrame, levels: Sequence[str]) -> DataFrame:
    """Explode each row into one row per series it belongs to, identified by ``SERIES_KEY``."""

    def build_series_key(level: str) -> Column:
        column = LEVEL_COLUMNS[level]
        series = F.col(column) if column else F.lit("all")
        return F.struct(F.lit(level).alias("level"), series.alias("series"))

    return rows.select(F.inline(F.array(*map(build_series_key, levels))), "*").filter(
        F.isnotnull("series")
    )


def fill_gaps(
    totals: DataFrame, keys: Sequence[str], period_col: str, interval: str
) -> DataFrame:
    """Insert zero-filled rows for missing periods between each key's first and last period.

    ``period_col`` holds the period's start date, and ``interval`` is its length, e.g. ``"7 days"``.
    """
    next_period = F.lead(period_col).over(Window.partitionBy(*keys).orderBy(period_col))
    period_starts = F.sequence(period_col, "_last_day", F.expr(f"INTERVAL {interval}"))
    measures = [name for name in totals.columns if name not in (*keys, period_col)]
    is_present = F.col("_period") == F.col(period_col)
    return (
        totals.withColumn(
            "_last_day", F.coalesce(F.date_sub(next_period, 1), period_col)
        )
        .withColumn("_period", F.explode(period_starts))
        .select(
            *keys,
            F.col("_period").alias(period_col),
            *(
                F.when(is_present, F.col(name)).otherwise(0).alias(name)
                for name in measures
            ),
        )
    )


def demand_by_month(cleaned: DataFrame, product_id: str | None = None) -> DataFrame:
    """Return gap-filled monthly demand in total and per product, or for ``product_id`` only."""
    if product_id is not None:
        cleaned = cleaned.filter(F.col("product_id") == product_id)
    totals = (
        cleaned.groupBy("product_id", F.trunc("date", "month").alias("month_start"))
        .agg(F.sum("demand").alias("demand"))
        .transform(
            at_levels, ["total", "product"] if product_id is None else ["product"]
        )
        .groupBy(*SERIES_KEY, "month_start")
        .agg(sum_or_zero("demand").alias("total_demand"))
    )
    return fill_gaps(totals, SERIES_KEY, "month_start", "1 month").select(
        *SERIES_KEY, F.last_day("month_start").alias("month_end"), "total_demand"
    )


def totals_by_week(facts: DataFrame) -> DataFrame:
    """Aggregate demand, revenue, inventory and stockouts by week, and add mean weekly inventory.

    ``n_dates`` shows which weeks are partial.
    """
    daily_totals = facts.groupBy("date").agg(
        *(
            F.sum(name).alias(name)
            for name in ("demand", "revenue", "stockout", "inventory_level")
        ),
        F.count("inventory_level").alias("n_levels"),
    )
    weekly_totals = materialize(
        daily_totals.groupBy(week_start("date").alias("week")).agg(
            F.count("*").cast("int").alias("n_dates"),
            sum_or_zero("demand").alias("total_demand"),
            sum_or_zero("revenue").alias("total_revenue"),
            F.try_divide(F.sum("inventory_level"), F.sum("n_levels")).alias(
                "avg_inventory"
            ),
            sum_or_zero("stockout").alias("stockout_days"),
        )
    )
    return weekly_totals.withColumn(
        "overall_avg_inventory", weekly_totals.agg(F.avg("avg_inventory")).scalar()
    )


def monthly_mean_demand_aggregates() -> list[Column]:
    """Return a mean demand aggregate for each calendar month, from January to December."""
    return [
        F.avg(F.when(F.month("date") == month, F.col("demand"))).alias(f"avg_{name}")
        for month, name in enumerate(MONTH_NAMES, start=1)
    ]


def demand_by_year_and_month(facts: DataFrame) -> DataFrame:
    """Pivot mean demand into one row per year and one column per calendar month."""
    return facts.groupBy("year").agg(*monthly_mean_demand_aggregates())


def totals_by_product_and_month(reports: DataFrame) -> DataFrame:
    """Sum monthly demand, sales and stockout days per product in ``get_latest_reports`` output."""
    demand = F.col("demand")
    stock = F.col("inventory_level")
    return reports.groupBy("product_id", F.last_day("date").alias("month_end")).agg(
        F.count("*").alias("n_rows"),
        sum_or_zero(demand).alias("total_demand"),
        sum_or_zero(inventory.units_sold(demand, stock)).alias("units_sold"),
        F.count_if(inventory.is_stockout(demand, stock)).alias("stockout_days"),
    )


def estimate_active_products(observations: DataFrame) -> DataFrame:
    """Estimate distinct counts of active and stocked-out products per warehouse and month."""

    def estimate_distinct(column: Column) -> Column:
        return F.hll_sketch_estimate(F.hll_sketch_agg(column, _SKETCH_BITS))

    # Hash the ID because the HLL sketch ignores empty strings.
    product_hash = F.xxhash64("product_id")
    is_stockout = inventory.is_stockout(F.col("demand"), F.col("inventory_level"))
    return observations.groupBy(
        "warehouse_id", F.last_day("date").alias("month_end")
    ).agg(
        F.count("*").alias("n_rows"),
        estimate_distinct(product_hash).alias("active_products"),
        estimate_distinct(F.when(is_stockout, product_hash)).alias("stockout_products"),
    )


def build_product_day_grid(observations: DataFrame, products: DataFrame) -> DataFrame:
    """Return daily demand and inventory per known product for the full period; gaps are null."""
    measures = ("demand", "inventory_level")
    daily_totals = (
        get_latest_reports(observations, *measures)
        .groupBy("product_id", "date")
        .agg(
            F.count("*").alias("n_warehouses"),
            *(F.sum(name).alias(name) for name in measures),
        )
    )
    min_date, max_date = observations.agg(F.min("date"), F.max("date")).first()

    # Each reported day expands over the gap after it; a product's first also fills the leading gap.
    # This generates the dense rows in the last step, so they are never shuffled.
    window = Window.partitionBy("product_id").orderBy("date")
    start = F.when(F.row_number().over(window) == 1, F.lit(min_date)).otherwise(
        F.col("date")
    )
    end = F.coalesce(F.date_sub(F.lead("date").over(window), 1), F.lit(max_date))
    is_reported = F.col("day") == F.col("date")
    return (
        products.select("product_id")
        .repartition(get_shuffle_partition_count(products.sparkSession), "product_id")
        .join(daily_totals, "product_id", "left")
        .withColumns({"start": start, "end": end})
        .withColumn("day", F.explode(F.sequence("start", "end")))
        .select(
            "product_id",
            F.col("day").alias("date"),
            F.when(is_reported, F.col("n_warehouses"))
            .otherwise(0)
            .alias("n_warehouses"),
            *(F.when(is_reported, F.col(name)).alias(name) for name in measures),
        )
    )
