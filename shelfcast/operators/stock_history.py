"""Daily stock and demand analysis per product-warehouse pair.

All analyses take the output of ``get_latest_reports``, so window partitions and arrays hold at most
one entry per calendar day.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions import inventory
from shelfcast.operators.quantiles import quantiles_from_counts, value_counts

_PRODUCT_WAREHOUSE_KEY = ("product_id", "warehouse_id")

SMOOTHING_ALPHAS = (0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9)
_TIE_TOLERANCE = 1e-9

# Cutoffs from Syntetos, Boylan and Croston (2005): average demand interval (ADI) in days,
# and squared coefficient of variation (CV2) of demand sizes.
_ADI_THRESHOLD = 1.32
_CV2_THRESHOLD = 0.49


def find_stockout_runs(daily_reports: DataFrame, products: DataFrame) -> DataFrame:
    """Find each run of consecutive stockout days, with its lost demand and stockout cost."""
    demand = F.col("demand")
    stock = F.col("inventory_level")
    runs = (
        daily_reports.filter(inventory.is_stockout(demand, stock))
        .withColumn("run", _run_id())
        .groupBy(*_PRODUCT_WAREHOUSE_KEY, "run")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            F.count("*").cast("int").alias("n_days"),
            F.sum(demand - stock).alias("lost_units"),
        )
    )
    cost = inventory.stockout_cost(F.col("lost_units"), F.col("unit_cost"))
    return (
        runs.join(products.select("product_id", "unit_cost"), "product_id", "left")
        .withColumn("stockout_cost", cost)
        .drop("run", "unit_cost")
    )


def compute_lead_time_demand(
    daily_reports: DataFrame, products: DataFrame
) -> DataFrame:
    """Sum ``demand`` over rolling lead-time windows, excluding windows with missing days."""
    lead_time = F.col("lead_time_days")
    lead_times = products.filter(lead_time >= 1).select("product_id", lead_time)
    date_window = Window.partitionBy(*_PRODUCT_WAREHOUSE_KEY).orderBy("date")
    cumulative_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    cumulative_df = (
        daily_reports.filter(F.isnotnull("demand"))
        .join(lead_times, "product_id")
        # Avoid skew: the windows could otherwise reuse the join's partitioning, leaving a
        # high-volume product in a single task.
        .repartition(*_PRODUCT_WAREHOUSE_KEY)
        .select(
            "*",
            F.row_number().over(date_window).alias("n_days"),
            F.sum("demand").over(cumulative_window).alias("so_far"),
            F.min("date").over(cumulative_window).alias("first_date"),
            F.lead("date").over(date_window).alias("next_date"),
        )
        .withColumn("phase", F.col("n_days") % lead_time)
    )
    # ``lag`` requires a constant offset, but lead times vary by product. Partitioning by row number
    # modulo lead time makes a lag of 1 return the row just before the rolling window.
    phase_window = Window.partitionBy(*_PRODUCT_WAREHOUSE_KEY, "phase").orderBy("date")
    start_date = F.coalesce(F.lag("next_date").over(phase_window), "first_date")
    demand = F.col("so_far") - F.lag("so_far", 1, 0).over(phase_window)
    return (
        cumulative_df.withColumns({"start": start_date, "demand": demand})
        .filter(
            (F.col("n_days") >= lead_time)
            & (F.datediff("date", "start") == lead_time - 1)
        )
        .select(*_PRODUCT_WAREHOUSE_KEY, F.col("date").alias("end_date"), "demand")
    )


def backtest_reorder_points(daily_reports: DataFrame, products: DataFrame) -> DataFrame:
    """Summarize each product's lead-time demand and how often its reorder point covered it."""
    counts = value_counts(
        compute_lead_time_demand(daily_reports, products), "demand", by=["product_id"]
    )
    demand = F.col("value")
    frequency = F.col("frequency")
    is_covered = (demand <= F.col("reorder_point")).cast("int")
    summary = (
        counts.join(products, "product_id")
        .groupBy("product_id", "lead_time_days")
        .agg(
            F.sum(frequency).alias("n_spans"),
            (F.sum(demand.cast("double") * frequency) / F.sum(frequency)).alias(
                "avg_demand"
            ),
            F.max(demand).alias("max_demand"),
            (F.sum(is_covered * frequency) / F.sum(frequency)).alias("covered_share"),
        )
    )
    p95_df = quantiles_from_counts(counts, ["product_id"], {"p95_demand": 0.95})
    return summary.join(p95_df, "product_id").select(
        "product_id",
        "lead_time_days",
        "n_spans",
        "avg_demand",
        "p95_demand",
        "max_demand",
        "covered_share",
    )


def classify_demand_patterns(daily_reports: DataFrame) -> DataFrame:
    """Classify each product-warehouse pair's demand by ADI and CV2 over its reported days."""
    demand_size = F.when(F.col("demand") > 0, F.col("demand"))
    is_intermittent = F.col("interval_days") >= _ADI_THRESHOLD
    is_erratic = F.col("size_cv2") >= _CV2_THRESHOLD
    pattern = (
        F.when(F.isnull("size_cv2"), "too little demand")
        .when(is_intermittent & is_erratic, "lumpy")
        .when(is_intermittent, "intermittent")
        .when(is_erratic, "erratic")
        .otherwise("smooth")
    )
    return (
        daily_reports.groupBy(*_PRODUCT_WAREHOUSE_KEY)
        .agg(
            F.count("demand").alias("n_days"),
            F.try_divide(F.count("demand"), F.count(demand_size)).alias(
                "interval_days"
            ),
            (F.var_samp(demand_size) / F.avg(demand_size) ** 2).alias("size_cv2"),
        )
        .withColumn("pattern", pattern)
    )


def fit_simple_smoothing(daily_reports: DataFrame) -> DataFrame:
    """Fit simple exponential smoothing, choosing the smallest alpha that minimizes squared error."""
    histories = (
        daily_reports.filter(F.isnotnull("demand"))
        .groupBy(*_PRODUCT_WAREHOUSE_KEY)
        .agg(
            F.count("*").alias("n"),
            F.max("date").alias("last_date"),
            F.sort_array(F.collect_list(F.struct("date", "demand")))["demand"].alias(
                "demand"
            ),
        )
        .filter(F.col("n") >= 2)
    )
    fits = F.transform(
        F.lit(list(SMOOTHING_ALPHAS)), lambda alpha: _smooth(F.col("demand"), alpha)
    )
    min_error = F.array_min("fits.squared_error")
    best_fit = F.filter(
        "fits", lambda fit: fit["squared_error"] <= min_error * (1 + _TIE_TOLERANCE)
    )[0]
    return (
        histories.withColumn("fits", fits)
        .withColumn("best", best_fit)
        .select(
            *_PRODUCT_WAREHOUSE_KEY,
            "n",
            "last_date",
            "best.alpha",
            F.sqrt(F.col("best.squared_error") / (F.col("n") - 1)).alias("rmse"),
            F.col("best.level").alias("forecast"),
        )
    )


def _run_id() -> Column:
    """Return a gaps-and-islands ID: date minus row number is constant only on consecutive days."""
    return F.unix_date("date") - F.row_number().over(
        Window.partitionBy(*_PRODUCT_WAREHOUSE_KEY).orderBy("date")
    )


def _smooth(values: Column, alpha: Column) -> Column:
    def build_state(level: Column, squared_error: Column) -> Column:
        return F.struct(
            alpha.alias("alpha"),
            level.alias("level"),
            squared_error.alias("squared_error"),
        )

    def update_state(state: Column, value: Column) -> Column:
        error = value - state["level"]
        return build_state(
            state["level"] + alpha * error, state["squared_error"] + error * error
        )

    return F.aggregate(
        values, build_state(values[0].cast("double"), F.lit(0.0)), update_state
    )
