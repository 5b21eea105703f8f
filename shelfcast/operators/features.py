"""Rolling and lag demand features over row-based and calendar-day windows."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shelfcast.functions.dates import cyclical_features
from shelfcast.operators.encoding import label_codes, with_codes
from shelfcast.operators.ordered import OrderedRows
from shelfcast.session import run_concurrently

SPANS = (7, 14, 30)
LAGS = (1, 7, 14)

ROLLING_FEATURES = tuple(
    f"demand_rolling_{statistic}_{span}d"
    for span in SPANS
    for statistic in ("mean", "std")
)
LAG_FEATURES = tuple(f"demand_lag_{lag}d" for lag in LAGS)
PAST_DAY_FEATURES = (
    *(f"{statistic}_{span}d" for span in SPANS for statistic in ("mean", "std")),
    *(f"lag_{lag}d" for lag in LAGS),
)

# Added to the denominator so that zero-demand days have a fill rate of 0.
_FILL_RATE_EPSILON = 1e-9


def build_features(cleaned: OrderedRows) -> DataFrame:
    """Add all numeric features and label-encoded string columns to the cleaned facts."""
    jobs = {
        "history": lambda: with_demand_history(cleaned).rows,
        "codes": lambda: label_codes(cleaned.rows),
    }
    history, codes = run_concurrently(cleaned.rows.sparkSession, jobs).values()
    return with_codes(
        history.withColumns(cyclical_features("date") | stock_ratios()), codes
    )


def with_demand_history(cleaned: OrderedRows) -> OrderedRows:
    """Add rolling means, rolling standard deviations and lags of each product's demand.

    Windows count rows across all the product's warehouses and include the current row. These
    features are descriptive and leak the target; use ``with_past_day_features`` for forecasting.
    """

    def build_history_columns(window: WindowSpec) -> dict[str, Column]:
        columns = {}
        for span in SPANS:
            rolling_window = window.rowsBetween(1 - span, Window.currentRow)
            stddev = F.stddev_samp("demand").over(rolling_window)
            columns[f"demand_rolling_mean_{span}d"] = F.avg("demand").over(
                rolling_window
            )
            columns[f"demand_rolling_std_{span}d"] = F.coalesce(stddev, F.lit(0.0))
        for lag in LAGS:
            columns[f"demand_lag_{lag}d"] = F.lag("demand", lag, 0).over(window)
        return columns

    lookback = max(max(SPANS) - 1, *LAGS)
    return cleaned.with_trailing(
        build_history_columns, reads=["demand"], reach=lookback, within=["product_id"]
    )


def stock_ratios() -> dict[str, Column]:
    """Return expressions for the inventory-to-reorder-point ratio and the fill rate."""
    return {
        "inventory_ratio": F.try_divide("inventory_level", F.col("reorder_point") + 1),
        "fill_rate": F.try_divide("units_sold", F.col("demand") + _FILL_RATE_EPSILON),
    }


def calendar_day_window() -> WindowSpec:
    """Return a day-ordered window per product and warehouse for ``get_latest_reports`` output."""
    return Window.partitionBy("product_id", "warehouse_id").orderBy("_day")


def with_day_number(reports: DataFrame) -> DataFrame:
    """Add the sort column for ``calendar_day_window``, so that all its frames share one sort."""
    return reports.withColumn("_day", F.unix_date("date"))


def with_past_day_features(reports: DataFrame) -> DataFrame:
    """Add ``PAST_DAY_FEATURES`` to ``get_latest_reports`` output, using strictly earlier days.

    Windows and lags are in calendar days. Days with missing demand are skipped, not treated as 0.
    """
    window = calendar_day_window()
    columns = {}
    for span in SPANS:
        columns[f"mean_{span}d"] = F.avg("demand").over(window.rangeBetween(-span, -1))
        columns[f"std_{span}d"] = F.stddev_samp("_demand").over(
            window.rangeBetween(-span, -1)
        )
    for lag in LAGS:
        columns[f"lag_{lag}d"] = F.max("demand").over(window.rangeBetween(-lag, -lag))
    prepared = with_day_number(reports).withColumn(
        "_demand", F.col("demand").cast("double")
    )
    return prepared.withColumns(columns).drop("_day", "_demand")
