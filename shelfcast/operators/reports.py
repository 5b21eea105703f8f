"""Management reports: headline KPIs, scorecards, rankings and subtotals."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.arithmetic import round_half_even, sum_or_zero
from shelfcast.operators.dedup import deduplicate_observations
from shelfcast.operators.ordered import OrderedRows
from shelfcast.operators.selection import get_top_n_rows
from shelfcast.sources.storage import materialize

# Maps each scorecard column to its source column in the product report.
_SCORECARD_METRICS = {
    "unit_cost": "unit_cost",
    "eoq": "eoq",
    "safety_stock": "opt_safety_stock",
    "reorder_point": "opt_reorder_point",
    "fill_rate_pct": "fill_rate_pct",
    "stockout_rate_pct": "stockout_rate_pct",
    "inventory_turnover": "inventory_turnover",
    "on_time_delivery_pct": "on_time_delivery_pct",
    "total_revenue": "total_revenue",
    "total_supply_cost": "total_supply_cost",
    "gross_margin_pct": "gross_margin_pct",
    "supplier_reliability": "avg_reliability",
}

_HEADLINE_RATES = (
    "fill_rate_pct",
    "stockout_rate_pct",
    "inventory_turnover",
    "on_time_delivery_pct",
    "gross_margin_pct",
)

# Scorecard descriptions of the two standard models.
MODEL_DESCRIPTIONS = {
    "random_forest": "Ensemble of decision trees; robust to noise",
    "boosted_trees": "Gradient boosted trees; high accuracy & speed",
}
_GOOD_R2 = 0.85

# Marker size at zero revenue, and the additional size at maximum revenue.
_BASE_WEIGHT = 30
_EXTRA_WEIGHT = 400

# Cumulative revenue share cutoffs for classes A and B.
_CLASS_A_SHARE = 0.80
_CLASS_B_SHARE = 0.95

CUBE_DIMENSIONS = ("category", "warehouse_id", "year")
CUBE_MEASURES = (
    "demand",
    "revenue",
    "holding_cost",
    "stockout_cost",
    "units_sold",
    "stockout",
)


def compute_headline_kpis(report: DataFrame) -> DataFrame:
    """Return one row of totals and average rates. Averages are not weighted by product volume."""
    return report.agg(
        F.count("*").alias("total_products"),
        sum_or_zero("total_revenue").alias("total_revenue"),
        sum_or_zero("total_supply_cost").alias("total_supply_cost"),
        *(F.avg(name).alias(f"avg_{name}") for name in _HEADLINE_RATES),
    )


def summarise_categories(report: DataFrame) -> DataFrame:
    """Aggregate revenue, service metrics and supply cost by category, excluding null categories."""
    by_category = report.filter(F.isnotnull("category")).groupBy("category")
    return by_category.agg(
        F.count("*").alias("n_products"),
        round_half_even(F.sum("total_revenue")).alias("revenue"),
        round_half_even(F.avg("fill_rate_pct")).alias("fill_rate_pct"),
        round_half_even(F.avg("stockout_rate_pct")).alias("stockout_rate_pct"),
        round_half_even(F.sum("total_supply_cost")).alias("supply_cost"),
        round_half_even(F.sum("total_revenue"), 0).alias("revenue_whole"),
    )


def score_products(report: DataFrame) -> DataFrame:
    """Build the product scorecard: key metrics rounded for display, with KPI bands."""
    metrics = (
        round_half_even(F.col(source)).alias(target)
        for target, source in _SCORECARD_METRICS.items()
    )
    return add_kpi_bands(report.select("product_id", "category", *metrics))


def add_kpi_bands(products: DataFrame) -> DataFrame:
    """Add bands for fill rate, stockout rate and margin. Mid-range margins get a null band."""
    fill_rate = F.col("fill_rate_pct")
    stockout_rate = F.col("stockout_rate_pct")
    margin = F.col("gross_margin_pct")
    return products.withColumns(
        {
            "fill_band": _assign_band(
                good=fill_rate >= 95, bad=fill_rate < 85
            ).otherwise("warn"),
            "stockout_band": _assign_band(
                good=stockout_rate <= 5, bad=stockout_rate > 15
            ).otherwise("warn"),
            "margin_band": _assign_band(good=margin >= 60, bad=margin < 30),
        }
    )


def score_models(metrics: DataFrame) -> DataFrame:
    """Add a title, description and R-squared band to each row of parsed model metrics."""

    def capitalise(word: Column) -> Column:
        return F.concat(
            F.upper(F.left(word, F.lit(1))), F.lower(F.substr(word, F.lit(2)))
        )

    descriptions = F.map_from_arrays(
        F.lit(list(MODEL_DESCRIPTIONS)), F.lit(list(MODEL_DESCRIPTIONS.values()))
    )
    return metrics.select(
        "run_id",
        "model",
        F.array_join(F.transform(F.split("model", "[_ ]"), capitalise), " ").alias(
            "model_title"
        ),
        "mae",
        "rmse",
        "mape",
        "r2",
        F.coalesce(F.try_element_at(descriptions, "model"), F.lit("")).alias(
            "description"
        ),
        F.when(F.col("r2") > _GOOD_R2, "good").otherwise("warn").alias("r2_band"),
    )


def score_suppliers(facts: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Compare each supplier's stated reliability with its observed delivery metrics, if any."""
    measures = ("late_delivery", "lead_time_actual", "defect_rate", "shipping_cost")
    deliveries = deduplicate_observations(facts, "supplier_id", "product_id", *measures)
    delivery_stats = deliveries.groupBy("supplier_id").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("product_id").alias("n_products"),
        (100 * (1 - F.avg("late_delivery"))).alias("on_time_pct"),
        F.avg("lead_time_actual").alias("avg_lead_time"),
        F.stddev_samp("lead_time_actual").alias("std_lead_time"),
        F.avg("defect_rate").alias("avg_defect_rate"),
        F.sum("shipping_cost").alias("total_shipping_cost"),
    )
    return (
        suppliers.select("supplier_id", "reliability_score")
        .join(delivery_stats, "supplier_id", "left")
        .fillna(0, ["n_rows", "n_products", "total_shipping_cost"])
        .withColumn(
            "reliability_gap", F.col("on_time_pct") / 100 - F.col("reliability_score")
        )
    )


def get_top_products_by_eoq(report: DataFrame, n: int = 15) -> DataFrame:
    """Return the top ``n`` products by economic order quantity."""
    return _get_top_products(report, n, "eoq")


def get_top_products_by_supply_cost(report: DataFrame, n: int = 12) -> DataFrame:
    """Return the top ``n`` products by supply cost, with their holding and stockout costs."""
    cost_components = ("total_holding_cost", "total_stockout_cost")
    return _get_top_products(report, n, "total_supply_cost", *cost_components)


def add_revenue_weights(report: DataFrame) -> DataFrame:
    """Return service metrics with a weight scaled by revenue relative to the maximum."""
    output_columns = (
        "product_id",
        "stockout_rate_pct",
        "fill_rate_pct",
        "inventory_turnover",
    )
    products = materialize(report.select(*output_columns, "total_revenue"))
    revenue_ratio = F.try_divide(
        "total_revenue", products.agg(F.max("total_revenue")).scalar()
    )
    weight = revenue_ratio * _EXTRA_WEIGHT + _BASE_WEIGHT
    return products.select(*output_columns, weight.alias("revenue_weight"))


def classify_by_revenue(report: DataFrame) -> DataFrame:
    """Rank products with positive revenue and assign ABC classes.

    A product's class depends on the cumulative revenue share of the products ranked above it.
    """
    revenue = F.col("total_revenue")
    products_with_revenue = materialize(
        report.filter(revenue > 0).select(
            "product_id", revenue, (-revenue).alias("descending")
        )
    )
    ranked_df = (
        OrderedRows.by(products_with_revenue, ["descending", "product_id"])
        .with_running_totals({"rank": F.lit(1), "revenue_so_far": revenue})
        .rows.withColumn(
            "all_revenue", products_with_revenue.agg(F.sum(revenue)).scalar()
        )
    )
    preceding_share = (F.col("revenue_so_far") - revenue) / F.col("all_revenue")
    return ranked_df.select(
        "product_id",
        "rank",
        revenue,
        (revenue / F.col("all_revenue")).alias("revenue_share"),
        (F.col("revenue_so_far") / F.col("all_revenue")).alias("cumulative_share"),
        F.when(preceding_share < _CLASS_A_SHARE, "A")
        .when(preceding_share < _CLASS_B_SHARE, "B")
        .otherwise("C")
        .alias("abc_class"),
    )


def build_service_cube(cleaned_facts: DataFrame) -> DataFrame:
    """Aggregate demand, revenue, cost and service metrics for all ``CUBE_DIMENSIONS`` subsets."""
    # A cube replicates each input row per grouping set, so pre-aggregate to the finest grain first.
    preaggregated_df = cleaned_facts.groupBy(*CUBE_DIMENSIONS).agg(
        F.count("*").alias("n_rows"),
        *(sum_or_zero(name).alias(name) for name in CUBE_MEASURES),
    )
    grouping_label = F.concat_ws(
        ",", *(F.when(F.grouping(name) == 0, name) for name in CUBE_DIMENSIONS)
    )
    subtotals = preaggregated_df.cube(*CUBE_DIMENSIONS).agg(
        F.when(grouping_label == "", "total")
        .otherwise(grouping_label)
        .alias("grouped_by"),
        F.sum("n_rows").alias("n_rows"),
        F.sum("demand").alias("total_demand"),
        F.sum("revenue").alias("total_revenue"),
        (F.sum("holding_cost") + F.sum("stockout_cost")).alias("total_supply_cost"),
        F.try_divide(100 * F.sum("units_sold"), F.sum("demand")).alias("fill_rate_pct"),
        (100 * F.sum("stockout") / F.sum("n_rows")).alias("stockout_rate_pct"),
    )
    return subtotals.select("grouped_by", *subtotals.drop("grouped_by").columns)


def _assign_band(good: Column, bad: Column) -> Column:
    return F.when(good, "good").when(bad, "bad")


def _get_top_products(
    report: DataFrame, n: int, metric: str, *extra_columns: str
) -> DataFrame:
    candidates = report.filter(F.isnotnull(metric)).select(
        "product_id", metric, *extra_columns
    )
    top_products = get_top_n_rows(candidates, [-F.col(metric), "product_id"], n)
    return top_products.select(
        "product_id", (F.col("position") + 1).alias("rank"), metric, *extra_columns
    )
