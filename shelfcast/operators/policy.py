"""Per-product report: order quantity, safety stock, reorder point, service and cost metrics."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions import inventory
from shelfcast.functions.arithmetic import round_half_even, sum_or_zero
from shelfcast.functions.inventory import DEFAULT_POLICY, InventoryPolicy
from shelfcast.operators.enrichment import PRODUCT_ATTRIBUTES

# Fact table columns required to build the report.
REPORT_INPUT_COLUMNS = (
    *PRODUCT_ATTRIBUTES,
    "demand",
    "inventory_level",
    "units_sold",
    "stockout",
    "reliability_score",
    "revenue",
    "stockout_cost",
    "holding_cost",
    "late_delivery",
)

# Maps each service level (percent) to its standard normal quantile.
SERVICE_FACTORS = {90: 1.282, 95: 1.645, 99: 2.326}

_REORDER_TOLERANCE = 1e-6


def build_product_report(
    cleaned_facts: DataFrame,
    policy: InventoryPolicy = DEFAULT_POLICY,
    attributes_vary: bool = False,
) -> DataFrame:
    """Build one row per product with its recommended inventory policy and current KPIs."""
    return (
        roll_up_products(cleaned_facts, attributes_vary)
        .transform(with_stock_policy, policy)
        .transform(with_service_figures)
        .transform(with_cost_figures)
    )


def roll_up_products(
    cleaned_facts: DataFrame, attributes_vary: bool = False
) -> DataFrame:
    """Aggregate daily facts into per-product attributes, totals and averages.

    In facts built from master data, category and other attributes are constant per product.
    Otherwise, set ``attributes_vary`` to use the earliest non-null value of each attribute.
    """

    def first_non_null(name: str) -> Column:
        sort_key = F.struct("date", "obs_id") if attributes_vary else F.col("date")
        return F.min_by(name, F.when(F.isnotnull(name), sort_key))

    # Grouping by category instead of aggregating it keeps strings out of the aggregation buffer,
    # so Spark can use a hash aggregate instead of a sort aggregate.
    group_keys = ["product_id"] if attributes_vary else ["product_id", "category"]
    category_aggs = (
        [first_non_null("category").alias("category")] if attributes_vary else []
    )
    return cleaned_facts.groupBy(*group_keys).agg(
        *category_aggs,
        first_non_null("unit_cost").alias("unit_cost"),
        first_non_null("lead_time_days").alias("lead_time_days"),
        first_non_null("reorder_point").alias("reorder_point_orig"),
        first_non_null("safety_stock").alias("safety_stock_orig"),
        sum_or_zero("demand").alias("total_demand"),
        F.avg("demand").alias("avg_daily_demand"),
        F.stddev_samp("demand").alias("std_daily_demand"),
        sum_or_zero("units_sold").alias("total_units_sold"),
        sum_or_zero("revenue").alias("total_revenue"),
        sum_or_zero("stockout_cost").alias("total_stockout_cost"),
        sum_or_zero("holding_cost").alias("total_holding_cost"),
        F.avg("inventory_level").alias("avg_inventory"),
        sum_or_zero("stockout").alias("stockout_days"),
        F.count("*").alias("total_days"),
        F.avg("reliability_score").alias("avg_reliability"),
        sum_or_zero("late_delivery").alias("late_deliveries"),
    )


def with_stock_policy(
    products: DataFrame, policy: InventoryPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Add EOQ, safety stock and reorder point from demand statistics, unit cost and lead time."""
    daily_demand = F.col("avg_daily_demand")
    lead_time = F.col("lead_time_days")
    annual_demand = daily_demand * inventory.DAYS_PER_YEAR
    holding_cost = F.col("unit_cost") * policy.holding_rate
    safety_stock = inventory.safety_stock(
        F.col("std_daily_demand"), lead_time, policy.service_factor
    )
    return products.withColumns(
        {
            "annual_demand": annual_demand,
            "holding_cost_pu": holding_cost,
            "eoq": inventory.economic_order_quantity(
                annual_demand, policy.order_cost, holding_cost
            ),
            "opt_safety_stock": safety_stock,
            "opt_reorder_point": inventory.reorder_point(
                daily_demand, lead_time, safety_stock
            ),
        }
    )


def with_service_figures(products: DataFrame) -> DataFrame:
    """Add fill, stockout and on-time delivery rates, and inventory turnover for the full period."""
    units_sold = F.col("total_units_sold")
    total_days = F.col("total_days")
    avg_inventory = F.col("avg_inventory")
    metrics = {
        "fill_rate_pct": F.try_divide(units_sold, "total_demand") * 100,
        "stockout_rate_pct": F.col("stockout_days") / total_days * 100,
        "inventory_turnover": units_sold
        / F.when(avg_inventory == 0, 1).otherwise(avg_inventory),
        "on_time_delivery_pct": (1 - F.col("late_deliveries") / total_days) * 100,
    }
    return products.withColumns(
        {name: round_half_even(value) for name, value in metrics.items()}
    )


def with_cost_figures(products: DataFrame) -> DataFrame:
    """Round revenue to cents, add supply cost, and derive gross margin from the rounded amounts."""
    revenue = round_half_even(F.col("total_revenue"))
    cost = round_half_even(F.col("total_holding_cost") + F.col("total_stockout_cost"))
    return products.withColumns(
        {
            "total_revenue": revenue,
            "total_supply_cost": cost,
            "gross_margin_pct": round_half_even(
                F.try_divide(revenue - cost, revenue) * 100
            ),
        }
    )


def sweep_service_levels(
    report: DataFrame, service_factors: Mapping[int, float] = SERVICE_FACTORS
) -> DataFrame:
    """Compare each service level's safety stock and reorder point with the current settings."""
    service_levels = F.array(
        *(
            F.struct(
                F.lit(level).alias("service_level_pct"), F.lit(factor).alias("factor")
            )
            for level, factor in service_factors.items()
        )
    )
    lead_time = F.col("lead_time_days")
    safety_stock = inventory.safety_stock(
        F.col("std_daily_demand"), lead_time, F.col("factor")
    )
    reorder_point = inventory.reorder_point(
        F.col("avg_daily_demand"), lead_time, safety_stock
    )
    safety_stock_change = safety_stock - F.col("safety_stock_orig")
    return report.select("*", F.inline(service_levels)).select(
        "product_id",
        "service_level_pct",
        safety_stock.alias("safety_stock"),
        reorder_point.alias("reorder_point"),
        safety_stock_change.alias("safety_stock_change"),
        (reorder_point - F.col("reorder_point_orig")).alias("reorder_point_change"),
        (safety_stock_change * F.col("holding_cost_pu")).alias("annual_cost_change"),
    )


def filter_due_for_reorder(stock: DataFrame, report: DataFrame) -> DataFrame:
    """Return the ``latest_stock`` rows at or below their product's computed reorder point."""
    inventory_level = F.col("inventory_level")
    reorder_point = F.col("opt_reorder_point")
    daily_demand = F.col("avg_daily_demand")
    return (
        stock.join(report, "product_id")
        .filter(inventory_level <= reorder_point + _REORDER_TOLERANCE)
        .select(
            "product_id",
            "warehouse_id",
            F.col("date").alias("as_of"),
            inventory_level,
            reorder_point,
            (reorder_point - inventory_level).alias("shortfall"),
            F.col("eoq").alias("order_quantity"),
            F.when(daily_demand > 0, inventory_level / daily_demand).alias(
                "days_of_cover"
            ),
        )
    )


def filter_overstocked(stock: DataFrame, report: DataFrame) -> DataFrame:
    """Return the ``latest_stock`` rows whose inventory exceeds the reorder point plus EOQ.

    This is the maximum stock level under the policy, so any excess only ties up capital.
    """
    max_stock = F.col("opt_reorder_point") + F.col("eoq")
    excess = F.col("inventory_level") - max_stock
    return (
        stock.join(report, "product_id")
        .filter(excess > _REORDER_TOLERANCE)
        .select(
            "product_id",
            "warehouse_id",
            F.col("date").alias("as_of"),
            "inventory_level",
            max_stock.alias("max_stock"),
            excess.alias("excess_units"),
            (excess * F.col("unit_cost")).alias("excess_value"),
            (excess * F.col("holding_cost_pu")).alias("annual_holding_cost"),
            F.try_divide(excess, "avg_daily_demand").alias("days_to_clear"),
        )
    )
