"""Simulate reorder policies against historical demand to estimate their cost.

Each product-warehouse pair is one row with an array of daily demand, at most one entry per calendar
day. Only a sale can trigger an order, so the simulation skips days without demand.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions import inventory
from shelfcast.functions.arithmetic import sum_or_zero
from shelfcast.functions.inventory import DEFAULT_POLICY, InventoryPolicy
from shelfcast.session import get_shuffle_partition_count

_PRODUCT_WAREHOUSE_KEY = ("product_id", "warehouse_id")

# Maps each policy being compared to its reorder point column in the product report.
_REORDER_POINTS = {"present": "reorder_point_orig", "computed": "opt_reorder_point"}

# Prevents floating-point error just above an integer from rounding up to the next one.
_EPSILON = 1e-6


def compare_policies(
    daily_reports: DataFrame,
    product_report: DataFrame,
    policy: InventoryPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Compare the current and computed policies for each product-warehouse pair.

    Returns lost units, order count, average stock and total cost per policy. ``daily_reports`` is
    the output of ``get_latest_reports`` and must include demand. A product is simulated only if its
    ``product_report`` row has a positive order quantity and both reorder points.
    """
    holding_cost = (
        F.col("holding_cost_pu") * F.col("end.stock_days") / inventory.DAYS_PER_YEAR
    )
    stockout_cost = inventory.stockout_cost(F.col("end.lost_units"), F.col("unit_cost"))
    return (
        _build_demand_histories(daily_reports)
        .join(_get_policy_settings(product_report), "product_id")
        .select("*", F.inline("policies"))
        .withColumn("end", _simulate_inventory())
        .select(
            *_PRODUCT_WAREHOUSE_KEY,
            "policy",
            "reorder_point",
            "order_quantity",
            "n_days",
            "total_demand",
            "end.lost_units",
            "end.n_orders",
            (F.col("end.stock_days") / F.col("n_days")).alias("avg_stock"),
            (
                policy.order_cost * F.col("end.n_orders") + holding_cost + stockout_cost
            ).alias("total_cost"),
        )
    )


def _build_demand_histories(daily_reports: DataFrame) -> DataFrame:
    """Build one row per product-warehouse pair. Missing, null or negative demand counts as zero."""
    day = F.unix_date("date")
    has_demand = F.col("demand") > 0
    demand_entry = F.when(has_demand, F.struct(day.alias("day"), "demand"))
    grouped = daily_reports.repartition(
        get_shuffle_partition_count(daily_reports.sparkSession), *_PRODUCT_WAREHOUSE_KEY
    ).groupBy(*_PRODUCT_WAREHOUSE_KEY)
    return grouped.agg(
        (F.max(day) + 1).alias("day_after"),
        (F.max(day) - F.min(day) + 1).alias("n_days"),
        sum_or_zero(F.when(has_demand, F.col("demand"))).alias("total_demand"),
        F.sort_array(F.collect_list(demand_entry)).alias("days"),
    )


def _get_policy_settings(product_report: DataFrame) -> DataFrame:
    """Return each product's costs and policy parameters, with units and days rounded up."""

    def round_up(name: str) -> Column:
        return F.ceil(F.col(name) - _EPSILON)

    policies = (
        F.struct(F.lit(name).alias("policy"), round_up(column).alias("reorder_point"))
        for name, column in _REORDER_POINTS.items()
    )
    eligible_products = product_report.filter(F.col("eoq") > _EPSILON).dropna(
        subset=list(_REORDER_POINTS.values())
    )
    return eligible_products.select(
        "product_id",
        "unit_cost",
        "holding_cost_pu",
        round_up("eoq").alias("order_quantity"),
        F.greatest(round_up("lead_time_days"), F.lit(1)).alias("lead_time"),
        F.array(*policies).alias("policies"),
    )


def _simulate_inventory() -> Column:
    """Return the final simulation state. Opening stock is the reorder point plus one order.

    ``position`` is on-hand stock plus units on order. ``stock_days`` is the sum of daily closing
    stock: each delivery or sale adjusts it by its quantity times the number of days remaining.
    """
    reorder_point = F.col("reorder_point")
    order_quantity = F.col("order_quantity")
    zero = F.lit(0).cast("bigint")

    def days_remaining(day: Column) -> Column:
        return F.greatest(F.col("day_after") - day, zero).cast("double")

    def simulate_day(state: Column, entry: Column) -> Column:
        due_day = entry["day"] + F.col("lead_time")
        open_orders = F.filter(
            state["orders"], lambda order: order["due"] > entry["day"]
        )
        on_hand = F.aggregate(
            open_orders, state["position"], lambda acc, order: acc - order["units"]
        )

        def apply_sale(units_sold: Column) -> Column:
            shortfall = reorder_point - (state["position"] - units_sold)
            needs_reorder = shortfall >= 0
            units_ordered = F.when(
                needs_reorder, shortfall - shortfall % order_quantity + order_quantity
            ).otherwise(0)
            order = _record(due=due_day, units=units_ordered)
            stock_days_delta = units_ordered * days_remaining(
                due_day
            ) - units_sold * days_remaining(entry["day"])
            return _record(
                position=state["position"] - units_sold + units_ordered,
                orders=F.when(
                    needs_reorder, F.array_append(open_orders, order)
                ).otherwise(open_orders),
                n_orders=state["n_orders"] + needs_reorder.cast("bigint"),
                lost_units=state["lost_units"] + entry["demand"] - units_sold,
                stock_days=state["stock_days"] + stock_days_delta,
            )

        return _let(F.least(on_hand, entry["demand"]), apply_sale)

    opening_stock = F.greatest(reorder_point + order_quantity, zero)
    initial_state = _record(
        position=opening_stock,
        orders=F.array().cast("array<struct<due: bigint, units: bigint>>"),
        n_orders=zero,
        lost_units=zero,
        stock_days=opening_stock.cast("double") * F.col("n_days"),
    )
    return F.aggregate("days", initial_state, simulate_day)


def _record(**fields: Column) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once.

    Inside a lambda, Spark would otherwise re-evaluate it at every reference.
    """
    return F.transform(F.array(value), func)[0]
