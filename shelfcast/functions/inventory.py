"""Sales, cost and inventory policy formulas. Each returns null if any input is null."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfcast.functions.arithmetic import sqrt_or_null

# Cost of a lost sale, and of holding a unit for one day, as multiples of the unit cost.
STOCKOUT_PENALTY = 1.5
DAILY_HOLDING_RATE = 0.0002

DAYS_PER_YEAR = 365


@dataclass(frozen=True)
class InventoryPolicy:
    """Parameters for order quantity and safety stock calculations.

    Attributes:
        order_cost: Cost of placing one order.
        holding_rate: Annual cost of holding a unit, as a fraction of its unit cost.
        service_factor: Z-score of the service level; 1.645 corresponds to 95%.
    """

    order_cost: float = 50.0
    holding_rate: float = 0.25
    service_factor: float = 1.645


DEFAULT_POLICY = InventoryPolicy()


def units_sold(demand: Column, stock: Column) -> Column:
    """Return demand capped at the available stock."""
    return F.when(demand <= stock, demand).when(demand > stock, stock)


def is_stockout(demand: Column, stock: Column) -> Column:
    """Return whether demand exceeds the available stock."""
    return demand > stock


def stockout_cost(lost_units: Column, unit_cost: Column) -> Column:
    """Return the cost of unmet demand."""
    return lost_units * unit_cost * STOCKOUT_PENALTY


def holding_cost(stock: Column, unit_cost: Column) -> Column:
    """Return the cost of holding stock for one day."""
    return stock * unit_cost * DAILY_HOLDING_RATE


def economic_order_quantity(
    annual_demand: Column, order_cost: float, holding_cost_per_unit: Column
) -> Column:
    """Return the economic order quantity (EOQ), or null if the holding cost is not positive."""
    return F.when(
        holding_cost_per_unit > 0,
        sqrt_or_null(
            F.try_divide(2 * annual_demand * order_cost, holding_cost_per_unit)
        ),
    )


def safety_stock(
    daily_demand_stddev: Column, lead_time_days: Column, service_factor: Column | float
) -> Column:
    """Return the buffer stock needed to cover demand variability over the lead time."""
    return service_factor * daily_demand_stddev * sqrt_or_null(lead_time_days)


def reorder_point(
    daily_demand: Column, lead_time_days: Column, buffer_stock: Column
) -> Column:
    """Return the stock level that triggers an order: lead time demand plus safety stock."""
    return daily_demand * lead_time_days + buffer_stock
