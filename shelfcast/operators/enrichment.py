"""Build the fact table from daily observations. Every step also supports streaming observations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions import inventory
from shelfcast.functions.dates import calendar_features
from shelfcast.sources.schemas import FACTS

PRODUCT_ATTRIBUTES = (
    "category",
    "unit_cost",
    "lead_time_days",
    "reorder_point",
    "safety_stock",
)


def build_facts(
    observations: DataFrame, products: DataFrame, suppliers: DataFrame
) -> DataFrame:
    """Build one fact row per observation with a known product and supplier, without cleaning."""
    joined = join_suppliers(join_products(observations, products), suppliers)
    return with_derived_columns(joined).select(*FACTS.names)


def join_products(observations: DataFrame, products: DataFrame) -> DataFrame:
    """Join product category, cost and inventory settings, dropping rows with unknown products."""
    return observations.join(
        products.select("product_id", *PRODUCT_ATTRIBUTES), "product_id"
    )


def join_suppliers(observations: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Join the supplier reliability score, dropping rows with null or unknown suppliers."""
    return observations.join(
        suppliers.select("supplier_id", "reliability_score"), "supplier_id"
    )


def with_derived_columns(joined: DataFrame) -> DataFrame:
    """Add the row-level sales, cost, late delivery and calendar columns."""
    return (
        joined.transform(with_fulfilment)
        .transform(with_costs)
        .transform(with_late_delivery)
        .withColumns(calendar_features("date"))
    )


def with_fulfilment(rows: DataFrame) -> DataFrame:
    """Add ``units_sold`` and the 0/1 flag ``stockout``."""
    demand = F.col("demand")
    stock = F.col("inventory_level")
    return rows.withColumns(
        {
            "units_sold": inventory.units_sold(demand, stock),
            "stockout": inventory.is_stockout(demand, stock).cast("int"),
        }
    )


def with_costs(rows: DataFrame) -> DataFrame:
    """Add daily revenue (valued at unit cost), stockout cost and holding cost."""
    units_sold = F.col("units_sold")
    unit_cost = F.col("unit_cost")
    return rows.withColumns(
        {
            "revenue": units_sold * unit_cost,
            "stockout_cost": inventory.stockout_cost(
                F.col("demand") - units_sold, unit_cost
            ),
            "holding_cost": inventory.holding_cost(F.col("inventory_level"), unit_cost),
        }
    )


def with_late_delivery(rows: DataFrame) -> DataFrame:
    """Flag deliveries whose actual lead time strictly exceeds the planned lead time."""
    is_late = F.col("lead_time_actual") > F.col("lead_time_days")
    return rows.withColumn("late_delivery", is_late.cast("int"))
