"""Schema definitions for the input tables and the fact table."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
TEXT = StringType()
TIMESTAMP = TimestampType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Schema of the warehouse CSV export. Each row reports on one product, warehouse and day.
DAILY_REPORT = _build_schema(
    date=DATE,
    product_id=TEXT,
    supplier_id=TEXT,
    warehouse_id=TEXT,
    region=TEXT,
    demand=LONG,
    inventory_level=LONG,
    units_ordered=LONG,
    lead_time_actual=LONG,
    defect_rate=DOUBLE,
    shipping_cost=DOUBLE,
)

# Natural key of a daily report. A later report with the same key supersedes the earlier one.
REPORT_KEY = ("product_id", "warehouse_id", "date")

MEASURES = (
    "demand",
    "inventory_level",
    "units_ordered",
    "lead_time_actual",
    "defect_rate",
    "shipping_cost",
)

INPUT_TABLES = {
    "observations": StructType(
        [
            StructField("obs_id", LONG),
            *DAILY_REPORT,
            StructField("received_at", TIMESTAMP),
        ]
    ),
    "products": _build_schema(
        product_id=TEXT,
        product_name=TEXT,
        category=TEXT,
        unit_cost=DOUBLE,
        lead_time_days=LONG,
        reorder_point=LONG,
        safety_stock=LONG,
    ),
    "suppliers": _build_schema(
        supplier_id=TEXT,
        supplier_name=TEXT,
        reliability_score=DOUBLE,
        avg_delivery_days=LONG,
        region=TEXT,
    ),
    "feed_lines": _build_schema(line_id=LONG, file_name=TEXT, line=TEXT),
    "outside_predictions": _build_schema(
        prediction_id=LONG, obs_id=LONG, model=TEXT, prediction=DOUBLE
    ),
    "weekly_plans": _build_schema(
        plan_id=LONG,
        product_id=TEXT,
        model=TEXT,
        week=DATE,
        planned=DOUBLE,
        lo80=DOUBLE,
        hi80=DOUBLE,
        lo95=DOUBLE,
        hi95=DOUBLE,
    ),
    "metric_files": _build_schema(run_id=LONG, written_at=TIMESTAMP, body=TEXT),
}

FACTS = _build_schema(
    obs_id=LONG,
    date=DATE,
    product_id=TEXT,
    supplier_id=TEXT,
    warehouse_id=TEXT,
    region=TEXT,
    demand=LONG,
    inventory_level=LONG,
    units_sold=LONG,
    units_ordered=LONG,
    lead_time_actual=LONG,
    defect_rate=DOUBLE,
    shipping_cost=DOUBLE,
    stockout=INT,
    category=TEXT,
    unit_cost=DOUBLE,
    lead_time_days=LONG,
    reorder_point=LONG,
    safety_stock=LONG,
    reliability_score=DOUBLE,
    revenue=DOUBLE,
    stockout_cost=DOUBLE,
    holding_cost=DOUBLE,
    day_of_week=INT,
    month=INT,
    quarter=INT,
    year=INT,
    is_weekend=INT,
    late_delivery=INT,
)

# Sort keys for forward fill, lag features and the train/test split.
FACT_ORDER = ("product_id", "date", "obs_id")
