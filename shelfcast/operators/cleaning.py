"""Missing-value imputation and demand outlier clipping."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.arithmetic import clamp
from shelfcast.operators.groups import with_group_aggregates
from shelfcast.operators.ordered import OrderedRows
from shelfcast.operators.quantiles import column_quantiles
from shelfcast.sources.schemas import FACT_ORDER, MEASURES

# Nullable numeric fact columns to impute.
FILLED_COLUMNS = (
    *MEASURES,
    "units_sold",
    "stockout",
    "unit_cost",
    "lead_time_days",
    "reorder_point",
    "safety_stock",
    "reliability_score",
    "revenue",
    "stockout_cost",
    "holding_cost",
    "late_delivery",
)

OUTLIER_DEVIATIONS = 3


def sort_facts(facts: DataFrame, spread_like: DataFrame | None = None) -> OrderedRows:
    """Deduplicate observations and sort by product, date and id. See ``OrderedRows.by``."""
    return OrderedRows.by(facts, FACT_ORDER, drop_copies=True, spread_like=spread_like)


def clean(facts: OrderedRows) -> OrderedRows:
    """Impute missing values in the output of ``sort_facts`` and clip demand outliers per product.

    Sales and costs are imputed like any other numeric column and are not recomputed, so a day's
    sales may exceed its clipped demand. All fact columns except ``demand`` are optional.
    """
    return fill_missing(facts).transform(clip_outliers)


def fill_missing(facts: OrderedRows) -> OrderedRows:
    """Forward-fill numeric columns across products, and fill leading nulls with the median.

    Only nulls at the very start of the table have no preceding value, so medians are computed
    only for columns whose first value is null.
    """
    columns = [name for name in facts.rows.columns if name in FILLED_COLUMNS]

    def cast_and_flag_nulls(rows: DataFrame) -> DataFrame:
        # Track the original nulls in a bitmask, so medians can be computed from the filled rows.
        null_bits = (
            f"if({name} IS NULL, {2**bit}, 0)" for bit, name in enumerate(columns)
        )
        return rows.selectExpr(
            *(
                f"double({name}) AS {name}" if name in columns else name
                for name in rows.columns
            ),
            f"{' + '.join(null_bits)} AS missing",
        )

    filled = facts.transform(cast_and_flag_nulls).forward_fill(columns)
    first_row = filled.first()
    original_values = {
        name: F.when(F.getbit("missing", F.lit(bit)) == 0, F.col(name))
        for bit, name in enumerate(columns)
        if first_row and first_row[name] is None
    }
    medians = column_medians(
        filled.rows.withColumns(original_values), list(original_values)
    )
    return filled.transform(lambda rows: fill_nulls(rows, medians).drop("missing"))


def fill_within_products(observations: DataFrame) -> DataFrame:
    """Forward-fill each measure within its product, and count the filled values per row."""
    rows = observations.select(
        "obs_id",
        "product_id",
        "date",
        *MEASURES,
        _null_count(MEASURES).alias("n_missing"),
    )
    filled_df = sort_facts(rows).forward_fill(MEASURES, within=["product_id"]).rows
    n_filled = F.col("n_missing") - _null_count(MEASURES)
    return filled_df.withColumn("n_filled", n_filled).drop("n_missing")


def column_medians(rows: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Return the exact median of each column that has at least one non-null value."""
    return column_quantiles(rows, columns, 0.5)


def fill_nulls(rows: DataFrame, values: Mapping[str, float]) -> DataFrame:
    """Replace nulls with the given value per column. Integer columns are widened to double."""
    return rows.withColumns(
        {name: F.coalesce(name, F.lit(value)) for name, value in values.items()}
    )


def impute_medians(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace nulls with the column median, and count the imputed values per row."""
    medians = column_medians(rows, columns)
    numeric_df = rows.withColumns(
        {name: F.col(name).cast("double") for name in columns}
    )
    return fill_nulls(
        numeric_df.withColumn("n_imputed", _null_count(list(medians))), medians
    )


def with_outlier_bounds(rows: DataFrame) -> DataFrame:
    """Add each product's demand ``mean``, sample standard ``deviation`` and outlier bounds."""
    mean = F.avg("demand")
    stddev = F.stddev_samp("demand")
    return with_group_aggregates(
        rows,
        ["product_id"],
        mean=mean,
        deviation=stddev,
        lower_bound=mean - OUTLIER_DEVIATIONS * stddev,
        upper_bound=mean + OUTLIER_DEVIATIONS * stddev,
    )


def clipped_demand() -> Column:
    """Return demand clipped to the bounds added by ``with_outlier_bounds``."""
    return clamp(F.col("demand"), F.col("lower_bound"), F.col("upper_bound"))


def clip_outliers(rows: DataFrame) -> DataFrame:
    """Clip demand to its product's bounds, without iterating. Single-row products are unchanged."""
    return (
        with_outlier_bounds(rows)
        .withColumn("demand", clipped_demand())
        .select(*rows.columns)
    )


def _null_count(columns: Sequence[str]) -> Column:
    return reduce(add, (F.isnull(name).cast("int") for name in columns), F.lit(0))
