"""Weekly demand series, in long format and as one array per series.

A series has one value per calendar week regardless of how many fact rows it aggregates.
Partitioning by series is therefore free of skew, and each series holds only a few hundred values.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfcast.functions.arithmetic import sum_or_zero
from shelfcast.functions.dates import week_start
from shelfcast.operators.periods import LEVEL_COLUMNS, SERIES_KEY, at_levels, fill_gaps
from shelfcast.operators.selection import assign_split_label
from shelfcast.session import get_shuffle_partition_count

ALL_LEVELS = tuple(LEVEL_COLUMNS)


def full_series_window() -> WindowSpec:
    """Return a window over all rows of a series."""
    return Window.partitionBy(*SERIES_KEY)


def repartition_by_series(df: DataFrame) -> DataFrame:
    """Repartition by series key across all shuffle partitions; a no-op if ``df`` already is.

    Series are small but compute-intensive. Spark sizes partitions by bytes, so without an explicit
    partition count it would coalesce them into a few tasks.
    """
    return df.repartition(get_shuffle_partition_count(df.sparkSession), *SERIES_KEY)


def build_series(facts: DataFrame, levels: Sequence[str] = ALL_LEVELS) -> DataFrame:
    """Build gap-filled weekly demand series at ``levels``, holding out the last 20% of each."""
    level_columns = [LEVEL_COLUMNS[level] for level in levels if LEVEL_COLUMNS[level]]
    # Track the weekdays with data as a bitmask, which rolls up without a distinct count.
    finest_grain = facts.groupBy(*level_columns, week_start("date").alias("week")).agg(
        F.sum("demand").alias("demand"),
        F.bit_or(F.expr("shiftleft(1, weekday(date))")).alias("weekdays"),
    )
    weekly = (
        at_levels(finest_grain, levels)
        .groupBy(*SERIES_KEY, "week")
        .agg(
            F.bit_count(F.bit_or("weekdays")).alias("n_dates"),
            sum_or_zero("demand").alias("total_demand"),
        )
    )
    return (
        fill_gaps(repartition_by_series(weekly), SERIES_KEY, "week", "7 days")
        .withColumn(
            "week_no", F.row_number().over(full_series_window().orderBy("week"))
        )
        .withColumn(
            "split",
            assign_split_label(
                F.col("week_no") - 1, F.count("*").over(full_series_window())
            ),
        )
        .select(*SERIES_KEY, "week", "week_no", "n_dates", "total_demand", "split")
    )


def collect_series_arrays(weekly: DataFrame) -> DataFrame:
    """Return one row per series: ``first_week``, ``n_weeks``, ``n_train`` and a ``demand`` array."""
    sorted_weeks = F.sort_array(F.collect_list(F.struct("week", "total_demand")))
    grouped = repartition_by_series(weekly).groupBy(*SERIES_KEY)
    return grouped.agg(
        F.min("week").alias("first_week"),
        F.count("*").cast("int").alias("n_weeks"),
        F.count_if(F.col("split") == "train").cast("int").alias("n_train"),
        sorted_weeks["total_demand"].alias("demand"),
    )


def explode_to_weeks(series_arrays: DataFrame, *columns: str) -> DataFrame:
    """Explode array ``columns`` that start at ``first_week`` into one row per series and week."""
    exploded = F.posexplode(F.arrays_zip(*columns)).alias("offset", "values")
    return series_arrays.select(*SERIES_KEY, "first_week", exploded).select(
        *SERIES_KEY, week_at(F.col("offset")).alias("week"), "values.*"
    )


def week_at(offset: Column) -> Column:
    """Return the week that is ``offset`` weeks after a series' ``first_week``."""
    return F.date_add("first_week", 7 * offset)


def fit_per_series(
    series_arrays: DataFrame, fit: Callable[[np.ndarray], tuple], result_ddl: str
) -> DataFrame:
    """Apply ``fit`` to each ``demand`` array and append the columns declared in ``result_ddl``."""
    return fit_per_batch(
        series_arrays, lambda batch: [fit(demand) for demand in batch], result_ddl
    )


def fit_per_batch(
    series_arrays: DataFrame,
    fit: Callable[[list[np.ndarray]], list[tuple]],
    result_ddl: str,
) -> DataFrame:
    """Like ``fit_per_series``, but ``fit`` receives all series in an Arrow batch at once."""
    result_schema = StructType.fromDDL(result_ddl)
    result_columns = result_schema.names

    def fit_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            fits = fit([demand.astype(float) for demand in batch["demand"]])
            yield batch.join(
                pd.DataFrame(fits, columns=result_columns, index=batch.index)
            )

    return series_arrays.mapInPandas(
        fit_batches, StructType([*series_arrays.schema, *result_schema])
    )
