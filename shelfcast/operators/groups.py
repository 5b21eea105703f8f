"""Add group-level aggregates to each row, scaling to large or skewed groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from shelfcast.sources.storage import materialize


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Compute ``aggregate.over(Window.partitionBy(keys))`` without sending a group to one task.

    The aggregates are materialized before they are joined back. Spark then broadcasts them if
    their files are small, and otherwise runs a plain shuffle join, where it can split skewed keys.
    ``df`` is read twice, and its ``keys`` columns must not be null.
    """
    per_group = df.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return df.join(materialize(per_group), list(keys)).select(*df.columns, *aggregates)
