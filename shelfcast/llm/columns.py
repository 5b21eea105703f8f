"""DataFrame and Column helpers shared by the operators. Nothing here runs Python on executors."""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def temp_column_name() -> str:
    """Return a unique temporary column name that won't collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``.

    Spark would otherwise re-evaluate it for every array element in a lambda that references it.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def expand_struct(
    df: DataFrame, struct: Column, field_names: Sequence[str]
) -> DataFrame:
    """Append the fields of ``struct``, listed in ``field_names``, replacing same-named columns.

    The struct is expanded with a generator so that a downstream filter does not recompute it.
    """
    temp_col = temp_column_name()
    struct_df = df.withColumn(temp_col, struct).drop(*field_names)
    return struct_df.select("*", F.inline(F.array(temp_col))).drop(temp_col)


def bounded_sample(df: DataFrame, key: Column | str, limit: int) -> DataFrame:
    """Sample at most ``limit`` rows by a hash of ``key``, independent of partitioning.

    Rows are pre-filtered to about ``2 * limit`` before the final single-task sort and limit.
    """
    key_hash = F.shiftrightunsigned(F.xxhash64(key), 1)
    fraction = 2 * limit / max(df.count(), 1)
    return df.filter(key_hash <= fraction * 2.0**63).orderBy(key_hash).limit(limit)
