"""Broadcast hints for lookup tables, based on their measured size."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.session import is_local

MAX_BROADCAST_BYTES = 256 << 20
_MAX_HEAP_FRACTION = 1 / 16

# Estimated hash table overhead per row and field, excluding string data.
_BYTES_PER_ROW = 64
_BYTES_PER_FIELD = 8


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Mark a table of numeric and string columns for broadcast if it easily fits every JVM heap.

    Spark's own threshold is low because it estimates sizes from compressed files. Above it, the
    other side of the join is shuffled regardless of size. This scans ``lookup`` once to measure it.
    No hint is added if the table is too large or the session has broadcasts disabled.
    """
    overhead = F.lit(_BYTES_PER_ROW + _BYTES_PER_FIELD * len(lookup.columns)).cast(
        "bigint"
    )
    string_sizes = [
        F.zeroifnull(F.octet_length(name))
        for name, dtype in lookup.dtypes
        if dtype == "string"
    ]
    (n_bytes,) = lookup.agg(F.zeroifnull(F.sum(sum(string_sizes, overhead)))).first()
    return (
        F.broadcast(lookup)
        if n_bytes < _get_broadcast_limit(lookup.sparkSession)
        else lookup
    )


def _get_broadcast_limit(spark: SparkSession) -> float:
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return 0
    conf = spark._jsc.getConf()
    memory_keys = ["spark.driver.memory"] + (
        [] if is_local(spark) else ["spark.executor.memory"]
    )
    min_heap_bytes = min(conf.getSizeAsMb(key, "1g") for key in memory_keys) << 20
    return min(MAX_BROADCAST_BYTES, min_heap_bytes * _MAX_HEAP_FRACTION)
