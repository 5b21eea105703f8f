"""Spark session creation and shared job configuration."""

import math
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Dimension tables grow with the fact table, so joins have no broadcast hint: Spark chooses between
# broadcast and shuffle by size. Without this setting, it would not split a high-volume product's
# skewed partition when the join is followed by an aggregation by product.
_FORCE_SKEW_JOIN_KEY = "spark.sql.adaptive.forceOptimizeSkewedJoin"

_MAX_CONCURRENT_ACTIONS = 12

# In a sort or hash table, numeric rows take at least ten times their Parquet size. With Spark's
# default partition sizes, per-task memory could therefore reach gigabytes on large inputs.
SCAN_BYTES_PER_TASK = 24 << 20
_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_SHELFCAST_INITIAL_PARTITIONS_KEY = "shelfcast.initialPartitionNum"


def create_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """A session for the jobs. Cluster size and ``spark.checkpoint.dir`` come from spark-submit."""
    builder = SparkSession.builder.appName("shelfcast").config(
        map={
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.session.timeZone": "UTC",
            # Applies only when Python starts the JVM. The default heap cannot fit a random forest.
            "spark.driver.memory": "8g",
            # The jobs build wide expressions and reuse them across passes.
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.sql.codegen.cache.maxEntries": "1000",
            # No job adds artifacts, and a per-session class loader slows down plan compilation.
            "spark.sql.artifact.isolation.enabled": "false",
            **(settings or {}),
        }
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    if is_local(spark):
        set_conf_if_unset(
            spark, "spark.sql.shuffle.partitions", str(get_core_count(spark))
        )
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def set_conf_if_unset(spark: SparkSession, key: str, value: str) -> None:
    """Set a config value unless it is already set explicitly in the session."""
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, value)


def enable_skew_join_optimization(spark: SparkSession) -> None:
    """Force adaptive skew join optimization unless it is already configured."""
    set_conf_if_unset(spark, _FORCE_SKEW_JOIN_KEY, "true")


def tune_partitions_for_input(spark: SparkSession, n_bytes: int) -> None:
    """Scale the partition count to bound task size on large inputs, keeping user overrides."""
    if n_bytes <= SCAN_BYTES_PER_TASK:
        return
    bytes_per_partition = SCAN_BYTES_PER_TASK // 3
    size_settings = {
        "spark.sql.files.maxPartitionBytes": SCAN_BYTES_PER_TASK,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": bytes_per_partition,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": SCAN_BYTES_PER_TASK,
    }
    for key, size in size_settings.items():
        set_conf_if_unset(spark, key, str(size))

    has_user_override = spark.conf.get(_INITIAL_PARTITIONS_KEY, None) != spark.conf.get(
        _SHELFCAST_INITIAL_PARTITIONS_KEY, None
    )
    n_partitions = math.ceil(n_bytes / bytes_per_partition)
    if n_partitions > get_shuffle_partition_count(spark) and not has_user_override:
        for key in (_INITIAL_PARTITIONS_KEY, _SHELFCAST_INITIAL_PARTITIONS_KEY):
            spark.conf.set(key, str(n_partitions))


def get_core_count(spark: SparkSession) -> int:
    """Return the cluster's task concurrency, as given by Spark's default parallelism."""
    return spark.sparkContext.defaultParallelism


def get_shuffle_partition_count(spark: SparkSession) -> int:
    """Return the number of partitions for a large shuffle."""
    initial_partitions = int(spark.conf.get(_INITIAL_PARTITIONS_KEY, None) or 0)
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        initial_partitions,
        get_core_count(spark),
    )


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set in the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def run_concurrently[K, V](
    spark: SparkSession, actions: Mapping[K, Callable[[], V]]
) -> dict[K, V]:
    """Run independent Spark actions concurrently to use otherwise idle cores."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(action))
            for name, action in actions.items()
        }
        return {name: future.result() for name, future in futures.items()}
