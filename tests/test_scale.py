"""Test the query plan properties that let jobs scale to large, skewed tables."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from shelfcast import session
from shelfcast.catalog import JOBS
from shelfcast.operators.dedup import earliest_of_equal_rows
from shelfcast.operators.ordered import OrderedRows
from shelfcast.operators.selection import with_sort_position
from shelfcast.plans.inputs import (
    load_cleaned_facts,
    load_facts,
    load_observations,
)
from shelfcast.session import default_settings
from tests.support import collect_column, observation, product, write_tables


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def stored_plans(monkeypatch):
    """Capture the physical plans of intermediate tables written to Parquet during a test."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def record_plan_and_write(writer, *args, **kwargs):
        plans.append(get_executed_plan(writer._df))
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    return plans


def test_cleaning_shuffles_facts_once_and_splits_hot_key(spark, tmp_path, stored_plans):
    product_ids = ["staple" if i % 2 else f"P{i % 400}" for i in range(30_000)]
    rows = [
        observation(i, product_id=product_id)
        for i, product_id in enumerate(product_ids)
    ]
    data_dir = write_tables(
        tmp_path, observations=rows, products=map(product, set(product_ids))
    )
    cleaned_df = load_cleaned_facts(spark, data_dir).rows

    assert len(re.findall(r"\bExchange ", stored_plans[0])) == 1
    filled_df = spark.read.schema("obs_id bigint").parquet(*cleaned_df.inputFiles())
    rows_per_task_df = filled_df.groupBy(F.input_file_name()).agg(
        F.count("obs_id").alias("n")
    )
    assert rows_per_task_df.agg(F.max("n")).first()[0] < len(rows) / 5


def test_joins_split_hot_key_when_dimensions_cannot_be_broadcast(spark, tmp_path):
    data_dir = write_tables(tmp_path, observations=[observation(0)])
    seed_df = spark.createDataFrame(
        spark.read.parquet(f"{data_dir}/observations.parquet").toArrow()
    )
    skewed_df = seed_df.withColumn(
        "obs_id", F.explode(F.sequence(F.lit(1).cast("long"), F.lit(40_000)))
    )
    skewed_df.repartition(8).write.parquet(
        f"{data_dir}/observations.parquet", "overwrite"
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.files.minPartitionNum": "8",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    }
    with default_settings(spark, skew_join_conf):
        facts = (
            load_facts(spark, data_dir)
            .withColumn("task", F.spark_partition_id())
            .toArrow()
        )
    assert facts.num_rows == 40_000
    assert facts["task"].to_pandas().value_counts().max() <= 10_000


def test_block_boundaries_appear_once_in_query_plan(spark):
    ordered = OrderedRows.by(spark.range(7_000_000, 7_001_000), ["id"])
    assert len(ordered.cuts) > 16
    assert get_executed_plan(ordered.labelled).count(str(ordered.cuts[0]["id"])) == 1


@pytest.mark.parametrize("n_days, n_shuffles", [(500, 1), (1, 2)])
def test_deduplication_reuses_sort_shuffle_unless_skewed(spark, n_days, n_shuffles):
    df = spark.range(1500).selectExpr(
        "'A' AS name", f"id % {n_days} AS day", "id AS obs_id"
    )
    df = df.withColumn("demand", F.nullif(F.col("obs_id") % 1000, F.lit(7)))
    deduped = OrderedRows.merged(df, ["name", "day", "obs_id"], earliest_of_equal_rows)
    partitioned_df = (
        deduped.labelled
        if deduped.is_partitioned
        else deduped._partition(deduped.labelled)
    )
    assert (
        len(re.findall(r"\bExchange ", get_executed_plan(partitioned_df))) == n_shuffles
    )
    ordered_ids = collect_column(
        deduped.with_position("position").rows, "obs_id", ["position"]
    )
    assert ordered_ids == sorted(
        range(1000), key=lambda obs_id: (obs_id % n_days, obs_id)
    )


def test_partition_count_scales_with_input_size_unless_configured(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(session, "SCAN_BYTES_PER_TASK", 900)
    data_dir = write_tables(tmp_path, observations=map(observation, range(500)))
    default_session = spark.newSession()
    tuned_session = spark.newSession()
    assert load_observations(default_session, data_dir).rdd.getNumPartitions() > 4
    n_bytes = (tmp_path / "observations.parquet").stat().st_size
    assert session.get_shuffle_partition_count(default_session) >= n_bytes / 300

    partition_conf_key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    tuned_session.conf.set(partition_conf_key, "3")
    tuned_session.conf.set("spark.sql.files.maxPartitionBytes", "1g")
    assert load_observations(tuned_session, data_dir).rdd.getNumPartitions() == 1
    assert tuned_session.conf.get(partition_conf_key) == "3"


@pytest.mark.parametrize("n_values", [1, 990])
def test_ranking_rematerializes_stored_rows_only_when_ties_cause_skew(
    spark, stored_plans, n_values
):
    df = spark.range(1000).selectExpr(f"if(id = 5, NULL, id * 7 % {n_values}) AS x")
    ranked_df = with_sort_position(df, ["x"], is_stored=True)
    assert collect_column(ranked_df, "position", ["position"]) == list(range(1000))
    assert collect_column(ranked_df, "x", ["position"]) == collect_column(
        df, "x", ["x"]
    )
    assert bool(stored_plans) == (n_values == 1)
