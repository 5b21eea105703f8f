"""Streaming jobs. Each processes all available input and returns its stored table.

The jobs do not use watermarks to drop rows: reports can arrive years late, and results must not
depend on arrival order, micro-batch boundaries or restarts.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.inventory import DEFAULT_POLICY, InventoryPolicy
from shelfcast.operators.dedup import latest_stock
from shelfcast.operators.enrichment import PRODUCT_ATTRIBUTES, build_facts
from shelfcast.operators.lookups import broadcast_if_small
from shelfcast.operators.ml.anomalies import ANOMALY_FEATURES, AlertModel
from shelfcast.sources.schemas import DAILY_REPORT, FACTS
from shelfcast.sources.storage import materialize
from shelfcast.sources.stored_table import BatchLog, ChangeLog
from shelfcast.streaming import updates
from shelfcast.streaming.runtime import (
    StreamRun,
    append_idempotently,
    deduplicate_batch,
)


def stream_fact_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Enrich observations as they arrive, and append each exactly once to ``facts``."""
    run = StreamRun(spark, data_dir, output_dir)
    products = broadcast_if_small(
        run.table("products").select("product_id", *PRODUCT_ATTRIBUTES)
    )
    suppliers = broadcast_if_small(
        run.table("suppliers").select("supplier_id", "reliability_score")
    )
    table = BatchLog(spark, run.path("facts"), FACTS)

    def write_batch(batch_name: str, batch_df: DataFrame) -> None:
        new_observations = deduplicate_batch(batch_df, "obs_id", table.read())
        table.write(batch_name, build_facts(new_observations, products, suppliers))

    run.take_in(
        run.stream("observations").select("obs_id", *DAILY_REPORT.names),
        table,
        write_batch,
    )
    return table.read()


def stream_weekly_demand(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain ``weekly_demand`` per warehouse, routing closed-week rows to ``late_observations``."""
    run = StreamRun(spark, data_dir, output_dir)
    late_observations = run.stream("observations").filter(updates.is_too_late())
    run.append(
        run.without_copies(late_observations, "obs_id", "seen_late"),
        "late_observations",
    )
    totals = updates.compute_weekly_totals(
        _read_new_observations(
            run, "warehouse_id", "date", "received_at", "demand", "inventory_level"
        )
    )
    table = ChangeLog(
        spark, run.path("weekly_demand"), totals.schema, ["warehouse_id", "week"]
    )
    run.for_each_batch(totals, table, table.upsert, "update")
    run.finish()
    return table.read()


def stream_latest_stock(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain ``current_stock`` per product and warehouse, with a reorder flag."""
    run = StreamRun(spark, data_dir, output_dir)
    products = run.table("products")
    key_columns = ["product_id", "warehouse_id"]
    stock = latest_stock(run.stream("observations"))
    schema = updates.with_reorder_flag(stock, products).schema
    table = ChangeLog(spark, run.path("current_stock"), schema, key_columns)

    def write_batch(batch_name: str, batch_df: DataFrame) -> None:
        # Join outside the streaming query so adaptive execution can handle skew from hot products.
        table.upsert(batch_name, updates.with_reorder_flag(batch_df, products))

    run.for_each_batch(stock, table, write_batch, "update")
    run.finish()
    return table.read()


def stream_inventory_policy(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: InventoryPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Maintain each product's demand statistics and the derived ``inventory_policy``."""
    run = StreamRun(spark, data_dir, output_dir)
    demands = _read_new_observations(run, "product_id", "demand")
    policies = updates.compute_running_policy(demands, run.table("products"), policy)
    table = ChangeLog(
        spark, run.path("inventory_policy"), policies.schema, ["product_id"]
    )
    run.for_each_batch(policies, table, table.upsert, "update")
    run.finish()
    return table.read()


def stream_rolling_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain ``rolling_features`` for each product's latest row, ready for scoring.

    The table also stores the 30 rows the features are computed from. The job has no other state.
    """
    run = StreamRun(spark, data_dir, output_dir)
    schema = updates.compute_latest_features(
        updates.select_demand_rows(run.table("observations"))
    ).schema
    table = ChangeLog(spark, run.path("rolling_features"), schema, ["product_id"])
    run.for_each_batch(
        updates.select_demand_rows(run.stream("observations")),
        table,
        lambda batch_name, batch_df: table.merge(
            batch_name, batch_df, updates.refresh_features
        ),
    )
    run.finish()
    return table.read().drop("recent")


def stream_prediction_errors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join predictions to actual demand, in either arrival order, and maintain ``daily_errors``.

    Both sides are buffered in stored tables. A pair is counted in the batch that completes it.
    """
    run = StreamRun(spark, data_dir, output_dir)
    predictions = run.stream("outside_predictions")
    predictions = predictions.select("prediction_id", "obs_id", "model", "prediction")
    observations = run.stream("observations").select("obs_id", "date", "demand")
    prediction_log = BatchLog(spark, run.path("seen_predictions"), predictions.schema)
    observation_log = BatchLog(
        spark, run.path("seen_observations"), observations.schema
    )
    schema = updates.aggregate_daily_errors(
        updates.compute_prediction_errors(predictions, observations)
    ).schema
    table = ChangeLog(spark, run.path("daily_errors"), schema, ["model", "date"])

    def write_batch(batch_name: str, batch_df: DataFrame) -> None:
        append_idempotently(
            prediction_log,
            batch_name,
            batch_df.filter(F.isnotnull("is_prediction")),
            "prediction_id",
        )
        append_idempotently(
            observation_log,
            batch_name,
            batch_df.filter(F.isnull("is_prediction")),
            "obs_id",
        )
        errors = updates.compute_prediction_errors(
            prediction_log.rows_of([batch_name]), observation_log.read()
        ).union(
            updates.compute_prediction_errors(
                prediction_log.rows_of(table.batches()),
                observation_log.rows_of([batch_name]),
            )
        )
        table.merge(
            batch_name,
            materialize(updates.aggregate_daily_errors(errors)),
            updates.pool_errors,
        )

    tagged_predictions = predictions.withColumn("is_prediction", F.lit(True))
    run.take_in(
        tagged_predictions.unionByName(observations, allowMissingColumns=True),
        table,
        write_batch,
    )
    return table.read()


def stream_anomaly_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score each observation with the saved ``alert_model`` and append to ``scored_observations``.

    The first run fits the model on the available observations. Later runs never refit it.
    """
    run = StreamRun(spark, data_dir, output_dir)
    model_path = run.path("alert_model")
    if AlertModel.load(spark, model_path) is None:
        AlertModel.fit(run.table("observations")).save(spark, model_path)
    scored = (
        AlertModel.load(spark, model_path)
        .transform(_read_new_observations(run, "product_id", "date", *ANOMALY_FEATURES))
        .select(
            "obs_id", "product_id", "date", "isolation_score", "threshold", "is_anomaly"
        )
    )
    run.append(scored, "scored_observations")
    run.finish()
    return spark.read.schema(scored.schema).parquet(run.path("scored_observations"))


def _read_new_observations(run: StreamRun, *columns: str) -> DataFrame:
    observations = run.stream("observations").select("obs_id", *columns)
    return run.without_copies(observations, "obs_id", "seen_observations")
