"""Day-ahead demand and stockout models, trained on point-in-time features to avoid leakage."""

from collections.abc import Sequence
from functools import partial
from statistics import fmean

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions import inventory
from shelfcast.functions.arithmetic import floor_at_zero, root_mean_square
from shelfcast.operators.features import (
    PAST_DAY_FEATURES,
    calendar_day_window,
    with_day_number,
)
from shelfcast.operators.ml.forest import ForestRegressor, with_tickets
from shelfcast.operators.ml.training import Period, assembler, training_set
from shelfcast.operators.selection import SEED
from shelfcast.session import run_concurrently
from shelfcast.sources.schemas import REPORT_KEY
from shelfcast.sources.small_tables import create_small_dataframe

_N_TREES = 20

_RISK_FEATURES = (
    "demand",
    "inventory_level",
    "stock_left",
    "days_of_cover",
    "units_ordered",
    "days_since_order",
    "days_overdue",
    "recent_stockout_share",
    "day_of_week",
)


def fit_demand_model(history: DataFrame) -> PipelineModel:
    """Fit a pipeline that adds a demand ``prediction`` to ``with_past_day_features`` output.

    Demand is predicted as a ratio to each product-warehouse pair's recent baseline, so that one
    model learns weekly and yearly seasonality from both high- and low-volume products. Cold-start
    pairs, which have no recent rows, use the mean demand of cold-start rows in ``history``. The
    label is the ratio's inverse hyperbolic sine, which keeps spikes without letting them dominate
    training. The pipeline derives its own features, so their names are saved with it.
    """
    cold_start_mean = F.avg(F.when(F.isnull("mean_30d"), F.col("demand")))
    (default_baseline,) = history.agg(
        F.coalesce(cold_start_mean, F.avg("demand"))
    ).first()
    baseline_sql = (
        f"greatest(coalesce(mean_14d, mean_30d, double({default_baseline or 0})), 1)"
    )
    feature_exprs = {"day_of_week": "weekday(date)", "month": "month(date)"}
    for name in PAST_DAY_FEATURES:
        feature_exprs[f"{name}_ratio"] = f"coalesce({name} / usual, 0)"
        feature_exprs[f"{name}_missing"] = f"int({name} IS NULL)"
    featurizer = SQLTransformer(statement=f"""
            SELECT *, {", ".join(f"{expr} AS {name}" for name, expr in feature_exprs.items())}
            FROM (SELECT *, {baseline_sql} AS usual FROM __THIS__)
        """)
    if default_baseline is None:
        baseline_model = SQLTransformer(
            statement="SELECT *, usual AS prediction FROM __THIS__"
        )
        return PipelineModel([featurizer, baseline_model])

    forest = ForestRegressor(
        labelCol="multiple",
        predictionCol="expected_multiple",
        numTrees=_N_TREES,
        maxDepth=8,
        featureSubsetStrategy="0.5",
        seed=SEED,
    )
    prediction_sql = "greatest(sinh(expected_multiple) * usual, 0)"
    rescaler = SQLTransformer(
        statement=f"SELECT *, {prediction_sql} AS prediction FROM __THIS__"
    )
    label = F.asinh(F.col("demand") / F.col("usual"))
    examples = featurizer.transform(history).select(
        *REPORT_KEY, "usual", *feature_exprs, label.alias("multiple")
    )
    pipeline = Pipeline(stages=[assembler(["usual", *feature_exprs]), forest])
    model = pipeline.fit(with_tickets(examples, REPORT_KEY))
    return PipelineModel([featurizer, *model.stages, rescaler])


def cross_validate_depths(
    rows: DataFrame, period: Period, depths: tuple[int, ...] = (6, 12), n_folds: int = 3
) -> DataFrame:
    """Evaluate each forest depth with expanding-window time series cross-validation.

    ``rows`` must be materialized ``with_past_day_features`` output with no null demand.
    """
    features = _add_missing_indicators(rows, PAST_DAY_FEATURES)
    input_cols = _feature_and_indicator_names(PAST_DAY_FEATURES)
    vector_assembler = assembler(input_cols)
    day, demand = F.col("date"), F.col("demand")

    def evaluate_fold(fold: int) -> list[tuple]:
        start, end = (
            period.block_start(block, n_folds + 1) for block in (fold, fold + 1)
        )
        train_df = features.filter(day < start).select(
            *REPORT_KEY, "demand", *input_cols
        )
        validation_df = vector_assembler.transform(
            features.filter((day >= start) & (day < end))
        )
        n_train, train_mean = train_df.agg(F.count("*"), F.avg(demand)).first()
        if not n_train or validation_df.isEmpty():
            return []
        forest = ForestRegressor(
            labelCol="demand",
            numTrees=_N_TREES,
            maxDepth=max(depths, default=0),
            minInstancesPerNode=20,
            seed=SEED,
        )
        # With the same parameters and seed, truncating the deepest forest gives each shallower one.
        deepest_model = forest.fit(
            with_tickets(vector_assembler.transform(train_df), REPORT_KEY)
        )
        for depth in depths:
            validation_df = deepest_model.down_to(depth, f"at_depth_{depth}").transform(
                validation_df
            )
        predictions = [
            F.lit(train_mean),
            *(floor_at_zero(F.col(f"at_depth_{depth}")) for depth in depths),
        ]
        n_valid, baseline_rmse, *rmses = validation_df.agg(
            F.count("*"),
            *(root_mean_square(demand - prediction) for prediction in predictions),
        ).first()
        return [
            (depth, fold, n_train, n_valid, baseline_rmse, rmse)
            for depth, rmse in zip(depths, rmses, strict=True)
        ]

    jobs = {fold: partial(evaluate_fold, fold) for fold in range(1, n_folds + 1)}
    scores = [
        row
        for fold in run_concurrently(rows.sparkSession, jobs).values()
        for row in fold
    ]
    best_depth = min(
        sorted({row[0] for row in scores}),
        key=lambda depth: fmean(row[-1] for row in scores if row[0] == depth),
        default=None,
    )
    return create_small_dataframe(
        rows.sparkSession,
        [(*row, row[0] == best_depth) for row in scores],
        "max_depth int, fold int, n_train bigint, n_valid bigint, baseline_rmse double,"
        " rmse double, is_best boolean",
    )


def build_stockout_examples(reports: DataFrame) -> DataFrame:
    """Build point-in-time features and next-day stockout labels from ``get_latest_reports`` output.

    Rows are dropped if the current or next day's stockout status is unknown.
    """
    window = calendar_day_window()
    demand = F.col("demand")
    stock = F.col("inventory_level")
    stockout = inventory.is_stockout(demand, stock).cast("int")
    order_day = F.when(F.col("units_ordered") > 0, F.col("_day"))
    days_since_order = F.col("_day") - F.max(order_day).over(window)
    baseline_demand = F.greatest(
        F.avg(demand).over(window.rangeBetween(-6, 0)), F.lit(0.1)
    )
    return (
        with_day_number(reports)
        .withColumn("stockout", stockout)
        .withColumns(
            {
                "stockout_next": F.max("stockout").over(window.rangeBetween(1, 1)),
                "stock_left": stock - demand,
                "days_of_cover": (stock - demand) / baseline_demand,
                "days_since_order": days_since_order,
                "days_overdue": days_since_order - F.col("lead_time_actual"),
                "recent_stockout_share": F.avg("stockout").over(
                    window.rangeBetween(-6, 0)
                ),
                "day_of_week": F.weekday("date"),
            }
        )
        .dropna(subset=["stockout", "stockout_next"])
        .select(*REPORT_KEY, "stockout_next", *_RISK_FEATURES)
        .transform(_add_missing_indicators, _RISK_FEATURES)
    )


def with_stockout_risk(history: DataFrame, examples: DataFrame) -> DataFrame:
    """Train on ``history`` and add the next-day stockout probability ``risk`` to ``examples``."""
    (base_rate,) = history.agg(F.avg("stockout_next")).first()
    if base_rate in (None, 0, 1):
        # The training data is empty or has a single class, so predict a constant.
        return examples.withColumn(
            "risk", F.lit(0.5 if base_rate is None else base_rate)
        )

    forest = RandomForestClassifier(
        labelCol="stockout_next", numTrees=_N_TREES, maxDepth=7, seed=SEED
    )
    with training_set(history, REPORT_KEY, similar_by=["days_of_cover"]) as train_df:
        model = Pipeline(
            stages=[assembler(_feature_and_indicator_names(_RISK_FEATURES)), forest]
        ).fit(train_df)
    risk = vector_to_array(F.col("probability"))[1]
    return model.transform(examples).select(*examples.columns, risk.alias("risk"))


def _add_missing_indicators(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add a missing-value indicator for each feature and fill its nulls with 0.

    MLlib does not accept nulls, and any sentinel could also be a real value.
    """
    indicators = {f"{name}_missing": F.isnull(name).cast("int") for name in features}
    return rows.withColumns(indicators).fillna(0, list(features))


def _feature_and_indicator_names(features: Sequence[str]) -> list[str]:
    return [*features, *(f"{name}_missing" for name in features)]
