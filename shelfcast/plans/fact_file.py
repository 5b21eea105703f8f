"""Analysis of a prebuilt CSV fact table, without requiring IDs or master data."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.inventory import DEFAULT_POLICY, InventoryPolicy
from shelfcast.operators.cleaning import clean
from shelfcast.operators.dedup import earliest_of_equal_rows
from shelfcast.operators.ml import anomalies
from shelfcast.operators.ml.anomalies import ANOMALY_FEATURES, CONTAMINATION
from shelfcast.operators.ml.demand_models import DEFAULT_MODELS, ModelSettings
from shelfcast.operators.ordered import OrderedRows
from shelfcast.operators.periods import totals_by_week
from shelfcast.operators.policy import build_product_report
from shelfcast.operators.selection import get_numeric_columns, with_file_position
from shelfcast.operators.stats.describe import describe_facts
from shelfcast.operators.stats.regression import fit_log_demand
from shelfcast.plans.publishing import (
    publish_models,
    publish_statistics,
    publish_weekly_study,
)
from shelfcast.session import (
    default_settings,
    tune_partitions_for_input,
    run_concurrently,
    enable_skew_join_optimization,
)
from shelfcast.sources.csv_files import publish_tables, read_fact_csv_verbatim
from shelfcast.sources.schemas import FACT_ORDER
from shelfcast.sources.storage import (
    get_size_in_bytes,
    exists,
    resolve_output_folder,
    releasing_scratch,
)

# Key columns of the four main result tables.
_RESULT_KEYS = {
    "optimization_report": ["product_id"],
    "descriptive_stats": ["variable", "stat"],
    "ols_coefficients": ["term"],
    "weekly_rollup": ["week"],
}

# Whole-stage codegen over all 28 columns generates methods too large for the JVM to JIT-compile.
# Above that limit, it is faster to fall back to running the operators separately.
_CODEGEN_SETTINGS = {"spark.sql.codegen.hugeMethodLimit": "8000"}

# Approximate size ratio of facts in CSV to the corresponding observations in Parquet.
_CSV_SIZE_FACTOR = 10


def fact_file_analysis(
    spark: SparkSession,
    path: str,
    output_dir: str | None = None,
    features: Sequence[str] = ANOMALY_FEATURES,
    contamination: float = CONTAMINATION,
    policy: InventoryPolicy = DEFAULT_POLICY,
    models_and_studies: bool = False,
    settings: ModelSettings = DEFAULT_MODELS,
) -> DataFrame:
    """Build the inventory report, statistics, weekly totals and anomalies from a fact CSV.

    All 28 columns are used as is; none is recomputed. Statistics and weekly totals include every
    row. The report and anomaly detection use deduplicated, cleaned rows, keeping the first
    occurrence of each duplicate. A row's position in the file serves as its ``obs_id``.

    Writes the four main result tables, ``flagged_facts`` and ``anomaly_counts`` as CSV. Returns the
    main tables' numeric values in long format: ``result``, ``item``, ``figure`` and ``value``.

    Args:
        spark: The Spark session.
        path: A CSV file with a header, or a directory of such files read in filename order.
            Every row must have a product and a date.
        output_dir: The output directory. Existing results are overwritten.
        features: The fact columns used for anomaly detection.
        contamination: The fraction of rows to flag as anomalies.
        policy: The inventory policy parameters.
        models_and_studies: Also train and save the demand models, and write the two full analyses
            to the ``statistics`` and ``time_series`` subdirectories.
        settings: The demand models to train.
    """
    folder = resolve_output_folder(spark, output_dir)
    enable_skew_join_optimization(spark)
    if exists(spark, path):
        tune_partitions_for_input(
            spark, get_size_in_bytes(spark, path) // _CSV_SIZE_FACTOR
        )

    def analyze_raw_facts() -> dict[str, DataFrame]:
        tasks = {
            "descriptive_stats": lambda: describe_facts(facts, is_stored=True),
            "ols_coefficients": lambda: fit_log_demand(facts).coefficients(),
            "weekly_rollup": lambda: totals_by_week(facts),
        }
        published = publish_tables(run_concurrently(spark, tasks), folder)
        if models_and_studies:
            publish_statistics(facts, f"{folder}/statistics")
            publish_weekly_study(facts, f"{folder}/time_series")
        return published

    def analyze_cleaned_facts() -> dict[str, DataFrame]:
        cleaned = clean(OrderedRows.merged(facts, FACT_ORDER, earliest_of_equal_rows))
        flagged = anomalies.flag_anomalies(
            cleaned.rows, features, contamination, cleaned.approx_rows
        )
        tables = {
            "optimization_report": build_product_report(
                cleaned.rows, policy, attributes_vary=True
            ),
            "flagged_facts": flagged,
            "anomaly_counts": anomalies.count_anomalies(flagged),
        }
        published = publish_tables(tables, folder)
        if models_and_studies:
            publish_models(cleaned, folder, settings)
        return published

    with releasing_scratch(spark), default_settings(spark, _CODEGEN_SETTINGS):
        facts = with_file_position(read_fact_csv_verbatim(spark, path), "obs_id")
        outputs = run_concurrently(
            spark, {"all": analyze_raw_facts, "cleaned": analyze_cleaned_facts}
        )
    results = outputs["all"] | outputs["cleaned"]
    unpivoted = (
        _unpivot_numeric_columns(name, results[name], key)
        for name, key in _RESULT_KEYS.items()
    )
    return reduce(DataFrame.unionByName, unpivoted)


def _unpivot_numeric_columns(name: str, df: DataFrame, key: Sequence[str]) -> DataFrame:
    numeric_columns = get_numeric_columns(df)
    return df.select(
        F.lit(name).alias("result"),
        F.concat_ws(".", *(F.col(column).cast("string") for column in key)).alias(
            "item"
        ),
        *(F.col(column).cast("double") for column in numeric_columns),
    ).unpivot(["result", "item"], numeric_columns, "figure", "value")
