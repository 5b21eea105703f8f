"""Statistical and time-series studies that read the published fact table and write CSV results.

The two fact-grain tables, ``build_fact_table`` and ``ols_diagnostics``, are gzipped.
"""

import logging

from pyspark.sql import DataFrame, SparkSession

from shelfcast.plans.facts import build_fact_table
from shelfcast.plans.publishing import publish_statistics, publish_weekly_study
from shelfcast.sources.small_tables import create_small_dataframe
from shelfcast.sources.storage import resolve_output_folder

log = logging.getLogger(__name__)


def statistics_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the statistical study, write its tables and return a single-row summary."""
    folder = resolve_output_folder(spark, output_dir)
    facts = build_fact_table(spark, data_dir, folder, compress=True)
    return publish_statistics(facts, folder)["statistics_summary"]


def time_series_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the weekly study of total demand, write its tables and return both models' accuracy."""
    folder = resolve_output_folder(spark, output_dir)
    facts = build_fact_table(spark, data_dir, folder, compress=True)
    return publish_weekly_study(facts, folder)["model_accuracy"]


def analysis_suite_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run both studies on the same fact table, continuing on failure, and return their statuses.

    ``rows_written`` is the row count of a study's main output tables, read back from storage.
    """
    studies = {
        "statistics_run": (
            publish_statistics,
            ["descriptive_stats", "ols_coefficients", "tukey_hsd"],
        ),
        "time_series_run": (publish_weekly_study, ["stl_decompose", "model_accuracy"]),
    }
    folder = resolve_output_folder(spark, output_dir)
    facts, outcomes = None, []
    for position, (job, (publish_study, main_tables)) in enumerate(
        studies.items(), start=1
    ):
        try:
            if facts is None:
                facts = build_fact_table(spark, data_dir, folder, compress=True)
            outputs = publish_study(facts, folder)
            outcome = ("ok", sum(outputs[name].count() for name in main_tables), None)
        except Exception as error:
            log.exception("%s failed", job)
            outcome = ("failed", None, str(error) or type(error).__name__)
        outcomes.append((job, position, *outcome))
    schema = (
        "job string, position int, status string, rows_written bigint, error string"
    )
    return create_small_dataframe(spark, outcomes, schema)
