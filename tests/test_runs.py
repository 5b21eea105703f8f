"""Test multi-job pipelines and the CLI."""

import json
from pathlib import Path

import numpy as np
import pytest

from shelfcast import cli
from shelfcast.catalog import JOBS
from shelfcast.plans import forecasting, publishing, studies
from shelfcast.sources.csv_files import read_csv
from tests.support import collect_by_key, observation, write_tables


def list_written_tables(output_dir):
    return {marker.parent.name for marker in output_dir.glob("*/_SUCCESS")}


def test_time_series_run_metrics_match_written_forecasts(spark, small_dir, tmp_path):
    accuracy = collect_by_key(
        studies.time_series_run(spark, small_dir, str(tmp_path)), "model", "split"
    )
    total_df = (
        forecasting.weekly_series(spark, small_dir)
        .where("level = 'total'")
        .orderBy("week")
    )
    demand = total_df.toPandas()["total_demand"].to_numpy()
    train, test = demand[:168], demand[168:]

    comparison_df = forecasting.compare_models(spark, small_dir).where(
        "level = 'total'"
    )
    for key, row in collect_by_key(comparison_df, "model", "split").items():
        assert row[2:] == pytest.approx(tuple(accuracy[key]))

    for model in ("ARIMA", "ETS"):
        path = f"{tmp_path}/{model.lower()}_forecast"
        forecast = (
            spark.read.csv(path, header=True, inferSchema=True)
            .orderBy("step")
            .toPandas()
        )
        train_metrics = accuracy[model, "train"]
        test_metrics = accuracy[model, "test"]
        assert (train_metrics.n_weeks, test_metrics.n_weeks, len(forecast)) == (
            168,
            42,
            68,
        )
        assert test_metrics.mae == pytest.approx(
            np.abs(test - forecast["mean"][:42]).mean()
        )
        assert test_metrics.naive_mae == pytest.approx(
            np.abs(train[52:] - train[:-52]).mean()
        )
        assert test_metrics.mase == pytest.approx(
            test_metrics.mae / test_metrics.naive_mae
        )
        assert (
            train_metrics.rmse < train.std()
            and train_metrics.theils_u is None
            and test_metrics.theils_u > 0
        )
    assert list_written_tables(tmp_path) >= {
        "stl_decompose",
        "adf_test",
        "chosen_models",
        "loess_trend",
    }


def test_analysis_suite_continues_after_job_failure(spark, tmp_path, monkeypatch):
    def raise_disk_full(facts):
        raise OSError("disk full")

    monkeypatch.setattr(publishing, "fit_log_demand", raise_disk_full)
    rows = [observation(week, 7 * week, demand=week % 5) for week in range(110)]
    path_args = [
        "--input",
        write_tables(tmp_path, observations=rows),
        "--output",
        str(tmp_path),
    ]
    assert cli.main(["analysis_suite_run", *path_args]) == 1
    status_df = spark.read.parquet(f"{tmp_path}/results/analysis_suite_run").orderBy(
        "position"
    )
    assert list(map(tuple, status_df.collect())) == [
        ("statistics_run", 1, "failed", None, "disk full"),
        ("time_series_run", 2, "ok", 110 + 4, None),
    ]


def test_cli_help_and_docs_cover_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    docs_text = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(
        encoding="utf-8"
    )
    for name, job in JOBS.items():
        assert job.__doc__.splitlines()[0] in help_text
        assert f"### {name}\n" in docs_text or f"- `{name}`" in docs_text
