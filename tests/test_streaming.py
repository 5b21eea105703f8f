"""Test that streaming results are independent of arrival order, batch boundaries and restarts."""

import itertools

import pytest

from shelfcast.catalog import sql_definitions
from shelfcast.session import default_settings
from shelfcast.sources.small_tables import create_small_dataframe
from shelfcast.streaming import jobs
from shelfcast.streaming.runtime import deduplicate_batch
from tests.support import (
    collect_column,
    connect_duckdb,
    instant,
    observation,
    product,
    task_totals,
    write_rows,
    write_tables,
)

UPSERTING_JOBS = [
    jobs.stream_weekly_demand,
    jobs.stream_latest_stock,
    jobs.stream_inventory_policy,
    jobs.stream_rolling_features,
    jobs.stream_prediction_errors,
]


def delete_last_commit(output_dir):
    """Delete each checkpoint's latest commit to simulate a crash between batch write and commit."""
    for commits_dir in output_dir.glob("checkpoints/*/commits"):
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for path in commits_dir.glob(f"*{last_batch_id}*"):
            path.unlink()


def query_expected_table(job, data_dir):
    return (
        connect_duckdb(data_dir).sql(sql_definitions()[job.__name__]).to_arrow_table()
    )


def test_overwritten_single_input_file_is_reingested(spark, tmp_path):
    for n_rows in (10, 20):
        data_dir = write_tables(
            tmp_path / "tables", observations=map(observation, range(n_rows))
        )
        facts_df = jobs.stream_fact_table(spark, data_dir, str(tmp_path / "out"))
        assert collect_column(facts_df, "obs_id") == list(range(n_rows))


def test_late_records_for_closed_week_are_quarantined_once(spark, tmp_path):
    on_time, late = (
        observation(obs_id, received_at=instant(offset))
        for obs_id, offset in ((1, 20.9), (2, 21))
    )
    data_dir = write_tables(tmp_path / "tables", observations=[on_time, late, late])
    (week,) = jobs.stream_weekly_demand(spark, data_dir, str(tmp_path)).collect()
    assert (week.n_rows, week.n_too_late) == (1, 1)
    assert collect_column(
        spark.read.parquet(f"{tmp_path}/late_observations"), "obs_id"
    ) == [2]


def test_deduplication_avoids_state_store_and_full_row_shuffle(spark, tmp_path):
    data_dir = tmp_path / "tables"
    output_dir = tmp_path / "out"
    write_rows(data_dir / "products.parquet", "products", [product("A")])
    write_rows(data_dir / "suppliers.parquet", "suppliers", [{"supplier_id": "S"}])
    for part in range(3):
        ids = [0, 0, *range(part, 30_000, 3)]
        rows = [
            observation(n, n % 999, defect_rate=1 / (n + 1), shipping_cost=n**0.5)
            for n in ids
        ]
        write_rows(
            data_dir / "observations.parquet" / f"{part}.parquet", "observations", rows
        )
    facts_df = jobs.stream_fact_table(spark, str(data_dir), str(output_dir))
    assert collect_column(facts_df, "obs_id") == list(range(30_000))
    assert not list(output_dir.glob("checkpoints/*/state/*"))

    batch_df = spark.read.parquet(f"{data_dir}/observations.parquet")
    with task_totals(spark) as task_metrics:
        new_rows = deduplicate_batch(
            batch_df, "obs_id", facts_df.filter("obs_id BETWEEN 5 AND 9")
        ).toArrow()
    assert sorted(new_rows["obs_id"].to_pylist()) == [*range(5), *range(10, 30_000)]
    assert task_metrics["shuffled"] < 15 * 30_000


def test_stateless_join_counts_each_match_once_in_any_arrival_order(spark, tmp_path):
    data_dir = tmp_path / "tables"
    output_dir = tmp_path / "out"
    for run, (observed_ids, predicted_ids) in enumerate(
        [([1, 2], [1, 3]), ([1, 3, 4], [1, 2, 4, 5])]
    ):
        prediction = {"model": "M", "prediction": 1.0}
        rows_by_table = {
            "observations": [observation(n, demand=10**n) for n in observed_ids],
            "outside_predictions": [
                prediction | {"prediction_id": n, "obs_id": n} for n in predicted_ids
            ],
        }
        for name, rows in rows_by_table.items():
            write_rows(data_dir / f"{name}.parquet" / f"{run}.parquet", name, rows)
        (error_metrics,) = jobs.stream_prediction_errors(
            spark, str(data_dir), str(output_dir)
        ).collect()
    assert (error_metrics.n, error_metrics.me) == (4, 11_110 / 4 - 1)
    assert not list(output_dir.glob("checkpoints/*/state/*"))


@pytest.mark.parametrize("threshold", ["10m", "-1"])
def test_deduplicate_batch_is_exact_for_any_ids_and_duplicate_counts(spark, threshold):
    counts_by_id = {
        -(2**63): 2,
        -(2**63) + 1: 1,
        -65: 3,
        -64: 1,
        -1: 2,
        2**63 - 2: 1,
        2**63 - 1: 2,
    }
    for word_index, counts in enumerate(itertools.product(range(5), repeat=3)):
        counts_by_id |= {
            (word_index << 40) + bit: n
            for bit, n in zip((0, 32, 63), counts, strict=True)
        }
    existing_ids = {*list(counts_by_id)[::7], 2**63 - 1}
    rows = [
        (obs_id, str(obs_id)) for obs_id, n in counts_by_id.items() for _ in range(n)
    ]
    batch_df = create_small_dataframe(
        spark, [*rows, (None, "a"), (None, "b")], "obs_id bigint, text string"
    )
    existing_df = create_small_dataframe(
        spark, [(obs_id,) for obs_id in [*existing_ids, None]], "obs_id bigint"
    )

    with default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        actual = collect_column(
            deduplicate_batch(batch_df, "obs_id", existing_df), "text", ["text"]
        )
    new_ids = [
        str(obs_id)
        for obs_id, n in counts_by_id.items()
        if n and obs_id not in existing_ids
    ]
    assert actual == sorted([*new_ids, "a", "b"])
