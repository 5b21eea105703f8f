"""Test incremental batch upserts into stored tables, including restarts between batches."""

import pytest
from shelfcast.plans import ingest
from shelfcast.sources import stored_table
from shelfcast.sources.small_tables import create_small_dataframe
from shelfcast.sources.stored_table import ChangeLog, StoredTable
from tests.support import (
    collect_column,
    day,
    instant,
    observation,
    write_tables,
)


@pytest.fixture
def rows(spark):
    return lambda *pairs: create_small_dataframe(
        spark, [(day(offset), x) for offset, x in pairs], "date date, x int"
    )


@pytest.fixture
def table(spark, tmp_path, rows):
    stored = StoredTable(
        spark, str(tmp_path), rows().schema, ["date"], by_month_of="date"
    )
    stored.upsert("first", rows((0, 1), (1, 2), (40, 3)))
    return StoredTable(
        spark, stored.path, stored.schema, stored.key, stored.by_month_of
    )


def test_upsert_rewrites_only_affected_partitions(table, rows):
    table.upsert("second", rows((1, None), (70, 4)))
    assert collect_column(table.read(), "x", ["date"]) == [1, None, 3, 4]
    assert table.months_of("second") == {"2021-01", "2021-03"}
    assert table.superseded() == [f"{table.path}/000000000-first/part=2021-01"]


def test_upsert_deletes_superseded_partitions_only_from_current_run(
    table, rows, tmp_path
):
    table.upsert("second", rows((0, 5)))
    table.upsert("third", rows((0, 6)))
    batch_dirs = sorted(
        partition_dir.parent.name for partition_dir in tmp_path.glob("*/part=2021-01")
    )
    assert batch_dirs == ["000000000-first", "000000002-third"]
    assert table.superseded() == [f"{table.path}/000000000-first/part=2021-01"]


def test_change_log_stores_only_changes_between_snapshots(
    spark, rows, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored_table, "BATCHES_PER_SNAPSHOT", 3)
    log = ChangeLog(spark, str(tmp_path), rows().schema, ["date"])
    steps = [
        (rows((0, 1), (1, 2), (40, 3)), [1, 2, 3], 3),
        (rows((1, None)), [1, None, 3], 4),
        (rows(), [1, None, 3], 4),
        (rows((0, 9)), [9, None, 3], 3),
        (rows((70, 4)), [9, None, 3, 4], 4),
    ]
    for batch_id, (changes_df, expected, n_stored) in enumerate(steps):
        log.upsert(f"batch-{batch_id}", changes_df)
        reopened = ChangeLog(spark, log.path, log.schema, log.key)
        assert collect_column(reopened.read(), "x", ["date"]) == expected
        assert (
            spark.read.parquet(*map(str, tmp_path.rglob("*.parquet"))).count()
            == n_stored
        )


def test_upsert_skips_already_committed_batch(table, rows):
    table.upsert("first", rows((0, 99)))
    assert (table.batches(), collect_column(table.read(), "x", ["date"])) == (
        ["first"],
        [1, 2, 3],
    )


def test_uncommitted_batch_is_ignored(table, rows, tmp_path):
    table.upsert("second", rows((0, 99), (100, 99)))
    (tmp_path / "000000001-second" / "_SUCCESS").unlink()
    table = StoredTable(
        table.spark, table.path, table.schema, table.key, table.by_month_of
    )
    assert collect_column(table.read(), "x", ["date"]) == [1, 2, 3]

    table.upsert("second", rows((0, 7)))
    assert collect_column(table.read(), "x", ["date"]) == [7, 2, 3]


def test_late_correction_recomputes_only_affected_month(spark, tmp_path):
    rows = [observation(1, 0), observation(2, 40), observation(3, 400)]
    output_dir = tmp_path / "out"
    ingest.incremental_monthly_totals(
        spark, write_tables(tmp_path, observations=rows), str(output_dir)
    )

    rows.append(observation(0, 0, demand=25, received_at=instant(420)))
    totals_df = ingest.incremental_monthly_totals(
        spark, write_tables(tmp_path, observations=rows), str(output_dir)
    )
    assert collect_column(totals_df, "total_demand", ["month_end"]) == [25, 10, 10]
    assert len(list(output_dir.glob("monthly_totals/*/part=2021-02"))) == 1
