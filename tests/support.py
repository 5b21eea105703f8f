"""Helpers for building small input tables and for comparing results."""

import datetime
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from itertools import count
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from shelfcast.sources.schemas import INPUT_TABLES
from shelfcast.sources.small_tables import create_small_dataframe
from shelfcast.sources.stored_table import BatchLog

SUNDAY = datetime.date(2021, 1, 3)


def day(offset: int) -> datetime.date:
    """Return the date ``offset`` days after the first Sunday of 2021."""
    return SUNDAY + datetime.timedelta(int(offset))


def instant(offset: float) -> datetime.datetime:
    """Return the timestamp ``offset`` days after 00:00 UTC on the first Sunday of 2021."""
    return datetime.datetime(2021, 1, 3, tzinfo=datetime.UTC) + datetime.timedelta(
        offset
    )


def observation(obs_id: int, offset: int = 0, **values: object) -> dict:
    """Build a default observation row dated ``day(offset)`` and received the next day."""
    return {
        "obs_id": obs_id,
        "date": day(offset),
        "product_id": "A",
        "supplier_id": "S",
        "warehouse_id": "W",
        "region": "North",
        "demand": 10,
        "inventory_level": 100,
        "units_ordered": 0,
        "lead_time_actual": 5,
        "defect_rate": 0.01,
        "shipping_cost": 20.0,
        "received_at": instant(offset + 1),
        **values,
    }


def product(product_id: str = "A", **values: object) -> dict:
    """Build a product row, overriding the defaults with ``values``."""
    return {
        "product_id": product_id,
        "product_name": "Thing",
        "category": "Tools",
        "unit_cost": 8.0,
        "lead_time_days": 4,
        "reorder_point": 50,
        "safety_stock": 10,
        **values,
    }


def supplier(supplier_id: str = "S", **values: object) -> dict:
    """Build a supplier row, overriding the defaults with ``values``."""
    return {"supplier_id": supplier_id, "reliability_score": 0.9, **values}


def write_rows(path: Path, table_name: str, rows: Iterable[Mapping]) -> None:
    """Write ``rows`` as one Parquet file with the schema of the input table ``table_name``."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(INPUT_TABLES[table_name])),
        path,
    )


def write_tables(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write all input tables, empty by default except for one product and one supplier."""
    rows_by_table = {"products": [product()], "suppliers": [supplier()], **tables}
    for name in INPUT_TABLES:
        write_rows(data_dir / f"{name}.parquet", name, rows_by_table.get(name, []))
    return str(data_dir)


def make_weekly_df(spark: SparkSession, **series: Sequence[float]) -> DataFrame:
    """Build weekly product series from the given demand, in the ``build_series`` output format."""
    rows = [
        ("product", name, day(7 * i), i + 1, round(float(value)), split)
        for name, values in series.items()
        for i, value in enumerate(values)
        for split in ["train" if i < 4 * len(values) // 5 else "test"]
    ]
    key_schema = "level string, series string, week date"
    return create_small_dataframe(
        spark, rows, f"{key_schema}, week_no int, total_demand bigint, split string"
    )


def collect_column(
    df: DataFrame, column: str, order_by: Sequence[str] = ("obs_id",)
) -> list:
    """Collect one column as a list, sorted by the ``order_by`` columns."""
    return (
        df.toArrow()
        .sort_by([(key, "ascending") for key in order_by])[column]
        .to_pylist()
    )


def collect_by_key(df: DataFrame, *key_cols: str) -> dict:
    """Collect rows into a dict keyed by ``key_cols``, asserting that the key is unique."""
    rows = df.collect()
    rows_by_key = {
        row[key_cols[0]] if len(key_cols) == 1 else tuple(row[k] for k in key_cols): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows), f"{key_cols} is not unique"
    return rows_by_key


@contextmanager
def task_totals(spark: SparkSession) -> Iterator[dict[str, int]]:
    """Yield a dict of task metrics for the Spark jobs run inside the block.

    It is populated on exit with shuffle write bytes (``shuffled``) and output bytes (``written``).
    """
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    totals = {}
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield totals
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
    stages = [
        status_store.lastStageAttempt(stage_id)
        for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}
    ]
    totals["shuffled"] = sum(stage.shuffleWriteBytes() for stage in stages)
    totals["written"] = sum(stage.outputBytes() for stage in stages)


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping_at_write(number: int) -> Iterator[None]:
    """Raise ``SimulatedCrash`` in place of the ``number``-th write to a stored table."""
    write_counter = count(1)
    original_write = BatchLog.write

    def write_or_crash(*args: object) -> None:
        if next(write_counter) == number:
            raise SimulatedCrash
        original_write(*args)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(BatchLog, "write", write_or_crash)
        yield


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    for name in INPUT_TABLES:
        path = Path(data_dir, f"{name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(name)
    return connection


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point error.

    Floating-point error can round a value exactly between two cents in either direction, so a
    column of rounded amounts may differ by one cent in a few rows.
    """
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    float_cols = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_cols = [name for name in actual.column_names if name not in float_cols]
    sort_keys = [(name, "ascending") for name in exact_cols + float_cols]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)

    for name in exact_cols:
        assert actual[name].equals(expected[name]), f"{name} differs"
    for name in float_cols:
        assert (
            actual[name].is_null().equals(expected[name].is_null())
        ), f"nulls of {name} differ"
        actual_values, expected_values = (
            table[name].drop_null().to_numpy() for table in (actual, expected)
        )
        is_mismatch = ~np.isclose(actual_values, expected_values, rtol=1e-9, atol=1e-7)
        is_rounded = np.array_equal(
            expected_values, expected_values.round(2)
        ) and np.array_equal(actual_values, actual_values.round(2))
        if is_rounded and is_mismatch.sum() <= 1 + len(actual_values) // 100:
            is_mismatch &= ~np.isclose(np.abs(actual_values - expected_values), 0.01)
        assert (
            not is_mismatch.any()
        ), f"{name}: {actual_values[is_mismatch][:5]} != {expected_values[is_mismatch][:5]}"
