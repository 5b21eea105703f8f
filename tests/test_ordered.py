"""Test block-wise window functions against their single-partition equivalents."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shelfcast.operators.ordered import OrderedRows
from shelfcast.sources.small_tables import create_small_dataframe
from tests.support import assert_same_rows, day

ORDER = ["group", "date", "id"]
PARAMETRIZE_PARTITION_KEYS = pytest.mark.parametrize(
    "within", [[], ["group"], ["group", "date"]]
)


@pytest.fixture(scope="module")
def rows(spark):
    """Skewed data with two hot group keys (one null), a hot date, and a mostly null column."""
    rng = random.Random(1)
    values = [
        (
            rng.choices(["hot", None, "", 'q"\\', "é", f"g{i}"], [8, 5, 1, 1, 1, 4])[0],
            rng.choices([day(3), None, day(rng.randint(-9, 9))], [5, 1, 5])[0],
            2**62 - i,
            rng.randint(1, 9),
            rng.choice([None, rng.random()]),
            rng.choices([None, i], [60, 1])[0],
        )
        for i in range(600)
    ]
    schema = (
        "group string, date date, id bigint, amount bigint, patchy double, rare bigint"
    )
    return create_small_dataframe(spark, values, schema)


def reference_window(partition_keys):
    return Window.partitionBy(*partition_keys).orderBy(*ORDER)


@PARAMETRIZE_PARTITION_KEYS
def test_positions_and_running_totals(rows, within):
    actual = OrderedRows.by(rows, ORDER).with_position("at", within)
    actual = actual.with_running_totals({"total": "amount"}, within)
    expected_df = rows.select(
        "*",
        (F.row_number().over(reference_window(within)) - 1).cast("bigint").alias("at"),
        F.sum("amount").over(reference_window(within)).alias("total"),
    )
    assert_same_rows(actual.rows.toArrow(), expected_df.toArrow())


@PARAMETRIZE_PARTITION_KEYS
def test_forward_fill_propagates_across_blocks(rows, within):
    actual = OrderedRows.by(rows, ORDER).forward_fill(["patchy", "rare"], within)
    expected_df = rows.withColumns(
        {
            name: F.last(name, ignorenulls=True).over(reference_window(within))
            for name in ("patchy", "rare")
        }
    )
    assert_same_rows(actual.rows.toArrow(), expected_df.toArrow())


@PARAMETRIZE_PARTITION_KEYS
def test_trailing_windows_span_multiple_blocks(rows, within):
    def build_columns(window):
        return {
            "recent": F.sum("amount").over(window.rowsBetween(-20, 0)),
            "earlier": F.lag("amount", 20).over(window),
        }

    actual = OrderedRows.by(rows, ORDER).with_trailing(
        build_columns, ["amount"], 20, within
    )
    assert_same_rows(
        actual.rows.toArrow(),
        rows.withColumns(build_columns(reference_window(within))).toArrow(),
    )


@pytest.mark.parametrize("copies", [2, 500])
def test_deduplication_handles_low_and_high_duplicate_counts(rows, copies):
    repeat_count = F.when(F.col("id") == 2**62, copies).otherwise(1)
    duplicated_df = rows.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), repeat_count))
    ).drop("copy")
    assert_same_rows(
        OrderedRows.by(duplicated_df, ORDER, drop_copies=True).rows.toArrow(),
        rows.toArrow(),
    )


def test_result_is_independent_of_block_boundaries(rows):
    biased_sample_df = rows.filter(F.col("group") == "é")
    balanced_df = OrderedRows.by(rows, ORDER).with_position("at").rows
    skewed_df = (
        OrderedRows.by(rows, ORDER, spread_like=biased_sample_df)
        .with_position("at")
        .rows
    )
    assert_same_rows(skewed_df.toArrow(), balanced_df.toArrow())


def test_hot_key_on_single_date_is_split_across_blocks(spark):
    group_col = F.when(F.col("id") % 2 == 0, "staple").otherwise(
        (F.col("id") % 999).cast("string")
    )
    df = spark.range(60_000).select(
        group_col.alias("group"), F.lit(day(0)).alias("date"), "id"
    )
    block_counts_df = OrderedRows.by(df, ORDER).labelled.groupBy("_block").count()
    sizes = [row["count"] for row in block_counts_df.collect()]
    assert len(sizes) > 30 and max(sizes) < 1.5 * 60_000 / len(sizes)


def test_partition_keys_must_be_prefix_of_sort_keys(rows):
    with pytest.raises(ValueError, match="leading columns"):
        OrderedRows.by(rows, ORDER).with_position("at", within=["date"])
