"""Column and row selection: sorting, top-N, train/test splits and sampling."""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from shelfcast.operators.ordered import OrderedRows
from shelfcast.sources.storage import materialize

TEST_FRACTION = Fraction(1, 5)
SEED = 42


def get_numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the numeric columns."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def with_sort_position(
    df: DataFrame,
    order_by: Sequence[str],
    output_column: str = "position",
    is_stored: bool = False,
) -> DataFrame:
    """Add 0-based row numbers by ``order_by`` ascending, nulls last. Ties get consecutive numbers.

    An arbitrary ID breaks ties so that even heavily duplicated rows can be split into blocks. It is
    materialized first because a recomputed task could assign different IDs. Materialization is
    skipped if ``is_stored`` indicates that ``df`` is cheap to rescan and there are few ties.
    """
    null_flags = {f"_no_{column}": F.isnull(column) for column in order_by}
    sort_keys = [
        *(key for column in order_by for key in (f"_no_{column}", column)),
        "_id",
    ]
    if is_stored:
        ordered = OrderedRows.by(df.withColumns(null_flags), sort_keys[:-1])
        if not ordered.has_many_copies:
            return ordered.with_counted_position(output_column).rows.select(
                *df.columns, output_column
            )
    df_with_id = materialize(df.withColumn("_id", F.monotonically_increasing_id()))
    numbered = OrderedRows.by(
        df_with_id.withColumns(null_flags), sort_keys
    ).with_position(output_column)
    return numbered.rows.select(*df.columns, output_column)


def with_file_position(scan_df: DataFrame, output_column: str) -> DataFrame:
    """Materialize an unshuffled file scan and add 0-based row numbers by file path and offset.

    Each task numbers the rows within the splits it reads, so only the splits need sorting.
    """
    split_keys = {
        "_file": F.col("_metadata.file_path"),
        "_start": F.col("_metadata.file_block_start"),
    }
    materialized_df = materialize(
        scan_df.withColumns(split_keys | {"_serial": F.monotonically_increasing_id()})
    )
    split_stats = materialized_df.groupBy(*split_keys).agg(
        F.count("*").alias("size"), F.max("_serial").alias("last")
    )
    split_ends = OrderedRows.by(
        materialize(split_stats), list(split_keys)
    ).with_running_totals({"end": "size"})
    offsets = split_ends.rows.select(
        *split_keys, (F.col("end") - 1 - F.col("last")).alias("_shift")
    )
    position = F.col("_serial") + F.col("_shift")
    return materialized_df.join(materialize(offsets), list(split_keys)).select(
        position.alias(output_column), *scan_df.columns
    )


def get_top_n_rows(
    df: DataFrame, order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows by ``order_by`` ascending, with a 0-based ``position``.

    Each task emits only its local top ``n`` rows, which avoids a full sort.
    """
    keyed_row = F.struct(
        F.struct(*order_by).alias("key"), F.struct(*df.columns).alias("row")
    )
    return (
        df.orderBy(*order_by)
        .limit(n)
        .agg(F.sort_array(F.collect_list(keyed_row)).alias("in_order"))
        .select(F.posexplode("in_order.row").alias("position", "row"))
        .select("row.*", "position")
    )


def assign_split_label(
    position: Column, n_rows: Column | int, test_fraction: Fraction = TEST_FRACTION
) -> Column:
    """Label 0-based positions: ``test`` for the last ``test_fraction`` (rounded up), else ``train``."""
    train_fraction = 1 - test_fraction
    is_train = (
        position + 1
    ) * train_fraction.denominator <= n_rows * train_fraction.numerator
    return F.when(is_train, "train").otherwise("test")


def split_in_order(
    ordered: OrderedRows, test_fraction: Fraction = TEST_FRACTION
) -> DataFrame:
    """Add ``position`` and ``split`` columns, assigning the last rows to the test set."""
    numbered_df = ordered.with_position("position").rows
    split_label = assign_split_label(
        F.col("position"), numbered_df.count(), test_fraction
    )
    return numbered_df.withColumn("split", split_label)


def sample_exact_size(
    df: DataFrame,
    id_column: str,
    size: int,
    seed: int = SEED,
    approx_rows: int | None = None,
) -> DataFrame:
    """Uniformly sample ``size`` distinct IDs, or all of them if there are fewer.

    Rows sharing an ID must be exact duplicates. The IDs with the lowest hashes are selected, so the
    sample is independent of row order and file layout. Only rows within a hash threshold are
    shuffled, and the threshold is raised until enough IDs qualify. ``approx_rows`` avoids a row
    count; it affects only the initial threshold, never the sample.
    """
    id_hash = F.xxhash64(F.lit(seed), id_column)
    fraction = min(1.0, (1.5 * size + 100) / max(approx_rows or df.count(), 1))
    while True:
        threshold = math.floor(Fraction(fraction) * (2**64 - 1)) - 2**63
        candidates = materialize(df.filter(id_hash <= threshold).distinct())
        if fraction == 1.0 or candidates.count() >= size:
            return candidates.orderBy(id_hash, id_column).limit(size)
        fraction = min(1.0, 4 * fraction)
