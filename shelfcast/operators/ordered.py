"""Window functions for ordered data whose partitions may be too large for one task.

``Window.orderBy(...)`` sends a whole table to one task, and ``Window.partitionBy("product_id")``
does the same to a skewed product key. ``OrderedRows`` instead range-partitions the rows into blocks
of similar size, evaluates each window per block, and carries each block's final state to the next.

A row's block depends only on its key and the fixed boundaries, so task retries are deterministic.
The boundaries affect load balancing, never the result. The data collected or broadcast here has a
fixed size per block, and there are at most ``MAX_BLOCKS`` blocks.
"""

from __future__ import annotations

import json
import math
import operator
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from itertools import accumulate, pairwise
from typing import Any

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from shelfcast.session import get_shuffle_partition_count
from shelfcast.sources.small_tables import create_small_dataframe
from shelfcast.sources.storage import materialize

MAX_BLOCKS = 32_768
MIN_BLOCK_ROWS = 5_000
_BLOCKS_PER_TASK = 4
_SAMPLES_PER_BLOCK = 100
_MAX_SAMPLES = 1_000_000

BLOCK = "_block"
_CARRIED = "_carried"

# A sort key as a mapping of column name to JSON value; omitted columns are null.
Boundary = dict[str, Any]


@dataclass(frozen=True)
class OrderedRows:
    """Rows in ascending order of a unique sort key, nulls first.

    Methods accept ``within``, a prefix of the sort key, to process each group separately as
    ``Window.partitionBy`` would. Methods with unbounded lookback materialize their result to shared
    storage, where it is cheap to reread. ``approx_rows`` is the number of keys the boundaries were
    sampled from, and ``has_many_copies`` indicates whether duplicate keys would fill a block.
    """

    labelled: DataFrame
    order: tuple[str, ...]
    cuts: list[Boundary]
    cut_array: Column
    approx_rows: int
    has_many_copies: bool = False
    is_partitioned: bool = False

    @classmethod
    def by(
        cls,
        df: DataFrame,
        order: Sequence[str],
        drop_copies: bool = False,
        spread_like: DataFrame | None = None,
        min_block_rows: int | None = None,
    ) -> OrderedRows:
        """Split ``df`` into blocks at boundaries sampled from its sort keys.

        Args:
            df: The DataFrame to order.
            order: The sort key columns.
            drop_copies: Deduplicate by sort key. Duplicates fall in the same block, so this only
                needs an extra shuffle if there are enough of them to overload a block.
            spread_like: A DataFrame with a key distribution similar to that of ``df``, but
                cheaper to count and sample.
            min_block_rows: Overrides ``MIN_BLOCK_ROWS``, for rows that are expensive to process.
        """
        keys_df = (df if spread_like is None else spread_like).select(*order)
        n_rows = keys_df.count()
        bounds, has_many_duplicates = _sample_boundaries(
            keys_df, n_rows, min_block_rows or MIN_BLOCK_ROWS
        )
        if drop_copies and has_many_duplicates:
            df = df.distinct()
        labelled = _with_block_numbers(df, keys_df.schema, bounds)
        bounds_array = _boundaries_to_array(bounds, keys_df.schema)
        ordered = cls(
            labelled, tuple(order), bounds, bounds_array, n_rows, has_many_duplicates
        )
        return ordered._without_copies() if drop_copies else ordered

    @classmethod
    def merged(
        cls,
        df: DataFrame,
        order: Sequence[str],
        aggregate: Callable[[DataFrame], DataFrame],
    ) -> OrderedRows:
        """Order ``aggregate(df)``, which groups by every sort key column except the last.

        Omitting that column from the boundaries keeps each group in one block, so both steps share
        one shuffle. The rows are aggregated first only if those blocks could be skewed.
        """
        keys_df = df.select(*order)
        n_rows = keys_df.count()
        bounds, _ = _sample_boundaries(keys_df, n_rows, MIN_BLOCK_ROWS)
        prefix_bounds = [
            {name: bound[name] for name in order[:-1] if name in bound}
            for bound in bounds
        ]
        is_skewed = any(
            bound == next_bound for bound, next_bound in pairwise(prefix_bounds)
        )
        df, bounds = (aggregate(df), bounds) if is_skewed else (df, prefix_bounds)
        labelled = _with_block_numbers(df, keys_df.schema, bounds)
        ordered = cls(
            labelled,
            tuple(order),
            bounds,
            _boundaries_to_array(bounds, keys_df.schema),
            n_rows,
        )
        if is_skewed:
            return ordered
        return replace(
            ordered,
            labelled=aggregate(ordered._partition(labelled)),
            is_partitioned=True,
        )

    @property
    def rows(self) -> DataFrame:
        """The rows as a plain DataFrame."""
        return self.labelled.drop(BLOCK)

    def first(self) -> Row | None:
        """Return the first row in sort order, reading only the first block unless it is empty."""
        first_block = self.labelled.filter(F.col(BLOCK) == 0).drop(BLOCK)
        return (
            first_block.orderBy(*self.order).first()
            or self.rows.orderBy(*self.order).first()
        )

    def select(self, *columns: str) -> OrderedRows:
        """Select ``columns``, which must include the sort key."""
        return self.transform(lambda df: df.select(*columns, BLOCK))

    def transform(self, step: Callable[..., DataFrame], *args: Any) -> OrderedRows:
        """Apply ``step``, which must preserve the sort key and pass through unknown columns."""
        return replace(self, labelled=step(self.labelled, *args))

    def with_position(self, name: str, within: Sequence[str] = ()) -> OrderedRows:
        """Add a zero-based row number."""
        numbered = self.with_running_totals({name: F.lit(1)}, within)
        return numbered.transform(lambda df: df.withColumn(name, F.col(name) - 1))

    def with_counted_position(self, name: str) -> OrderedRows:
        """Add a zero-based row number without materializing; an extra pass counts each block."""
        block_sizes = Counter(dict(self.labelled.groupBy(BLOCK).count().collect()))
        offsets = accumulate(
            (block_sizes[block] for block in range(len(self.cuts))), initial=0
        )
        offset = F.from_json(F.lit(json.dumps(list(offsets))), "array<bigint>")[
            F.col(BLOCK)
        ]
        position = offset + F.row_number().over(self._window(())) - 1
        numbered = self._partition(self.labelled).withColumn(name, position)
        return replace(self, labelled=numbered, is_partitioned=True)

    def with_running_totals(
        self, amounts: Mapping[str, Column | str], within: Sequence[str] = ()
    ) -> OrderedRows:
        """Add an inclusive cumulative sum for each named amount. Amounts must not be null."""
        return self._accumulate(
            {name: F.sum(amount) for name, amount in amounts.items()},
            within,
            combine=operator.add,
            combine_sql="coalesce({earlier}, 0) + {own}",
        )

    def forward_fill(
        self, columns: Sequence[str], within: Sequence[str] = ()
    ) -> OrderedRows:
        """Replace each null with its column's last non-null value, with unbounded lookback."""
        return self._accumulate(
            {name: F.last(name, ignorenulls=True) for name in columns},
            within,
            combine=lambda acc, current: acc if current is None else current,
            combine_sql="coalesce({own}, {earlier})",
        )

    def with_trailing(
        self,
        columns: Callable[[WindowSpec], Mapping[str, Column]],
        reads: Sequence[str],
        reach: int,
        within: Sequence[str] = (),
    ) -> OrderedRows:
        """Add window ``columns`` that look back at most ``reach`` rows over the ``reads`` columns.

        Each block is padded with the preceding ``reach`` rows while the window is evaluated.
        """
        descending_window = Window.partitionBy(BLOCK).orderBy(*map(F.desc, self.order))
        tails = (
            self.labelled.filter(self._group_crosses_cut(F.col(BLOCK), within))
            .withColumn("_age", F.row_number().over(descending_window))
            .filter(F.col("_age") <= reach)
            .groupBy(BLOCK)
            .agg(
                F.sort_array(F.collect_list(F.struct(*self.order, *reads))).alias(
                    _CARRIED
                )
            )
        )
        carryover = self._hand_on(
            tails, lambda acc, current: (acc + current)[-reach:], within
        )
        overlap = carryover.select(
            BLOCK, F.inline(_CARRIED), F.lit(True).alias("_borrowed")
        )
        windowed = (
            self._partition(
                self.labelled.unionByName(overlap, allowMissingColumns=True)
            )
            .withColumns(dict(columns(self._window(within))))
            .filter(F.isnull("_borrowed"))
        )
        return replace(self, labelled=windowed.drop("_borrowed"), is_partitioned=True)

    def _accumulate(
        self,
        aggregates: Mapping[str, Column],
        within: Sequence[str],
        combine: Callable[[Any, Any], Any],
        combine_sql: str,
    ) -> OrderedRows:
        """Compute cumulative aggregates, first within each block and then across blocks.

        ``combine`` and ``combine_sql`` are the Python and SQL forms of the same operation: merging
        the value accumulated over earlier blocks with the current block's value.
        """
        window = self._window(within)
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        columns = {
            name: aggregate.over(running_window)
            for name, aggregate in aggregates.items()
        }
        columns["_is_last"] = F.lead(F.lit(False), 1, True).over(window)
        df = self.labelled if self.is_partitioned else self._partition(self.labelled)
        partials = materialize(df.withColumns(columns))

        last_rows = partials.filter(
            F.col("_is_last") & self._group_crosses_cut(F.col(BLOCK), within)
        )
        carryover = self._hand_on(
            last_rows.select(BLOCK, F.struct(*aggregates).alias(_CARRIED)),
            lambda acc, current: {
                name: combine(acc[name], current[name]) for name in current
            },
            within,
        )
        continues_group = self._group_crosses_cut(F.col(BLOCK) - 1, within)
        combined_exprs = {
            name: combine_sql.format(earlier=f"{_CARRIED}.`{name}`", own=f"`{name}`")
            for name in aggregates
        }
        combined = (
            partials.join(F.broadcast(carryover), BLOCK, "left")
            .withColumn(_CARRIED, F.when(continues_group, F.col(_CARRIED)))
            .selectExpr(
                *(
                    f"{combined_exprs.get(name, f'`{name}`')} AS `{name}`"
                    for name in partials.columns
                )
            )
        )
        return replace(self, labelled=combined.drop("_is_last"), is_partitioned=False)

    def _hand_on(
        self,
        block_ends: DataFrame,
        combine: Callable[[Any, Any], Any],
        within: Sequence[str],
    ) -> DataFrame:
        """Compute each block's start state from the preceding end states (one row per block)."""
        end_states = {
            row[BLOCK]: row.asDict(recursive=True)[_CARRIED]
            for row in block_ends.collect()
        }
        group_states: dict[tuple, Any] = {}
        start_states = []
        for block, bound in enumerate(self.cuts):
            group = tuple(bound.get(name) for name in within)
            if block in end_states:
                state = end_states[block]
                group_states[group] = (
                    combine(group_states[group], state)
                    if group in group_states
                    else state
                )
            if group in group_states:
                start_states.append((block + 1, group_states[group]))
        return create_small_dataframe(
            block_ends.sparkSession, start_states, block_ends.schema
        )

    def _group_crosses_cut(self, index: Column, within: Sequence[str]) -> Column:
        """Return whether the boundary after block ``index`` splits a row's group."""
        if not within:
            return F.lit(True)
        first_col = within[0]
        split_values = {
            bound.get(first_col) for bound in self.cuts if bound.keys() - {first_col}
        }
        # Logically redundant, but this predicate is pushed down to the scan and skips most rows.
        may_be_split = F.col(first_col).isin(list(split_values - {None})) | F.isnull(
            first_col
        )
        key = F.get(self.cut_array, index)
        same_group = (F.col(name).eqNullSafe(key[name]) for name in within)
        return reduce(operator.and_, same_group, may_be_split)

    def _without_copies(self) -> OrderedRows:
        window = self._window(())
        is_first = F.row_number().over(window) == F.rank().over(window)
        df = (
            self._partition(self.labelled)
            .withColumn("_is_first", is_first)
            .filter("_is_first")
        )
        return replace(self, labelled=df.drop("_is_first"), is_partitioned=True)

    def _partition(self, df: DataFrame) -> DataFrame:
        """Assign blocks to partitions round-robin; hash partitioning would be uneven."""
        n_partitions = min(
            len(self.cuts) + 1, get_shuffle_partition_count(df.sparkSession)
        )
        return df.repartitionById(n_partitions, BLOCK)

    def _window(self, within: Sequence[str]) -> WindowSpec:
        if tuple(within) != self.order[: len(within)]:
            raise ValueError(
                f"{within} must be leading columns of the order {self.order}"
            )
        return Window.partitionBy(BLOCK, *within).orderBy(*self.order[len(within) :])


def _sample_boundaries(
    keys_df: DataFrame, n_rows: int, min_block_rows: int
) -> tuple[list[Boundary], bool]:
    """Return evenly spaced keys of a bounded sample, and whether duplicates would fill a block."""
    max_blocks = min(
        _BLOCKS_PER_TASK * get_shuffle_partition_count(keys_df.sparkSession), MAX_BLOCKS
    )
    n_blocks = min(math.ceil(n_rows / min_block_rows), max_blocks)
    if n_blocks < 2:
        return [], False

    n_samples = min(_SAMPLES_PER_BLOCK * n_blocks, _MAX_SAMPLES, n_rows)
    distinct_keys = F.sort_array(F.collect_set(F.struct(*keys_df.columns)))
    stride = F.ceil(F.size("keys") / n_blocks)
    boundary_keys = F.filter(
        "keys", lambda _, index: (index > 0) & (index % stride == 0)
    )
    bounds_json, n_duplicates = (
        keys_df.sample(n_samples / n_rows, seed=0)
        .agg(distinct_keys.alias("keys"), F.count("*").alias("n_sampled"))
        .select(F.to_json(boundary_keys), F.col("n_sampled") - F.size("keys"))
        .first()
    )

    # A leading key value with only one boundary is small enough for one block, so split before it.
    first_col, bounds = keys_df.columns[0], json.loads(bounds_json)
    bound_counts = Counter(bound.get(first_col) for bound in bounds)
    bounds = [
        (
            bound
            if bound_counts[bound.get(first_col)] > 1
            else {first_col: bound.get(first_col)}
        )
        for bound in bounds
    ]
    return bounds, n_duplicates >= n_samples / n_blocks


def _boundaries_to_array(bounds: Sequence[Boundary], key: StructType) -> Column:
    return F.from_json(F.lit(json.dumps(bounds)), ArrayType(key))


def _with_block_numbers(
    df: DataFrame, key: StructType, bounds: Sequence[Boundary]
) -> DataFrame:
    """Add each row's block number: the count of boundaries at or before its key.

    The binary search is unrolled so that Spark can generate code for it. Each step embeds only one
    level of the search tree, so every boundary still appears just once in the query plan.
    """
    df = df.withColumn(BLOCK, F.lit(0))
    for bit in reversed(range(len(bounds).bit_length())):
        level_bounds = _boundaries_to_array(bounds[2**bit - 1 :: 2 ** (bit + 1)], key)
        in_upper_half = F.struct(*key.names) >= F.get(level_bounds, F.col(BLOCK))
        df = df.withColumn(
            BLOCK, 2 * F.col(BLOCK) + F.when(in_upper_half, 1).otherwise(0)
        )
    # The explode prevents predicate pushdown on the block column, which would repeat the search.
    return df.withColumn(BLOCK, F.explode(F.array(BLOCK)))
