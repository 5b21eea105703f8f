"""Exact quantiles for groups of any size.

Spark's ``percentile`` holds all distinct values of a group in one task's memory. This module instead
computes grouped quantiles from value counts, which also mitigates skew from a dominant value, using
a distributed cumulative sum in value order. Ungrouped quantiles need no sort: histograms are
iteratively refined around the target ranks.
"""

import math
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.groups import with_group_aggregates
from shelfcast.operators.ordered import OrderedRows
from shelfcast.sources.storage import materialize

QUARTILES = {"p25": 0.25, "median": 0.5, "p75": 0.75}

# Bins per unit of ln(1 + |x|) in a column's initial histogram. This separates small integers
# in a single pass and covers all doubles with fewer than 364,000 bins.
_COARSE_BINS = 256

# Each refinement pass splits a bin containing an unresolved target rank into this many sub-bins.
_FINE_BINS = 4096


class _Bin(NamedTuple):
    """Minimum, maximum and count of the values in a histogram bin."""

    low: float
    high: float
    size: int


def unpivot_columns(
    df: DataFrame, columns: Sequence[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` into ``variable`` and ``value``, dropping null values."""
    numeric_df = df.select(
        *id_columns, *(F.col(name).cast("double") for name in columns)
    )
    return numeric_df.unpivot(
        list(id_columns), list(columns), "variable", "value"
    ).dropna(subset="value")


def value_counts(df: DataFrame, value_column: str, by: Sequence[str]) -> DataFrame:
    """Materialize each ``value`` and its ``frequency`` per group, skipping null keys and values."""
    grouped = df.dropna(subset=[*by, value_column]).groupBy(
        *by, F.col(value_column).alias("value")
    )
    return materialize(grouped.agg(F.count("*").alias("frequency")))


def quantiles_from_counts(
    counts: DataFrame, by: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Compute per-group quantiles from ``value_counts``, with one column per named probability.

    The p-quantile of n sorted values is interpolated linearly at the 0-based position p(n - 1).
    """
    counts_with_totals = with_group_aggregates(counts, by, n=F.sum("frequency"))
    ordered = OrderedRows.by(counts_with_totals, [*by, "value"], spread_like=counts)
    return (
        ordered.with_running_totals({"n_so_far": "frequency"}, within=by)
        .rows.groupBy(*by)
        .agg(
            *(
                _quantile(probability).alias(name)
                for name, probability in probabilities.items()
            )
        )
    )


def column_quantiles(
    df: DataFrame, columns: Sequence[str], probability: float
) -> dict[str, float]:
    """Compute a single quantile for each column using ``select_quantiles``."""
    quantiles = select_quantiles(df, columns, [probability])
    return {name: quantile for name, (quantile,) in quantiles.items()}


def select_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> dict[str, list[float]]:
    """Compute exact quantiles per column, ignoring null and NaN and omitting empty columns.

    Each pass over ``df`` shuffles and collects only histograms, whose size does not grow with the
    table. It typically takes one to three passes, so ``df`` should be cheap to scan.
    """
    values = {name: F.col(name).cast("double") for name in columns}
    bins = _collect_histograms(
        df, {name: _coarse_bin(value) for name, value in values.items()}
    )
    positions = {
        name: [p * (sum(bin_.size for bin_ in bins[name]) - 1) for p in probabilities]
        for name in columns
        if name in bins
    }

    def find_unresolved_bins(name: str) -> set[_Bin]:
        ranks = (
            round_fn(pos)
            for pos in positions[name]
            for round_fn in (math.floor, math.ceil)
        )
        located = (_locate_rank(bins[name], rank) for rank in ranks)
        return {bin_ for bin_, value in located if value is None}

    while bins_to_split := {
        name: unresolved
        for name in positions
        if (unresolved := find_unresolved_bins(name))
    }:
        bin_exprs = {
            name: _fine_bin(values[name], unresolved)
            for name, unresolved in bins_to_split.items()
        }
        refined_bins = _collect_histograms(df, bin_exprs)
        for name, unresolved in bins_to_split.items():
            bins[name] = sorted([*(set(bins[name]) - unresolved), *refined_bins[name]])

    def interpolate(name: str, pos: float) -> float:
        lower, upper = (
            _locate_rank(bins[name], rank)[1]
            for rank in (math.floor(pos), math.ceil(pos))
        )
        return (
            lower
            if lower == upper
            else lower + (upper - lower) * (pos - math.floor(pos))
        )

    return {
        name: [interpolate(name, pos) for pos in targets]
        for name, targets in positions.items()
    }


def _collect_histograms(
    df: DataFrame, bin_exprs: Mapping[str, Column]
) -> dict[str, list[_Bin]]:
    """Collect each column's bins in ascending order, skipping values with a null bin ID."""
    if not bin_exprs:
        return {}
    names = list(bin_exprs)
    entries = (
        F.struct(
            F.lit(index).alias("at"),
            bin_expr.alias("bin"),
            F.col(name).cast("double").alias("x"),
        )
        for index, (name, bin_expr) in enumerate(bin_exprs.items())
    )
    binned = (
        df.select(F.inline(F.array(*entries))).dropna(subset="bin").groupBy("at", "bin")
    )
    table = binned.agg(F.min("x"), F.max("x"), F.count("*")).drop("bin").toArrow()
    bins = defaultdict(list)
    for index, *bin_stats in sorted(zip(*table.to_pydict().values(), strict=True)):
        bins[names[index]].append(_Bin(*bin_stats))
    return dict(bins)


def _coarse_bin(value: Column) -> Column:
    return F.when(
        ~F.isnan(value), F.floor(F.signum(value) * F.log1p(F.abs(value)) * _COARSE_BINS)
    )


def _fine_bin(value: Column, bins: Iterable[_Bin]) -> Column:
    """Assign a sub-bin ID. A bin's min and max always get different IDs, ensuring convergence."""
    bin_exprs = (
        F.when(
            value.between(low, high),
            index * (_FINE_BINS + 1)
            + F.floor((value - low) / (high - low) * _FINE_BINS),
        )
        for index, (low, high, _) in enumerate(sorted(bins))
    )
    return F.coalesce(*bin_exprs)


def _locate_rank(bins: Sequence[_Bin], rank: int) -> tuple[_Bin, float | None]:
    """Return a 0-based rank's bin and value. The value is None if the bin needs refining."""
    cumulative_counts = list(accumulate(bin_.size for bin_ in bins))
    index = bisect_right(cumulative_counts, rank)
    bin_ = bins[index]
    n_after = cumulative_counts[index] - 1 - rank
    if n_after == 0 or bin_.low == bin_.high:
        return bin_, bin_.high
    return bin_, bin_.low if n_after == bin_.size - 1 else None


def _quantile(probability: float) -> Column:
    def value_at(rank: Column) -> Column:
        return F.min(F.when(F.col("n_so_far") > rank, F.col("value")))

    position = probability * (F.col("n") - 1)
    lower = value_at(F.floor(position))
    upper = value_at(F.ceil(position))
    return lower + (upper - lower) * F.first(position - F.floor(position))
