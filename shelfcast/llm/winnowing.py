"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, 2003), in Spark SQL.

A Karp-Rabin rolling hash is computed over every ``k`` consecutive words. The minimum of every
``window`` consecutive hashes (the rightmost on ties) is selected, together with its position. Two
texts that share ``k + window - 1`` consecutive words are therefore guaranteed to share a selected
hash, and its positions locate the passage in each text.

Each row is processed independently, in time linear in the text length, so no shuffle is needed.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.columns import let, null_to_empty

MODULUS = 2**31 - 1
BASE = 1_000_003

# A run of non-whitespace characters, or a single CJK character, as those scripts use no spaces.
_WORD_PATTERN = r"[^\s\u2E80-\u9FFF]+|\S"
_MAX_POSITION = 2**32 - 1
# Appending to an array copies it, so the rolling hash runs over short chunks, reseeding in each.
_STRIP_SIZE = 16


@dataclass(frozen=True)
class WinnowingConfig:
    """Winnowing parameters: ``k`` words per hash and ``window`` hashes per window."""

    k: int = 5
    window: int = 8

    def __post_init__(self) -> None:
        if min(self.k, self.window) < 1:
            raise ValueError("k and window must be at least 1")

    @property
    def guarantee(self) -> int:
        """The minimum length, in words, at which a shared passage is guaranteed to be detected."""
        return self.k + self.window - 1

    def fingerprint(self, text: Column | str) -> Column:
        """Return an array of ``position`` (0-based word index) and ``hash`` structs.

        Case and spacing are ignored. Null or blank text produces an empty array, and text shorter
        than one window produces a single entry.
        """
        words = F.regexp_extract_all(
            F.lower(null_to_empty(text)), F.lit(_WORD_PATTERN), 0
        )
        word_hashes = F.transform(
            words, lambda word: F.pmod(F.xxhash64(word), F.lit(MODULUS))
        )
        # Pack hash and position into one key that sorts by hash, then by descending position.
        sort_keys = F.transform(
            let(word_hashes, self._rolling_hashes),
            lambda value, position: F.shiftleft(value, 32) + (_MAX_POSITION - position),
        )
        return F.transform(
            F.array_distinct(self._window_minima(sort_keys)),
            lambda sort_key: F.struct(
                (_MAX_POSITION - sort_key.bitwiseAND(_MAX_POSITION))
                .cast("int")
                .alias("position"),
                F.shiftright(sort_key, 32).cast("int").alias("hash"),
            ),
        )

    def _rolling_hashes(self, word_hashes: Column) -> Column:
        n_hashes = F.greatest(F.size(word_hashes) - self.k + 1, F.lit(1))
        outgoing_weight = pow(BASE, self.k, MODULUS)

        def append_next_hash(acc: Column, index: Column) -> Column:
            delta = (
                F.get(word_hashes, index + self.k)
                - F.get(word_hashes, index) * outgoing_weight
            )
            next_hash = F.pmod(F.element_at(acc, -1) * BASE + delta, F.lit(MODULUS))
            return F.array_append(acc, next_hash)

        def hash_chunk(start: Column) -> Column:
            seed = F.lit(0).cast("long")
            for step in range(self.k):
                seed = (
                    seed * BASE + F.coalesce(F.get(word_hashes, start + step), F.lit(0))
                ) % MODULUS
            end = F.least(start + _STRIP_SIZE - 2, n_hashes - 1)
            return F.aggregate(F.sequence(start, end), F.array(seed), append_next_hash)

        chunks = F.transform(
            F.sequence(F.lit(0), n_hashes - 1, F.lit(_STRIP_SIZE)), hash_chunk
        )
        return F.slice(F.flatten(chunks), 1, F.least(n_hashes, F.size(word_hashes)))

    def _window_minima(self, sort_keys: Column) -> Column:
        """Compute sliding-window minima by repeatedly doubling the span each minimum covers."""

        def extend_span(step: int, minima: Column) -> Column:
            shifted = F.slice(minima, step + 1, F.size(minima))
            return F.zip_with(minima, shifted, lambda left, right: F.least(left, right))

        def drop_partial_windows(minima: Column) -> Column:
            return F.slice(
                minima, 1, F.greatest(F.size(minima) - self.window + 1, F.lit(1))
            )

        span = 1
        while span < self.window:
            step = min(span, self.window - span)
            sort_keys = let(sort_keys, partial(extend_span, step))
            span += step
        return let(sort_keys, drop_partial_windows)


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hash sets, or 1 if both are empty."""
    intersection_size = F.size(F.array_intersect(left["hash"], right["hash"]))
    union_size = F.size(F.array_union(left["hash"], right["hash"]))
    return F.coalesce(F.try_divide(intersection_size, union_size), F.lit(1.0))


def format_fingerprint(fingerprint: Column | str) -> Column:
    """Format a fingerprint as comma-separated ``position:hash`` pairs, with hexadecimal hashes."""

    def format_entry(entry: Column) -> Column:
        return F.concat_ws(":", entry["position"].cast("string"), F.hex(entry["hash"]))

    return F.array_join(F.transform(fingerprint, format_entry), ",")


def fingerprint_texts(
    df: DataFrame,
    compare_with: Mapping[str, str] | None = None,
    winnowing: WinnowingConfig = WinnowingConfig(),
    text_column: str = "text",
) -> DataFrame:
    """Add each row's ``fingerprint`` and its similarity to other text columns in the same row.

    For each name and text column in ``compare_with``, this adds ``<name>_fingerprint`` and the
    Jaccard similarity ``near_<name>``. Rows are processed independently, so duplicates are kept.
    """
    comparisons = compare_with or {}
    text_columns = {"fingerprint": text_column} | {
        f"{name}_fingerprint": comparisons[name] for name in comparisons
    }
    fingerprinted_df = df.withColumns(
        {name: winnowing.fingerprint(text) for name, text in text_columns.items()}
    )
    fingerprint = F.col("fingerprint")
    return fingerprinted_df.withColumns(
        {
            f"near_{name}": jaccard_similarity(
                fingerprint, F.col(f"{name}_fingerprint")
            )
            for name in comparisons
        }
    )
