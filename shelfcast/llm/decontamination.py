"""Find benchmark passages in documents by Wu-Manber search (Wu and Manber, 1994).

The search uses words as symbols and every window of consecutive words (n-gram) in the benchmark
items as a pattern. For the block of words at a cursor, a shift table gives the distance the cursor
can advance without skipping the end of a pattern. When the shift is zero, the patterns in that
block's suffix bucket are compared word by word, so hash collisions cannot cause false matches.

Documents are never shuffled. The benchmark is broadcast in shards of bounded size, and each shard
takes one pass over the documents.
"""

import string
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.batches import (
    to_list_array,
    offsets_to_parent_indices,
    broadcast_object,
    split_words,
    raw_bytes,
    with_text_results,
)
from shelfcast.llm.columns import null_to_empty, temp_column_name
from shelfcast.sources.storage import materialize

_RESULT_SCHEMA = "n_words long, hit_words array<int>, item_ids array<string>"
_SLICE_BYTES = 4 << 20
_BLOCK_WORDS = 3
# Words scanned per cursor. All cursors advance together in one vectorized step.
_SCAN_CHUNK_SIZE = 128
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

# Lowercases A-Z and maps non-alphanumeric ASCII to a space. Non-ASCII bytes are unchanged.
_BYTE_NORMALIZATION_TABLE = np.array(
    [
        (
            ord(chr(byte).lower())
            if chr(byte) in string.ascii_letters + string.digits
            else ord(" ")
        )
        for byte in range(128)
    ]
    + list(range(128, 256)),
    np.uint8,
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    shard_bytes: int = 8 << 20,
    text_column: str = "text",
) -> DataFrame:
    """Flag the words in each document that are covered by a matching benchmark window.

    Null texts have no words, and an empty benchmark produces no matches. An item with a null id
    still matches but is omitted from ``item_ids``. Item ids are deduplicated; documents are not.

    Args:
        docs: The documents to search.
        benchmark: Rows of ``item_id`` and ``text``.
        window: Window size in words. A shorter item forms one window, unless it has no words.
        shard_bytes: Maximum bytes per broadcast shard. A larger item gets its own shard.
        text_column: The column of ``docs`` to search.

    Returns:
        ``docs`` with ``n_words``, ``hit_words`` (ascending zero-based positions) and ``item_ids``
        (ids of the items with a matching window, as sorted strings).
    """
    shards = _iter_benchmark_shards(benchmark, shard_bytes)
    result = _search_shard(docs, next(shards), window, text_column)
    previous_column = temp_column_name()
    match_columns = ("hit_words", "item_ids")
    for shard in shards:
        materialized = materialize(result).withColumn(
            previous_column, F.struct(*match_columns)
        )
        merged_columns = {
            name: F.array_sort(F.array_union(name, F.col(previous_column)[name]))
            for name in match_columns
        }
        result = (
            _search_shard(materialized, shard, window, text_column)
            .withColumns(merged_columns)
            .drop(previous_column)
        )
    return result


def _iter_benchmark_shards(
    benchmark: DataFrame, max_bytes: int
) -> Iterator[list[tuple[str | None, str]]]:
    """Yield at least one shard of benchmark items, fetching one partition at a time."""
    items = benchmark.select(F.col("item_id").cast("string"), null_to_empty("text"))
    shard, current_bytes = [], 0
    for item_id, text in items.toLocalIterator():
        item_bytes = len(f"{item_id} {text}".encode())
        if shard and current_bytes + item_bytes > max_bytes:
            yield shard
            shard, current_bytes = [], 0
        shard.append((item_id, text))
        current_bytes += item_bytes
    yield shard


def _search_shard(
    docs: DataFrame,
    items: Sequence[tuple[str | None, str]],
    window: int,
    text_column: str,
) -> DataFrame:
    get_index = broadcast_object(docs.sparkSession, _BenchmarkIndex(items, window))
    return with_text_results(
        docs,
        text_column,
        lambda texts: get_index().search(texts),
        _RESULT_SCHEMA,
        _SLICE_BYTES,
    )


def _split_normalized_words(texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
    data, offsets = raw_bytes(texts)
    buffers = pa.py_buffer(offsets), pa.py_buffer(_BYTE_NORMALIZATION_TABLE[data])
    return split_words(pa.StringArray.from_buffers(len(texts), *buffers))


def _collect_sets_by_group(
    group_ids: np.ndarray, values: np.ndarray, n_groups: int
) -> pa.ListArray:
    """Return each group's distinct values in ascending order."""
    pairs = np.unique(group_ids.astype(np.int64) << 32 | values)
    offsets = np.searchsorted(pairs >> 32, np.arange(n_groups + 1))
    return to_list_array(offsets, pairs.astype(np.int32))


class WuManber:
    """Multi-pattern matcher for equal-length patterns, given as the distinct rows of a matrix."""

    def __init__(self, patterns: np.ndarray) -> None:
        self.patterns = patterns
        self.length = patterns.shape[1]
        self.block = min(_BLOCK_WORDS, self.length)
        self.hash_bits = min(len(patterns).bit_length() + 5, 24)

        self.shifts = np.full(
            1 << self.hash_bits, self.length - self.block + 1, np.int16
        )
        for end in range(self.block, self.length + 1):
            self.shifts[self._hash(patterns[:, end - self.block : end])] = (
                self.length - end
            )

        keys = self._bucket_keys(patterns)
        self.by_bucket = np.argsort(keys)
        self.bucket_keys = keys[self.by_bucket]

    def find(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and pattern index of every match, including overlaps."""
        if len(symbols) < self.length:
            return np.empty(0, np.intp), np.empty(0, np.intp)
        windows = sliding_window_view(symbols, self.length)
        starts = self._candidates(windows)
        candidates = windows[starts]
        keys = self._bucket_keys(candidates)
        cursors, stops = (
            np.searchsorted(self.bucket_keys, keys, side) for side in ("left", "right")
        )

        matched = np.full(len(starts), -1)
        pending = np.flatnonzero(cursors < stops)
        while len(pending):
            pattern_indices = self.by_bucket[cursors[pending]]
            is_equal = (candidates[pending] == self.patterns[pattern_indices]).all(
                axis=1
            )
            matched[pending[is_equal]] = pattern_indices[is_equal]
            cursors[pending] += 1
            pending = pending[~is_equal & (cursors[pending] < stops[pending])]
        return starts[matched >= 0], matched[matched >= 0]

    def _candidates(self, windows: np.ndarray) -> np.ndarray:
        """Return the start positions of windows that the shift table cannot rule out."""
        last_blocks = windows[:, -self.block :]
        cursors = np.arange(0, len(windows), _SCAN_CHUNK_SIZE)
        stops = np.minimum(cursors + _SCAN_CHUNK_SIZE, len(windows))
        candidates = []
        while len(cursors):
            shifts = self.shifts[self._hash(last_blocks[cursors])]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < stops
            cursors = cursors[is_active]
            stops = stops[is_active]
        return np.concatenate(candidates)

    def _bucket_keys(self, rows: np.ndarray) -> np.ndarray:
        """Pack the suffix hash (bucket id) and prefix hash (order within the bucket) into a key."""
        suffix = self._hash(rows[:, -self.block :])
        prefix = self._hash(rows[:, : self.block])
        return suffix.astype(np.int64) << self.hash_bits | prefix

    def _hash(self, blocks: np.ndarray) -> np.ndarray:
        hashes = np.zeros(len(blocks), np.uint32)
        for symbols in blocks.T:
            hashes = (hashes + symbols) * _HASH_MULTIPLIER
        return hashes >> (32 - self.hash_bits)


class _BenchmarkIndex:
    """Index with one matcher per window length, so that a short item does not limit every shift."""

    def __init__(self, items: Sequence[tuple[str | None, str]], window: int) -> None:
        ids = pa.array([item_id for item_id, _ in items], pa.string())
        self.item_ids = ids.drop_null().unique().sort()
        id_codes = pc.index_in(ids, self.item_ids).fill_null(-1).to_numpy()

        words, offsets = _split_normalized_words(
            pa.array([text for _, text in items], pa.string())
        )
        self.vocabulary = words.unique()
        symbols = self._symbols(words)
        item_indices = offsets_to_parent_indices(offsets)
        lengths = np.minimum(np.diff(offsets), window)[item_indices]
        is_start = np.arange(len(symbols)) + lengths <= offsets[item_indices + 1]

        self.searches: list[tuple[WuManber, pa.ListArray]] = []
        for length in np.unique(lengths):
            starts = np.flatnonzero(is_start & (lengths == length))
            windows = sliding_window_view(symbols, length)[starts]
            patterns, pattern_indices = np.unique(windows, axis=0, return_inverse=True)
            item_codes = id_codes[item_indices[starts]]
            items_by_pattern = _collect_sets_by_group(
                pattern_indices[item_codes >= 0],
                item_codes[item_codes >= 0],
                len(patterns),
            )
            self.searches.append((WuManber(patterns), items_by_pattern))

    def search(self, texts: pa.StringArray) -> list[pa.Array]:
        """Return each text's word count, matched word positions and matched item ids."""
        words, offsets = _split_normalized_words(texts)
        symbols = self._symbols(words)
        is_hit = np.zeros(len(symbols), bool)
        hit_text_indices = [np.empty(0, np.intp)]
        hit_item_codes = [np.empty(0, np.int32)]
        for matcher, items_by_pattern in self.searches:
            starts, pattern_indices = matcher.find(symbols)
            text_indices = np.searchsorted(offsets, starts, "right") - 1
            is_within_text = starts + matcher.length <= offsets[text_indices + 1]
            is_hit[starts[is_within_text, None] + np.arange(matcher.length)] = True
            patterns_by_text = _collect_sets_by_group(
                text_indices[is_within_text],
                pattern_indices[is_within_text],
                len(texts),
            )
            items = items_by_pattern.take(patterns_by_text.values)
            hit_text_indices.append(
                offsets_to_parent_indices(patterns_by_text.offsets.to_numpy())[
                    offsets_to_parent_indices(items.offsets.to_numpy())
                ]
            )
            hit_item_codes.append(items.values.to_numpy())

        hits = np.flatnonzero(is_hit)
        hit_offsets = np.searchsorted(hits, offsets)
        positions = (hits - offsets[offsets_to_parent_indices(hit_offsets)]).astype(
            np.int32
        )
        items = _collect_sets_by_group(
            np.concatenate(hit_text_indices), np.concatenate(hit_item_codes), len(texts)
        )
        return [
            pa.array(np.diff(offsets), pa.int64()),
            to_list_array(hit_offsets, positions),
            to_list_array(items.offsets.to_numpy(), self.item_ids.take(items.values)),
        ]

    def _symbols(self, words: pa.StringArray) -> np.ndarray:
        """Map words to benchmark vocabulary indices; out-of-vocabulary words share one index."""
        indices = pc.index_in(words, self.vocabulary).fill_null(len(self.vocabulary))
        return indices.to_numpy().view(np.uint32)
