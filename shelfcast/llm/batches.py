"""Helpers for running NumPy and Arrow code over a text column in size-limited batches."""

import pickle
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from shelfcast.llm.columns import null_to_empty, expand_struct

SLICE_BYTES = 1 << 19
SLICE_ROWS = 4096


def broadcast_object[T](spark: SparkSession, value: T) -> Callable[[], T]:
    """Broadcast an object of bounded size and return a getter for tasks to call.

    Each Python worker deserializes the object once, so any cache it holds persists across tasks.
    """
    broadcast = spark.sparkContext.broadcast({"packed": cloudpickle.dumps(value)})

    def get_value():
        payload = broadcast.value
        if "value" not in payload:
            payload["value"] = pickle.loads(payload["packed"])
        return payload["value"]

    return get_value


def map_text_batches(
    text: Column | str,
    batch_fn: Callable[[pa.Array], pa.Array],
    result_type: DataType | str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Map ``batch_fn`` over text batches, one result per row. Nulls are passed as empty strings."""

    @F.arrow_udf(result_type)
    def map_batches_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for texts in slice_by_size(batch, pc.binary_length(batch), slice_bytes):
                yield batch_fn(texts.cast(pa.string()))

    return map_batches_udf(F.make_valid_utf8(null_to_empty(text)))


def with_text_results(
    df: DataFrame,
    text: Column | str,
    batch_fn: Callable[[pa.Array], Sequence[pa.Array]],
    schema_ddl: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``batch_fn`` to a text column and append its outputs as the ``schema_ddl`` columns."""
    schema = StructType.fromDDL(schema_ddl)
    field_names = schema.names

    def compute_struct(texts: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(batch_fn(texts), field_names)

    return expand_struct(
        df, map_text_batches(text, compute_struct, schema, slice_bytes), field_names
    )


def slice_by_size(
    batch: pa.Array | pa.RecordBatch, sizes: pa.Array, max_size: int
) -> Iterator[pa.Array | pa.RecordBatch]:
    """Yield slices whose ``sizes`` total at most ``max_size``; a larger row gets its own slice."""
    offsets = lengths_to_offsets(sizes.fill_null(0).to_numpy())
    start = 0
    while start < len(batch):
        n_within_limit = (
            np.searchsorted(offsets, offsets[start] + max_size, "right") - 1 - start
        )
        n_rows = int(np.clip(n_within_limit, 1, SLICE_ROWS))
        yield batch.slice(start, n_rows)
        start += n_rows


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to Arrow-style offsets: each list's start, then the total length."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the parent list index of each flattened element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def to_list_array(offsets: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
    """Build a list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def concat_lists(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive ``offsets``."""
    value_offsets = lists.offsets.to_numpy()
    return to_list_array(value_offsets[offsets] - value_offsets[0], lists.flatten())


def raw_bytes(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the string data and each text's byte offset into it."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_words(texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
    """Split on ASCII whitespace and return the flattened words and each text's word offset."""
    split = pc.ascii_split_whitespace(texts)
    parts = split.flatten()
    offsets = split.offsets.to_numpy()
    is_word = pc.binary_length(parts).to_numpy() > 0
    return parts.filter(is_word), offsets - np.searchsorted(
        np.flatnonzero(~is_word), offsets
    )


def as_lines(texts: pa.StringArray) -> str:
    """Concatenate all texts into one string, with a newline after each."""
    data, _ = raw_bytes(pc.binary_join_element_wise(texts, "", "\n"))
    return str(data, "utf-8")
