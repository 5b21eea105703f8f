"""A compact file format for the token ids of a corpus, stored in document order.

A folder contains three Parquet tables. They are committed by Spark's built-in writer, so any
Spark-supported storage works and task retries leave no partial output.

- ``code``: the length in ``bits`` of each ``token_id``'s canonical Huffman code, derived from
  corpus-wide token frequencies.
- ``segments``: consecutive whole documents encoded as one bit ``stream`` per segment, with
  ``doc_ids``, ``doc_lengths`` and the ``checkpoints`` from which blocks can be decoded
  independently. ``offset`` is the segment's token offset within its ``part``.
- ``parts``: the global token offset of each part. It is written last and has one row per task.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfcast.llm import batches
from shelfcast.llm.huffman import CanonicalCode, code_lengths
from shelfcast.llm.library_words import WordEncoder, encode_each
from shelfcast.llm.word_cache import SLICE_BYTES, TOKEN_IDS_TYPE, WordCache
from shelfcast.sources.small_tables import create_small_dataframe
from shelfcast.sources.storage import releasing_scratch, create_scratch_folder

_CODE_SCHEMA = "token_id int, bits int"
_PARTS_SCHEMA = "part int, start long"
_SEGMENTS_SCHEMA = (
    "part int, offset long, doc_ids array<long>, doc_lengths array<long>, "
    "checkpoints array<long>, stream binary"
)
_DOCUMENTS_SCHEMA = (
    "doc_id long, part int, offset long, n_tokens long, token_bytes binary"
)
_ROW_GROUP_BYTES = 32 << 20


def tokenize(
    docs: DataFrame,
    tokenizer: Tokenizer,
    by_words: bool = False,
    text_column: str = "text",
) -> DataFrame:
    """Add a ``token_ids`` column using the tokenizers library, without special tokens.

    Null text is treated as empty. With ``by_words``, each worker encodes each distinct word once.
    This is several times faster, and produces the same ids if the tokenizer splits on whitespace
    and discards it.
    """
    tokenizer_copy = Tokenizer.from_str(tokenizer.to_str())
    tokenizer_copy.no_padding()
    tokenizer_copy.no_truncation()
    encode = partial(encode_each, tokenizer_copy)
    if by_words:
        encode = WordCache(WordEncoder(tokenizer_copy).encode).encode
    get_encoder = batches.broadcast_object(docs.sparkSession, encode)
    ids = batches.map_text_batches(
        text_column, lambda texts: get_encoder()(texts), "array<int>", SLICE_BYTES
    )
    return docs.withColumn("token_ids", ids)


def write_token_files(
    docs: DataFrame,
    folder: str,
    vocabulary_size: int,
    end_id: int | None = None,
    max_bits: int = 18,
    segment_tokens: int = 1 << 19,
) -> None:
    """Write documents with an integer ``doc_id`` and ``token_ids``, sorted by ascending ``doc_id``.

    Null document ids sort first. Rows with duplicate ids are all kept, ordered deterministically
    by their tokens. A null array is treated as empty, and empty input produces files with no
    documents. Other columns are ignored.

    Args:
        docs: The tokenized documents.
        folder: The output folder. Existing output raises an error and is not modified.
        vocabulary_size: The exclusive upper bound on token ids. A null, negative or out-of-range
            id raises an error.
        end_id: An end-of-document token id to append to every document.
        max_bits: The maximum code length. Decoding tables have ``2**max_bits`` entries.
        segment_tokens: The maximum tokens per segment. A single-document segment may exceed it.
    """
    spark = docs.sparkSession
    id_type = np.min_scalar_type(vocabulary_size - 1)
    packed = _pack_token_ids(F.col("token_ids"), id_type, vocabulary_size, end_id)
    with releasing_scratch(spark):
        # Stage the ids: counting and writing both read them, and recomputing may be expensive.
        staging_path = f"{create_scratch_folder(spark)}/ids"
        packed_df = docs.select(F.col("doc_id").cast("long"), packed.alias("ids"))
        packed_df = packed_df.withColumn("serial", F.monotonically_increasing_id())
        packed_df.write.parquet(staging_path, compression="zstd")
        packed_df = spark.read.schema(packed_df.schema).parquet(staging_path)

        ids, counts = _count_ids(packed_df, id_type, vocabulary_size)
        lengths = code_lengths(counts, max_bits)
        code_df = create_small_dataframe(
            spark, zip(ids.tolist(), lengths.tolist()), _CODE_SCHEMA
        )
        code_df.coalesce(1).write.parquet(f"{folder}/code")

        segments = _encode_segments(
            packed_df, CanonicalCode(ids, lengths), id_type, segment_tokens
        )
        writer = segments.write.option("parquet.block.size", _ROW_GROUP_BYTES)
        writer.parquet(f"{folder}/segments", compression="none")
    _write_part_starts(spark, folder)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the documents from a folder written by ``write_token_files``.

    Returns:
        ``doc_id``, ``start`` (the document's global token offset), ``n_tokens`` and
        ``token_bytes`` (its ids as little-endian unsigned 32-bit integers, as data loaders expect).
    """
    code_table = spark.read.schema(_CODE_SCHEMA).parquet(f"{folder}/code").toArrow()
    ids, lengths = (column.to_numpy().astype(np.int64) for column in code_table.columns)
    get_code = batches.broadcast_object(spark, CanonicalCode(ids, lengths))

    def decode(segment_batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in segment_batches:
            for segment in batch.to_struct_array():
                yield _decode_segment(segment, get_code())

    segments = spark.read.schema(_SEGMENTS_SCHEMA).parquet(f"{folder}/segments")
    parts = spark.read.schema(_PARTS_SCHEMA).parquet(f"{folder}/parts")
    start = (F.col("start") + F.col("offset")).alias("start")
    documents = segments.mapInArrow(decode, _DOCUMENTS_SCHEMA).join(
        F.broadcast(parts), "part"
    )
    return documents.select("doc_id", start, "n_tokens", "token_bytes")


def _to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary array from the bytes of ``values`` between consecutive offsets."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    buffers = [None, byte_offsets, pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _pack_token_ids(
    ids: Column, id_type: np.dtype, vocabulary_size: int, end_id: int | None
) -> Column:
    """Pack id arrays as bytes of the narrowest dtype, halving shuffle size for most models."""

    @F.arrow_udf("binary")
    def pack(list_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in list_batches:
            values = id_lists.flatten().fill_null(-1).to_numpy()
            offsets = batches.lengths_to_offsets(
                pc.list_value_length(id_lists).fill_null(0).to_numpy()
            )
            if end_id is not None:
                values = np.insert(values, offsets[1:], end_id)
                offsets += np.arange(len(offsets))
            if len(values) and not 0 <= values.min() <= values.max() < vocabulary_size:
                raise ValueError(
                    f"Token ids must lie between 0 and {vocabulary_size - 1}"
                )
            yield _to_binary_array(values.astype(id_type), offsets)

    return pack(ids)


def _count_ids(
    packed_df: DataFrame, id_type: np.dtype, vocabulary_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct ids in ascending order and their counts, pre-aggregating per task."""

    def count_partition(
        id_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocabulary_size, np.int64)
        for batch in id_batches:
            for chunk in batches.slice_by_size(
                batch["ids"], pc.binary_length(batch["ids"]), SLICE_BYTES
            ):
                data, _ = batches.raw_bytes(chunk.cast(pa.binary()))
                counts += np.bincount(data.view(id_type), minlength=vocabulary_size)
        yield pa.record_batch(
            {"id": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts = packed_df.select("ids").mapInArrow(
        count_partition, "id long, count long"
    )
    totals = (
        partial_counts.groupBy("id")
        .agg(F.sum("count").alias("count"))
        .toArrow()
        .sort_by("id")
    )
    return totals["id"].to_numpy(), totals["count"].to_numpy()


def _encode_segments(
    packed_df: DataFrame, code: CanonicalCode, id_type: np.dtype, segment_tokens: int
) -> DataFrame:
    """Range-partition, sort and encode the documents. ``serial`` splits a skewed ``doc_id``."""
    get_code = batches.broadcast_object(packed_df.sparkSession, code)

    def encode(doc_batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        offset = 0
        for batch in doc_batches:
            sizes = pc.binary_length(batch["ids"])
            for docs in batches.slice_by_size(
                batch, sizes, segment_tokens * id_type.itemsize
            ):
                data, byte_offsets = batches.raw_bytes(docs["ids"].cast(pa.binary()))
                lengths = np.diff(byte_offsets).astype(np.int64) // id_type.itemsize
                stream, checkpoints = get_code().encode(data.view(id_type))
                yield pa.record_batch(
                    {
                        "part": pa.array([TaskContext.get().partitionId()], pa.int32()),
                        "offset": [offset],
                        "doc_ids": batches.to_list_array(
                            [0, len(docs)], docs["doc_id"]
                        ),
                        "doc_lengths": [lengths],
                        "checkpoints": [checkpoints],
                        "stream": [stream],
                    }
                )
                offset += int(lengths.sum())

    sort_keys = ("doc_id", F.xxhash64("ids"), "serial")
    sorted_df = packed_df.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    return sorted_df.select("doc_id", "ids").mapInArrow(encode, _SEGMENTS_SCHEMA)


def _write_part_starts(spark: SparkSession, folder: str) -> None:
    segments = spark.read.schema(_SEGMENTS_SCHEMA).parquet(f"{folder}/segments")
    lengths = segments.select("part", F.explode("doc_lengths").alias("length"))
    sizes = sorted(lengths.groupBy("part").agg(F.sum("length")).collect())
    starts = batches.lengths_to_offsets([size for _, size in sizes]).tolist()
    parts = create_small_dataframe(
        spark, zip((part for part, _ in sizes), starts), _PARTS_SCHEMA
    )
    parts.coalesce(1).write.parquet(f"{folder}/parts")


def _decode_segment(segment: pa.StructScalar, code: CanonicalCode) -> pa.RecordBatch:
    lengths = segment["doc_lengths"].values
    offsets = batches.lengths_to_offsets(lengths.to_numpy())
    checkpoints = segment["checkpoints"].values.to_numpy()
    ids = code.decode(segment["stream"].as_py(), checkpoints, offsets[-1])
    return pa.record_batch(
        {
            "doc_id": segment["doc_ids"].values,
            "part": pa.repeat(segment["part"], len(lengths)),
            "offset": segment["offset"].as_py() + offsets[:-1],
            "n_tokens": lengths,
            "token_bytes": _to_binary_array(ids.astype("<u4", copy=False), offsets),
        }
    )
