"""Near-duplicate detection with SimHash (Charikar, 2002) and bit-sliced comparison.

Documents are linked if their 64-bit fingerprints are within Hamming distance ``radius``, and each
connected component is a duplicate group. The search has no false negatives:

1. Fingerprints are deduplicated, so only distinct values are compared.
2. Fingerprints are split into ``radius + 2`` bands. Any pair within the radius matches on at least
   two bands, and so shares the bucket for that pair of bands (Manku, Jain and Das Sarma, 2007).
3. Large buckets are split into slices, and each pair of slices forms a tile of bounded size.
4. Each tile is compared using bit planes and emits a spanning forest instead of all matching pairs.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm import batches
from shelfcast.llm.bit_slices import find_pairs_within_radius
from shelfcast.llm.columns import temp_column_name
from shelfcast.llm.components import connected_components, local_connected_components
from shelfcast.session import get_shuffle_partition_count
from shelfcast.sources.storage import materialize, materialize_result

_SEED = 42
_MIN_MATCHING_BANDS = 2
_FINGERPRINTS_PER_PASS = 16_384
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)


@dataclass(frozen=True)
class SimHashConfig:
    """Settings for SimHash near-duplicate detection.

    Attributes:
        shingle_words: Number of words per shingle. Text is split on ASCII whitespace and A-Z is
            lowercased. A text with fewer words forms a single shingle.
        radius: Maximum Hamming distance between near-duplicate fingerprints.
        slice_rows: Approximate number of fingerprints per bucket slice. Affects only how the work
            is distributed, never the result.
    """

    shingle_words: int = 3
    radius: int = 3
    slice_rows: int = 2048

    def fingerprint(self, text: Column | str) -> Column:
        """Return the SimHash fingerprint as a long, or 0 for null or blank text.

        A bit is set if it is set in more than half of the shingles' XXH64 hashes.
        """
        return batches.map_text_batches(
            text, partial(_compute_fingerprints, self.shingle_words), "long"
        )


def group_near_duplicates(
    docs: DataFrame,
    config: SimHashConfig = SimHashConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id`` (the smallest id in its group).

    Each row is grouped by its own text, even if ids are duplicated. Texts without words are
    duplicates of each other. ``component_id`` is null only if every id in the group is null.
    """
    spark = docs.sparkSession
    fingerprinted = _fingerprint_documents(docs, config, id_column, text_column)
    groups = materialize_result(
        spark, lambda: _group_fingerprints(fingerprinted, config)
    )
    # Salt the join to avoid skew from duplicates: replicate each fingerprint's component id per salt.
    assignments = groups.select(
        "fingerprint",
        F.explode("salts").alias("salt"),
        F.col("keeper.id").alias("component_id"),
    )
    joined = fingerprinted.join(assignments, ["fingerprint", "salt"])
    return joined.select(
        F.col("key.id").alias(id_column), "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    config: SimHashConfig = SimHashConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row per duplicate group, choosing the smallest id and preserving all columns."""

    def find_canonical_keys() -> DataFrame:
        groups = _group_fingerprints(
            _fingerprint_documents(docs, config, id_column, text_column), config
        )
        return groups.filter(F.col("keeper") == F.col("first")).select(
            F.to_json("keeper")
        )

    key_column = temp_column_name()
    row_number_column = temp_column_name()
    canonical_keys = materialize_result(docs.sparkSession, find_canonical_keys).toDF(
        key_column
    )
    # Spark also applies this window limit before the shuffle, so heavily duplicated rows do not
    # create a hot key. Using a string key lets the join reuse that shuffle.
    dedup_window = Window.partitionBy(key_column).orderBy(
        F.xxhash64(F.struct("*").cast("string"))
    )
    return (
        docs.withColumn(key_column, F.to_json(_row_key(id_column, text_column)))
        .withColumn(row_number_column, F.row_number().over(dedup_window))
        .filter(F.col(row_number_column) == 1)
        .join(canonical_keys, key_column)
        .drop(key_column, row_number_column)
    )


def find_near_duplicate_edges(
    fingerprints: DataFrame, config: SimHashConfig
) -> DataFrame:
    """Return edges between distinct ``fingerprint`` values.

    The edges form the same connected components as the full set of pairs within the radius.
    """
    radius = config.radius

    def build_spanning_forests(
        tile_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in tile_batches:
            sizes = pc.list_value_length(batch["members"])
            for tiles in batches.slice_by_size(
                batch["members"], sizes, _FINGERPRINTS_PER_PASS
            ):
                members = tiles.flatten().to_numpy()
                offsets = tiles.offsets.to_numpy()
                pairs = find_pairs_within_radius(
                    members.view(np.uint64), offsets - offsets[0], radius
                )
                roots = members[local_connected_components(len(members), *pairs)]
                yield pa.record_batch({"one": members, "other": roots}).filter(
                    members != roots
                )

    return _build_candidate_tiles(fingerprints, config).mapInArrow(
        build_spanning_forests, "one long, other long"
    )


def _row_key(id_column: str, text_column: str) -> Column:
    """Build a composite key from the id and text hash that sorts by id with nulls last."""
    return F.struct(
        F.isnull(id_column).alias("has_no_id"),
        F.col(id_column).alias("id"),
        F.xxhash64(text_column).alias("digest"),
    )


def _fingerprint_documents(
    docs: DataFrame, config: SimHashConfig, id_column: str, text_column: str
) -> DataFrame:
    salt = F.pmod(
        F.xxhash64(F.monotonically_increasing_id()),
        get_shuffle_partition_count(docs.sparkSession),
    )
    key = _row_key(id_column, text_column)
    fingerprint = config.fingerprint(text_column)
    fingerprinted = docs.select(key.alias("key"), fingerprint.alias("fingerprint"))
    return materialize(fingerprinted.withColumn("salt", salt))


def _group_fingerprints(fingerprinted: DataFrame, config: SimHashConfig) -> DataFrame:
    """Assign each distinct fingerprint to a duplicate group.

    Each row holds the fingerprint's ``salts``, its smallest row key (``first``) and the smallest
    row key in its group (``keeper``).
    """
    aggregations = F.min("key").alias("first"), F.collect_set("salt").alias("salts")
    distinct = materialize(fingerprinted.groupBy("fingerprint").agg(*aggregations))
    components = connected_components(find_near_duplicate_edges(distinct, config))
    components = components.withColumnRenamed("node", "fingerprint")

    members = materialize(components.join(distinct.drop("salts"), "fingerprint"))
    canonical_keys = materialize(
        members.groupBy("component").agg(F.min("first").alias("keeper"))
    )
    assignments = members.join(canonical_keys, "component").select(
        "fingerprint", "keeper"
    )
    joined = distinct.join(assignments, "fingerprint", "left")
    return joined.withColumn("keeper", F.coalesce("keeper", "first"))


def _band_masks(radius: int) -> list[int]:
    """Return a bit mask for each pair of bands.

    Bands are interleaved so that any few bit planes can distinguish fingerprints within a bucket.
    """
    n_bands = radius + _MIN_MATCHING_BANDS
    bands = [
        sum(1 << bit for bit in range(band, 64, n_bands)) for band in range(n_bands)
    ]
    masks = [sum(band_pair) for band_pair in combinations(bands, _MIN_MATCHING_BANDS)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _build_candidate_tiles(fingerprints: DataFrame, config: SimHashConfig) -> DataFrame:
    """Group fingerprints into tiles of about two slices so every near-duplicate pair shares a tile."""
    buckets = (
        F.xxhash64(F.lit(mask), F.col("fingerprint").bitwiseAND(mask))
        for mask in _band_masks(config.radius)
    )
    bucketed = fingerprints.select(
        "fingerprint", F.explode(F.array(*buckets)).alias("bucket")
    )
    candidate_buckets = materialize(
        bucketed.groupBy("bucket").count().filter(F.col("count") > 1)
    )

    n_slices = F.greatest(F.ceil(F.col("count") / config.slice_rows), F.lit(2))
    slice_id = F.pmod(F.xxhash64("fingerprint"), n_slices)
    other_slice_ids = F.array_remove(
        F.sequence(F.lit(0).cast("long"), n_slices - 1), slice_id
    )
    return (
        bucketed.join(candidate_buckets, "bucket")
        .withColumn("partner", F.explode(other_slice_ids))
        .groupBy(
            "bucket", F.least(slice_id, "partner"), F.greatest(slice_id, "partner")
        )
        .agg(F.collect_list("fingerprint").alias("members"))
        .select("members")
    )


def _compute_fingerprints(shingle_words: int, texts: pa.StringArray) -> pa.Array:
    words, offsets = batches.split_words(pc.ascii_lower(texts))
    n_words = np.diff(offsets)
    text_ids = batches.offsets_to_parent_indices(offsets)

    n_starts = max(len(words) - shingle_words + 1, 0)
    is_same_text = text_ids[:n_starts] == text_ids[shingle_words - 1 :]
    columns = (words[shift : shift + n_starts] for shift in range(shingle_words))
    shingles = pc.binary_join_element_wise(*columns, " ").filter(is_same_text)
    fingerprints = _majority_bits(
        _hash_shingles(shingles), text_ids[:n_starts][is_same_text], len(texts)
    )

    is_short = (n_words > 0) & (n_words < shingle_words)
    short_texts = batches.to_list_array(offsets, words).filter(is_short)
    fingerprints[is_short] = _hash_shingles(pc.binary_join(short_texts, " "))
    return pa.array(fingerprints.view(np.int64))


def _hash_shingles(shingles: pa.StringArray) -> np.ndarray:
    encoded = shingles.cast(pa.binary()).to_numpy(zero_copy_only=False).tolist()
    return np.array(list(map(xxhash.xxh64_intdigest, encoded, repeat(_SEED))), "<u8")


def _majority_bits(
    hashes: np.ndarray, text_ids: np.ndarray, n_texts: int
) -> np.ndarray:
    """Return the bits set in more than half of each text's hashes, counted with byte histograms."""
    bin_offsets, bit_counts = text_ids * 256, []
    for byte in hashes.view(np.uint8).reshape(-1, 8).T:
        histograms = np.bincount(bin_offsets + byte, minlength=n_texts * 256).reshape(
            n_texts, 256
        )
        bit_counts.append(histograms.astype(float) @ _BYTE_TO_BITS)
    is_set = (
        2 * np.hstack(bit_counts) > np.bincount(text_ids, minlength=n_texts)[:, None]
    )
    return np.packbits(is_set, axis=1, bitorder="little").view("<u8").ravel()
