"""Tests for SimHash near-duplicate grouping against a brute-force all-pairs reference."""

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from shelfcast.llm import jobs, simhash
from shelfcast.llm.bit_slices import find_pairs_within_radius
from shelfcast.llm.components import connected_components
from shelfcast.sources.small_tables import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_rows_equal,
    make_documents_df,
    prose,
    write_corpus,
)

NEAR_DUPLICATES = [
    (100 + n, f"{prose(400, n % 3 + 1)} {prose(n // 3, n)}") for n in range(45)
]


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(b" ".join(s), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_connected_components(fingerprints):
    """Return the smallest index in each fingerprint's connected component."""
    values = np.array(fingerprints, np.uint64)
    adjacency = np.bitwise_count(values[:, None] ^ values) <= 3
    labels = np.arange(len(values))
    while (
        (new_labels := np.where(adjacency, labels, len(values)).min(axis=1)) < labels
    ).any():
        labels = new_labels
    return labels


def make_fingerprint_chain(count, seed=0):
    """Generate distinct fingerprints, each a small Hamming distance from the previous one."""
    rng = np.random.default_rng(seed)
    flip_counts = (n % 7 // 2 + 1 for n in range(count))
    flip_masks = [
        sum({1 << int(bit) for bit in rng.integers(64, size=n_flips)})
        for n_flips in flip_counts
    ]
    return np.bitwise_xor.accumulate(np.array(flip_masks, np.uint64))


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 9])
def test_bit_sliced_pair_search_matches_brute_force_per_bucket(radius):
    fingerprints = np.repeat(make_fingerprint_chain(200), 2)
    offsets = np.array([0, 1, 1, 64, 70, 333, 400])
    bucket_ids = np.repeat(np.arange(6), np.diff(offsets))
    is_pair = (np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= radius) & (
        bucket_ids[:, None] == bucket_ids
    )
    actual_pairs = sorted(zip(*find_pairs_within_radius(fingerprints, offsets, radius)))
    assert actual_pairs == list(zip(*np.nonzero(np.triu(is_pair, 1))))


def test_tiling_skewed_buckets_preserves_connected_components(spark):
    skewed_fingerprints = (
        np.random.default_rng(0).integers(1 << 16, size=150).astype(np.uint64) << 48
    )
    fingerprints = np.unique(
        np.concatenate([make_fingerprint_chain(150), skewed_fingerprints])
    )
    fingerprints_df = create_small_dataframe(
        spark, zip(fingerprints.view(np.int64).tolist()), "fingerprint long"
    )
    edges_df = simhash.find_near_duplicate_edges(
        fingerprints_df, simhash.SimHashConfig(slice_rows=2)
    )
    component_by_node = dict(connected_components(edges_df).collect())
    labels = [
        component_by_node.get(node, node)
        for node in fingerprints.view(np.int64).tolist()
    ]
    assert [labels.index(label) for label in labels] == reference_connected_components(
        fingerprints
    ).tolist()


def test_near_duplicate_groups_match_brute_force(spark, tmp_path):
    rows = sorted(
        EDGE_CASE_DOCUMENTS + NEAR_DUPLICATES + [(None, "one")],
        key=lambda row: row[0] or 10**6,
    )
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    expected = [
        (doc_id, f"{fingerprint:016x}", rows[root_index][0])
        for (doc_id, _), fingerprint, root_index in zip(
            rows, fingerprints, reference_connected_components(fingerprints)
        )
    ]
    assert len({row[2] for row in expected}) < len(set(fingerprints))
    assert_rows_equal(
        jobs.near_duplicate_groups(spark, write_corpus(tmp_path, documents=rows)),
        expected,
    )


def test_deduplication_keeps_one_row_per_group(spark):
    rows = sorted(
        EDGE_CASE_DOCUMENTS + NEAR_DUPLICATES[:6], key=lambda row: row[0] or 10**6
    )
    root_indices = set(
        reference_connected_components(
            [reference_fingerprint(text) for _, text in rows]
        )
    )
    docs_df = make_documents_df(spark, rows).withColumns(
        {"fingerprint": F.lit(1), "keeper": F.lit(2)}
    )
    assert_rows_equal(
        simhash.drop_near_duplicates(docs_df), [(*rows[i], 1, 2) for i in root_indices]
    )
