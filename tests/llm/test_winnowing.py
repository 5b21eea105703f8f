"""Tests for winnowing fingerprints against a Python reference implementation."""

import pytest
import xxhash
from pyspark.sql import functions as F

from shelfcast.llm.winnowing import (
    BASE,
    MODULUS,
    WinnowingConfig,
    format_fingerprint,
    fingerprint_texts,
)
from shelfcast.sources.small_tables import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_jvm_only_plan,
    assert_rows_equal,
    make_documents_df,
    prose,
)


def reference_fingerprint(text, k, window):
    normalized = "".join(
        f" {c} " if "\u2e80" <= c <= "\u9fff" else c for c in (text or "").lower()
    )
    digests = (xxhash.xxh64_digest(word, 42) for word in normalized.encode().split())
    word_hashes = [int.from_bytes(digest, signed=True) % MODULUS for digest in digests]
    if not word_hashes:
        return ""
    kgrams = (word_hashes[i : i + k] for i in range(max(len(word_hashes) - k + 1, 1)))
    hashes = [
        sum(h * BASE ** (k - 1 - i) for i, h in enumerate(kgram)) % MODULUS
        for kgram in kgrams
    ]
    selected_positions = {
        min(
            range(start, min(start + window, len(hashes))),
            key=lambda i: (hashes[i], -i),
        )
        for start in range(max(len(hashes) - window + 1, 1))
    }
    return ",".join(f"{i}:{hashes[i]:X}" for i in sorted(selected_positions))


@pytest.mark.parametrize("k, window", [(5, 8), (2, 5), (1, 1)])
def test_fingerprints_match_reference_implementation(spark, k, window):
    rows = (
        EDGE_CASE_DOCUMENTS
        + [(n, prose(n, n)) for n in range(1, 40)]
        + [(0, "x y " * 30)]
    )
    docs_df = make_documents_df(spark, rows).withColumn("fingerprint", F.lit(0))
    fingerprints_df = fingerprint_texts(docs_df, winnowing=WinnowingConfig(k, window))
    assert_jvm_only_plan(fingerprints_df)
    expected = [
        (doc_id, reference_fingerprint(text, k, window)) for doc_id, text in rows
    ]
    assert_rows_equal(
        fingerprints_df.select("doc_id", format_fingerprint("fingerprint")), expected
    )


def test_shared_passage_at_guarantee_threshold_matches_at_expected_offset(spark):
    passages = [prose(WinnowingConfig().guarantee, 1000 + n) for n in range(60)]
    rows = [
        (
            n,
            f"{prose(n + 1, n)} {passage} {prose(20, 100 + n)}",
            f"{prose(7, 200 + n)} {passage}",
        )
        for n, passage in enumerate(passages)
    ]
    pairs_df = create_small_dataframe(spark, rows, "n long, text string, other string")
    for row in fingerprint_texts(pairs_df, {"other": "other"}).collect():
        shifted_fingerprint = {
            (position - (row.n + 1) + 7, value) for position, value in row.fingerprint
        }
        assert shifted_fingerprint & set(row.other_fingerprint)
        assert 0 < row.near_other < 1


def test_similarity_of_equal_unrelated_and_empty_texts(spark):
    text, unrelated_text = prose(50), prose(50, 1)
    rows = [
        (text, text.upper(), 1.0),
        (text, unrelated_text, 0.0),
        (None, "", 1.0),
        (text, None, 0.0),
    ]
    pairs_df = create_small_dataframe(
        spark, rows, "text string, other string, expected double"
    )
    assert all(
        r.near_it == r.expected
        for r in fingerprint_texts(pairs_df, {"it": "other"}).collect()
    )
