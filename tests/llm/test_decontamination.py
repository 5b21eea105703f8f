"""Test Wu-Manber search against a brute-force scan and SQL, using synthetic benchmark items."""

import random

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfcast.llm import jobs
from shelfcast.llm.decontamination import WuManber, find_contamination
from shelfcast.llm.definitions import BENCHMARK_OVERLAP_SQL
from shelfcast.sources.small_tables import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_rows_equal,
    make_documents_df,
    prose,
    write_corpus,
)
from tests.support import assert_same_rows


def assert_matches_sql(spark, data_dir):
    connection = duckdb.connect()
    for name in ("documents", "benchmark"):
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    actual = jobs.benchmark_overlap(spark, data_dir).toArrow()
    assert_same_rows(actual, connection.sql(BENCHMARK_OVERLAP_SQL).to_arrow_table())
    assert set(actual["contaminated"].to_pylist()) == {True, False}


@pytest.mark.parametrize(
    "length, n_symbols", [(1, 50), (2, 9), (7, 2), (10, 2), (10, 1000)]
)
def test_finds_all_pattern_occurrences(length, n_symbols):
    rng = np.random.default_rng(0)
    text = rng.integers(n_symbols, size=2000).astype(np.uint32)
    windows = np.lib.stride_tricks.sliding_window_view(text, length)
    patterns = np.unique(windows[[0, -1, *rng.integers(len(windows), size=30)]], axis=0)
    expected = np.argwhere((windows[:, None] == patterns).all(axis=2))
    assert sorted(zip(*WuManber(patterns).find(text))) == list(map(tuple, expected))


def test_supplied_documents_match_sql(spark, small_dir):
    assert_matches_sql(spark, small_dir)


def test_edge_cases_match_sql(spark, tmp_path):
    items = [
        (9, "One"),
        (10, "ONE!"),
        (2, "one two"),
        (3, None),
        (4, "?!"),
        (None, "row without"),
    ]
    items += [
        (5, "again " * 12),
        (6, prose(25)),
        (6, "same row"),
        (7, "école"),
        (8, "s ÉCOLE"),
    ]
    assert_matches_sql(
        spark, write_corpus(tmp_path, documents=EDGE_CASE_DOCUMENTS, benchmark=items)
    )


def test_sharded_benchmark_matches_unsharded(spark):
    rng = random.Random(0)
    texts = [" ".join(rng.choices("abcd", k=rng.randrange(12))) for _ in range(60)]
    docs = make_documents_df(spark, enumerate(texts)).withColumn("item_ids", F.lit(0))
    benchmark = create_small_dataframe(
        spark, enumerate(texts[:12]), "item_id long, text string"
    ).coalesce(1)
    expected = find_contamination(docs, benchmark, window=4).collect()
    assert_rows_equal(
        find_contamination(docs, benchmark, window=4, shard_bytes=70), expected
    )


def test_empty_benchmark_has_no_matches(spark):
    benchmark = create_small_dataframe(spark, [], "item_id long, text string")
    actual = find_contamination(make_documents_df(spark, [(1, "a b")]), benchmark)
    assert_rows_equal(actual, [(1, "a b", 2, [], [])])
