"""Tests for k-nearest-neighbour quality scoring. Low-quality texts are deliberately corrupted."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shelfcast.llm import jobs, quality
from shelfcast.llm.tokens import Scanner
from shelfcast.sources.small_tables import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_rows_equal,
    make_documents_df,
    prose,
    write_corpus,
)
from tests.support import collect_by_key


def make_low_quality_text(seed):
    return prose(40, seed).upper().replace(" ", "!! ")


def test_held_out_documents_are_classified_correctly(spark, medium_dir):
    scores = collect_by_key(jobs.quality_scores(spark, medium_dir), "doc_id")
    assert all(
        r.held_out == (zlib.crc32(b"%d" % r.doc_id) % 3 == 1) for r in scores.values()
    )
    labels = spark.read.parquet(f"{medium_dir}/labels.parquet").collect()
    for label in (0, 1):
        class_rows = [scores[row.doc_id] for row in labels if row.quality == label]
        assert (
            np.mean([row.predicted == label for row in class_rows if row.held_out])
            >= 0.95
        )


def test_blockwise_knn_scores_match_brute_force(monkeypatch):
    monkeypatch.setattr(quality, "_BLOCK_PRODUCTS", 200)
    texts = pa.array(
        [
            prose(30, seed) if seed % 3 else make_low_quality_text(seed)
            for seed in range(80)
        ]
    )
    terms = quality.term_vectors(Scanner(), texts)
    labels = np.random.default_rng(0).integers(2, size=60).astype(float)
    model = quality.QualityModel.from_terms(
        terms[:60], labels, n_dimensions=8, n_neighbours=4
    )
    for score, vector in zip(model.vote(terms), terms @ model.projection):
        similarities = [
            vector @ example / np.linalg.norm(vector) for example in model.examples
        ]
        weights, neighbour_labels = zip(*sorted(zip(similarities, model.labels))[-4:])
        assert score == pytest.approx(np.average(neighbour_labels, weights=weights))


def test_training_and_scoring_handle_edge_case_rows(spark):
    rows = [
        (100 + seed, make_low_quality_text(seed) if seed % 2 else prose(40, seed))
        for seed in range(60)
    ]
    labels = [(doc_id, 1 - doc_id % 2) for doc_id, _ in rows]
    labels += [(1, 1), (4, None), (8, 0), (8, 1), (None, 0), (999, 1)]
    docs_df = make_documents_df(spark, rows + EDGE_CASE_DOCUMENTS)
    docs_df = docs_df.withColumns({"SCORE": F.lit(9), "label": F.lit(9)})
    labels_df = create_small_dataframe(spark, labels, "doc_id long, quality int")
    model = quality.fit_quality_model(docs_df, labels_df, max_examples=40)
    assert 35 <= len(model.examples) <= 40

    scored_df = quality.score_quality(docs_df, model)
    assert scored_df.columns == ["doc_id", "text", "label", "score"]
    results = scored_df.collect()
    assert len(results) == len(rows + EDGE_CASE_DOCUMENTS)
    assert all(0 <= row.score <= 1 for row in results)
    score_by_id = {row.doc_id: row.score for row in results}
    assert [score_by_id[doc_id] for doc_id in (1, 2, 3, 11, 100, 101)] == [
        0,
        0,
        0,
        1,
        1,
        0,
    ]


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    held_out_ids = [
        doc_id for doc_id in range(20) if zlib.crc32(b"%d" % doc_id) % 3 == 1
    ]
    rows = [(doc_id, prose(20)) for doc_id in [*held_out_ids, None]]
    data_dir = write_corpus(
        tmp_path, documents=rows, labels=[(doc_id, 0) for doc_id in held_out_ids]
    )
    expected = [(doc_id, doc_id is not None, 0.5, 1) for doc_id, _ in rows]
    assert_rows_equal(jobs.quality_scores(spark, data_dir), expected)
