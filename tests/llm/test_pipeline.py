"""Tests for pipeline stages on known cases and all jobs on empty tables. All text is synthetic."""

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from shelfcast.llm import chat, jobs, winnowing
from shelfcast.llm.inputs import default_tokenizer_file, read_corpus_table
from shelfcast.sources.storage import materialize
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, assert_rows_equal, prose, write_corpus

BENCHMARK_ITEM = prose(20, 999)
CLEAN_DOCS = [(100 + n, prose(500, 100 + n)) for n in range(20)]
LOW_QUALITY_DOCS = [
    (200 + n, prose(80, 200 + n).replace(" ", "### ")) for n in range(20)
]
DUPLICATE_DOCS = [
    (300, CLEAN_DOCS[0][1]),
    (301, CLEAN_DOCS[1][1] + " more"),
    CLEAN_DOCS[2],
]
CONTAMINATED_DOC = (400, f"{prose(100, 400)} {BENCHMARK_ITEM} {prose(100, 401)}")
PII_TEMPLATE = f"{prose(100, 500)} Write to {{}} today."


def test_pipeline_filters_deduplicates_decontaminates_and_redacts(spark, tmp_path):
    rows = [
        *CLEAN_DOCS,
        *LOW_QUALITY_DOCS,
        *DUPLICATE_DOCS,
        CONTAMINATED_DOC,
        (500, PII_TEMPLATE.format("a@example.org")),
        (600, None),
    ]
    labels = [
        (doc_id, int(doc_id < 200)) for doc_id, _ in CLEAN_DOCS + LOW_QUALITY_DOCS
    ]
    data_dir = write_corpus(
        tmp_path, documents=rows, labels=labels, benchmark=[(1, BENCHMARK_ITEM)]
    )
    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    retained_docs = [*CLEAN_DOCS, (500, PII_TEMPLATE.format("[EMAIL]"))]
    expected = [
        (doc_id, tokenizer.encode(text, add_special_tokens=False).ids)
        for doc_id, text in retained_docs
    ]
    assert_rows_equal(
        corpus_pipeline.run(spark, data_dir).select("doc_id", "token_ids"), expected
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_stage_preserves_input_columns(spark, tmp_path, name, stage):
    rows = [
        (*row, None, "web", 3)
        for row in [*EDGE_CASE_DOCUMENTS, (12, "to a@example.org")]
    ]
    data_dir = write_corpus(tmp_path, documents=rows)
    extra_columns = {
        column: F.lit("kept")
        for column in ("score", "n_words", "others", "original", "a.b")
    }
    docs_df = read_corpus_table(spark, data_dir, "documents").withColumns(extra_columns)
    result_df = materialize(stage(spark, docs_df, data_dir))
    assert result_df.dtypes == docs_df.dtypes

    expected_by_stage = {
        "quality": rows[3:],
        "near_duplicates": [rows[0], *dict.fromkeys(rows[3:])],
        "personal_data": [*rows[:-1], (12, "to [EMAIL]", None, "web", 10)],
    }
    assert_rows_equal(
        result_df,
        [
            (*row, *["kept"] * len(extra_columns))
            for row in expected_by_stage.get(name, rows)
        ],
    )


@pytest.mark.parametrize("job", [*jobs.JOBS, corpus_pipeline.run])
def test_job_returns_no_rows_for_empty_tables(spark, tmp_path, job):
    assert job(spark, write_corpus(tmp_path)).collect() == []


def test_empty_tables_produce_no_windows_or_fingerprints(spark, tmp_path):
    data_dir = write_corpus(tmp_path)
    assert (
        chat.format_windows(
            read_corpus_table(spark, data_dir, "conversations")
        ).collect()
        == []
    )
    docs_df = read_corpus_table(spark, data_dir, "documents")
    assert winnowing.fingerprint_texts(docs_df).collect() == []
