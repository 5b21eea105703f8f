"""Tests for PII detection and redaction. All names, addresses, numbers and credentials are fake."""

import hashlib
import itertools
import random
import re

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shelfcast.llm import jobs, pii
from shelfcast.llm.pii_examples import generate_synthetic_examples
from shelfcast.llm.skip_chain import propagate_beliefs
from shelfcast.sources.small_tables import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_rows_equal,
    make_documents_df,
    prose,
    write_corpus,
)


def reference_spans(text):
    def extract_digits(match):
        return [int(char) for char in match if char in "0123456789"]

    def is_luhn_valid(digits):
        weighted = (digit * (1 + i % 2) for i, digit in enumerate(digits[::-1]))
        return sum(sum(divmod(value, 10)) for value in weighted) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda m: max(map(int, m.split("."))) <= 255),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda m: 13 <= len(extract_digits(m)) <= 19
            and is_luhn_valid(extract_digits(m)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda m: 9 <= len(extract_digits(m)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def find_pii(text, tagger=None):
    (spans,) = (tagger or pii.default_tagger()).spans(pa.array([text]))
    return [(kind, text[start:end]) for kind, start, end in spans]


def test_pattern_spans_match_regex_reference():
    rng = random.Random(0)
    fragments = "a@b.c|_|@|.|.|1.2|256|007|é😀| |-|+1|(555)|4111 1111|11111111|555-0100|x".split(
        "|"
    )
    texts = ["".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(3000)]
    detected_spans = pii.default_tagger().spans(pa.array(texts))
    pattern_spans = [
        [span for span in spans if span[0] in pii.PATTERN_KINDS]
        for spans in detected_spans
    ]
    assert pattern_spans == [reference_spans(text) for text in texts]
    assert {span[0] for spans in pattern_spans for span in spans} == set(
        pii.PATTERN_KINDS
    )


def test_patterns_handle_long_inputs_without_hanging_or_overflow():
    text = (
        "x" * 300_000
        + " a@b.org "
        + "7" * 300_000
        + " "
        + "9" * 5000
        + ".1.1.1 and 10.0.0.1"
    )
    assert find_pii(text) == [("email", "a@b.org"), ("ip", "10.0.0.1")]


def test_skip_edges_propagate_name_label_to_distant_mentions():
    trailing_text = (
        f"{prose(300)} Okafor left. {prose(300, 1)} We thank OKAFOR, "
        + "and Okafor too " * 30
    )
    assert find_pii(trailing_text) == []
    mentions = [
        word for _, word in find_pii(f"We met Dr. Ada Okafor today. {trailing_text}")
    ]
    assert mentions == ["Ada Okafor", "Okafor", "OKAFOR"] + ["Okafor"] * 30


def test_skip_edges_link_spelling_variants_but_not_unrelated_words():
    words = ["MULLER", "Müllers", "Mullet", "Muller", "This"]
    trailing_text = " ".join(
        f"{prose(40, seed)} We saw {word} too." for seed, word in enumerate(words)
    )
    assert find_pii(trailing_text) == []
    mentions = [
        word for _, word in find_pii(f"We met Dr. Thi Müller today. {trailing_text}")
    ]
    assert mentions == ["Thi Müller", "MULLER", "Müllers", "Muller"]


def test_context_does_not_leak_across_documents():
    texts = ["We met Dr. Okafor today", "Okafor left", "Dear", "Lindqvist, hello"]
    assert pii.default_tagger().spans(pa.array(texts)) == [
        [("name", 11, 17)],
        [],
        [],
        [],
    ]


def test_tagger_precision_and_recall_on_held_out_examples():
    texts, true_spans = zip(*generate_synthetic_examples(400, seed=1))
    predicted_spans = pii.default_tagger().spans(pa.array(texts))
    true_positives = sum(
        len(set(predicted) & set(expected))
        for predicted, expected in zip(predicted_spans, true_spans)
    )
    assert true_positives / sum(map(len, true_spans)) > 0.8
    assert true_positives / sum(map(len, predicted_spans)) > 0.8


def test_tagger_adds_only_secrets_to_pattern_spans_in_sample_corpus(medium_dir):
    texts = pq.read_table(f"{medium_dir}/documents.parquet")["text"].combine_chunks()
    for text, spans in zip(texts.to_pylist(), pii.default_tagger().spans(texts)):
        secrets = [
            ("secret", *m.span(1))
            for m in re.finditer('(?i)token = "([0-9a-f]+)"', text)
        ]
        assert set(secrets) <= set(spans)
        assert "token" in text.lower() or spans == reference_spans(text)


def test_belief_propagation_approximates_exact_marginals():
    rng = np.random.default_rng(0)
    unary_scores, chain_weights, skip_weights = rng.normal(size=(3, 6)), *rng.normal(
        scale=0.5, size=(2, 3, 3)
    )
    edges = np.array([[0, 0], [3, 5]])
    unnormalized = np.zeros_like(unary_scores)
    for labels in map(np.array, itertools.product(range(3), repeat=6)):
        pairwise_score = (
            chain_weights[labels[:-1], labels[1:]].sum()
            + skip_weights[*labels[edges]].sum()
        )
        unnormalized[labels, range(6)] += np.exp(
            unary_scores[labels, range(6)].sum() + pairwise_score
        )
    beliefs = propagate_beliefs(
        unary_scores, np.zeros(6), edges, chain_weights, skip_weights, n_sweeps=30
    )
    assert beliefs.marginals == pytest.approx(
        unnormalized / unnormalized.sum(axis=0), abs=0.01
    )


def test_report_uses_code_point_offsets_and_lists_model_spans_last(spark, tmp_path):
    text = 'token = "9f2c41d7b0e6a385" 😀 +1 (555) 555-0100 or é a@b.org'
    data_dir = write_corpus(tmp_path, documents=[(0, text), *EDGE_CASE_DOCUMENTS])
    pattern_spans = "email:52:59,phone:29:46"
    empty_digest = hashlib.sha256().hexdigest()
    pii_row = (
        0,
        1,
        0,
        0,
        1,
        hashlib.sha256(pattern_spans.encode()).hexdigest(),
        f"{pattern_spans},secret:9:25",
    )
    clean_rows = (
        (doc_id, 0, 0, 0, 0, empty_digest, "") for doc_id, _ in EDGE_CASE_DOCUMENTS
    )
    assert_rows_equal(jobs.personal_data(spark, data_dir), [pii_row, *clean_rows])


def test_redaction_merges_overlapping_spans_and_preserves_clean_text(spark):
    rows = [
        (0, "Dear Ada, pay +378282246310005 or ask a@b.org. Ada"),
        *EDGE_CASE_DOCUMENTS,
    ]
    redacted_df = pii.redact(
        make_documents_df(spark, rows).withColumn("spans", F.lit(7))
    )
    expected = [
        (0, "Dear [NAME], pay [PHONE] or ask [EMAIL]. [NAME]"),
        *EDGE_CASE_DOCUMENTS,
    ]
    assert_rows_equal(
        redacted_df.select("doc_id", "text", "spans"), [(*row, 7) for row in expected]
    )


def test_fit_tagger_learns_new_context_cues_from_annotations(spark):
    names = [prose(1, seed).rstrip(".") + "son" for seed in range(40)]
    rows = [
        (f"to Skipper {name} we owe it", [("name", 11, 11 + len(name))])
        for name in names
    ]
    schema = "text string, spans array<struct<kind: string, start: int, end: int>>"
    tagger = pii.fit_tagger(
        create_small_dataframe(spark, [*rows, (None, None)], schema)
    )
    assert find_pii("ask Skipper Quill we say", tagger) == [("name", "Quill")]
    assert find_pii("ask Skipper Quill we say") == []
