"""Tests for Huffman codes against exhaustive search, and for token file round trips."""

import itertools
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException, PythonException
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfcast.llm import jobs
from shelfcast.llm.huffman import BLOCK_TOKENS, CanonicalCode, code_lengths
from shelfcast.llm.inputs import default_tokenizer_file
from shelfcast.llm.library_words import WordEncoder
from shelfcast.llm.token_files import read_token_files, tokenize, write_token_files
from shelfcast.session import default_settings
from shelfcast.sources.small_tables import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_rows_equal,
    make_documents_df,
    prose,
    write_corpus,
)


def assert_stored_contiguously(stored_df):
    rows = sorted(stored_df.collect(), key=lambda row: (row.start, row.n_tokens))
    assert [row.start for row in rows] == [
        0,
        *itertools.accumulate(r.n_tokens for r in rows),
    ][:-1]
    doc_ids = [
        -np.inf if row.doc_id is None else row.doc_id for row in rows if row.n_tokens
    ]
    assert doc_ids == sorted(doc_ids)


@pytest.mark.parametrize(
    "counts", [[1, 1, 2, 4, 8, 90], [5] * 6, [1, 2, 3, 50, 50], [3, 9]]
)
@pytest.mark.parametrize("max_bits", [3, 4, 5])
def test_code_lengths_are_optimal_within_max_bits(counts, max_bits):
    candidates = itertools.combinations_with_replacement(
        range(max_bits, 0, -1), len(counts)
    )
    feasible = (lengths for lengths in candidates if sum(2.0**-n for n in lengths) <= 1)
    actual_lengths = code_lengths(np.array(counts), max_bits)
    assert actual_lengths.max() <= max_bits and (2.0**-actual_lengths).sum() == 1
    assert actual_lengths @ counts == min(
        np.dot(lengths, counts) for lengths in feasible
    )


def test_canonical_codes_are_ordered_by_length_then_token_id():
    code = CanonicalCode(np.array([7, 3, 9, 5]), np.array([3, 3, 1, 2]))
    stream, _ = code.encode(np.array([9, 5, 3, 7]))
    assert f"{int.from_bytes(stream):016b}" == "0" + "10" + "110" + "111" + "0" * 7


@pytest.mark.parametrize("n_ids, max_bits", [(1, 8), (40, 24), (300, 9)])
def test_blocks_decode_independently(n_ids, max_bits):
    counts = 2 ** np.minimum(np.arange(n_ids), 40)
    code = CanonicalCode(np.arange(n_ids), code_lengths(counts, max_bits))
    token_ids = np.random.default_rng(0).integers(n_ids, size=3 * BLOCK_TOKENS + 17)
    stream, checkpoints = code.encode(token_ids)
    assert (
        code.decode(stream, checkpoints, len(token_ids)).tolist() == token_ids.tolist()
    )
    third_block = code.decode(stream, checkpoints[2:3], BLOCK_TOKENS)
    assert (
        third_block.tolist() == token_ids[2 * BLOCK_TOKENS : 3 * BLOCK_TOKENS].tolist()
    )


def test_token_files_round_trip_in_order_across_parts_and_segments(spark, tmp_path):
    rng = np.random.default_rng(0)
    doc_ids = [*rng.permutation(200).tolist(), *[77] * 100, None, -5]
    rows = [
        (doc_id, rng.integers(70_000, size=rng.integers(60)).tolist())
        for doc_id in doc_ids
    ] + [(3, None)]
    docs_df = create_small_dataframe(
        spark, rows, "doc_id long, token_ids array<int>"
    ).withColumn("ids", F.lit(0))
    with default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_files(
            docs_df, str(tmp_path), vocabulary_size=70_000, segment_tokens=300
        )
    assert spark.read.parquet(f"{tmp_path}/parts").count() > 4

    stored_df = read_token_files(spark, str(tmp_path))
    expected = [
        (doc_id, np.array(tokens or [], "<u4").tobytes()) for doc_id, tokens in rows
    ]
    assert_rows_equal(stored_df.select("doc_id", "token_bytes"), expected)
    assert_stored_contiguously(stored_df)
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(docs_df, str(tmp_path), vocabulary_size=70_000)


def test_out_of_range_token_id_raises(spark, tmp_path):
    docs_df = create_small_dataframe(
        spark, [(1, [256])], "doc_id long, token_ids array<int>"
    )
    with pytest.raises(PythonException, match="between 0 and 255"):
        write_token_files(docs_df, str(tmp_path), vocabulary_size=256)


@pytest.mark.parametrize("lower_casing", [True, False])
def test_word_encoder_matches_tokenizer_on_random_words(lower_casing):
    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    rng = random.Random(0)
    if not lower_casing:
        tokenizer.normalizer = None
    encoder = WordEncoder(tokenizer)
    assert encoder.has_shortcut == lower_casing
    fragments = (
        "the The ING q Z s . , 's é İ 7 \u0301 <|endoftext|> <|ENDOFTEXT|>".split()
    )
    for n_words in (0, 1, 2000, 2000):
        words = [
            "".join(rng.choices(fragments, k=rng.randint(1, 4))) for _ in range(n_words)
        ]
        expected = [
            tokenizer.encode(word, add_special_tokens=False).ids for word in words
        ]
        assert encoder.encode(pa.array(words, pa.string())).to_pylist() == expected


@pytest.mark.parametrize(
    "awkward", ["2^8 ^ a^ ^^ ^b", "\u00a0 \u0301e \u2003\u2003 it 's"]
)
def test_batched_encoding_preserves_word_boundaries(spark, awkward):
    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    texts = [f"{prose(900)} {awkward} {prose(900, 1)}", *awkward.split(" ")]
    encoded_df = tokenize(
        make_documents_df(spark, enumerate(texts)).coalesce(1), tokenizer, by_words=True
    )
    expected = [
        (text, tokenizer.encode(text, add_special_tokens=False).ids) for text in texts
    ]
    assert_rows_equal(encoded_df.select("text", "token_ids"), expected)


@pytest.mark.parametrize("word_by_word", [True, False])
def test_token_file_index_matches_tokenizer_on_edge_cases(
    spark, tmp_path, word_by_word
):
    tokenizer = Tokenizer.from_file(default_tokenizer_file())

    def make_expected_row(doc_id, text):
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        return doc_id, len(token_ids), zlib.crc32(token_ids.tobytes())

    data_dir = write_corpus(tmp_path, documents=EDGE_CASE_DOCUMENTS)
    tokenizer_file = None if word_by_word else default_tokenizer_file()
    index_df = jobs.token_file_index(spark, data_dir, tokenizer_file=tokenizer_file)
    assert_rows_equal(
        index_df.drop("start"),
        itertools.starmap(make_expected_row, EDGE_CASE_DOCUMENTS),
    )
    assert_stored_contiguously(index_df)
