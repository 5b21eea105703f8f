"""Test the trie-based BPE encoder against the tokenizers library."""

import hashlib
import itertools
import os
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfcast.llm import bpe, jobs
from shelfcast.llm.inputs import default_tokenizer_file
from shelfcast.llm.word_cache import WordCache
from shelfcast.sources.small_tables import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_rows_equal,
    make_documents_df,
    write_corpus,
)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(default_tokenizer_file())


@pytest.fixture(scope="module")
def encoder():
    return bpe.TrieEncoder(bpe.Vocabulary(default_tokenizer_file()))


def assert_same_ids(cache, library, texts):
    expected = [
        encoding.ids
        for encoding in library.encode_batch(texts, add_special_tokens=False)
    ]
    assert cache.encode(pa.array(texts)).to_pylist() == expected


def test_trie_stores_shared_prefixes_once():
    trie = bpe.Trie.of(pa.array(["car", "card", "care", "cat", "do"]))
    assert bytes(trie.byte) == b"carrdetdo"
    assert trie.depth.tolist() == [1, 2, 3, 3, 4, 4, 3, 1, 2]
    assert trie.is_leaf.tolist() == [0, 0, 1, 0, 1, 1, 1, 0, 1]


def test_repeated_characters_merge_left_to_right(encoder, library):
    words = [
        "".join(word)
        for n in range(1, 8)
        for word in itertools.product("aoh", repeat=n)
    ]
    runs = [char * n for char in "a!.😂ç" for n in range(1, 70)]
    assert_same_ids(WordCache(encoder.encode), library, words + runs)


def test_mixed_scripts_match_reference_on_cache_overflow(encoder, library):
    rng = random.Random(0)
    cache = WordCache(encoder.encode, max_bytes=2000)
    unicode_blocks = (
        range(0x250),
        range(0x300, 0x500),
        range(0x2000, 0x2070),
        range(0x1F600, 0x1F640),
    )
    alphabet = [chr(code) for block in unicode_blocks for code in block] + list(
        "the 's're Σ漢字한 "
    ) * 40
    for _ in range(5):
        texts = [
            "".join(rng.choices(alphabet, k=rng.randrange(40))) for _ in range(300)
        ]
        assert_same_ids(cache, library, texts)
        assert_same_ids(cache, library, texts)


def test_supplied_documents_match_reference(encoder, library, small_dir):
    texts = pq.read_table(f"{small_dir}/documents.parquet")["text"].to_pylist()
    assert_same_ids(WordCache(encoder.encode), library, texts)


def test_round_trip_digests_match_reference_on_edge_cases(spark, library, tmp_path):
    def build_expected_row(doc_id, text):
        ids = library.encode(text or "", add_special_tokens=False).ids
        hash_inputs = " ".join(map(str, ids)), library.decode(
            ids, skip_special_tokens=False
        )
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(value.encode()).hexdigest() for value in hash_inputs),
        )

    result = jobs.bpe_round_trip(
        spark, write_corpus(tmp_path, documents=EDGE_CASE_DOCUMENTS)
    )
    assert_rows_equal(
        result, itertools.starmap(build_expected_row, EDGE_CASE_DOCUMENTS)
    )


def test_decode_skips_invalid_token_ids(spark):
    rows = [([3306, None, -1, 10**6, 49407],), (None,), ([],)]
    decoded = bpe.decode(
        create_small_dataframe(spark, rows, "token_ids array<int>"),
        default_tokenizer_file(),
    )
    assert_rows_equal(
        decoded.select("decoded"), [("hello</w> <|endoftext|>",), ("",), ("",)]
    )


def test_encode_replaces_conflicting_columns(spark):
    docs = make_documents_df(spark, [(1, "hello")]).withColumns(
        {"Token_Ids": F.lit(0), "a.b": F.lit(2)}
    )
    assert_rows_equal(
        bpe.encode(docs, default_tokenizer_file()), [(1, "hello", 2, [3306])]
    )


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="word ends"):
        bpe.Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
