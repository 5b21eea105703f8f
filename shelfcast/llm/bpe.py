"""Byte-pair encoding (BPE) using a depth-first traversal of a trie of distinct words.

Dropping the last token of an encoding gives the encoding of the remaining prefix. It is therefore
enough to know the *last token* of every prefix of a word, which can be derived from the last tokens
of shorter prefixes. The traversal tracks these along the path from the root, so a shared prefix is
encoded only once, and a word's tokens are recovered by backtracking from its leaf.

Documents are never shuffled: each Python worker encodes the words missing from its own cache.

Token ids match the tokenizers library wherever its Unicode tables agree with Python's. They differ
only for the newest letters and for sequences of combining marks added after Unicode 9.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm import batches
from shelfcast.llm.word_cache import SLICE_BYTES, TOKEN_IDS_TYPE, WordCache

_NO_TOKEN = -1
_MAX_MERGE_CACHE_SIZE = 500_000


def encode(
    docs: DataFrame,
    tokenizer_file: str,
    with_decoded: bool = False,
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each text into ``token_ids``, with no added special tokens, padding or truncation.

    Null, empty and blank texts yield no ids. Rows are encoded independently; duplicates are kept.

    Args:
        docs: The input documents.
        tokenizer_file: Path to the ``tokenizer.json`` of a lowercasing byte-level BPE with an
            end-of-word suffix. It is only read on the driver.
        with_decoded: Also add ``decoded``, as ``decode`` would, in the same UDF call.
        text_column: The column to encode.
    """
    vocabulary = Vocabulary(tokenizer_file)
    get_tokenizer = batches.broadcast_object(
        docs.sparkSession, (vocabulary, WordCache(TrieEncoder(vocabulary).encode))
    )

    def encode_batch(texts: pa.StringArray) -> list[pa.Array]:
        worker_vocabulary, cache = get_tokenizer()
        ids = cache.encode(texts)
        return [ids, worker_vocabulary.decode(ids)] if with_decoded else [ids]

    schema_ddl = "token_ids array<int>" + ", decoded string" * with_decoded
    return batches.with_text_results(
        docs, text_column, encode_batch, schema_ddl, SLICE_BYTES
    )


def decode(
    df: DataFrame, tokenizer_file: str, ids_column: str = "token_ids"
) -> DataFrame:
    """Add a ``decoded`` column with the vocabulary token for each id, joined by spaces.

    This matches a tokenizer with no decoder configured. Null and unknown ids are skipped, and a
    null array decodes to an empty string.
    """
    get_vocabulary = batches.broadcast_object(
        df.sparkSession, Vocabulary(tokenizer_file)
    )

    @F.arrow_udf("string")
    def decode_udf(id_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in id_batches:
            for ids in batches.slice_by_size(
                batch, pc.list_value_length(batch), SLICE_BYTES // 4
            ):
                yield get_vocabulary().decode(ids)

    return df.withColumn("decoded", decode_udf(ids_column))


class Vocabulary:
    """Tokens, merges and pre-tokenization rules loaded from a tokenizer file."""

    def __init__(self, tokenizer_file: str) -> None:
        spec = json.loads(Path(tokenizer_file).read_text(encoding="utf-8"))
        _validate_tokenizer_spec(spec)
        token_to_id = spec["model"]["vocab"]
        word_suffix = spec["model"]["end_of_word_suffix"]
        self.special_ids = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        self.piece_pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"][
            "Regex"
        ]

        id_to_token = {
            token_id: token
            for token, token_id in (token_to_id | self.special_ids).items()
        }
        self.tokens = pa.array(
            [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)]
        )
        self.byte_ids = np.array(
            [
                [token_to_id[char + suffix] for char in _bytes_to_unicode()]
                for suffix in ("", word_suffix)
            ]
        )
        raw_merges = spec["model"]["merges"]
        pairs = (pair.split() if isinstance(pair, str) else pair for pair in raw_merges)
        merges = [
            (token_to_id[left], token_to_id[right], token_to_id[left + right])
            for left, right in pairs
        ]
        self.merges = np.array(merges, np.int32).reshape(-1, 3)

    def decode(self, id_lists: pa.ListArray) -> pa.StringArray:
        """Decode each list of token ids to a string."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        tokens = self.tokens.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self.tokens)))
        )
        offsets = batches.lengths_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        offsets -= np.searchsorted(np.flatnonzero(tokens.is_null()), offsets)
        return pc.binary_join(batches.to_list_array(offsets, tokens.drop_null()), " ")


@dataclass(frozen=True)
class Trie:
    """A byte trie stored as node arrays in depth-first order.

    A word's last byte is always a leaf, because BPE distinguishes it from the same byte mid-word.
    """

    byte: np.ndarray
    depth: np.ndarray
    is_leaf: np.ndarray

    @classmethod
    def of(cls, sorted_words: pa.StringArray) -> Trie:
        """Build a trie from non-empty words, sharing each one's common prefix with the previous."""
        data, offsets = batches.raw_bytes(sorted_words)
        word_idx = batches.offsets_to_parent_indices(offsets)
        lengths = np.diff(offsets)
        byte_idx = np.arange(len(data))
        depth = byte_idx - offsets[word_idx] + 1
        is_leaf = depth == lengths[word_idx]
        prev_length = np.concatenate(([0], lengths))[word_idx]
        diverges = (
            is_leaf | (depth >= prev_length) | (data != data[byte_idx - prev_length])
        )
        is_new = np.maximum.accumulate(np.where(diverges, word_idx, -1)) == word_idx
        return cls(data[is_new], depth[is_new], is_leaf[is_new])


class TrieEncoder:
    """Encodes words using a vocabulary's merges. Words must not contain ASCII whitespace."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.byte_ids = vocabulary.byte_ids
        self.piece_pattern = regex.compile(f"{vocabulary.piece_pattern}|\n")
        special_tokens = sorted(vocabulary.special_ids, key=len, reverse=True)
        self.special_pattern = regex.compile(
            f"({'|'.join(map(regex.escape, special_tokens)) or '(?!)'})"
        )
        # Pieces never contain a newline, so it is a safe sentinel for word ends and special tokens.
        self.marks = pa.array(["\n", *(f"\n{token}" for token in special_tokens)])
        self.mark_ids = pa.array(
            [[], *([vocabulary.special_ids[t]] for t in special_tokens)], TOKEN_IDS_TYPE
        )

        n_tokens = len(vocabulary.tokens)
        self.size = [1] * n_tokens
        self.right_part = [_NO_TOKEN] * n_tokens
        self.rank = [-1] * n_tokens
        self.merged: dict[tuple[int, int], int] = {}
        known_tokens = set(self.byte_ids.ravel().tolist())
        for rank, (left, right, token) in enumerate(vocabulary.merges.tolist()):
            if (
                token in known_tokens
                or left not in known_tokens
                or right not in known_tokens
            ):
                raise ValueError(
                    "Each merge must make a new token from two earlier ones"
                )
            known_tokens.add(token)
            self.merged[left, right] = token
            self.size[token] = self.size[left] + self.size[right]
            self.right_part[token], self.rank[token] = right, rank
        self.joins: list[dict[int, int]] = []

    def encode(self, words: pa.StringArray) -> pa.ListArray:
        """Return the token ids for each word."""
        pieces = self._pieces(words)
        unique_pieces = pieces.unique()
        unique_pieces = unique_pieces.filter(
            pc.invert(pc.is_in(unique_pieces, self.marks))
        ).sort()
        ids = pa.concat_arrays([self.mark_ids, self._walk(Trie.of(unique_pieces))])
        piece_idx = pc.index_in(
            pieces, pa.concat_arrays([self.marks, unique_pieces])
        ).to_numpy()
        word_ends = np.flatnonzero(piece_idx == 0)
        return batches.concat_lists(
            ids.take(piece_idx), np.concatenate(([0], word_ends))
        )

    def _pieces(self, words: pa.StringArray) -> pa.StringArray:
        """Normalize and pre-tokenize words, with a newline after each. Merges never span pieces."""
        pieces = []
        for idx, part in enumerate(self.special_pattern.split(batches.as_lines(words))):
            if idx % 2:
                pieces.append(f"\n{part}")
            else:
                # The tokenizer lowercases per character, so bypass Python's final-sigma rule.
                normalized = (
                    unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
                )
                pieces += self.piece_pattern.findall(normalized)
        return pa.array(pieces, pa.string())

    def _walk(self, trie: Trie) -> pa.ListArray:
        """Traverse the trie and return the token ids of the word at each leaf."""
        if not self.joins or sum(map(len, self.joins)) > _MAX_MERGE_CACHE_SIZE:
            self.joins = [{} for _ in self.size]
        merge_cache, token_lengths = self.joins, self.size
        symbols = self.byte_ids[trie.is_leaf.view(np.uint8), trie.byte]

        last_token_by_depth = [_NO_TOKEN] * (trie.depth.max(initial=0) + 1)
        reversed_ids, offsets = [], [0]
        nodes = zip(symbols.tolist(), trie.depth.tolist(), trie.is_leaf.tolist())
        for token, depth, is_leaf in nodes:
            while token != _NO_TOKEN:
                last_token_by_depth[depth] = token
                prev_token = last_token_by_depth[depth - token_lengths[token]]
                try:
                    token = merge_cache[token][prev_token]
                except KeyError:
                    token = merge_cache[token].setdefault(
                        prev_token, self._join(prev_token, token)
                    )
            if is_leaf:
                while depth:
                    reversed_ids.append(token := last_token_by_depth[depth])
                    depth -= token_lengths[token]
                offsets.append(len(reversed_ids))

        reversed_lists = batches.to_list_array(
            len(reversed_ids) - np.array(offsets[::-1]),
            pa.array(reversed_ids[::-1], pa.int32()),
        )
        return reversed_lists.take(np.arange(len(reversed_lists))[::-1])

    def _join(self, prev_token: int, token: int) -> int:
        """Merge ``token`` with the end of a prefix whose last token is ``prev_token``.

        As the prefix is merged, its last token moves up the chain of right children of
        ``prev_token``. Use the earliest one whose merge with ``token`` ranks before its own next
        merge. Return the merged token, or ``_NO_TOKEN`` if no merge applies.
        """
        merged_token = _NO_TOKEN
        next_merge_rank = len(self.merged)
        while prev_token != _NO_TOKEN:
            candidate = self.merged.get((prev_token, token))
            if candidate is not None and self.rank[candidate] < next_merge_rank:
                merged_token = candidate
            prev_token, next_merge_rank = (
                self.right_part[prev_token],
                self.rank[prev_token],
            )
        return merged_token


def _bytes_to_unicode() -> list[str]:
    """Map bytes to vocabulary characters: visible Latin-1 unchanged, the rest from U+0100 up."""
    invisible = [
        byte for byte in range(256) if not chr(byte).isprintable() or byte == ord(" ")
    ]
    return [
        chr(256 + invisible.index(byte) if byte in invisible else byte)
        for byte in range(256)
    ]


def _validate_tokenizer_spec(spec: dict) -> None:
    def get_step_types(section: str, key: str) -> list[str]:
        return [step["type"] for step in (spec[section] or {}).get(key, [])]

    model = spec["model"]
    if (
        model.get("type") != "BPE"
        or not model.get("end_of_word_suffix")
        or any(
            model.get(key)
            for key in ("dropout", "continuing_subword_prefix", "ignore_merges")
        )
        or get_step_types("normalizer", "normalizers")
        != ["NFC", "Replace", "Lowercase"]
        or get_step_types("pre_tokenizer", "pretokenizers") != ["Split", "ByteLevel"]
        or spec["decoder"]
    ):
        raise ValueError(
            "Expected a lower-casing byte-level BPE with word ends and no decoder"
        )
