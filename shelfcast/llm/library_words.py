"""Encode individual words with the tokenizers library, which is designed for continuous text.

Per-call overhead exceeds the cost of encoding a word, so words are encoded in batches and the
resulting ids are split by word afterwards.
"""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from shelfcast.llm import batches
from shelfcast.llm.word_cache import TOKEN_IDS_TYPE, WordCache

_WORDS_PER_CALL = 256
_SEPARATOR = "^"
_PLAIN_WORD = "^[A-Za-z]+[.,]?$"
_PIECE_CACHE_BYTES = 16 << 20


def encode_each(tokenizer: Tokenizer, texts: pa.StringArray) -> pa.ListArray:
    """Return the token ids of each text, without adding special tokens."""
    return pa.array(
        (_encode_text(tokenizer, text) for text in texts.to_pylist()), TOKEN_IDS_TYPE
    )


class WordEncoder:
    """Batched equivalent of ``encode_each`` for words. The tokenizer must drop whitespace.

    Normalization and pre-tokenization take most of the library's time. For a lowercasing tokenizer
    with an end-of-word suffix, their output on plain ASCII words is known in advance, so those
    words take a fast path directly to the model.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        self.tokenizer = tokenizer
        self.separator = _encode_text(tokenizer, _SEPARATOR)
        self.model_only = Tokenizer(tokenizer.model)
        self.model_only.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        self.pieces = WordCache(self._encode_pieces, _PIECE_CACHE_BYTES)

        word_suffix = getattr(tokenizer.model, "end_of_word_suffix", None) or ""
        tokens = map(
            tokenizer.id_to_token, range(max(tokenizer.get_vocab().values()) + 1)
        )
        self.ends_piece = np.array(
            [(token or "").endswith(word_suffix) for token in tokens]
        )
        self.has_shortcut = bool(word_suffix) and self._only_lowers_plain_words()

    def encode(self, words: pa.StringArray) -> pa.ListArray:
        """Return the token ids of each word."""
        use_fast_path = (
            np.asarray(pc.match_substring_regex(words, _PLAIN_WORD)) & self.has_shortcut
        )
        fast_path_ids = self.pieces.encode(_pretokenize(words.filter(use_fast_path)))
        fallback_ids = map(
            self._encode_separated, _chunk_words(words.filter(~use_fast_path))
        )
        inverse_order = np.argsort(np.argsort(~use_fast_path, kind="stable"))
        return pa.concat_arrays([fast_path_ids, *fallback_ids]).take(inverse_order)

    def _only_lowers_plain_words(self) -> bool:
        added_tokens = (
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        )
        if not all(token.strip(f"{string.ascii_letters}.,") for token in added_tokens):
            return False
        probe = pa.array([string.ascii_letters + suffix for suffix in ("", ".", ",")])
        return encode_each(self.model_only, _pretokenize(probe)) == encode_each(
            self.tokenizer, probe
        )

    def _encode_pieces(self, pieces: pa.StringArray) -> pa.ListArray:
        lines = pa.array(map(batches.as_lines, _chunk_words(pieces)), pa.string())
        ids = encode_each(self.model_only, lines).flatten()
        end_offsets = np.flatnonzero(self.ends_piece[ids.to_numpy()]) + 1
        return batches.to_list_array(np.concatenate(([0], end_offsets)), ids)

    def _encode_separated(self, words: pa.StringArray) -> pa.ListArray:
        """Encode delimited words in one call, or one by one if the separator's id is ambiguous."""
        line = batches.as_lines(words).replace("\n", f" {_SEPARATOR} ")
        ids = np.array(_encode_text(self.tokenizer, line), np.int32)
        separator_positions = np.flatnonzero(np.isin(ids, self.separator))
        if len(self.separator) != 1 or len(separator_positions) != len(words):
            return encode_each(self.tokenizer, words)
        offsets = batches.lengths_to_offsets(
            np.diff(separator_positions, prepend=-1) - 1
        )
        return batches.to_list_array(offsets, np.delete(ids, separator_positions))


def _encode_text(tokenizer: Tokenizer, text: str) -> list[int]:
    """Encode ``text`` as a batch of one, which skips offset tracking and stays single-threaded."""
    return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids


def _chunk_words(words: pa.StringArray) -> list[pa.StringArray]:
    return [
        words.slice(start, _WORDS_PER_CALL)
        for start in range(0, len(words), _WORDS_PER_CALL)
    ]


def _pretokenize(plain_words: pa.StringArray) -> pa.StringArray:
    spaced = pc.replace_substring(
        pc.replace_substring(plain_words, ".", " ."), ",", " ,"
    )
    return pc.ascii_lower(spaced)
