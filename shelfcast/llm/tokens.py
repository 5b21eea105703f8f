"""Vectorized word and punctuation tokenization for the quality and PII models."""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfcast.llm.batches import (
    as_lines,
    lengths_to_offsets,
    offsets_to_parent_indices,
)

UPPER, LOWER, DIGIT, SYMBOL, JOINER, SPACE, LINE_BREAK = (1 << bit for bit in range(7))
CAPITAL = 16
N_SHAPES = 32
N_GAPS = 3

_MIN_STEM_LENGTH = 4
_HASH_BASE = 0x9E3779B1
_HASH_MIXER = np.uint32(0x85EBCA6B)


@dataclass(frozen=True)
class Tokens:
    """The tokens (runs of word characters or of symbols) in a batch of texts, in reading order.

    Attributes:
        text: The index of the text that contains each token.
        start, end: The token's offsets in that text, in code points.
        key: A 32-bit hash of the lowercased token.
        shape: A bitmask of the ``UPPER``, ``LOWER``, ``DIGIT`` and ``SYMBOL`` classes in the
            token, plus ``CAPITAL`` if it starts with an uppercase letter.
        gap: The separator after the token: 0 for none, 1 for whitespace, 2 for end of line.
        place: The token's start offset in ``letters``.
        letters: The lowercased code points of all texts.
    """

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    key: np.ndarray
    shape: np.ndarray
    gap: np.ndarray
    place: np.ndarray
    letters: np.ndarray

    def shifted(self, values: np.ndarray, distance: int) -> np.ndarray:
        """Return the value ``distance`` tokens ahead (behind if negative); 0 outside the text."""
        target = slice(None, -abs(distance))
        source = slice(abs(distance), None)
        if distance < 0:
            target, source = source, target
        result = np.zeros_like(values)
        result[target] = values[source] * (self.text[target] == self.text[source])
        return result

    def stems(self, selection: np.ndarray) -> np.ndarray:
        """Hash the selected tokens as for ``key``, also ignoring accents and a trailing "s"."""
        starts = self.place[selection]
        lengths = self.end[selection] - self.start[selection]
        is_inflected = (self.letters[starts + lengths - 1] == ord("s")) & (
            lengths > _MIN_STEM_LENGTH
        )
        offsets = lengths_to_offsets(lengths - is_inflected)
        token_idx = offsets_to_parent_indices(offsets)
        letters = self.letters[
            starts[token_idx] + np.arange(len(token_idx)) - offsets[token_idx]
        ]
        return _hash_segments(_strip_accents(letters), offsets[:-1])


class Scanner:
    """Tokenizes texts. Characters outside the Basic Multilingual Plane are treated as symbols."""

    def __init__(self) -> None:
        codes = np.arange(0x10000, dtype=np.uint32)
        codes[0xD800:0xE000] = codes[0] = 0xFFFD
        characters = pa.array(codes.view("U1"))
        self.flags = np.full(len(codes), SYMBOL, np.uint8)
        for flag, pattern in (
            (LOWER, r"[\pL\pM]"),
            (UPPER, r"\p{Lu}"),
            (DIGIT, r"\pN"),
            (JOINER, r"[-_]"),
            (SPACE, r"[\pZ\t-\r]"),
            (LINE_BREAK, r"\n"),
        ):
            self.flags[np.asarray(pc.match_substring_regex(characters, pattern))] = flag
        lowered = _code_points(as_lines(pc.utf8_lower(characters)))[::2]
        self.lowered = np.where(self.flags < SPACE, lowered, 0)

    def scan(self, texts: pa.StringArray) -> Tokens:
        """Tokenize ``texts``, which must contain at least one text (possibly blank)."""
        codes = _code_points(as_lines(texts)).astype(np.intp)
        flags = self.flags.take(codes, mode="clip")
        char_types = (flags < SPACE).view(np.int8) + (flags == SYMBOL).view(np.int8)
        boundaries = np.flatnonzero(np.diff(char_types, prepend=np.int8(0)) != 0)
        start_indices = np.flatnonzero(char_types[boundaries] != 0)
        starts = boundaries[start_indices]
        ends = boundaries[start_indices + 1]

        # Each reduction extends to the next token, so it includes any trailing whitespace.
        token_flags = np.bitwise_or.reduceat(flags, starts)
        text_starts = lengths_to_offsets(pc.utf8_length(texts).to_numpy() + 1)
        text_idx = offsets_to_parent_indices(np.searchsorted(starts, text_starts))
        base_offsets = text_starts[text_idx]
        letters = self.lowered.take(codes, mode="clip")
        return Tokens(
            text=text_idx,
            start=starts - base_offsets,
            end=ends - base_offsets,
            key=_hash_segments(letters, starts),
            shape=(token_flags & (CAPITAL - 1))
            + (flags[starts] == UPPER) * np.int32(CAPITAL),
            gap=np.minimum(token_flags // SPACE, 2).astype(np.int32),
            place=starts,
            letters=letters,
        )


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _strip_accents(letters: np.ndarray) -> np.ndarray:
    non_ascii = np.flatnonzero(letters > 0x7F)
    distinct, inverse = np.unique(letters[non_ascii], return_inverse=True)
    base_codes = [
        ord(unicodedata.normalize("NFD", chr(code))[0]) for code in distinct.tolist()
    ]
    stripped = letters.copy()
    stripped[non_ascii] = np.array(base_codes, letters.dtype)[inverse]
    return stripped


def _hash_segments(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Compute a position-independent polynomial hash of each segment delimited by ``starts``."""
    powers = np.cumprod(np.full(len(values), _HASH_BASE, np.uint32), dtype=np.uint32)
    weighted_sums = np.add.reduceat(values * powers, starts, dtype=np.uint32)
    hashes = (
        weighted_sums
        * powers[-1 - starts]
        * np.uint32(pow(_HASH_BASE, -len(values), 1 << 32))
    )
    hashes = (hashes ^ (hashes >> 15)) * _HASH_MIXER
    return hashes ^ (hashes >> 13)
