"""Detect and redact personally identifiable information (PII).

Regular expressions detect fixed-format PII: email addresses, IPv4 addresses, card numbers and
international phone numbers. A skip-chain conditional random field (CRF) detects context-dependent
PII: names, secrets and personal identifiers, including every mention in the document.

Each document is processed whole within its partition, without a shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm import batches
from shelfcast.llm.columns import bounded_sample, null_to_empty, expand_struct
from shelfcast.llm.pii_examples import Span, generate_synthetic_examples
from shelfcast.llm.skip_chain import SkipChainCRF
from shelfcast.llm.tokens import Scanner

TAGGED_KINDS = ("name", "secret", "identifier")

_SPANS = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)
_SPANS_DDL = "spans array<struct<kind: string, start: int, end: int>>"


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _is_ip_address(text: str) -> bool:
    octets = (octet.lstrip("0") or "0" for octet in text.split("."))
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card_number(text: str) -> bool:
    digits = _extract_digits(text)
    if not 13 <= len(digits) <= 19:
        return False
    doubled = "".join(str(2 * int(digit)) for digit in digits[-2::-2])
    return sum(map(int, digits[::-2] + doubled)) % 10 == 0


def _is_phone_number(text: str) -> bool:
    return 9 <= len(_extract_digits(text)) <= 15


# Maps each kind to (pattern, skip pattern, validator). Where the pattern fails, the skip pattern
# consumes a run in which no match can start; retrying at each character would take quadratic time.
_PATTERNS = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "[A-Za-z0-9._%+-]+",
        bool,
    ),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "[0-9]+", _is_ip_address),
    "card": (r"[0-9]([ -]?[0-9])+", "[0-9]", _is_card_number),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", r"\+", _is_phone_number),
}
PATTERN_KINDS = tuple(_PATTERNS)
KINDS = PATTERN_KINDS + TAGGED_KINDS


@dataclass(frozen=True)
class Tagger:
    """A PII tagger consisting of a trained CRF and its tokenizer."""

    scanner: Scanner
    field: SkipChainCRF

    @classmethod
    def trained_on(cls, examples: Iterable[tuple[str, Iterable[Span]]]) -> Tagger:
        """Train a tagger on texts in which every span of ``TAGGED_KINDS`` is annotated."""
        texts, annotations = zip(*examples)
        scanner = Scanner()
        tokens = scanner.scan(pa.array(texts, pa.string()))
        positions = tokens.text << 32 | tokens.start
        labels = np.zeros(len(positions), np.intp)
        for text_id, spans in enumerate(annotations):
            for kind, start, end in spans:
                if kind in TAGGED_KINDS:
                    first, stop = positions.searchsorted(
                        [text_id << 32 | start, text_id << 32 | end]
                    )
                    labels[first:stop] = 1 + TAGGED_KINDS.index(kind)
        return cls(scanner, SkipChainCRF.fit(tokens, labels, 1 + len(TAGGED_KINDS)))

    def spans(self, texts: pa.StringArray) -> list[list[Span]]:
        """Return each text's spans, sorted by kind and start. CRF spans never overlap regex spans."""
        spans_by_text: list[list[Span]] = [[] for _ in range(len(texts))]
        tokens = self.scanner.scan(texts)
        labels = self.field.label(tokens)
        starts, ends = (
            tokens.text << 32 | offset for offset in (tokens.start, tokens.end)
        )
        for text_id, (kind, start, end) in _find_pattern_spans(texts):
            spans_by_text[text_id].append((kind, start, end))
            first = ends.searchsorted(text_id << 32 | start, "right")
            labels[first : starts.searchsorted(text_id << 32 | end)] = 0

        span_continues = np.append(
            (labels[1:] == labels[:-1]) & (tokens.gap[:-1] < 2), False
        )
        tagged = np.flatnonzero(labels)
        first_tokens = tagged[~span_continues[tagged - 1]]
        last_tokens = tagged[~span_continues[tagged]]
        for i in np.argsort(labels[first_tokens], kind="stable"):
            first, last = first_tokens[i], last_tokens[i]
            span = (
                TAGGED_KINDS[labels[first] - 1],
                int(tokens.start[first]),
                int(tokens.end[last]),
            )
            spans_by_text[tokens.text[first]].append(span)
        return spans_by_text


@cache
def default_tagger() -> Tagger:
    """Return a tagger trained only on the synthetic examples."""
    return Tagger.trained_on(generate_synthetic_examples())


def fit_tagger(annotated_docs: DataFrame, max_examples: int = 2000) -> Tagger:
    """Train a tagger on the synthetic examples plus rows of ``text`` and ``spans``.

    Spans use the schema returned by ``find_personal_data``; incomplete spans are ignored. At most
    ``max_examples`` rows are collected to the driver, sampled by a hash of their text.
    """
    sample_df = bounded_sample(annotated_docs, "text", max_examples).select(
        null_to_empty("text"), "spans"
    )
    annotated_examples = [
        (text, [span for span in spans or [] if span and None not in span])
        for text, spans in sample_df.collect()
    ]
    return Tagger.trained_on([*generate_synthetic_examples(), *annotated_examples])


def find_personal_data(
    docs: DataFrame, tagger: Tagger | None = None, text_column: str = "text"
) -> DataFrame:
    """Add a ``spans`` column of PII spans: ``kind``, ``start`` and exclusive ``end`` in code points.

    Spans are sorted by kind, in ``KINDS`` order, and then by start. Each pattern yields its leftmost
    non-overlapping matches; matches of different patterns may overlap. Null and empty texts have
    no spans. Rows are processed independently, so duplicate rows are preserved.
    """
    get_tagger = batches.broadcast_object(docs.sparkSession, tagger or default_tagger())
    return batches.with_text_results(
        docs,
        text_column,
        lambda texts: [pa.array(get_tagger().spans(texts), _SPANS)],
        _SPANS_DDL,
    )


def redact(
    docs: DataFrame, tagger: Tagger | None = None, text_column: str = "text"
) -> DataFrame:
    """Replace each PII span with a placeholder such as ``[EMAIL]``, merging overlapping spans.

    All rows are preserved. Null texts and texts without PII are unchanged.
    """
    get_tagger = batches.broadcast_object(docs.sparkSession, tagger or default_tagger())

    def redact_batch(texts: pa.StringArray) -> pa.Array:
        indexed_spans = enumerate(get_tagger().spans(texts))
        redacted = [
            _redact_spans(spans, texts[i].as_py()) if spans else None
            for i, spans in indexed_spans
        ]
        return pa.array(redacted, pa.string())

    text = F.coalesce(
        batches.map_text_batches(text_column, redact_batch, "string"), text_column
    )
    return expand_struct(docs, F.struct(text.alias(text_column)), [text_column])


def _find_pattern_spans(texts: pa.StringArray) -> Iterator[tuple[int, Span]]:
    """Yield ``(text index, span)`` for each valid regex match.

    Texts are prefiltered in Arrow, so only the few that match are searched in Python.
    """
    candidate_ids = np.flatnonzero(pc.match_substring_regex(texts, "[0-9@]"))
    candidate_texts = texts.take(candidate_ids)
    for kind, (pattern, skip_pattern, is_valid) in _PATTERNS.items():
        matching_ids = candidate_ids[
            np.flatnonzero(pc.match_substring_regex(candidate_texts, pattern))
        ]
        for text_id in matching_ids.tolist():
            for match in re.finditer(
                f"({pattern})|{skip_pattern}", texts[text_id].as_py()
            ):
                if match[1] and is_valid(match[1]):
                    yield text_id, (kind, *match.span())


def _redact_spans(spans: list[Span], text: str) -> str:
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: span[1]):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
