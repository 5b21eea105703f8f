"""Document quality scoring with k-nearest neighbours in a latent semantic space.

Each text is represented as a bag of hashed terms: words, punctuation runs, token shape bigrams and
the distance to each token's previous occurrence. The latent space is a truncated singular value
decomposition of the labelled examples' weighted term matrix (Deerwester et al., 1990). The example
vectors are broadcast, and each document is compared with all of them, one block at a time.

A score depends only on the text. Documents are scored within their partitions, without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm import batches
from shelfcast.llm.columns import bounded_sample
from shelfcast.llm.tokens import N_GAPS, N_SHAPES, SYMBOL, Scanner

_N_WORDS = 512
_N_SYMBOLS = 256
_N_SHAPE_PAIRS = 251
_REPEAT_REACH = 4
N_TERMS = _N_WORDS + _N_SYMBOLS + _N_SHAPE_PAIRS + _REPEAT_REACH + 1

_MIN_TERM_WEIGHT = 0.05
_BLOCK_PRODUCTS = 1 << 19


@dataclass(frozen=True)
class QualityModel:
    """A k-NN model holding the latent projection and the deduplicated example vectors and labels."""

    projection: np.ndarray
    examples: np.ndarray
    labels: np.ndarray
    n_neighbours: int

    @classmethod
    def from_terms(
        cls, terms: np.ndarray, labels: np.ndarray, n_dimensions: int, n_neighbours: int
    ) -> QualityModel:
        """Fit a model on term vectors, merging duplicates into one example with their mean label."""
        nonzero_rows = np.flatnonzero(terms.any(axis=1))
        digests = np.array(
            [xxhash.xxh64_intdigest(terms[i]) for i in nonzero_rows], np.uint64
        )
        _, unique_indices, inverse = np.unique(
            digests, return_index=True, return_inverse=True
        )
        terms = terms[nonzero_rows[unique_indices]]
        labels = np.bincount(inverse, labels[nonzero_rows]) / np.bincount(inverse)

        weights = _MIN_TERM_WEIGHT + _label_correlations(terms, labels)
        _, eigenvectors = np.linalg.eigh(weights[:, None] * (terms.T @ terms) * weights)
        top_components = eigenvectors[:, ::-1][:, : min(n_dimensions, len(terms))]
        projection = weights[:, None] * top_components
        return cls(
            projection, _normalize_rows(terms @ projection), labels, n_neighbours
        )

    def vote(self, terms: np.ndarray) -> np.ndarray:
        """Return the mean label of each row's nearest neighbours, weighted by cosine similarity."""
        scores = np.where(terms.any(axis=1), 0.5, 0.0)
        n_neighbours = min(self.n_neighbours, len(self.examples))
        if not n_neighbours:
            return scores
        vectors = _normalize_rows(terms @ self.projection)
        block_rows = max(_BLOCK_PRODUCTS // len(self.examples), 1)
        for start in range(0, len(vectors), block_rows):
            block = slice(start, start + block_rows)
            similarities = vectors[block] @ self.examples.T
            nearest = np.argpartition(similarities, -n_neighbours)[:, -n_neighbours:]
            weights = np.take_along_axis(similarities, nearest, axis=1).clip(min=0)
            weighted_sum = (weights * self.labels[nearest]).sum(axis=1)
            total_weight = weights.sum(axis=1)
            np.divide(
                weighted_sum, total_weight, out=scores[block], where=total_weight > 0
            )
        return scores.round(9)


def is_held_out(id_column: str) -> Column:
    """Return whether an id is in the deterministic one-third test split; false for null ids."""
    return (F.crc32(F.col(id_column).cast("string").cast("binary")) % 3).eqNullSafe(1)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 10_000,
    n_dimensions: int = 48,
    n_neighbours: int = 5,
    label_column: str = "quality",
) -> QualityModel:
    """Fit a model on the ``text`` of documents whose ``doc_id`` has a label of 0 or 1.

    Null labels, null ids and blank texts are ignored. Multiple labels for an id are averaged. If
    an id has multiple texts, the lexicographically smallest is used.

    Args:
        docs: Rows of ``doc_id`` and ``text``.
        labels: Rows of ``doc_id`` and ``label_column``.
        max_examples: Maximum number of training documents, sampled by a hash of their id. Bounds
            the data collected to the driver (4 kB per example) and the broadcast size.
        n_dimensions: Number of latent dimensions.
        n_neighbours: Number of nearest neighbours used to score a document.
        label_column: Name of the label column, where 1 marks a high-quality document.
    """
    mean_labels = labels.groupBy("doc_id").agg(
        F.avg(F.col(label_column).cast("double")).alias("label")
    )
    matched_labels = mean_labels.dropna().join(
        docs.select("doc_id").distinct(), "doc_id"
    )
    sampled_labels = F.broadcast(bounded_sample(matched_labels, "doc_id", max_examples))
    labelled_docs = docs.select("doc_id", "text").join(sampled_labels, "doc_id")
    labelled_docs = labelled_docs.groupBy("doc_id", "label").agg(
        F.min("text").alias("text")
    )

    get_scanner = batches.broadcast_object(docs.sparkSession, Scanner())

    def vectorize_batch(texts: pa.StringArray) -> pa.Array:
        terms = term_vectors(get_scanner(), texts)
        return batches.to_list_array(np.arange(len(texts) + 1) * N_TERMS, terms.ravel())

    terms = batches.map_text_batches("text", vectorize_batch, "array<float>")
    examples = labelled_docs.select("label", terms.alias("terms")).toArrow()
    matrix = (
        examples["terms"].combine_chunks().flatten().to_numpy().reshape(-1, N_TERMS)
    )
    return QualityModel.from_terms(
        matrix, examples["label"].to_numpy(), n_dimensions, n_neighbours
    )


def score_quality(
    docs: DataFrame, model: QualityModel, text_column: str = "text"
) -> DataFrame:
    """Add a ``score`` column from 0 to 1 estimating how likely each full text is to be high quality.

    Null and blank texts score 0. Other texts score 0.5 if they resemble no example or the model
    has no examples. Rows are processed independently, so duplicate rows are preserved.
    """
    get_scanner_and_model = batches.broadcast_object(
        docs.sparkSession, (Scanner(), model)
    )

    def score_batch(texts: pa.StringArray) -> list[pa.Array]:
        scanner, quality_model = get_scanner_and_model()
        return [pa.array(quality_model.vote(term_vectors(scanner, texts)))]

    return batches.with_text_results(docs, text_column, score_batch, "score double")


def term_vectors(scanner: Scanner, texts: pa.StringArray) -> np.ndarray:
    """Return the square roots of each text's relative term frequencies, to normalize for length."""
    tokens = scanner.scan(texts)
    key = tokens.key
    unigrams = np.where(
        tokens.shape == SYMBOL, _N_WORDS + key % _N_SYMBOLS, key % _N_WORDS
    )
    shape_pairs = (tokens.shape * N_GAPS + tokens.gap) * N_SHAPES + tokens.shifted(
        tokens.shape, 1
    )
    repeat_distance = np.zeros(len(key), np.int32)
    for distance in range(_REPEAT_REACH, 0, -1):
        repeat_distance[key == tokens.shifted(key, -distance)] = distance

    terms = (
        unigrams,
        _N_WORDS + _N_SYMBOLS + shape_pairs % _N_SHAPE_PAIRS,
        N_TERMS - 1 - repeat_distance,
    )
    flat_indices = np.concatenate([tokens.text * N_TERMS + term for term in terms])
    counts = np.bincount(flat_indices, minlength=len(texts) * N_TERMS).reshape(
        -1, N_TERMS
    )
    return _normalize_rows(np.sqrt(counts)).astype(np.float32)


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)


def _label_correlations(terms: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the absolute correlation of each term with the label.

    Without these weights, the latent space would cluster documents by topic rather than quality.
    """
    if len(np.unique(labels)) < 2:
        return np.zeros(N_TERMS)
    standardised = ((labels - labels.mean()) / labels.std()).astype(terms.dtype)
    term_std = terms.std(axis=0).astype(float)
    return np.abs(standardised @ terms) / len(labels) / np.maximum(term_std, 1e-4)
