"""A skip-chain conditional random field (CRF) over tokens (Sutton and McCallum, 2004).

In addition to the linear chain of adjacent tokens, skip edges connect distant mentions of the same
word, ignoring case, accents and a trailing "s". All skip edges share one table of potentials.
Loopy belief propagation over both edge types passes evidence from a mention such as "Dr. Müller"
to a bare "MULLER" or "Müllers" elsewhere in the document.

Mentions are connected in a star rather than pairwise, centred on the mention with the highest
entity probability under the linear chain. The edge count is therefore linear in the text length,
and evidence reaches every mention in two hops. A word with no likely entity mention in its
document gets no skip edges.

Arrays of potentials and messages have one row per label and one column per token. Label 0 marks
non-entity tokens.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfcast.llm.tokens import CAPITAL, DIGIT, N_GAPS, N_SHAPES, SYMBOL, Tokens

_CHAIN_SWEEPS, _LOOPY_SWEEPS = 3, 8
_CONTEXT_OFFSETS = (-3, -2, -1, 1, 2)
_MIN_DOC_FREQUENCY = 5
# A cue word must occur near first mentions of entities this many times more often than by chance.
_CUE_LIFT = 3
_MAX_CAPITALIZED_RUN = 3
_LENGTH_CLASS = np.searchsorted([1, 2, 3, 5, 8, 12, 19], np.arange(21)).astype(np.int32)
_N_LENGTH_CLASSES = 8
_NO_EDGES = np.empty((2, 0), np.intp)
# Scores are clipped to within this range of the maximum so that message products do not underflow.
_SCORE_RANGE = 30


@dataclass(frozen=True)
class Beliefs:
    """Per-token label marginals, and the beliefs at each edge's endpoints excluding that edge."""

    marginals: np.ndarray
    chain_ends: tuple[np.ndarray, np.ndarray]
    skip_ends: tuple[np.ndarray, np.ndarray]


def propagate_beliefs(
    scores: np.ndarray,
    text_ids: np.ndarray,
    edges: np.ndarray,
    chain_scores: np.ndarray,
    skip_scores: np.ndarray,
    n_sweeps: int,
) -> Beliefs:
    """Run loopy belief propagation, updating all messages synchronously in each sweep.

    Args:
        scores: Unary log potentials for each token.
        text_ids: Text index of each token; the chain breaks at text boundaries.
        edges: Two rows of token indices: the centres and leaves of the skip edges.
        chain_scores: Transition log potentials, indexed by the labels of a token and the next.
        skip_scores: Skip-edge log potentials, indexed by the labels of the centre and the leaf.
        n_sweeps: Number of sweeps. Fixed so that a text's result is independent of its batch.
    """
    chain, skip = (
        _stable_exp(table.ravel()).reshape(table.shape)
        for table in (chain_scores, skip_scores)
    )
    boundaries = np.flatnonzero(text_ids[1:] != text_ids[:-1])
    skip_nodes, inverse = np.unique(edges, return_inverse=True)
    local = _stable_exp(scores)
    forward = np.ones_like(local)
    backward = np.ones_like(local)
    node_scores, skip_messages = scores[:, skip_nodes], np.zeros(
        (len(scores), *edges.shape), scores.dtype
    )

    for _ in range(n_sweeps):
        if len(skip_nodes):
            log_beliefs = (
                node_scores
                + np.log(forward[:, skip_nodes])
                + np.log(backward[:, skip_nodes])
            )
            centres, leaves = _stable_exp(
                log_beliefs[:, inverse] - skip_messages
            ).transpose(1, 0, 2)
            skip_messages = np.log(
                _normalize(np.stack([skip @ leaves, skip.T @ centres], axis=1))
            )
            incoming = [
                np.bincount(inverse.ravel(), messages.ravel())
                for messages in skip_messages
            ]
            node_scores = scores[:, skip_nodes] + incoming
            local[:, skip_nodes] = _stable_exp(node_scores)
        left_beliefs = (local * forward)[:, :-1]
        right_beliefs = (local * backward)[:, 1:]
        forward[:, 1:] = _normalize(chain.T @ left_beliefs)
        backward[:, :-1] = _normalize(chain @ right_beliefs)
        forward[:, boundaries + 1] = backward[:, boundaries] = 1

    skip_ends = (centres, leaves) if len(skip_nodes) else (node_scores, node_scores)
    return Beliefs(
        _normalize(local * forward * backward), (left_beliefs, right_beliefs), skip_ends
    )


@dataclass(frozen=True)
class SkipChainCRF:
    """A skip-chain CRF with its vocabulary, cue words, feature weights and edge log potentials."""

    vocabulary: np.ndarray
    is_cue: np.ndarray
    weights: Sequence[np.ndarray]
    chain_scores: np.ndarray
    skip_scores: np.ndarray

    @classmethod
    def fit(cls, tokens: Tokens, labels: np.ndarray, n_labels: int) -> SkipChainCRF:
        """Fit in two stages, maximising the conditional likelihood estimated by belief propagation.

        The linear chain is trained to detect each entity's first mention. It is then frozen, and
        the skip potentials are trained to predict repeat mentions.
        """
        text_words, first_mentions = np.unique(
            tokens.text << 32 | tokens.key, return_index=True
        )
        keys, doc_frequency = np.unique(
            text_words.astype(np.uint32), return_counts=True
        )
        vocabulary = keys[doc_frequency >= _MIN_DOC_FREQUENCY]
        is_repeat = _is_linkable(tokens)
        is_repeat[first_mentions] = False
        targets = np.eye(n_labels, dtype=np.float32)[:, labels]
        chain_targets = np.eye(n_labels, dtype=np.float32)[
            :, np.where(is_repeat, 0, labels)
        ]

        is_cue = _find_cue_words(tokens, vocabulary, chain_targets[0] == 0)
        features, sizes = zip(*_features(tokens, vocabulary, is_cue))
        weights = [np.zeros((size, n_labels), np.float32) for size in sizes]
        model = cls(
            vocabulary, is_cue, weights, *np.zeros((2, n_labels, n_labels), np.float32)
        )
        is_same_text = tokens.text[1:] == tokens.text[:-1]
        observed_transitions = (chain_targets[:, :-1] * is_same_text) @ chain_targets[
            :, 1:
        ].T

        def compute_chain_gradients() -> list[np.ndarray]:
            beliefs = model._beliefs(model._scores(features), tokens.text, _NO_EDGES)
            errors = (chain_targets - beliefs.marginals).astype(float)
            feature_gradients = (
                np.stack(
                    [np.bincount(feature, error, size) for error in errors], axis=1
                )
                for feature, size in zip(features, sizes)
            )
            expected = _expected_pair_counts(
                *beliefs.chain_ends, model.chain_scores, is_same_text
            )
            return [*feature_gradients, observed_transitions - expected]

        _maximize_with_adam(
            [*weights, model.chain_scores],
            compute_chain_gradients,
            n_steps=80,
            rate=0.3,
            ridge=0.1,
        )

        scores = model._scores(features)
        edges = _build_skip_edges(
            tokens, model._beliefs(scores, tokens.text, _NO_EDGES).marginals
        )
        observed_skip_pairs = targets[:, edges[0]] @ targets[:, edges[1]].T

        def compute_skip_gradients() -> list[np.ndarray]:
            beliefs = model._beliefs(scores, tokens.text, edges)
            return [
                observed_skip_pairs
                - _expected_pair_counts(*beliefs.skip_ends, model.skip_scores)
            ]

        _maximize_with_adam(
            [model.skip_scores],
            compute_skip_gradients,
            n_steps=20,
            rate=2.0,
            ridge=0.001,
        )
        return model

    def label(self, tokens: Tokens) -> np.ndarray:
        """Predict the most likely label for each token."""
        features, _ = zip(*_features(tokens, self.vocabulary, self.is_cue))
        scores = self._scores(features)
        marginals = self._beliefs(scores, tokens.text, _NO_EDGES).marginals
        edges = _build_skip_edges(tokens, marginals)
        if edges.size:
            subgraph_nodes = np.flatnonzero(np.isin(tokens.text, tokens.text[edges[0]]))
            edges = np.searchsorted(subgraph_nodes, edges)
            beliefs = self._beliefs(
                scores[:, subgraph_nodes], tokens.text[subgraph_nodes], edges
            )
            marginals[:, subgraph_nodes] = beliefs.marginals
        labels = np.zeros(len(tokens.text), np.intp)
        entities = np.flatnonzero(marginals[0] < 0.5)
        labels[entities] = marginals[:, entities].argmax(axis=0)
        return labels

    def _scores(self, features: Sequence[np.ndarray]) -> np.ndarray:
        total = sum(
            table.take(feature, axis=0)
            for table, feature in zip(self.weights, features)
        )
        return np.ascontiguousarray(total.T)

    def _beliefs(
        self, scores: np.ndarray, text_ids: np.ndarray, edges: np.ndarray
    ) -> Beliefs:
        n_sweeps = _LOOPY_SWEEPS if edges.size else _CHAIN_SWEEPS
        return propagate_beliefs(
            scores, text_ids, edges, self.chain_scores, self.skip_scores, n_sweeps
        )


def _lookup_word_ids(tokens: Tokens, vocabulary: np.ndarray) -> np.ndarray:
    """Return each token's 1-based vocabulary index, or 0 if it is out of vocabulary."""
    return (
        pc.index_in(pa.array(tokens.key), pa.array(vocabulary)).fill_null(-1).to_numpy()
        + 1
    )


def _find_cue_words(
    tokens: Tokens, vocabulary: np.ndarray, is_first_mention: np.ndarray
) -> np.ndarray:
    """Return a mask of words that predict an entity on their own, unlike "by" in "written by"."""
    word_ids = _lookup_word_ids(tokens, vocabulary) * (tokens.shape != SYMBOL)
    n_words = len(vocabulary) + 1
    context_masks = [
        tokens.shifted(is_first_mention, -offset) for offset in _CONTEXT_OFFSETS
    ]

    def has_high_lift(ids: np.ndarray) -> np.ndarray:
        observed = np.max(
            [np.bincount(ids, mask, n_words) for mask in context_masks], axis=0
        )
        expected = np.bincount(ids, minlength=n_words) * is_first_mention.mean()
        return observed > _CUE_LIFT * (expected + 1)

    return has_high_lift(
        word_ids * ~tokens.shifted(has_high_lift(word_ids)[word_ids], -1)
    )


def _count_adjacent_capitalized(tokens: Tokens, direction: int) -> np.ndarray:
    """Count capitalised words directly before or after each token, up to ``_MAX_CAPITALIZED_RUN``."""
    is_capital = tokens.shape >= CAPITAL
    count = np.zeros(len(tokens.shape), np.int8)
    for _ in range(_MAX_CAPITALIZED_RUN):
        count = tokens.shifted((count + 1) * is_capital, direction)
    return count.astype(np.int32)


def _features(
    tokens: Tokens, vocabulary: np.ndarray, is_cue: np.ndarray
) -> list[tuple[np.ndarray, int]]:
    """Return the per-token values and the cardinality of each categorical feature.

    Context features use only cue words and the two tokens after them. Weights on other context
    words would be noise, which accumulates into false positives on a large corpus.
    """
    word_ids = _lookup_word_ids(tokens, vocabulary)
    n_words = len(vocabulary) + 1
    shape = tokens.shape
    gap = tokens.gap
    cue_mask = is_cue[word_ids]
    context_ids = word_ids * (
        cue_mask | tokens.shifted(cue_mask, -1) | tokens.shifted(cue_mask, -2)
    )
    context_features = [
        (tokens.shifted(context_ids, offset), n_words) for offset in _CONTEXT_OFFSETS
    ]
    capital_runs = _count_adjacent_capitalized(tokens, -1) * (
        _MAX_CAPITALIZED_RUN + 1
    ) + _count_adjacent_capitalized(tokens, 1)
    base_features = [
        (capital_runs, (_MAX_CAPITALIZED_RUN + 1) ** 2),
        (_LENGTH_CLASS.take(tokens.end - tokens.start, mode="clip"), _N_LENGTH_CLASSES),
        (tokens.shifted(shape * N_GAPS + gap, -1), N_SHAPES * N_GAPS),
        *context_features,
    ]
    crossed_features = (
        (value * N_SHAPES + shape, size * N_SHAPES) for value, size in base_features
    )
    return [(word_ids, n_words), *context_features, *crossed_features]


def _is_linkable(tokens: Tokens) -> np.ndarray:
    """Return a mask of tokens that are capitalised or contain digits, excluding single characters."""
    return (tokens.shape & (CAPITAL | DIGIT) != 0) & (tokens.end - tokens.start > 1)


def _build_skip_edges(tokens: Tokens, marginals: np.ndarray) -> np.ndarray:
    mentions = np.flatnonzero(_is_linkable(tokens))
    text_ids = tokens.text[mentions]
    mentions = mentions[np.isin(text_ids, text_ids[marginals[0, mentions] < 0.5])]
    stem_keys = tokens.text[mentions] << 32 | tokens.stems(mentions)
    non_entity_prob = marginals[0, mentions]
    candidates = np.flatnonzero(np.isin(stem_keys, stem_keys[non_entity_prob < 0.5]))
    candidates = candidates[
        np.lexsort((non_entity_prob[candidates], stem_keys[candidates]))
    ]
    mentions = mentions[candidates]
    stem_keys = stem_keys[candidates]
    centres = mentions[np.searchsorted(stem_keys, stem_keys)]
    return np.stack([centres, mentions])[:, centres != mentions]


def _stable_exp(scores: np.ndarray) -> np.ndarray:
    return np.exp(np.maximum(scores - scores.max(axis=0), -_SCORE_RANGE))


def _normalize(values: np.ndarray) -> np.ndarray:
    return values / values.sum(axis=0)


def _expected_pair_counts(
    src_beliefs: np.ndarray,
    dst_beliefs: np.ndarray,
    scores: np.ndarray,
    edge_weights: np.ndarray | int = 1,
) -> np.ndarray:
    """Compute expected label-pair counts over a set of edges from their endpoint beliefs."""
    potentials = np.exp(scores.astype(float))
    normalizers = (src_beliefs * (potentials @ dst_beliefs)).sum(axis=0)
    return potentials * ((src_beliefs * (edge_weights / normalizers)) @ dst_beliefs.T)


def _maximize_with_adam(
    params: Sequence[np.ndarray],
    compute_gradients: Callable[[], Sequence[np.ndarray]],
    n_steps: int,
    rate: float,
    ridge: float,
) -> None:
    """Update ``params`` in place by Adam gradient ascent (Kingma and Ba, 2015) with an L2 penalty."""
    moments = [np.zeros((2, *param.shape)) for param in params]
    for step in range(1, n_steps + 1):
        for param, gradient, (exp_avg, exp_avg_sq) in zip(
            params, compute_gradients(), moments
        ):
            penalised_grad = gradient - ridge * param
            exp_avg += 0.1 * (penalised_grad - exp_avg)
            exp_avg_sq += 0.1 * (penalised_grad**2 - exp_avg_sq)
            bias_correction = 1 - 0.9**step
            decayed_rate = rate * (1 - step / (n_steps + 1))
            param += (
                decayed_rate
                * exp_avg
                / bias_correction
                / (np.sqrt(exp_avg_sq / bias_correction) + 1e-3)
            )
