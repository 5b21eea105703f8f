"""Extract the main text of web pages using a minimum cut over each page's text blocks.

A logistic classifier and the page's markup give each block log odds of being content, which become
its source or sink capacity. Smoothness edges connect each block to the next, with higher weight if
they share a container, and to its next sibling regardless of intervening blocks. Maximum flow then
finds the minimum-cost labelling, so an isolated link inside an article is kept and an isolated
sentence among menus is dropped.

The classifier is weakly supervised and needs no hand-labelled pages: labels come from unambiguous
markup, which is excluded from the features. Extraction runs per partition, without a shuffle.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm import batches, html_blocks
from shelfcast.llm.columns import bounded_sample
from shelfcast.llm.html_blocks import ARTICLE, FURNITURE, HEADER, MAIN, Block, Element
from shelfcast.llm.min_cut import find_source_side

# Prior weight of each feature, used as both the initial value and the regularization target.
PRIOR_WEIGHTS = {
    "constant": -3.0,
    "log_length": 0.9,
    "link_share": -3.5,
    "link_share_outside_paragraph": -3.5,
    "ends_sentence": 0.6,
    "is_paragraph": 0.8,
    "is_heading": 1.0,
    "is_title": 2.0,
    "in_richest_container": 3.0,
    "sounds_like_notice": -3.0,
}

# Log odds added to the classifier's score, by the block's page zone.
_MARKUP_LOG_ODDS = {FURNITURE: -12.0, HEADER: -12.0, ARTICLE: 3.0, MAIN: 1.0, None: 0.0}
_OUTSIDE_ARTICLE_LOG_ODDS = -3.0
_MAX_CLASSIFIER_LOG_ODDS = 6.0
_NEIGHBOUR_COST = 0.3
_KIN_COST = 0.4
_SIBLING_COST = 0.5
_CAPACITY_SCALE = 100

_NOTICE_PATTERN = re.compile(
    "©|all rights reserved|cookies|privacy policy|terms of|subscribe|newsletter|sign up|log in|"
    "advertisement|sponsored|share this|read more|leave a reply"
)
_MAX_NOTICE_LENGTH = 200
_SENTENCE_ENDS = tuple('.!?…。"”»')
_LANDMARK_FLAGS = {"h1": 1, "article": 2, "main": 4}
# L2 penalty towards the prior: a fixed term that dominates small samples, plus a per-example term.
_FIXED_RIDGE, _RIDGE_PER_EXAMPLE = 20.0, 0.05
_NEWTON_STEPS = 25


def fit_block_classifier(
    pages: DataFrame,
    max_pages: int = 500,
    max_blocks: int = 50_000,
    id_column: str = "page_id",
    html_column: str = "html",
) -> dict[str, float]:
    """Fit weights that separate article blocks from boilerplate such as menus and footers.

    Trains on at most ``max_blocks`` blocks from at most ``max_pages`` pages, both sampled by hash.
    Returns ``PRIOR_WEIGHTS`` unless the sample contains both classes.
    """

    def extract_examples(sources: pa.StringArray) -> pa.Array:
        rows = [_Page(source).examples() for source in sources.to_pylist()]
        return pa.array(rows, pa.list_(pa.list_(pa.float64())))

    sampled_pages = bounded_sample(
        pages.select(id_column, html_column), id_column, max_pages
    )
    examples = batches.map_text_batches(
        html_column, extract_examples, "array<array<double>>"
    )
    blocks = sampled_pages.select(F.explode(examples).alias("block"))
    sample = blocks.orderBy(F.xxhash64("block")).limit(max_blocks).toArrow()["block"]
    training_data = (
        sample.combine_chunks().flatten().to_numpy().reshape(-1, len(PRIOR_WEIGHTS) + 1)
    )
    return dict(
        zip(
            PRIOR_WEIGHTS,
            _fit_logistic(training_data[:, :-1], training_data[:, -1]).tolist(),
        )
    )


def extract_main_text(
    pages: DataFrame,
    weights: Mapping[str, float] = PRIOR_WEIGHTS,
    html_column: str = "html",
) -> DataFrame:
    """Add ``text``: all of each page's content blocks in document order, separated by blank lines.

    Character references are decoded, and whitespace within a block is collapsed to single spaces.
    Null, empty or all-boilerplate pages produce an empty string. A block with equal cost under both
    labels is dropped. Rows are processed independently, so duplicates are preserved.
    """
    weight_vector = np.array([weights[name] for name in PRIOR_WEIGHTS])

    def extract_batch(sources: pa.StringArray) -> list[pa.Array]:
        texts = [
            _Page(source).main_text(weight_vector) for source in sources.to_pylist()
        ]
        return [pa.array(texts, pa.string())]

    return batches.with_text_results(pages, html_column, extract_batch, "text string")


class _Page:
    """A parsed page: its text blocks, plus the page zone and container of each element."""

    def __init__(self, source: str) -> None:
        self.blocks, elements = html_blocks.parse_blocks(source)
        root = elements[0]
        self.prose = dict.fromkeys(elements, 0.0)
        n_blocks = dict.fromkeys(elements, 0)
        self.landmarks = {
            element: _LANDMARK_FLAGS.get(element.tag, 0) for element in elements
        }
        for block in self.blocks:
            self.prose[block.element] += _unlinked_length(block)
            n_blocks[block.element] += 1
        for element in elements[:0:-1]:
            self.prose[element.parent] += self.prose[element]
            n_blocks[element.parent] += n_blocks[element]
            self.landmarks[element.parent] |= self.landmarks[element]

        self.zone = {root: None}
        self.container = {root: root}
        for element in elements[1:]:
            parent_zone = self.zone[element.parent]
            self.zone[element] = (
                self._zone_of(element, parent_zone, root)
                if element.cue
                else parent_zone
            )
            is_multi_block_container = n_blocks[element] > 1 and (
                element.tag in html_blocks.CONTAINER_TAGS or element.tag == "td"
            )
            self.container[element] = (
                element if is_multi_block_container else self.container[element.parent]
            )

        unlinked_lengths: Counter[Element] = Counter()
        for block in self.blocks:
            if self.zone[block.element] not in (FURNITURE, HEADER):
                unlinked_lengths[self.container[block.element]] += _unlinked_length(
                    block
                )
        self.richest = max(unlinked_lengths, key=unlinked_lengths.get, default=root)
        self.in_richest = {self.richest}
        for element in elements:
            # <html> and <body> wrap the whole page, so their nested containers are excluded.
            include_nested = self.richest.tag not in ("html", "body")
            if element.parent in self.in_richest and (
                include_nested or self.container[element] is self.richest
            ):
                self.in_richest.add(element)

    def main_text(self, weights: np.ndarray) -> str:
        """Return the joined text of the blocks on the content side of the minimum cut."""
        if not self.blocks:
            return ""
        log_odds = np.array([self._features(block) for block in self.blocks]) @ weights
        log_odds = log_odds.clip(-_MAX_CLASSIFIER_LOG_ODDS, _MAX_CLASSIFIER_LOG_ODDS)
        log_odds += [self._markup_odds(block.element) for block in self.blocks]
        terminal_capacities = (log_odds * _CAPACITY_SCALE).astype(int).tolist()
        edges = (
            (src, dst, int(cost * _CAPACITY_SCALE)) for src, dst, cost in self._edges()
        )
        labelled_blocks = zip(self.blocks, find_source_side(terminal_capacities, edges))
        return "\n\n".join(
            block.text for block, is_content in labelled_blocks if is_content
        )

    def examples(self) -> list[list[float]]:
        """Return a ``[*features, label]`` row for each block marked up as article or boilerplate."""
        return [
            [
                *map(float, self._features(block)),
                float(self.zone[block.element] == ARTICLE),
            ]
            for block in self.blocks
            if self.zone[block.element] in (ARTICLE, FURNITURE)
        ]

    def _zone_of(
        self, element: Element, parent_zone: str | None, root: Element
    ) -> str | None:
        if parent_zone in (FURNITURE, HEADER):
            return parent_zone
        if element.cue == HEADER and parent_zone:
            return parent_zone
        if element.cue in (FURNITURE, HEADER):
            return parent_zone if self._wraps_the_page(element, root) else element.cue
        return ARTICLE if parent_zone == ARTICLE else element.cue

    def _wraps_the_page(self, element: Element, root: Element) -> bool:
        """Check whether apparent boilerplate, e.g. ``class="has-sidebar"``, wraps the content."""
        has_title, has_article, has_main = (
            self.landmarks[element] & flag for flag in _LANDMARK_FLAGS.values()
        )
        if has_main or has_title and has_article:
            return True
        is_generic = element.tag in ("div", "section", "form", "table", "td")
        return bool(
            is_generic and has_title and 3 * self.prose[element] > self.prose[root]
        )

    def _features(self, block: Block) -> tuple[float, ...]:
        text, tag = block.text, block.element.tag
        return (
            1.0,
            math.log1p(len(text) / 20),
            block.link_share,
            block.link_share * (tag not in html_blocks.TEXT_TAGS and tag != "h1"),
            text.endswith(_SENTENCE_ENDS),
            tag in html_blocks.TEXT_TAGS,
            tag in html_blocks.HEADING_TAGS,
            tag == "h1",
            block.element in self.in_richest,
            len(text) <= _MAX_NOTICE_LENGTH
            and bool(_NOTICE_PATTERN.search(text.lower())),
        )

    def _markup_odds(self, element: Element) -> float:
        zone = self.zone[element]
        if (
            self.zone[self.richest] == ARTICLE
            and zone in (MAIN, None)
            and element.tag != "h1"
        ):
            return _OUTSIDE_ARTICLE_LOG_ODDS
        return _MARKUP_LOG_ODDS[zone]

    def _edges(self) -> Iterator[tuple[int, int, float]]:
        last_index_by_parent: dict[Element | None, int] = {}
        container = None
        for index, block in enumerate(self.blocks):
            previous_container = container
            container = self.container[block.element]
            if index:
                yield index - 1, index, _NEIGHBOUR_COST + _KIN_COST * (
                    container is previous_container
                )
            parent = block.element.parent
            if parent in last_index_by_parent:
                yield last_index_by_parent[parent], index, _SIBLING_COST
            last_index_by_parent[parent] = index


def _unlinked_length(block: Block) -> float:
    return len(block.text) * (1 - block.link_share)


def _fit_logistic(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit logistic regression with an L2 penalty towards the prior, using a fixed Hessian bound."""
    prior = np.array(list(PRIOR_WEIGHTS.values()))
    if len(np.unique(labels)) < 2:
        return prior
    ridge = _FIXED_RIDGE / len(labels) + _RIDGE_PER_EXAMPLE
    hessian_bound = features.T @ features / (4 * len(labels)) + ridge * np.eye(
        len(prior)
    )
    weights = prior.copy()
    for _ in range(_NEWTON_STEPS):
        residuals = labels - 1 / (1 + np.exp(-features @ weights))
        gradient = residuals @ features / len(labels) - ridge * (weights - prior)
        weights += np.linalg.solve(hessian_bound, gradient)
    return weights
