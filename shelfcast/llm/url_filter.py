"""Allow or block URLs by rule, falling back to the likelihood ratio of two character n-gram models.

The training data consists of the rule-matched URLs and any labelled examples. One Markov model is
trained on allowed URLs and one on blocked URLs. Each interpolates contexts of 0 to ``MARKOV_ORDER``
characters with Witten-Bell smoothing, so long contexts carry weight only when they are frequent. A
URL's score is the per-character log-likelihood ratio of the two models. Held-out URLs are used to
calibrate the score into a probability.

Everything runs in Spark SQL. The models are broadcast: they have one row per context, and there
are at most 33,825 contexts of up to three of the 32 symbols.
"""

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.columns import null_to_empty
from shelfcast.sources.storage import materialize

ALLOW, BLOCK = VERDICTS = ("allow", "block")
MARKOV_ORDER = 3

# Alphabet: a-z, "0" for any digit, ".", "/", "-", "?" for anything else and "$" for start or end.
_N_SYMBOLS = 32
_CALIBRATION_FOLDS = 5
_MIN_VARIANCE = 1e-4


@dataclass(frozen=True)
class Rule:
    """A verdict for URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in VERDICTS:
            raise ValueError(
                f"A verdict must be one of {VERDICTS}, not {self.verdict!r}"
            )

    @property
    def name(self) -> str:
        """The rule's display name in the output, such as ``example.com/en/``."""
        return self.host + self.path


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    threshold: float = 0.5,
    id_column: str = "page_id",
    url_column: str = "url",
    examples: DataFrame | None = None,
) -> DataFrame:
    """Assign an allow or block verdict to every row, including duplicates.

    The longest matching rule takes precedence, with block rules winning ties. If no rule matches,
    a URL is blocked when its probability is at least ``threshold``. A URL that is null or lacks
    ``://`` has an empty host and path. A null or empty URL has no score and is allowed. All
    unmatched URLs are allowed if either verdict has no held-out examples for calibration.

    ``examples`` provides any number of additional training rows with ``url`` and ``verdict``, such
    as a blocklist. They never override a rule, and rows without a URL or valid verdict are ignored.

    Returns:
        ``id_column``, ``host``, ``path``, ``rule`` (null if none matches), ``verdict``, ``score``
        (higher means more similar to blocked URLs) and ``block_probability``. Other input columns
        are dropped.
    """
    urls = materialize(_match_rules(pages, rules, id_column, url_column))
    labelled_df = _training_urls(urls, examples)
    counts = materialize(
        _explode_ngrams(labelled_df).groupBy("gram", "ruling", "held_out").count()
    )

    calibration_models = _fit_models(counts.filter(~F.col("held_out")))
    held_out_scores = _scores(
        labelled_df.filter("held_out"), calibration_models, "serial", "ruling"
    )
    probability = _fit_calibration(held_out_scores)

    model_verdict = F.when(probability >= threshold, BLOCK).otherwise(ALLOW)
    return urls.join(
        _scores(urls, _fit_models(counts), "serial"), "serial", "left"
    ).select(
        F.col("id").alias(id_column),
        "host",
        "path",
        "rule",
        F.coalesce("ruling", model_verdict).alias("verdict"),
        "score",
        probability.alias("block_probability"),
    )


def _match_rules(
    pages: DataFrame, rules: Sequence[Rule], id_column: str, url_column: str
) -> DataFrame:
    """Parse each URL and add its best matching rule and ``serial``, a skew-free surrogate key."""
    host, path = (
        F.regexp_extract("url", "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    derived_columns = {
        "host": F.translate(host, string.ascii_uppercase, string.ascii_lowercase),
        "path": path,
        "serial": F.monotonically_increasing_id(),
    }
    rule_matches = (
        F.when(
            F.concat(F.lit("."), "host").endswith(f".{rule.host}")
            & F.col("path").startswith(rule.path),
            F.struct(
                F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("ruling")
            ),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.name), rule.verdict == ALLOW)
        )
    )
    no_match = F.lit(None).cast("struct<rule: string, ruling: string>")
    return (
        pages.select(
            F.col(id_column).alias("id"), null_to_empty(url_column).alias("url")
        )
        .withColumns(derived_columns)
        .withColumn("best", F.coalesce(*rule_matches, no_match))
        .select("id", "url", *derived_columns, "best.*")
    )


def _training_urls(urls: DataFrame, examples: DataFrame | None) -> DataFrame:
    """Return the URLs labelled with a ``ruling``. Duplicates share the same ``held_out`` flag."""
    candidates = urls.select("url", "ruling", "serial")
    if examples is not None:
        negative_serial = (-1 - F.monotonically_increasing_id()).alias("serial")
        candidates = candidates.union(
            materialize(examples.select("url", "verdict", negative_serial))
        )
    is_held_out = F.pmod(F.xxhash64("url"), F.lit(_CALIBRATION_FOLDS)) == 0
    return candidates.filter(F.col("ruling").isin(*VERDICTS)).withColumn(
        "held_out", is_held_out
    )


def _explode_ngrams(urls: DataFrame) -> DataFrame:
    """Emit one n-gram per URL symbol and end marker, with ``MARKOV_ORDER`` preceding symbols."""
    symbols = F.regexp_replace(F.lower("url"), "^[a-z]+://", "")
    symbols = F.regexp_replace(
        F.regexp_replace(symbols, "[0-9]", "0"), "[^a-z0./-]", "?"
    )
    padded = F.concat(F.lit("$" * MARKOV_ORDER), symbols, F.lit("$"))
    ngrams = F.regexp_extract_all(padded, F.lit(f"(?=(.{{{MARKOV_ORDER + 1}}}))"), 1)
    return (
        urls.filter(F.col("url") != "")
        .withColumn("gram", F.explode(ngrams))
        .drop("url")
    )


def _context(length: int) -> Column:
    return F.substring("gram", MARKOV_ORDER + 1 - length, length)


def _symbol() -> Column:
    return F.substring("gram", MARKOV_ORDER + 1, 1)


def _fit_models(counts: DataFrame) -> DataFrame:
    """Estimate symbol probabilities and the escape (backoff) weight per context and verdict."""
    contexts = F.explode(F.array(*map(_context, range(MARKOV_ORDER + 1))))
    symbol_counts = (
        counts.select(
            "ruling", contexts.alias("context"), _symbol().alias("symbol"), "count"
        )
        .groupBy("context", "ruling", "symbol")
        .agg(F.sum("count").alias("count"))
    )
    mass = F.sum(F.col("count") + 1).over(Window.partitionBy("context", "ruling"))

    def build_model(verdict: str) -> Column:
        has_verdict = F.col("ruling") == verdict
        symbol_prob = F.when(
            has_verdict, F.struct("symbol", F.col("count") / F.col("mass"))
        )
        return F.struct(
            F.map_from_entries(F.collect_list(symbol_prob)).alias("shares"),
            (F.count_if(has_verdict) / F.max(F.when(has_verdict, F.col("mass")))).alias(
                "escape"
            ),
        ).alias(verdict)

    models = F.struct(*map(build_model, VERDICTS)).alias("models")
    return materialize(
        symbol_counts.withColumn("mass", mass).groupBy("context").agg(models)
    )


def _scores(urls: DataFrame, models: DataFrame, *keys: str) -> DataFrame:
    """Score each URL by the mean per-symbol log-likelihood ratio of block to allow."""
    ngrams = _explode_ngrams(urls.select(*keys, "url"))
    likelihood = dict.fromkeys(VERDICTS, F.lit(1 / _N_SYMBOLS))
    for length in range(MARKOV_ORDER + 1):
        context_col = f"context_{length}"
        models_col = f"models_{length}"
        ngrams = ngrams.withColumn(context_col, _context(length))
        ngrams = ngrams.join(
            F.broadcast(models.toDF(context_col, models_col)), context_col, "left"
        )
        for verdict in VERDICTS:
            model = F.col(models_col)[verdict]
            symbol_prob = F.coalesce(
                F.try_element_at(model["shares"], _symbol()), F.lit(0.0)
            )
            escape_prob = F.coalesce(model["escape"], F.lit(1.0))
            likelihood[verdict] = symbol_prob + escape_prob * likelihood[verdict]
    log_ratio = F.log(likelihood[BLOCK] / likelihood[ALLOW])
    return ngrams.groupBy(*keys).agg(F.avg(log_ratio).alias("score"))


def _fit_calibration(held_out_scores: DataFrame) -> Column:
    """Map ``score`` to a block probability, assuming Gaussian classes with a shared variance."""
    moments = held_out_scores.groupBy("ruling").agg(
        F.count("*"), F.avg("score"), F.var_pop("score")
    )
    stats_by_verdict = {verdict: stats for verdict, *stats in moments.collect()}
    if len(stats_by_verdict) < len(VERDICTS):
        return F.lit(None).cast("double")
    n_allow, allow_mean, allow_variance = stats_by_verdict[ALLOW]
    n_block, block_mean, block_variance = stats_by_verdict[BLOCK]
    pooled_variance = (n_allow * allow_variance + n_block * block_variance) / (
        n_allow + n_block
    )
    slope = max(block_mean - allow_mean, 0.0) / max(pooled_variance, _MIN_VARIANCE)
    log_odds = slope * (F.col("score") - (allow_mean + block_mean) / 2) + math.log(
        n_block / n_allow
    )
    return 1 / (1 + F.exp(-log_odds))
