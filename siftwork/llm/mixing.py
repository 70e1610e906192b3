"""Mix a corpus to target weights when a document's domain is only known as a probability.

A naive Bayes classifier, trained on a labelled table, gives each document a posterior over the domains. Projected
gradient descent then fits one sampling rate per document, so that each domain's expected token count meets its target.
All per-document work uses DataFrame operations, and only a few aggregates per pass are collected to the driver.
"""

import logging
import math
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import add
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siftwork.operators.skew import lookup_join
from siftwork.runtime import materialize

logger = logging.getLogger(__name__)

# A token is a run of letters and digits, or a run of other non-whitespace characters.
TOKEN = r"[a-z\p{L}\p{M}\p{N}]+|[^\s\p{L}\p{M}\p{N}]+"
TERM_BUCKETS = 1 << 18
# Each domain's term counts are smoothed with this many pseudo-documents at the sample-wide frequency.
PRIOR_DOCUMENTS = 2
# Feature selection thresholds: a term's minimum G statistic per degree of freedom, and its minimum likelihood ratio
# between two domains. Weaker terms are mostly redundant and would make the posteriors overconfident.
MIN_SIGNIFICANCE = 7.0
MIN_LIFT = 10.0
# Line search step sizes for the plain and whitened gradients. The first plain step is always a descent step.
PLAIN_STEPS = (1, 4, 16, 64)
WHITENED_STEPS = (1, 0.25)
STEPS_PER_TABLE = 5


class DomainModel(NamedTuple):
    """Each domain's log odds for an empty text, and a table ``(term, evidence)`` of at most ``TERM_BUCKETS`` rows."""

    priors: dict[str, float]
    terms: DataFrame


class Mixture(NamedTuple):
    """``rates`` is ``(doc_id, n_tokens, posterior, rate, copies)``. The other fields are token counts by domain."""

    rates: DataFrame
    targets: dict[str, float]
    expected: dict[str, float]


def mix_domains(
    docs: DataFrame,
    labels: DataFrame,
    weights: Mapping[str, float],
    total_tokens: float | None = None,
    max_rate: float = 4.0,
    seed: int = 0,
    keep_whole: str | None = None,
) -> Mixture:
    """Fit a sampling rate per ``(doc_id, text)`` to mix the domains of the ``(doc_id, domain)`` labels by ``weights``.

    A null or empty text has no tokens, so it keeps a rate of 1. Rows that share an id, including null, are treated as
    one document with all their tokens. Domains without a weight get a target of zero, and the weights of domains with
    no labelled documents are redistributed among the rest. If no weighted domain remains, all rates are 1. Other
    columns are ignored. See ``fit_rates`` for how the mixture is sized. Texts are classified without truncation, and
    equal posteriors get equal rates. Empty input returns an empty result.
    """
    model = train_domain_model(docs, labels)
    posteriors = domain_posteriors(docs, model)
    return fit_rates(
        posteriors,
        list(model.priors),
        weights,
        total_tokens,
        max_rate,
        seed,
        keep_whole=keep_whole,
    )


def sample_mixture(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Return each row of ``docs`` repeated ``copies`` times, preserving all columns."""
    copy_overrides = materialize(
        mixture.rates.filter("copies != 1").select("doc_id", "copies")
    )
    rows = docs.select("doc_id", F.struct("*").alias("row"))
    joined = lookup_join(rows, copy_overrides, ["doc_id"], ["doc_id"], nulls_match=True)
    return joined.select(
        F.inline(F.array_repeat("row", F.coalesce("copies", F.lit(1)).cast("int")))
    )


def train_domain_model(
    docs: DataFrame, labels: DataFrame, sample_size: int = 30_000
) -> DomainModel:
    """Train Bernoulli naive Bayes on the full texts of at most ``sample_size`` labels, sampled by hash.

    Labels with a null id or domain are dropped, and duplicate ``(doc_id, domain)`` pairs count once.
    """
    valid_labels = labels.select("doc_id", "domain").dropna().distinct()
    sample = materialize(
        valid_labels.orderBy(F.xxhash64("doc_id"), "domain").limit(sample_size)
    )
    labelled = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    sizes = dict(sorted(labelled.groupBy("domain").count().collect()))
    occurrences = labelled.select(
        "domain", F.explode(F.array_distinct(_tokens())).alias("token")
    )
    counts = F.array(*(F.count_if(F.col("domain") == domain) for domain in sizes)).cast(
        "array<long>"
    )
    terms = occurrences.groupBy(_term_bucket().alias("term")).agg(
        counts.alias("seen"), F.count("*").alias("all")
    )
    doc_counts = F.lit(list(sizes.values())).cast("array<long>")
    base_rate = F.col("all") / (sum(sizes.values()) + 1)

    def estimate_prob(count: Column, size: Column) -> Column:
        # Hash collisions can push a bucket's count above the number of documents.
        return F.least(count + PRIOR_DOCUMENTS * base_rate, size + 1) / (
            size + PRIOR_DOCUMENTS
        )

    deviances = F.zip_with(
        "seen",
        doc_counts,
        lambda n, size: F.zeroifnull(2 * n * F.log(n / (base_rate * size))),
    )
    is_significant = _total(deviances) >= MIN_SIGNIFICANCE * (len(sizes) - 1)
    probs = terms.filter(is_significant).select(
        "term", F.zip_with("seen", doc_counts, estimate_prob).alias("chances")
    )
    features = materialize(
        probs.filter(F.array_max("chances") >= MIN_LIFT * F.array_min("chances"))
    )
    bias = features.agg(
        F.count("*"), *(F.sum(F.log1p(-F.col("chances")[i])) for i in range(len(sizes)))
    ).first()[1:]
    priors = {
        domain: math.log(size) + (log_absent or 0.0)
        for (domain, size), log_absent in zip(sizes.items(), bias)
    }
    log_odds = F.transform("chances", lambda p: F.log(p / (1 - p)))
    return DomainModel(priors, features.select("term", log_odds.alias("evidence")))


def domain_posteriors(docs: DataFrame, model: DomainModel) -> DataFrame:
    """Return ``(doc_id, n_tokens, posterior)``, with a domain-to-probability map. Shuffles one row per text."""
    tokenised = docs.select("doc_id", _tokens().alias("tokens"))
    counted = tokenised.select(
        "doc_id",
        F.size("tokens").alias("size"),
        F.array_distinct("tokens").alias("tokens"),
    )
    tokens = counted.select(
        "doc_id", "size", F.posexplode_outer("tokens").alias("at", "token")
    )
    weighted = tokens.withColumn("term", _term_bucket()).join(
        F.broadcast(model.terms), "term", "left"
    )
    logits = [
        F.zeroifnull(F.sum(F.col("evidence")[i])) + prior
        for i, prior in enumerate(model.priors.values())
    ]
    scored = weighted.groupBy("doc_id").agg(
        F.sum(F.when(F.col("at") == 0, F.col("size")).otherwise(0)).alias("n_tokens"),
        F.array(*logits).cast("array<double>").alias("logits"),
    )
    odds = scored.withColumn(
        "odds",
        F.transform("logits", lambda logit: F.exp(logit - F.array_max("logits"))),
    )
    probs = F.transform("odds", lambda x: x / _total(F.col("odds")))
    posterior = F.map_from_arrays(
        F.lit(list(model.priors)).cast("array<string>"), probs
    )
    return odds.select("doc_id", "n_tokens", posterior.alias("posterior"))


def fit_rates(
    posteriors: DataFrame,
    domains: Sequence[str],
    weights: Mapping[str, float],
    total_tokens: float | None = None,
    max_rate: float = 4.0,
    seed: int = 0,
    tolerance: float = 1e-3,
    keep_whole: str | None = None,
) -> Mixture:
    """Fit least-squares sampling rates in ``[0, max_rate]`` for ``(doc_id, n_tokens, posterior)``, starting at 1.

    ``total_tokens`` defaults to the largest mixture that exceeds no domain's available tokens. Each domain's squared
    error is normalised by its available tokens. Gradient descent stops when every domain's error, relative to those
    tokens, is within ``tolerance``, or with a warning when the loss plateaus because the targets are infeasible.
    ``copies`` rounds the rate stochastically by a hash of the id and ``seed``, so its expected value is the rate.

    By default, the scarcest domain therefore limits the mixture size. As an alternative to ``total_tokens``, set
    ``keep_whole`` to size the mixture so it uses all of that domain; other domains are capped at their available tokens.
    """
    if (
        max_rate < 1
        or any(weight < 0 for weight in weights.values())
        or not any(weights.values())
    ):
        raise ValueError(
            "Mixing needs a max_rate of at least 1, no negative weight, and a positive one."
        )
    if keep_whole is not None and (
        total_tokens is not None or not weights.get(keep_whole)
    ):
        raise ValueError(
            "A domain that is kept whole needs a weight, and sets the size in place of total_tokens."
        )
    state = materialize(
        posteriors.select("doc_id", "n_tokens", "posterior", F.lit(1.0).alias("rate"))
    )
    available = {
        domain: tokens
        for domain, tokens in _compute_expected_tokens(state, [F.lit(1.0)], domains)[
            0
        ].items()
        if tokens > 0
    }
    active_weights = {
        domain: weights[domain] for domain in available if weights.get(domain)
    }
    targets = expected = available
    if keep_whole in active_weights:
        scale = available[keep_whole] / active_weights[keep_whole]
        targets = {
            domain: min(scale * active_weights.get(domain, 0.0), tokens)
            for domain, tokens in available.items()
        }
    elif active_weights:
        max_scale = min(
            available[domain] / weight for domain, weight in active_weights.items()
        )
        scale = (
            max_scale
            if total_tokens is None
            else total_tokens / sum(active_weights.values())
        )
        targets = {
            domain: scale * active_weights.get(domain, 0.0) for domain in available
        }

    def compute_errors(tokens: dict[str, float]) -> dict[str, float]:
        return {
            domain: (tokens[domain] - targets[domain]) / available[domain]
            for domain in available
        }

    def compute_loss(tokens: dict[str, float]) -> float:
        return sum(
            available[domain] * error**2
            for domain, error in compute_errors(tokens).items()
        )

    steps = 0
    while any(abs(error) > tolerance for error in compute_errors(expected).values()):
        candidates = _projected_steps(
            state, compute_errors(expected), available, max_rate
        )
        previous_loss = compute_loss(expected)
        rate, expected = min(
            zip(
                candidates, _compute_expected_tokens(state, candidates, list(available))
            ),
            key=lambda trial: compute_loss(trial[1]),
        )
        state = state.withColumn("rate", rate)
        if compute_loss(expected) > (1 - 10 * tolerance) * previous_loss:
            logger.warning(
                "The targets %s are out of reach; the closest mix has %s tokens.",
                targets,
                expected,
            )
            break
        steps += 1
        if steps % STEPS_PER_TABLE == 0:
            state = materialize(state)
    uniform_draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 32) / 2.0**32
    rates = state.withColumn(
        "rate", F.when(F.col("n_tokens") > 0, F.round("rate", 9)).otherwise(1.0)
    )
    return Mixture(
        rates.withColumn("copies", F.floor(F.col("rate") + uniform_draw)),
        targets,
        expected,
    )


def _projected_steps(
    state: DataFrame,
    errors: dict[str, float],
    available: dict[str, float],
    max_rate: float,
) -> list[Column]:
    """Return a candidate rate column for each line search step.

    The plain gradient oscillates when many rates are at a bound, so additional candidates use a gradient whitened by
    the domain overlap among documents whose rates can still change.
    """

    def apply_step(residuals: np.ndarray) -> Column:
        gradient = reduce(
            add,
            (
                _share(domain) * float(residual)
                for domain, residual in zip(available, residuals)
            ),
        )
        return F.least(
            F.greatest(F.col("rate") - gradient, F.lit(0.0)), F.lit(max_rate)
        )

    plain = np.array(list(errors.values()))
    tokens = np.array(list(available.values()))
    free_mask = (apply_step(plain) != F.col("rate")).cast("double")
    overlaps = _compute_expected_tokens(
        state, [free_mask * _share(domain) for domain in available], list(available)
    )
    whitened = np.linalg.solve(
        [list(row.values()) for row in overlaps] + 1e-6 * np.diag(tokens),
        plain * tokens,
    )
    return [apply_step(size * plain) for size in PLAIN_STEPS] + [
        apply_step(size * whitened) for size in WHITENED_STEPS
    ]


def _compute_expected_tokens(
    state: DataFrame, rates: Sequence[Column], domains: Sequence[str]
) -> list[dict[str, float]]:
    """Compute the expected token counts by domain for each rate column in a single scan."""
    token_cols = [
        (F.col("n_tokens") * rate).alias(f"tokens_{i}") for i, rate in enumerate(rates)
    ]
    weighted = state.select("posterior", *token_cols)
    sums = [
        F.array(*(F.sum(F.col(name) * _share(domain)) for domain in domains))
        for name in weighted.columns[1:]
    ]
    return [
        {domain: tokens or 0.0 for domain, tokens in zip(domains, totals)}
        for totals in weighted.agg(*sums).first()
    ]


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _share(domain: str) -> Column:
    return F.coalesce(F.col("posterior")[domain], F.lit(0.0))


def _tokens() -> Column:
    return F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(TOKEN), 0)


def _term_bucket() -> Column:
    return F.when(
        F.col("token").isNotNull(), F.pmod(F.xxhash64("token"), F.lit(TERM_BUCKETS))
    )
