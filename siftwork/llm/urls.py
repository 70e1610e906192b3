"""Allow or block URLs by rule, falling back to the host's link graph reputation when no rule matches.

Trust is personalised PageRank from trusted seeds along links (Gyöngyi, Garcia-Molina and Pedersen, VLDB 2004).
Distrust propagates from blocked seeds along reversed links, so it reaches the hosts that link to bad ones (Krishnan
and Raj, AIRWeb 2006). The implementation uses only DataFrame operations.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siftwork.operators.skew import lookup_join, materialize_hot_keys
from siftwork.runtime import materialize

ALLOW, BLOCK = "allow", "block"

# A host whose name contains one of these words becomes a blocked seed.
SPAM_WORDS = (
    "ads",
    "adult",
    "bets",
    "betting",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "xxx",
)

_URL = r"://([^/?#]*)([^?#]*)"
# Comments and scripts match without capturing a host, so links inside them are skipped.
_LINKED_HOST = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)"
    r"""|a(?=\s)(?![^<>]*\bnofollow\b)[^<>]*?\shref\s*+=\s*+["']?\s*+(?:https?:)?//([^/?#"'\s<>]+))"""
)


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for URLs on a lowercase ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"A rule's verdict is {ALLOW!r} or {BLOCK!r}, not {self.verdict!r}."
            )

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    seeds: DataFrame | None = None,
    spam_words: Sequence[str] = SPAM_WORDS,
    threshold: float = 0.15,
) -> DataFrame:
    """Return ``(page_id, host, path, rule, verdict, url, trust, distrust)`` for each ``(page_id, url, html)`` row.

    The longest matching rule applies, and block rules win ties. An unmatched page is blocked if its host's distrust
    exceeds its trust and is at least ``threshold``, which defaults to the minimum score a blocked seed retains.
    A host is a blocked seed if rules block most of its pages or its name contains one of ``spam_words``; otherwise it
    is a trusted seed if rules allow most of its pages. ``seeds`` can add ``(host, trust, distrust)`` rows, where a
    weight of 1 is equivalent to one seed host.

    A null URL, or one without ``://``, has an empty host and path, no reputation, and is allowed. Null HTML has no
    links. Duplicate rows are preserved, and other columns are ignored. Pages are never truncated. Empty input yields
    an empty result.
    """
    with_rules = apply_rules(pages.select("page_id", "url"), rules)
    is_allowed, is_blocked = (
        2 * F.count_if(F.col("verdict") == verdict) > F.count("*")
        for verdict in (ALLOW, BLOCK)
    )
    is_blocked |= F.arrays_overlap(
        F.split("host", "[^a-z]+"), F.lit(list(spam_words)).cast("array<string>")
    )
    weights = (is_allowed & ~is_blocked).cast("double").alias("trust"), is_blocked.cast(
        "double"
    ).alias("distrust")
    all_seeds = with_rules.groupBy("host").agg(*weights)
    if seeds is not None:
        all_seeds = all_seeds.union(seeds.select(*all_seeds.columns))
    reputation = compute_host_reputation(
        extract_host_links(pages), all_seeds.filter("host != ''")
    )
    scored = lookup_join(with_rules, reputation, ["host"], ["page_id", "url"]).fillna(
        0.0, ["trust", "distrust"]
    )
    is_distrusted = (F.col("distrust") >= threshold) & (
        F.col("distrust") > F.col("trust")
    )
    verdict = F.coalesce(
        "verdict", F.when(is_distrusted, BLOCK).otherwise(ALLOW)
    ).alias("verdict")
    return scored.select(
        "page_id", "host", "path", "rule", verdict, "url", "trust", "distrust"
    )


def apply_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Add the ``host`` and ``path`` of ``url``, and the longest matching ``rule`` and its ``verdict`` (null if none)."""
    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK)
    )
    matches = [
        F.when(
            rule.fits(F.col("host"), F.col("path")),
            F.lit([rule.host + rule.path, rule.verdict]),
        )
        for rule in sorted_rules
    ]
    best_match = F.coalesce(*matches, F.lit(None).cast("array<string>"))
    parsed = pages.withColumns({"host": url_host(), "path": _url_part(2)})
    return parsed.withColumns({"rule": best_match[0], "verdict": best_match[1]})


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Return the distinct ``(source, target)`` edges between hosts, excluding self-loops.

    A host has an edge to every host its pages link to without ``nofollow``. A crawled subdomain and its parent domain
    are also linked in both directions, so a site with no outgoing links still shares its siblings' reputation.
    """
    linked_hosts = F.regexp_extract_all(
        F.coalesce("html", F.lit("")), F.lit(_LINKED_HOST), 1
    )
    links = pages.select(
        url_host().alias("source"),
        F.explode_outer(F.array_distinct(linked_hosts)).alias("link"),
    )
    source = F.col("source")
    parent = F.regexp_extract("source", r"^[^.]+\.(.+\.[a-z][^.]*)\z", 1)
    edges = [(source, _lower(F.col("link"))), (source, parent), (parent, source)]
    exploded_edges = F.inline(
        F.array(
            *(F.struct(src.alias("source"), dst.alias("target")) for src, dst in edges)
        )
    )
    return (
        links.select(exploded_edges)
        .filter("source != '' and target != '' and source != target")
        .distinct()
    )


def compute_host_reputation(
    links: DataFrame, seeds: DataFrame, damping: float = 0.85, tolerance: float = 0.05
) -> DataFrame:
    """Return materialized ``(host, trust, distrust)`` rows for the hosts reachable from ``seeds`` over ``links``.

    ``seeds`` has the same columns as the result. Each score is a personalised PageRank, scaled to sum to the total
    weight of its seeds. Iteration stops once the fraction of random walks that could continue is at most
    ``tolerance``. Both scores are updated in the same iterations, and hot keys are salted.
    """
    if not (0 < damping < 1 and 0 < tolerance < 1):
        raise ValueError("The damping and the tolerance lie between 0 and 1.")
    node_keys = ["score", "host"]
    bidirectional = links.selectExpr(
        "stack(2, 'trust', source, target, 'distrust', target, source) as (score, host, next)"
    )
    edges = materialize(bidirectional)
    hot_keys = materialize_hot_keys(edges, node_keys)
    edge_weights = edges.groupBy(*node_keys).agg(
        (damping / F.count("*")).alias("share")
    )
    transitions = materialize(
        lookup_join(edges, edge_weights, node_keys, ["next"], "inner", hot=hot_keys)
    )
    seed_weights = seeds.select(
        "host", *(F.col(name).cast("double") for name in ("trust", "distrust"))
    )
    seed_visits = materialize(
        seed_weights.unpivot("host", None, "score", "visits")
        .filter("visits > 0")
        .select(*node_keys, "visits")
    )
    visits = seed_visits
    for _ in range(math.ceil(math.log(tolerance, damping))):
        joined = lookup_join(
            transitions, visits, node_keys, ["next"], "inner", hot=hot_keys
        )
        contributions = seed_visits.union(
            joined.select("score", "next", F.col("visits") * F.col("share"))
        )
        visits = materialize(
            contributions.groupBy(*node_keys).agg(F.sum("visits").alias("visits"))
        )
    seed_totals, visit_totals = (
        dict(df.groupBy("score").sum("visits").collect())
        for df in (seed_visits, visits)
    )

    def normalize_score(score: str) -> Column:
        host_visits = F.sum(
            F.when(F.col("score") == score, F.col("visits")).otherwise(0.0)
        )
        # Round so that floating-point summation order cannot break a tie between trust and distrust.
        return F.round(
            host_visits * (seed_totals.get(score, 0.0) / visit_totals.get(score, 1.0)),
            9,
        ).alias(score)

    return materialize(
        visits.groupBy("host").agg(
            normalize_score("trust"), normalize_score("distrust")
        )
    )


def url_host() -> Column:
    """Extract the host of ``url``, from the first ``://`` to the path, query or fragment, lowercasing ASCII only."""
    return _lower(_url_part(1))


def _url_part(group: int) -> Column:
    return F.regexp_extract(F.coalesce("url", F.lit("")), _URL, group)


def _lower(host: Column) -> Column:
    return F.translate(host, ascii_uppercase, ascii_lowercase)
