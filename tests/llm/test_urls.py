"""Tests for URL rules and host reputation. All sites are synthetic."""

import random
import re

import numpy as np
import pytest

from siftwork.llm import queries, queries_sql
from siftwork.llm.urls import (
    ALLOW,
    BLOCK,
    UrlRule,
    apply_rules,
    extract_host_links,
    compute_host_reputation,
    classify_urls,
)
from tests.helpers import assert_same_rows, run_sql
from tests.llm.corpus import capture_python_plan_nodes, add_conflicting_columns

PAGE_SCHEMA = "page_id long, url string, html string"
SEED_SCHEMA = "host string, trust double, distrust double"


def test_longest_matching_rule_takes_precedence(spark):
    cases = [
        (
            "https://A.Example.NET/en/x?y#z",
            "a.example.net",
            "/en/x",
            "example.net/en/",
            ALLOW,
        ),
        ("https://example.net/EN/", "example.net", "/EN/", "net/", BLOCK),
        ("https://notexample.net/en/", "notexample.net", "/en/", "net/", BLOCK),
        ("https://example.net?/en/", "example.net", "", None, None),
        ("https://example.net:80/", "example.net:80", "/", None, None),
        ("x://É.org/fr/a\nb://c/", "É.org", "/fr/a\nb://c/", "org/fr/", ALLOW),
        ("https://planet/", "planet", "/", None, None),
        ("example.com/de/", "", "", None, None),
        (None, "", "", None, None),
    ]
    urls_df = spark.createDataFrame([case[:1] for case in cases], "url string")
    assert_same_rows(apply_rules(urls_df, queries.URL_RULES), cases)
    tied_df = apply_rules(urls_df, [UrlRule(ALLOW, "planet"), UrlRule(BLOCK, "planet")])
    assert tied_df.filter("rule is not null").first().verdict == BLOCK


def test_extracts_edges_only_from_followable_links(spark):
    html = """<A class=x HREF='HTTP://B/x'> <a href=//c?d> <a href="/local"> <a href="https://www.site.test/self">
        <a rel="nofollow" href="http://paid"> <!-- <a href="http://old"> --> <script>'<a href="http://js">'</script>
        <abbr href="http://no"> <a data-href="http://neither">"""
    links_df = extract_host_links(
        spark.createDataFrame([(1, "http://www.site.test/", html * 2000)], PAGE_SCHEMA)
    )
    outbound_edges = [("www.site.test", target) for target in ("b", "c", "site.test")]
    assert_same_rows(links_df, [*outbound_edges, ("site.test", "www.site.test")])


def test_reputation_matches_personalised_pagerank_on_skewed_graph(spark, tiny_tasks):
    rng = random.Random(2)
    num_hosts = 30
    damping = 0.3
    edges = {tuple(rng.sample(range(num_hosts), 2)) for _ in range(50)} | {
        (host, 0) for host in range(1, 20)
    }
    links_df = spark.createDataFrame(
        [tuple(map(str, edge)) for edge in edges], "source string, target string"
    )
    seeds_df = spark.createDataFrame(
        [("1", 1.0, None), ("2", 0.5, 0.0), ("0", 0.0, 1.0)], SEED_SCHEMA
    )
    actual = compute_host_reputation(
        links_df, seeds_df, damping, tolerance=0.003
    ).collect()
    adjacency = np.zeros((num_hosts, num_hosts))
    adjacency[tuple(zip(*edges))] = 1
    for score_col, matrix, seed_weights in (
        ("trust", adjacency, [0, 1, 0.5]),
        ("distrust", adjacency.T, [1, 0, 0]),
    ):
        transitions = matrix / np.maximum(matrix.sum(axis=1, keepdims=True), 1)
        visits = np.linalg.solve(
            np.eye(num_hosts) - damping * transitions.T,
            np.pad(seed_weights, (0, num_hosts - 3)),
        )
        ranks = np.bincount(
            [int(row.host) for row in actual],
            [row[score_col] for row in actual],
            num_hosts,
        )
        assert ranks == pytest.approx(
            visits * sum(seed_weights) / visits.sum(), abs=0.002
        )


def test_distrust_propagates_to_hosts_linking_to_blocked_hosts(spark):
    links = {
        "farm": ["spam", "scam"],
        "feeder": ["farm"],
        "spam": ["victim"],
        "library": ["news"],
        "news": ["spam"],
    }
    hosts = [*links, "victim", "loner"]
    rows = [
        (
            1,
            f"http://{host}/",
            "".join(f'<a href="//{target}">' for target in links.get(host, [])),
        )
        for host in hosts
    ]
    rows += [
        (None, None, '<a href="//spam">'),
        (2, "http://farm/", None),
        (2, "http://farm/", None),
    ]
    pages_df = add_conflicting_columns(
        spark.createDataFrame(rows, PAGE_SCHEMA), "host", "verdict", "trust"
    )
    seeds_df = spark.createDataFrame(
        [("library", 1.0, 0.0), ("scam", 0.0, 1.0)], SEED_SCHEMA
    )
    classified_df = classify_urls(pages_df, [UrlRule(BLOCK, "spam")], seeds_df)
    expected = [
        (host, BLOCK if host in ("spam", "farm", "feeder") else ALLOW)
        for host in [*hosts, "", "farm", "farm"]
    ]
    assert_same_rows(classified_df.select("host", "verdict"), expected)


def test_handles_empty_pages_and_rules(spark):
    assert (
        classify_urls(spark.createDataFrame([], PAGE_SCHEMA).limit(0), []).collect()
        == []
    )


def test_report_matches_sql_without_python_udfs(spark, sample_folder):
    rows = []
    assert not capture_python_plan_nodes(
        spark, lambda: rows.extend(queries.url_verdicts(spark, sample_folder).collect())
    )
    unmatched_verdicts = {row.host: row.verdict for row in rows if row.rule is None}
    assert {
        verdict
        for host, verdict in unmatched_verdicts.items()
        if re.search("casino|pills|bets", host)
    } == {BLOCK}
    assert list(unmatched_verdicts.values()).count(ALLOW) > 0.7 * len(
        unmatched_verdicts
    )
    rule_matches = [(*row[:4], row.rule and row.verdict) for row in rows]
    assert_same_rows(
        rule_matches, run_sql(queries_sql.URL_RULE_MATCHES, sample_folder).to_pylist()
    )
