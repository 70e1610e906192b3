"""Tests for the regex automaton and secret scanning. All credentials are synthetic."""

import hashlib
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from siftwork.llm import queries
from siftwork.llm.automaton import LANE_BYTES, compile_patterns
from siftwork.llm.secrets import BASE_RULES, DEFAULT_RULES, Rule, scan_secrets
from siftwork.llm.tables import DOCUMENTS
from tests.helpers import assert_same_rows, read_table_rows
from tests.llm.corpus import documents, add_conflicting_columns

HEX = "0123456789abcdef" * 2
PATTERNS = st.recursive(
    st.sampled_from(["a", "b", "[ab]", "[^a]", ".", r"\x20", "(?i:c)"]),
    lambda inner: st.builds("{}{}".format, inner, inner)
    | st.builds("({}|{})".format, inner, inner)
    | st.builds(
        "(?:{}){}".format,
        inner,
        st.sampled_from(["?", "*", "+", "{2}", "{1,3}", "{2,}"]),
    ),
    max_leaves=4,
)


def by_regex(text: str | None, rules=DEFAULT_RULES) -> list[tuple]:
    matches = [
        (match.start(), rule_idx, match.start("secret"), match.end())
        for rule_idx, rule in enumerate(rules)
        for match in re.finditer(
            f"(?:{rule.context})(?P<secret>{rule.secret})", text or "", re.ASCII
        )
        if len(match["secret"]) >= rule.min_length
    ]
    return [
        (rules[rule_idx].kind, start, secret_start, end)
        for start, rule_idx, secret_start, end in sorted(matches)
    ]


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(PATTERNS, min_size=1, max_size=3), st.text("abC ", max_size=8))
def test_automaton_accepts_at_match_end_offsets(patterns, text):
    automaton = compile_patterns(patterns)
    for end, state in enumerate(automaton.run(text.encode()), start=1):
        for pattern_idx, pattern in enumerate(patterns):
            expected = any(
                re.fullmatch(pattern, text[start:end]) for start in range(end + 1)
            )
            assert bool(automaton.accepting[state] >> pattern_idx & 1) == expected


def test_equivalent_patterns_minimize_to_same_state_count():
    sizes = {
        len(compile_patterns([pattern], True).transitions)
        for pattern in ("(a|b)*abb", "(a*b*)*(abb|a{1}b{2})")
    }
    # Four states to track the suffix, plus the start state (no input consumed) and the dead state.
    assert sizes == {6}


def test_automaton_state_propagates_across_lanes():
    automaton = compile_patterns(["<a*>"])
    states = automaton.run(b"<" + b"a" * (7 * LANE_BYTES) + b">")
    assert automaton.accepting[states].nonzero()[0].tolist() == [len(states) - 1]


@pytest.mark.parametrize(
    "pattern", ["^a", r"a\b", "(?=a)", "a+?", "(a", "a)", r"(a)\1", "é", "[a"]
)
def test_rejects_unsupported_or_malformed_patterns(pattern):
    with pytest.raises(ValueError, match="malformed"):
        compile_patterns([pattern])


def test_spans_match_regex_reference(spark):
    rng = random.Random(1)
    tokens = [
        "token",
        "TOKEN",
        "Api_Key",
        "passwd",
        "ſecret",
        "=",
        ":",
        " ",
        '"',
        "'",
        "AKIA",
        "A1B2C3",
    ]
    tokens += [
        "abc",
        HEX[:20],
        "é",
        "\U0001f600",
        "\n",
        "ghp_",
        "eyJ",
        ".",
        "token=",
        ".eyJ",
        "Authorization: Bearer ",
    ]
    texts = ["".join(rng.choices(tokens, k=rng.randint(0, 60))) for _ in range(1500)]
    texts += [
        "token=token : abcdefghij",
        "ü" * 300_000 + f" secret = '{HEX * 3000}'",
        HEX[:31],
        HEX[:16],
        HEX[16:],
    ]
    actual = (
        scan_secrets(documents(spark, enumerate(texts)))
        .select("doc_id", "secrets")
        .collect()
    )
    assert {row.doc_id: list(map(tuple, row.secrets)) for row in actual} == dict(
        enumerate(map(by_regex, texts))
    )
    assert {span.kind for row in actual for span in row.secrets} >= {
        "assign",
        "access",
        "hex",
        "service_token",
    }


def test_redaction_masks_only_the_secrets(spark):
    pem_template = "-----BEGIN RSA PRIVATE KEY-----\n{}\n-----END RSA PRIVATE KEY-----"
    cases = {
        f'é token = "{HEX}" and AKIA{"X" * 16}.': 'é token = "[REDACTED]" and [REDACTED].',
        pem_template.format("QUJD" * 16 + "\nWFla=="): pem_template.format(
            "[REDACTED]"
        ),
        "The token is short: token=abc": "The token is short: token=abc",
    }
    assert_same_rows(
        scan_secrets(documents(spark, enumerate(cases))).select(
            "text", "redacted_text"
        ),
        cases.items(),
    )


def test_supports_custom_rules_and_mask(spark):
    rules = [Rule("pin", r"\d{4}", 1, context="pin ")]
    scanned_df = scan_secrets(
        documents(spark, [(1, "pin 1234, pin 12")]), rules=rules, mask="*"
    )
    assert scanned_df.first().redacted_text == "pin *, pin 12"


def test_handles_edge_case_inputs(spark):
    docs_df = add_conflicting_columns(
        documents(spark, [(None, HEX), (1, None), (2, ""), (3, HEX), (3, HEX)]),
        "secrets",
    )
    expected = [
        (None, "[REDACTED]"),
        (1, None),
        (2, ""),
        (3, "[REDACTED]"),
        (3, "[REDACTED]"),
    ]
    assert_same_rows(scan_secrets(docs_df).select("doc_id", "redacted_text"), expected)
    assert scan_secrets(docs_df).columns == [*docs_df.columns, "redacted_text"]
    assert scan_secrets(docs_df.limit(0)).collect() == []


def test_report_counts_and_hashes_base_rule_spans(spark, sample_folder):
    expected = []
    for row in read_table_rows(DOCUMENTS, sample_folder):
        base_spans, all_spans = by_regex(row["text"], BASE_RULES), by_regex(row["text"])
        serialized = [
            ",".join(f"{kind}:{start}:{end}" for kind, start, _, end in spans)
            for spans in (base_spans, all_spans)
        ]
        counts = [
            sum(span[0] == rule.kind for span in base_spans) for rule in BASE_RULES
        ]
        expected.append(
            (
                row["doc_id"],
                *counts,
                hashlib.sha256(serialized[0].encode()).hexdigest(),
                serialized[1],
            )
        )
    assert any(row[1] for row in expected)
    assert_same_rows(queries.secret_scan(spark, sample_folder), expected)
