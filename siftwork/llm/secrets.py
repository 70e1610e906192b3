"""Detect and redact credentials using a single automaton for all rules.

The first pass reads each byte once, regardless of the number of rules. Its states identify the few candidate regions
where a rule stayed active long enough and matched. Only those are rescanned, with that rule's anchored automaton, to
find the exact spans.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from siftwork.functions.text import column
from siftwork.llm.arrays import iter_batch_slices, iter_runs
from siftwork.llm.automaton import SEPARATOR, Automaton, compile_patterns

SCAN_BATCH_BYTES = 2 << 20


@dataclass(frozen=True)
class Rule:
    """A detection rule that matches a ``context`` pattern followed by a ``secret`` pattern.

    Matches are leftmost-longest and non-overlapping. Secrets shorter than ``min_length`` bytes are then dropped.
    """

    kind: str
    secret: str
    min_length: int
    context: str = ""


# Credential assignments, cloud access key IDs and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"[A-Za-z0-9+/_.=-]+",
        8,
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""",
    ),
    Rule("access", r"AKIA[A-Z0-9]+", 16),
    Rule("hex", r"[0-9a-f]+", 32),
)
# Published formats of service tokens, JSON web tokens and PEM private keys.
DEFAULT_RULES = (
    *BASE_RULES,
    Rule(
        "service_token",
        r"(gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|AIza)[A-Za-z0-9_-]+",
        24,
    ),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 32),
    Rule("bearer", r"[A-Za-z0-9+/_.=-]+", 16, r"(?i:authorization:\x20*bearer)\x20+"),
    Rule(
        "private_key",
        r"[A-Za-z0-9+/=\r\n]*[A-Za-z0-9+/=]",
        32,
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----[\r\n]*",
    ),
)

_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "secret_start": pa.int64(),
        "end": pa.int64(),
    }
)
_FINDINGS_TYPE = pa.struct({"spans": pa.list_(_SPAN_TYPE), "redacted": pa.string()})


def scan_secrets(
    docs: DataFrame,
    text_col: str = "text",
    rules: Sequence[Rule] = DEFAULT_RULES,
    mask: str = "[REDACTED]",
) -> DataFrame:
    """Add a ``secrets`` column of matches and a ``redacted_text`` column with each secret replaced by ``mask``.

    Each match is ``(kind, start, secret_start, end)``, with code point offsets and an exclusive end. Matches are sorted
    by start, then by rule. Overlapping secrets share one mask. Rows, including duplicates, are scanned independently
    without a shuffle. Null or empty texts have no matches and are unchanged. Existing columns with the output names
    are overwritten. There is no limit on text length. Empty input returns an empty result.
    """
    scanner = _Scanner(rules)

    @F.arrow_udf(from_arrow_type(_FINDINGS_TYPE))
    def find_secrets(texts: pa.Array) -> pa.Array:
        row_spans = [
            spans
            for rows in iter_batch_slices(texts, SCAN_BATCH_BYTES)
            for spans in scanner.scan(texts[rows])
        ]
        redacted = [
            _redact(texts[row].as_py(), spans, mask) if spans else None
            for row, spans in enumerate(row_spans)
        ]
        return pa.array(zip(row_spans, redacted), _FINDINGS_TYPE)

    findings = find_secrets(column(text_col))
    return docs.withColumns(
        {
            "secrets": findings.spans,
            "redacted_text": F.coalesce(findings.redacted, column(text_col)),
        }
    )


class _Scanner:
    def __init__(self, rules: Sequence[Rule]):
        self.rules = tuple(rules)
        patterns = [f"({rule.context})({rule.secret})" for rule in rules]
        self.combined = compile_patterns(patterns)
        self.anchored = [
            compile_patterns([pattern, rule.context], True)
            for pattern, rule in zip(patterns, rules)
        ]

    def scan(self, texts: pa.Array) -> list[list[tuple]]:
        encoded = texts.fill_null("").cast(pa.binary()).to_pylist()
        data = SEPARATOR.join(encoded)
        text_starts = np.cumsum([0, *(len(text) + 1 for text in encoded)])
        continuation_bytes = np.flatnonzero(np.frombuffer(data, np.uint8) >> 6 == 2)
        spans: list[list[tuple]] = [[] for _ in encoded]
        for start, rule_idx, secret_start, end in sorted(self._matches(data)):
            row = np.searchsorted(text_starts, start, "right") - 1
            byte_offsets = np.array([text_starts[row], start, secret_start, end])
            char_offsets = byte_offsets - np.searchsorted(
                continuation_bytes, byte_offsets
            )
            spans[row].append(
                (
                    self.rules[rule_idx].kind,
                    *(char_offsets[1:] - char_offsets[0]).tolist(),
                )
            )
        return spans

    def _matches(self, data: bytes) -> Iterator[tuple[int, int, int, int]]:
        states = self.combined.run(data)
        # A rule's bit in active_bits[i] stays set only if it is active for all `width` bytes from i, which is rare.
        active_bits = self.combined.alive.take(states)
        width = 1
        while 2 * width <= min(rule.min_length for rule in self.rules):
            active_bits = active_bits[:-width] & active_bits[width:]
            width = 2 * width
        candidate_offsets = np.flatnonzero(active_bits)
        for rule_idx, rule in enumerate(self.rules):
            rule_offsets = candidate_offsets[
                active_bits[candidate_offsets] >> rule_idx & 1 == 1
            ]
            for run in iter_runs(rule_offsets - np.arange(len(rule_offsets))):
                low = int(rule_offsets[run.start])
                high = int(rule_offsets[run.stop - 1]) + width
                if high - low >= rule.min_length and np.any(
                    self.combined.accepting[states[low:high]] >> rule_idx & 1
                ):
                    for start, secret_start, end in _find_leftmost_longest(
                        self.anchored[rule_idx], data[low:high]
                    ):
                        if end - secret_start >= rule.min_length:
                            yield low + start, rule_idx, low + secret_start, low + end


def _find_leftmost_longest(
    automaton: Automaton, region: bytes
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(start, secret_start, end)`` using an anchored automaton for a full rule (0b01) and its context (0b10)."""
    symbols = region.translate(automaton.byte_class)
    start = 0
    while start < len(symbols):
        state, secret_start, match = 0, start, None
        for pos in range(start, len(symbols)):
            state = automaton.transitions.item(state, symbols[pos])
            if not automaton.alive.item(state):
                break
            if automaton.accepting.item(state) & 1:
                match = start, secret_start, pos + 1
            if automaton.accepting.item(state) & 2:
                secret_start = pos + 1
        if match:
            yield match
        start = match[2] if match else start + 1


def _redact(text: str, spans: list[tuple], mask: str) -> str:
    parts, cursor = [], 0
    for start, end in sorted(span[2:] for span in spans):
        if start >= cursor:
            parts += text[cursor:start], mask
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]
