"""Compile multiple regular expressions into a single minimal byte-level DFA.

Patterns may use literals, escapes, ``.``, classes, groups, ``(?i:...)``, ``|``, ``?``, ``*``, ``+`` and ``{m,n}``.
"""

import re
from collections import deque
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

# This byte never occurs in valid UTF-8 and no pattern matches it, so it is a safe delimiter between texts.
SEPARATOR = b"\xff"
MAX_STATES = 200_000
LANE_BYTES = 500

_TOKEN = re.compile(
    r"\(\?i?:|\[\^?\]?(?:\\.|[^\]\\])*\]|\\x[0-9a-fA-F]{2}|\\.|\{\d+(?:,\d*)?\}|.",
    re.DOTALL,
)
_UNSUPPORTED = re.compile(r"[$^?*+\[]|\{.*|\\[AbBZz0-9]")
_REPEATS = {"?": "{0,1}", "*": "{0,}", "+": "{1,}"}


@dataclass(frozen=True)
class Automaton:
    """A DFA with start state 0 and next state ``transitions[state, byte_class[byte]]``.

    Bit ``i`` of ``accepting[state]`` is set if a match of pattern ``i`` ends in that state. Bit ``i`` of
    ``alive[state]`` is set if a match has started and has not yet failed.
    """

    byte_class: bytes
    transitions: np.ndarray
    accepting: np.ndarray
    alive: np.ndarray

    def run(self, data: bytes) -> np.ndarray:
        """Return the DFA state after each input byte.

        The input is split into lanes that are scanned in lockstep, each speculatively starting from state 0. The start
        of each lane is then rescanned from its actual state until the two scans converge, usually immediately.
        """
        lanes = -(-len(data) // LANE_BYTES)
        classes = data.ljust(lanes * LANE_BYTES, SEPARATOR).translate(self.byte_class)
        steps = np.frombuffer(classes, np.uint8).reshape(lanes, LANE_BYTES).T.copy()
        states = np.empty(steps.shape, np.int32)
        state = np.zeros(lanes, np.int32)
        for step, symbols in enumerate(steps):
            state = states[step] = self.transitions.take(
                state * self.transitions.shape[1] + symbols
            )
        states = states.T.ravel()
        for start in range(LANE_BYTES, len(data), LANE_BYTES):
            for offset in range(start, start + LANE_BYTES):
                actual_state = self.transitions.item(
                    states.item(offset - 1), classes[offset]
                )
                if actual_state == states.item(offset):
                    break
                states[offset] = actual_state
        return states[: len(data)]


def compile_patterns(patterns: Sequence[str], anchored: bool = False) -> Automaton:
    """Compile up to 64 ASCII patterns into a DFA that matches at any offset, or only at the start if ``anchored``."""
    if not 0 < len(patterns) <= 64:
        raise ValueError("An automaton takes 1 to 64 patterns.")
    nfa = _PositionNFA()
    final_masks = []
    alive_masks = []
    for pattern in patterns:
        first_state = len(nfa.follow)
        final_masks.append(
            sum(1 << state for state in nfa.attach(_parse(pattern), {0}))
        )
        alive_masks.append((1 << len(nfa.follow)) - (1 << first_state))
    symbols = list(dict.fromkeys(nfa.reading))
    subsets, table = _subset_construction(nfa.follow, symbols, restart=not anchored)

    def to_flags(masks: list[int]) -> np.ndarray:
        bits = [
            sum(1 << i for i, mask in enumerate(masks) if subset & mask)
            for subset in subsets
        ]
        return np.array(bits, np.min_scalar_type((1 << len(masks)) - 1))

    return _minimise(
        Automaton(
            bytes(map(symbols.index, nfa.reading)),
            table,
            to_flags(final_masks),
            to_flags(alive_masks),
        )
    )


class _PositionNFA:
    """A position (Glushkov) NFA with one state per literal or character class. State sets are stored as bitmasks."""

    def __init__(self):
        self.follow = [0]
        self.reading = [0] * 256

    def attach(self, node: tuple, predecessors: set[int]) -> set[int]:
        """Append a parsed pattern to the ``predecessors`` states and return its possible end states."""
        kind, *children = node
        if kind == "sequence":
            for child in children:
                predecessors = self.attach(child, predecessors)
            return predecessors
        if kind == "choice":
            return set().union(
                *(self.attach(child, predecessors) for child in children)
            )
        new_state = len(self.follow)
        self.follow.append(0)
        if kind == "loop":
            # The new state consumes no input. It records the body's first states so its end states can loop back.
            end_states = self.attach(children[0], predecessors | {new_state}) - {
                new_state
            }
            for end_state in end_states:
                self.follow[end_state] |= self.follow[new_state]
            return end_states
        for byte in children:
            self.reading[byte] |= 1 << new_state
        for state in predecessors:
            self.follow[state] |= 1 << new_state
        return {new_state}


def _parse(pattern: str) -> tuple:
    tokens = deque([*_TOKEN.findall(pattern), ")"])
    parse_error = ValueError(
        f"{pattern!r} is malformed, or uses more than plain ASCII regular expressions."
    )

    def parse_group(flags: int) -> tuple:
        alternatives = [["sequence"]]
        while tokens and not _UNSUPPORTED.fullmatch(token := tokens.popleft()):
            if token == ")":
                return "choice", *map(tuple, alternatives)
            if token == "|":
                alternatives.append(["sequence"])
                continue
            if token[0] == "(":
                node = parse_group(re.IGNORECASE if token == "(?i:" else flags)
            else:
                node = "bytes", *b"".join(
                    re.findall(token.encode(), bytes(range(SEPARATOR[0])), flags)
                )
            if tokens and (
                quantifier := re.fullmatch(
                    r"\{(\d+)(,?)(\d*)\}", _REPEATS.get(tokens[0], tokens[0])
                )
            ):
                tokens.popleft()
                lower, comma, upper = quantifier.groups()
                optional = (
                    [("loop", node)]
                    if comma and not upper
                    else [node] * (int(upper or lower) - int(lower))
                )
                node = (
                    "sequence",
                    *[node] * int(lower),
                    *(("choice", ("sequence",), part) for part in optional),
                )
            alternatives[-1].append(node)
        raise parse_error

    if not pattern.isascii():
        raise parse_error
    tree = parse_group(0)
    if tokens:
        raise parse_error
    return tree


def _subset_construction(
    follow: list[int], symbols: list[int], restart: bool
) -> tuple[list[int], np.ndarray]:
    subsets, state_ids, transitions = [1], {1: 0}, []
    for subset in subsets:
        reachable = 0
        while subset:
            state = subset.bit_length() - 1
            reachable |= follow[state]
            subset ^= 1 << state
        targets = [reachable & symbol | restart for symbol in symbols]
        for target in targets:
            if target not in state_ids:
                state_ids[target] = len(subsets)
                subsets.append(target)
        if len(subsets) > MAX_STATES:
            raise ValueError(
                "The patterns need too many states. Replace counted repeats by + and a minimum length."
            )
        transitions.append([state_ids[target] for target in targets])
    return subsets, np.array(transitions, np.int32)


def _minimise(automaton: Automaton) -> Automaton:
    """Minimise the DFA with Moore's algorithm, merging states that have the same flags and successor blocks."""
    signatures, num_blocks = np.column_stack([automaton.accepting, automaton.alive]), 0
    while True:
        block_ids: dict[bytes, int] = {}
        blocks = np.array(
            [block_ids.setdefault(row.tobytes(), len(block_ids)) for row in signatures],
            np.int32,
        )
        if len(block_ids) == num_blocks:
            break
        signatures, num_blocks = np.column_stack(
            [blocks, blocks[automaton.transitions]]
        ), len(block_ids)
    canonical = np.unique(blocks, return_index=True)[1]
    transitions = blocks[automaton.transitions[canonical]]
    return Automaton(
        automaton.byte_class,
        transitions,
        automaton.accepting[canonical],
        automaton.alive[canonical],
    )
