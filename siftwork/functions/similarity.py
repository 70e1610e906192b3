"""Compute the token-set similarity of two names, from 0 to 100.

Each name is first normalized to a *key*: its sorted, distinct, lowercase tokens. For two keys, let I be their common
tokens, and A and B be I followed by each side's other tokens. The score is the maximum of r(I, A), r(I, B) and r(A, B),
where r is twice the length of the longest common subsequence (LCS) as a percentage of the summed lengths.

LCS lengths use the bit-vector method of Crochemore et al. (Information Processing Letters 80, 2001).
"""

from collections import defaultdict
from collections.abc import Sequence
from itertools import takewhile, zip_longest

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

# Two names match if their score is strictly above this.
MATCH_THRESHOLD = 90

_WORD_DTYPES = {16: np.uint16, 32: np.uint32, 64: np.uint64}
_MIN_PAIRS_FOR_MATRIX = 50


def token_key(name: Column) -> Column:
    """Build a name's token key. Non-ASCII Latin-1 characters are removed; other non-alphanumerics separate tokens."""
    cleaned = F.regexp_replace(
        F.regexp_replace(name, r"[\x80-\xff]", ""), r"[^\p{L}\p{N}]+", " "
    )
    return F.array_join(
        F.sort_array(F.array_distinct(F.split(F.trim(F.lower(cleaned)), " "))), " "
    )


def _lcs_length(left: str, right: str) -> int:
    match_masks: dict[str, int] = {}
    for i, character in enumerate(left):
        match_masks[character] = match_masks.get(character, 0) | 1 << i
    full_mask = unmatched = (1 << len(left)) - 1
    for character in right:
        matched = unmatched & match_masks.get(character, 0)
        unmatched = (unmatched + matched) | (unmatched - matched)
    return len(left) - (unmatched & full_mask).bit_count()


def key_score(left: str, right: str) -> int:
    """Return the similarity of two keys. An empty key scores 0, and a subset of the other key's tokens scores 100."""
    if not left or not right:
        return 0
    left_tokens = left.split(" ")
    right_tokens = right.split(" ")
    shared_tokens = set(left_tokens).intersection(right_tokens)
    left_diff = " ".join(token for token in left_tokens if token not in shared_tokens)
    right_diff = " ".join(token for token in right_tokens if token not in shared_tokens)
    if not left_diff or not right_diff:
        return 100
    prefix_length = len(left) - len(left_diff)
    shared_length = max(prefix_length - 1, 0)
    containment_score = (
        200 * shared_length / (shared_length + min(len(left), len(right)))
    )
    lcs_score = (
        200
        * (prefix_length + _lcs_length(left_diff, right_diff))
        / (len(left) + len(right))
    )
    return round(max(containment_score, lcs_score))


def _bit_parallel_lcs_lengths(
    texts: Sequence[str], patterns: Sequence[str], dtype: type
) -> np.ndarray:
    """Compute ``_lcs_length`` for all text-pattern pairs, one ``dtype`` word each. Patterns must fit its bit width."""
    letter_to_row = {
        letter: row for row, letter in enumerate(set("".join(patterns)), start=1)
    }
    bits = [[0] * len(patterns) for _ in range(len(letter_to_row) + 1)]
    for column, pattern in enumerate(patterns):
        for i, letter in enumerate(pattern):
            bits[letter_to_row[letter]][column] |= 1 << i
    match_masks = np.array(bits, dtype)
    longest_first = np.argsort([-len(text) for text in texts])
    unmatched = ~np.zeros((len(texts), len(patterns)), dtype)
    for current_letters in zip_longest(*(texts[i] for i in longest_first)):
        matched = match_masks[
            [
                letter_to_row.get(letter, 0)
                for letter in takewhile(bool, current_letters)
            ]
        ]
        state = unmatched[: len(matched)]
        matched &= state
        np.bitwise_or(state + matched, state - matched, out=state)
    return np.bitwise_count(~unmatched)[np.argsort(longest_first)]


def _pairwise_lcs_lengths(left: Sequence[str], right: Sequence[str]) -> np.ndarray:
    """Compute ``_lcs_length`` for all pairs, using the narrowest dtype that fits each right key."""
    columns_by_dtype = defaultdict(list)
    for i, key in enumerate(right):
        columns_by_dtype[
            next(
                (dtype for bits, dtype in _WORD_DTYPES.items() if len(key) <= bits),
                None,
            )
        ].append(i)
    lengths = np.empty((len(left), len(right)), np.int32)
    for dtype, columns in columns_by_dtype.items():
        keys = [right[i] for i in columns]
        if dtype:
            lengths[:, columns] = _bit_parallel_lcs_lengths(left, keys, dtype)
        elif min(map(len, left)) <= max(_WORD_DTYPES):
            lengths[:, columns] = _pairwise_lcs_lengths(keys, left).T
        else:
            lengths[:, columns] = [
                [_lcs_length(text, key) for key in keys] for text in left
            ]
    return lengths


def _score_with_shared_token(
    token: str, left: Sequence[str], right: Sequence[str]
) -> np.ndarray:
    """Compute ``key_score`` for all pairs, assuming they share only ``token``, or no tokens if it is empty."""
    diffs = [
        [" ".join(other for other in key.split() if other != token) for key in keys]
        for keys in (left, right)
    ]
    lengths = np.array([len(key) for key in left])[:, None], np.array(
        [len(key) for key in right]
    )
    lcs_lengths = _pairwise_lcs_lengths(*diffs) + (len(token) + 1 if token else 0)
    containment_scores = (
        200 * len(token) / np.maximum(len(token) + np.minimum(*lengths), 1)
    )
    lcs_scores = 200.0 * lcs_lengths / np.maximum(np.add(*lengths), 1)
    return np.rint(np.clip(lcs_scores, containment_scores, 100)).astype(np.int8)


def score_matrix(left: Sequence[str], right: Sequence[str]) -> np.ndarray:
    """Compute the ``key_score`` matrix. Only pairs sharing a rare token or multiple tokens are scored individually."""
    inverted_index = defaultdict(lambda: ([], []))
    for side, keys in enumerate((left, right)):
        for i, key in enumerate(keys):
            for token in key.split():
                inverted_index[token][side].append(i)
    scores = _score_with_shared_token("", left, right)
    has_shared_token, needs_rescore = np.zeros((2, *scores.shape), bool)
    for token, (rows, columns) in inverted_index.items():
        if rows and columns:
            block = np.ix_(rows, columns)
            is_rare = len(rows) * len(columns) < _MIN_PAIRS_FOR_MATRIX
            needs_rescore[block] |= has_shared_token[block] | is_rare
            has_shared_token[block] = True
            if not is_rare:
                scores[block] = _score_with_shared_token(
                    token, [left[i] for i in rows], [right[i] for i in columns]
                )
    for row, i in np.argwhere(needs_rescore).tolist():
        scores[row, i] = key_score(left[row], right[i])
    return scores
