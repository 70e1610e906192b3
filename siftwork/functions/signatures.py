"""Blocking keys for fuzzy name joins: any two names that can score above the threshold share a signature.

A pair can score highly in two ways, each covered by the pigeonhole principle.

*Containment*: the common tokens make up most of one name. That name probes with its token subsets that are long enough
to match (``needed``), and the other name is indexed by all of its subsets (``offered``).

*Small edit distance*: with the common tokens first, at most d insertions and deletions turn one name into the other.
Partition the alphabet into d + 2 groups; at least two are unaffected, so both names have the same projection onto those
two groups' letters. This signature depends on the whole name, so a common first name does not create a large block.

Both methods enumerate subsets, so they apply only to *short* keys. A long key is indexed by its individual tokens
instead, and the other key probes with its own longest tokens. Keys that are long, or could match a long key, also get
order-independent signatures based on letter counts. Above about 65 characters, the edit budget is too large to
guarantee an unaffected group, so keys are blocked by length.

Two bitmasks are then used to prune false-positive candidate pairs before they are stored or scored.
"""

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate, combinations
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

SHORT_TOKENS, SHORT_LENGTH = 4, 40
MAX_SPLIT_BUDGET = 12

# Below this threshold, matching names can differ too much for signatures to be selective.
MIN_THRESHOLD = 80

# Vowels, then consonants by descending frequency. Assigning them in snake order balances frequency across groups.
LETTERS = "aeiournlstdhmckgbypvwfjzxq"

SIGNATURE_ROLES = ("shared", "unordered", "needed", "offered")


class Signatures(NamedTuple):
    """Join keys and bitmasks for a name. ``shared`` joins to ``shared``, and ``needed`` joins to ``offered``.

    ``unordered`` joins to ``unordered`` if either key is long, as indicated by an empty ``shared`` list.

    Each insertion or deletion flips exactly one bit of ``letters``, regardless of token order. ``tokens`` has one bit
    per token. In a containment match, the contained name has at most ``spare`` tokens missing from the other name.
    """

    shared: list[str]
    unordered: list[str]
    needed: list[str]
    offered: list[str]
    letters: int
    tokens: int
    spare: int


class NameSigner:
    """Generates blocking signatures for token keys at a given similarity threshold."""

    def __init__(self, threshold: int):
        # A rounded score above the threshold is at least ``_bar / 2`` before rounding.
        self._bar = 2 * threshold + 1
        self._ignored: dict[int, list[bytes]] = {}

    def sign(self, key: str) -> Signatures:
        tokens = key.split()
        length = len(key)
        max_edits = self._most_edits(len(key))
        anchors = list(self._anchors(tokens, length))
        shared = set()
        unordered = set()
        needed = {f"long:{token}" for token in anchors}
        if len(tokens) <= SHORT_TOKENS and length <= SHORT_LENGTH:
            subsets = [
                subset
                for size in range(len(tokens))
                for subset in combinations(tokens, size + 1)
            ]
            orderings = {
                "".join(sorted(tokens, key=lambda token: token not in common))
                for common in subsets
            }
            shared.update(
                self._readings(
                    set(map(_map_to_latin, orderings)),
                    length,
                    min(length + max_edits, SHORT_LENGTH),
                )
            )
            needed.update(
                f"set:{subkey}"
                for subkey in map(" ".join, subsets)
                if self._is_heavy(len(subkey), length)
            )
            offered = {f"set:{subkey}" for subkey in map(" ".join, subsets)}
        else:
            needed.update(f"set:{token}" for token in anchors)
            offered = {f"long:{token}" for token in tokens}
        if len(tokens) + max_edits > SHORT_TOKENS or length + max_edits > SHORT_LENGTH:
            projections = self._readings(
                {"".join(sorted(_map_to_latin("".join(tokens))))},
                length,
                length + max_edits,
            )
            unordered = {f"bag{projection}" for projection in projections}
        dropped_lengths = accumulate(sorted(len(token) + 1 for token in tokens))
        max_missing_tokens = sum(
            self._is_heavy(length - dropped_length, length)
            for dropped_length in dropped_lengths
        )
        bit_counts = Counter(
            _bit(letter, i)
            for letter, count in Counter(key).items()
            for i in range(count)
        )
        masks = sum(bit for bit, count in bit_counts.items() if count % 2), sum(
            set(map(_bit, tokens))
        )
        return Signatures(
            *map(list, (shared, unordered, needed, offered)), *masks, max_missing_tokens
        )

    def _most_edits(self, length: int) -> int:
        """Return the maximum edit distance between a key of this length and any match."""
        return 2 * length * (200 - self._bar) // self._bar

    def _edit_budget(self, longer_length: int) -> int:
        """Return the maximum edit distance for a matching pair, given the length of its longer key."""
        budget = 2 * longer_length * (200 - self._bar) // 200
        if budget % 2:
            # An odd number of edits means the keys must differ in length.
            budget = (2 * longer_length - 1) * (200 - self._bar) // 200
        return budget

    def _is_heavy(self, subset_length: int, key_length: int) -> bool:
        return 400 * subset_length >= self._bar * (subset_length + key_length)

    def _anchors(self, tokens: list[str], length: int) -> Iterator[str]:
        """Yield tokens longest first, until the remaining tokens are too short to produce a match on their own."""
        remaining_length = length
        for token in sorted(tokens, key=len, reverse=True):
            if not self._is_heavy(remaining_length, length):
                return
            yield token
            remaining_length -= len(token) + 1

    def _readings(
        self, variants: set[str], length: int, max_length: int
    ) -> Iterator[str]:
        """Project each variant onto each combination of letter groups, for every edit budget up to ``max_length``'s."""
        joined = " ".join(variants).encode()
        for budget in (
            range(self._edit_budget(length), self._edit_budget(max_length) + 1)
            if variants
            else ()
        ):
            if budget > MAX_SPLIT_BUDGET:
                yield f"band{(budget**4).bit_length()}"
                continue
            for combination_index, ignored_letters in enumerate(
                self._letters_outside(budget)
            ):
                for projection in (
                    joined.translate(None, ignored_letters).decode().split(" ")
                ):
                    yield f"{budget}.{combination_index}:{projection}"

    def _letters_outside(self, budget: int) -> list[bytes]:
        """Return the letters to ignore for each combination of ``budget`` groups that the edits may have affected."""
        if budget not in self._ignored:
            # Names of typical length have a budget of 3, where two groups out of five are not selective enough.
            num_groups = 6 if budget == 3 else budget + 2
            step = 2 * num_groups
            letter_groups = [
                LETTERS[i::step] + LETTERS[step - 1 - i :: step]
                for i in range(num_groups)
            ]
            self._ignored[budget] = [
                "".join(affected).encode()
                for affected in combinations(letter_groups, budget)
            ]
        return self._ignored[budget]


def name_signatures(key: Column, threshold: int) -> Column:
    """Compute the ``Signatures`` of a token key as a struct column."""
    arrow_type = pa.struct(
        {
            name: pa.list_(pa.string()) if name in SIGNATURE_ROLES else pa.int64()
            for name in Signatures._fields
        }
    )

    @F.arrow_udf(from_arrow_type(arrow_type))
    def sign_names(keys: pa.Array) -> pa.Array:
        return pa.array(
            list(map(NameSigner(threshold).sign, keys.to_pylist())), arrow_type
        )

    return sign_names(key)


def _map_to_latin(text: str) -> str:
    return re.sub("[^a-z]", lambda match: LETTERS[ord(match[0]) % 26], text)


def _bit(text: str, occurrence: int = 0) -> int:
    return 1 << zlib.crc32(text.encode(), occurrence << 8) % 63
