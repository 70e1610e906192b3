"""NumPy and Arrow helpers for the work inside a task."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class TokenizedTexts(NamedTuple):
    """The words of some texts: text ``i`` is ``vocabulary[ids[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split at ASCII white space, so that costly work can be done once per distinct word. Null has no words."""
    split = pc.ascii_split_whitespace(texts.fill_null(""))
    encoded = split.flatten().dictionary_encode()
    ids = encoded.indices.to_numpy()
    offsets = split.offsets.to_numpy()
    empty = np.flatnonzero(ids == encoded.dictionary.index("").as_py())
    return TokenizedTexts(
        encoded.dictionary,
        np.delete(ids, empty),
        offsets - np.searchsorted(empty, offsets),
    )


def iter_batch_slices(texts: pa.Array, size: int) -> Iterator[slice]:
    """Consecutive rows that hold about ``size`` bytes each. No text is cut."""
    ends = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy() + 1, dtype=np.int64
    )
    return iter_runs(ends // size)


def run_bounds(*keys: np.ndarray) -> np.ndarray:
    """Where each run of equal neighbouring keys starts, followed by where the last one ends."""
    is_bound = np.ones(len(keys[0]) + 1, bool)
    is_bound[1:-1] = keys[0][1:] != keys[0][:-1]
    for key in keys[1:]:
        is_bound[1:-1] |= key[1:] != key[:-1]
    return np.flatnonzero(is_bound)


def iter_runs(*keys: np.ndarray) -> Iterator[slice]:
    """The runs of equal neighbouring keys."""
    return (slice(start, end) for start, end in pairwise(run_bounds(*keys).tolist()))


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in ascending order. On short arrays this is several times faster than ``np.unique``."""
    ordered = np.sort(values)
    return ordered[run_bounds(ordered)[:-1]]


def ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All positions of the ranges ``starts[i]:ends[i]``, one range after the other."""
    lengths = ends - starts
    shifts = np.repeat(ends - np.cumsum(lengths), lengths)
    return shifts + np.arange(len(shifts))
