"""Pack tokenised documents into training sequences by bounded-space best fit (Csirik and Johnson, SODA 1991).

Each task streams its documents into a fixed number of open windows (bins). A piece goes to the best-fitting window; if
none fits, the fullest window is emitted and replaced with a new one. Only the windows left open at the end of a task
are shuffled, to be merged with those of a few other tasks.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import count, islice
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from siftwork.llm.tokens import ID_TYPE, Encoder
from siftwork.runtime import materialize

SEQUENCES_PER_TASK = 1 << 32
TASKS_PER_MERGE = 8
WINDOWS_PER_BATCH = 256

_PIECES_SCHEMA = pa.schema(
    {
        **dict.fromkeys(
            ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset"],
            pa.int64(),
        ),
        "ids": pa.binary(),
        "leftover": pa.bool_(),
    }
)


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    length: int = 4096,
    open_windows: int = 64,
    max_padding: float = 0.02,
    by_word: bool = False,
) -> DataFrame:
    """Pack ``(doc_id, text)`` rows, returning ``(doc_id, start, length, doc_tokens, sequence_id, offset, ids)`` pieces.

    ``ids`` holds the piece's tokens as little-endian 32-bit integers, from ``start`` in its document and at ``offset``
    in its sequence. A document is split when it is longer than a sequence, when a window's padding fraction would
    otherwise exceed ``max_padding``, or when merging leftover windows requires it. See ``Encoder`` for ``by_word``.

    A null or empty text is encoded as the single token ``end_id``. Every row is packed, even with a null or duplicate
    id, and other columns are ignored. Ties go to the first window. Sequence ids are unique but not consecutive, and the
    layout depends on the input's partitioning and row order. Empty input returns an empty result.
    """
    if length < 1 or open_windows < 1 or not 0 <= max_padding <= 1:
        raise ValueError(
            "Packing needs a positive length and number of windows, and a padding share from 0 to 1."
        )
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text("utf-8")
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer_broadcast.value, end_id, by_word)
        documents = (
            Piece(doc_id, 0, len(ids), ids)
            for batch in batches
            for doc_id, ids in zip(
                batch["doc_id"].to_pylist(), encoder.encode(batch["text"])
            )
        )
        seq_ids = count(TaskContext.get().partitionId() * SEQUENCES_PER_TASK)
        return _windows_to_batches(
            pack_best_fit(
                documents, seq_ids, length, open_windows, int(max_padding * length)
            )
        )

    def merge_leftovers(leftovers: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            _windows_to_batches(
                merge_windows(_pieces_to_windows(leftovers, length), length)
            ),
            _PIECES_SCHEMA,
        )

    schema = from_arrow_schema(_PIECES_SCHEMA)
    pieces = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        pack_partition, schema
    )
    # Store leftovers in a separate column, so column pruning skips most of the tokens when reading them back.
    split_exprs = (
        "if(leftover, null, struct(*)) as done",
        "if(leftover, struct(*), null) as open",
    )
    staged = materialize(pieces.selectExpr(*split_exprs))
    completed, leftovers = (
        staged.where(f"{name}.length > 0").select(f"{name}.*")
        for name in staged.columns
    )
    grouped = leftovers.withColumn(
        "group", F.expr(f"sequence_id div {SEQUENCES_PER_TASK * TASKS_PER_MERGE}")
    )
    return completed.union(
        grouped.groupBy("group").applyInArrow(merge_leftovers, schema)
    ).drop("leftover")


def assemble_sequences(pieces: DataFrame, pad_id: int, length: int = 4096) -> DataFrame:
    """Concatenate pieces into ``(sequence_id, ids, piece_lengths)`` training sequences, padded to ``length`` tokens."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "length", "ids")))
    concatenated = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded = F.rpad(
        concatenated,
        length * ID_TYPE.itemsize,
        F.lit(np.array(pad_id, ID_TYPE).tobytes()),
    )
    sequences = pieces.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    return sequences.select(
        "sequence_id",
        padded.alias("ids"),
        F.col("pieces.length").alias("piece_lengths"),
    )


class Piece(NamedTuple):
    """A contiguous slice of a document's token ids, beginning at ``start``."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: np.ndarray


@dataclass
class Window:
    """A sequence being packed. ``leftover`` marks one that was still open and underfilled at the end of its task."""

    sequence_id: int
    pieces: list[Piece] = field(default_factory=list)
    filled: int = 0
    leftover: bool = False

    def take(self, piece: Piece, length: int) -> Piece:
        """Append as much of a piece as fits into ``length`` tokens, and return the rest."""
        head = piece.ids[: length - self.filled]
        rest = piece.ids[length - self.filled :]
        self.pieces.append(
            Piece(piece.doc_id, piece.start, piece.doc_tokens, head.copy())
        )
        self.filled += len(head)
        return Piece(piece.doc_id, piece.start + len(head), piece.doc_tokens, rest)


def pack_best_fit(
    documents: Iterable[Piece],
    seq_ids: Iterator[int],
    length: int,
    open_windows: int,
    slack: int,
) -> Iterator[Window]:
    """Yield windows as they are closed, each with at most ``slack`` free tokens unless it is a leftover."""
    windows = [Window(next(seq_ids)) for _ in range(open_windows)]
    free_space = np.full(open_windows, length)
    for piece in documents:
        while len(piece.ids) >= length:
            full_window = Window(next(seq_ids))
            piece = full_window.take(piece, length)
            yield full_window
        if not len(piece.ids):
            continue
        idx = _find_best_fit(free_space, len(piece.ids))
        if idx is None:
            idx = free_space.argmin()
            if free_space[idx] > slack:
                piece = windows[idx].take(piece, length)
            yield windows[idx]
            windows[idx] = Window(next(seq_ids))
        windows[idx].take(piece, length)
        free_space[idx] = length - windows[idx].filled
    for window in windows:
        if window.filled:
            window.leftover = length - window.filled > slack
            yield window


def merge_windows(windows: Iterable[Window], length: int) -> list[Window]:
    """Repack the least-filled windows into the others, longest piece first, leaving the minimum number of windows."""
    windows = sorted(windows, key=lambda window: (-window.filled, window.sequence_id))
    min_windows = -(-sum(window.filled for window in windows) // length)
    targets = windows[:min_windows]
    to_repack = [piece for window in windows[min_windows:] for piece in window.pieces]
    free_space = np.array([length - window.filled for window in targets])
    for piece in sorted(to_repack, key=lambda piece: -len(piece.ids)):
        while len(piece.ids):
            idx = _find_best_fit(free_space, min(len(piece.ids), free_space.max()))
            piece = targets[idx].take(piece, length)
            free_space[idx] = length - targets[idx].filled
    return targets


def _find_best_fit(free_space: np.ndarray, num_tokens: int) -> int | None:
    candidates = np.flatnonzero(free_space >= num_tokens)
    return candidates[free_space[candidates].argmin()] if len(candidates) else None


def _windows_to_batches(windows: Iterable[Window]) -> Iterator[pa.RecordBatch]:
    windows = iter(windows)
    while batch := list(islice(windows, WINDOWS_PER_BATCH)):
        rows = []
        for window in batch:
            offset = 0
            for doc_id, start, doc_tokens, ids in window.pieces:
                position = window.sequence_id, offset
                rows.append(
                    (
                        doc_id,
                        start,
                        len(ids),
                        doc_tokens,
                        *position,
                        ids.tobytes(),
                        window.leftover,
                    )
                )
                offset += len(ids)
        yield pa.record_batch(list(map(list, zip(*rows))), schema=_PIECES_SCHEMA)


def _pieces_to_windows(pieces: pa.Table, length: int) -> Iterable[Window]:
    windows: dict[int, Window] = {}
    for row in pieces.sort_by("offset").to_pylist():
        piece = Piece(
            row["doc_id"],
            row["start"],
            row["doc_tokens"],
            np.frombuffer(row["ids"], ID_TYPE),
        )
        windows.setdefault(row["sequence_id"], Window(row["sequence_id"])).take(
            piece, length
        )
    return windows.values()
