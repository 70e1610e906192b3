"""Tests for tokenization and sequence packing."""

import os
import random
import zlib
from collections import defaultdict
from itertools import accumulate, count
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from siftwork.llm import queries
from siftwork.llm.packing import (
    Piece,
    assemble_sequences,
    pack_best_fit,
    merge_windows,
    pack_documents,
)
from siftwork.llm.tables import DOCUMENTS
from siftwork.llm.tokens import Encoder
from tests.helpers import read_table_rows
from tests.llm.corpus import documents, generate_text, add_conflicting_columns


def vocabulary(name: str = queries.TOKENIZER) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def tokenize_texts(tokenizer_path: str, texts: list[str | None]) -> list[list[int]]:
    encodings = Tokenizer.from_file(tokenizer_path).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, 2] for encoding in encodings]


def create_pieces(sizes) -> list[Piece]:
    return [Piece(i, 0, size, np.arange(size)) for i, size in enumerate(sizes)]


def get_piece_lengths(windows) -> list[list[int]]:
    return [[len(piece.ids) for piece in window.pieces] for window in windows]


def group_contiguous_pieces(
    rows, key_column: str, position_column: str
) -> dict[int, list]:
    """Group pieces by document or sequence and assert that each group is contiguous."""
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: row[position_column]):
        groups[row[key_column]].append(row)
    for group in groups.values():
        assert [row[position_column] for row in group] == [
            0,
            *accumulate(row.length for row in group),
        ][:-1]
        assert all(row.length > 0 for row in group)
    return groups


def test_per_word_encoding_matches_full_text_encoding():
    rng = random.Random(1)
    parts = [
        *" \t\n\x0b\x1c\x85\xa0\u2003\u0301aEéİ\u0958Σ'7!.漢\U0001f600",
        "'s",
        "<|endoftext|>",
        "word",
    ]
    texts = [
        None,
        "",
        " ",
        *("".join(rng.choices(parts, k=rng.randint(1, 30))) for _ in range(3000)),
    ]
    texts += [
        generate_text(rng, 5000, language).title() for language in ("kal", "vør", "жим")
    ]
    encoded = Encoder(Path(vocabulary()).read_text("utf-8"), 2, by_word=True).encode(
        pa.array(texts)
    )
    assert [ids.tolist() for ids in encoded] == tokenize_texts(vocabulary(), texts)


def test_special_tokens_are_case_sensitive():
    texts = [
        "<|ENDOFTEXT|>",
        "A<|StartOfText|>b!",
        "<|endoftext|> <|EndOfText|>Word. Word.",
    ]
    encoded = Encoder(Path(vocabulary()).read_text("utf-8"), 2, by_word=True).encode(
        pa.array(texts)
    )
    assert [ids.tolist() for ids in encoded] == tokenize_texts(vocabulary(), texts)


def test_best_fit_selects_tightest_window_and_evicts_fullest():
    assert get_piece_lengths(
        pack_best_fit(create_pieces([5, 7, 2, 6, 4]), count(), 10, 2, slack=10)
    ) == [[7, 2], [5], [6, 4]]


def test_best_fit_splits_piece_to_fill_underfilled_window():
    assert get_piece_lengths(
        pack_best_fit(create_pieces([6, 6, 20]), count(), 10, 1, slack=1)
    ) == [[6, 4], [10], [10], [2]]


def test_open_window_count_is_bounded():
    rng = random.Random(2)
    consumed_lengths = []
    emitted_tokens = 0
    stream = (
        consumed_lengths.append(len(piece.ids)) or piece
        for piece in create_pieces(rng.choices(range(1, 100), k=2000))
    )
    for window in pack_best_fit(stream, count(), 100, 4, slack=2):
        emitted_tokens += window.filled
        assert sum(consumed_lengths) - emitted_tokens <= 4 * 100 and (
            window.leftover or window.filled >= 98
        )
    assert emitted_tokens == sum(consumed_lengths)


def test_merges_leftovers_into_fewest_windows():
    leftovers = pack_best_fit(create_pieces([7, 7, 6]), count(), 10, 3, slack=0)
    assert get_piece_lengths(merge_windows(leftovers, 10)) == [[7, 3], [7, 3]]


def test_documents_round_trip_through_packed_sequences(spark):
    rng = random.Random(3)
    tokenizer_path = vocabulary("byte_bpe_50k.json")
    texts = [
        None,
        "",
        generate_text(rng, 20_000),
        *(generate_text(rng, rng.randint(1, 30)) for _ in range(200)),
    ]
    docs = add_conflicting_columns(
        documents(spark, enumerate(texts)).repartition(11), "ids", "offset", "leftover"
    )
    pieces = pack_documents(docs, tokenizer_path, end_id=2, length=64, open_windows=4)
    padded = assemble_sequences(pieces, pad_id=70_000, length=64).collect()
    sequences = {row.sequence_id: np.frombuffer(row.ids, "<u4") for row in padded}
    restored = {
        doc_id: [
            token
            for row in doc_pieces
            for token in sequences[row.sequence_id][row.offset :][: row.length]
        ]
        for doc_id, doc_pieces in group_contiguous_pieces(
            pieces.collect(), "doc_id", "start"
        ).items()
    }
    assert restored == dict(enumerate(tokenize_texts(tokenizer_path, texts)))
    assert np.sum(np.stack(list(sequences.values())) != 70_000) == sum(
        map(len, restored.values())
    )


def test_handles_edge_case_rows(spark):
    docs = documents(spark, [(None, "a"), (1, "a"), (1, "a"), (2, None)])
    pieces = queries.pack_corpus(docs).collect()
    assert sorted((row.doc_id or 0, row.length) for row in pieces) == [
        (0, 2),
        (1, 2),
        (1, 2),
        (2, 1),
    ]
    assert len(group_contiguous_pieces(pieces, "sequence_id", "offset")) == 1
    assert queries.pack_corpus(docs.limit(0)).collect() == []


def test_packed_sequences_query_covers_each_token_once_with_little_padding(
    spark, sample_folder
):
    docs = read_table_rows(DOCUMENTS, sample_folder)
    pieces = queries.packed_sequences(spark, sample_folder).collect()
    pieces_by_doc = group_contiguous_pieces(pieces, "doc_id", "start")
    for doc, token_ids in zip(
        docs, tokenize_texts(vocabulary(), [doc["text"] for doc in docs])
    ):
        assert sum(row.length for row in pieces_by_doc[doc["doc_id"]]) == len(token_ids)
        for row in pieces_by_doc[doc["doc_id"]]:
            piece_token_ids = np.array(
                token_ids[row.start : row.start + row.length], "<u4"
            )
            assert (row.ids_crc32, row.doc_tokens) == (
                zlib.crc32(piece_token_ids.tobytes()),
                len(token_ids),
            )
    sequence_lengths = [
        sum(row.length for row in group)
        for group in group_contiguous_pieces(pieces, "sequence_id", "offset").values()
    ]
    assert max(sequence_lengths) <= 4096 and np.mean(sequence_lengths) > 0.99 * 4096
