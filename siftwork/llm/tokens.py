"""Encode text as token ids using a vocabulary file from the ``tokenizers`` library."""

import os
import re
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from siftwork.llm.arrays import iter_batch_slices, split_words

ID_TYPE = np.dtype("<u4")
SHARED_VOCABULARY_BYTES = 48 << 20
WORDS_PER_CALL = 200

# Matches a lowercase Latin-1 letter followed by punctuation at the end of a word.
_BEFORE_PUNCTUATION = "([a-zß-öø-ÿ])([!#$%&)*,.:;?]+)$"


class Encoder:
    """Encodes each text, without truncation, as token ids followed by ``end_id``. Null text is treated as empty.

    With ``by_word``, each distinct word in a batch is encoded once, which is several times faster. This produces the
    same ids only for a BPE tokenizer that lowercases, drops whitespace, splits letters from punctuation, and marks
    the last token of each word.
    """

    def __init__(self, tokenizer_json: str, end_id: int, by_word: bool = False):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end = np.array([end_id], ID_TYPE)
        self._by_word = by_word
        if by_word:
            suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
            if not suffix:
                raise ValueError(
                    "This tokenizer does not mark word ends, so it cannot encode by word."
                )
            vocabulary = self._tokenizer.get_vocab()
            self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
            self._ends_word[
                [
                    token_id
                    for token, token_id in vocabulary.items()
                    if token.endswith(suffix)
                ]
            ] = True
            added_tokens = self._tokenizer.get_added_tokens_decoder().values()
            self._special = (
                "|".join(re.escape(token.content.lower()) for token in added_tokens)
                or "^$"
            )

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        encode_batch = self._encode_words if self._by_word else self._encode_texts
        for rows in iter_batch_slices(texts, SHARED_VOCABULARY_BYTES):
            for ids in encode_batch(texts[rows]):
                yield np.concatenate([ids, self._end])

    def _encode_text(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            ID_TYPE,
        )

    def _encode_texts(self, texts: pa.Array) -> Iterator[np.ndarray]:
        return (self._encode_text(text.as_py() or "") for text in texts)

    def _encode_words(self, texts: pa.Array) -> Iterator[np.ndarray]:
        words = split_words(texts)
        lowercased = pc.ascii_lower(words.vocabulary)
        normalized = pc.replace_substring_regex(
            lowercased, _BEFORE_PUNCTUATION, r"\1 \2"
        )
        # The tokenizer matches special tokens before lowercasing, so leave words containing any case variant unchanged.
        pretokens = split_words(
            pc.if_else(
                pc.match_substring_regex(lowercased, self._special),
                words.vocabulary,
                normalized,
            )
        )
        ids_by_pretoken = self._encode_distinct(pretokens.vocabulary).take(
            pretokens.ids
        )
        ids_by_word = pa.ListArray.from_arrays(
            ids_by_pretoken.offsets.take(pretokens.offsets), ids_by_pretoken.values
        )
        for start, end in pairwise(words.offsets.tolist()):
            yield ids_by_word.take(words.ids[start:end]).values.to_numpy()

    def _encode_distinct(self, words: pa.Array) -> pa.ListArray:
        is_alpha = pc.utf8_is_alpha(words).to_numpy(zero_copy_only=False)
        order = np.argsort(is_alpha, kind="stable")
        batches = np.array_split(order, -(-len(order) // WORDS_PER_CALL))
        encoded = [
            self._encode_some(words.take(indices), is_alpha[indices].all())
            for indices in batches
        ]
        return pa.concat_arrays(encoded).take(np.argsort(order))

    def _encode_some(self, batch: pa.Array, all_alpha: bool) -> pa.ListArray:
        words = batch.to_numpy(zero_copy_only=False).tolist()
        # Alphabetic words have at least one end-of-word marker. If each has exactly one, skip costly offset tracking.
        if all_alpha:
            ids = self._encode_text(" ".join(words))
            offsets = np.flatnonzero(np.append(True, self._ends_word[ids]))
            if len(offsets) == len(words) + 1:
                return pa.ListArray.from_arrays(offsets, ids)
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        offsets = np.searchsorted(encoding.word_ids, np.arange(len(words) + 1))
        return pa.ListArray.from_arrays(offsets, np.array(encoding.ids, ID_TYPE))
