"""Compute word shingles over full texts and keep only those shared between documents.

A corpus has about as many shingles as words, and most occur once. They are therefore shuffled as packed blocks of
64-bit hashes instead of rows and counted per bucket, and only shared shingles are shuffled back to their documents.
Each is encoded as a *token*: a unique ID with its document frequency in the high bits, so tokens sort rarest first.

Exact counting needs an all-to-all shuffle between buckets, so a much cheaper prefilter first drops sets that cannot
have a match. It counts *sketch entries* (the ``marks`` column), the truncated hashes of the shingles in a fixed hash
range. An entry that occurs once proves its shingle is unique. All other shingles are assumed to be shared, so the
prefilter has no false negatives. Each bucket returns one bit per entry, and the bits are summed per document only after
they are regrouped by batch. Partial sums per document from each bucket would grow as O(documents * buckets).
"""

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from siftwork.llm.arrays import (
    distinct,
    iter_batch_slices,
    run_bounds,
    iter_runs,
    split_words,
)
from siftwork.operators.skew import lookup_join
from siftwork.runtime import max_in_memory_rows, materialize, task_count_for_work

HASH_BATCH_BYTES = 4 << 20
MAX_HOT_SHINGLES = 1 << 18
# A batch reports a shingle as frequent if at least this many of its documents contain it.
MIN_BATCH_FREQUENCY = 3
# The sketched fraction of the hash range is the fraction of a set that may be unshared, plus this margin.
SKETCH_MARGIN = Fraction(1, 8)
# Counting this many sketch entries uses about as much memory as one narrow row.
SKETCH_ENTRIES_PER_ROW = 2

# Token layout, from high to low bits: hot flag, 2 * log2(document frequency), serial number.
_HOT_BIT, _SERIAL_BITS = 62, 54
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# An entry's `lane` determines its bucket, so only its `key` needs to be shuffled there.
_SKETCH_ENTRY_DTYPE = np.dtype([("key", "<u4"), ("lane", "<u2")])

_SUMMARY_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "size": pa.int64(),
        "fingerprint": pa.binary(),
        "frequent": pa.list_(pa.int64()),
        "marked": pa.int64(),
        "marks": pa.binary(),
    }
)
# A batch's document IDs, set sizes, entries sent per document and each entry's bucket. Stored in one block per batch.
_BATCH_MANIFEST_TYPE = pa.struct(
    {
        **dict.fromkeys(("ids", "sizes", "sent"), pa.list_(pa.int64())),
        "routes": pa.binary(),
    }
)
_SKETCH_BLOCKS_SCHEMA = pa.schema(
    {
        "bucket": pa.int32(),
        "portion": pa.int64(),
        "roster": _BATCH_MANIFEST_TYPE,
        "keys": pa.binary(),
    }
)
_SINGLETON_FLAGS_SCHEMA = pa.schema(
    {
        "bucket": pa.int32(),
        "portion": pa.int64(),
        "roster": _BATCH_MANIFEST_TYPE,
        "once": pa.binary(),
    }
)
_SIZES_SCHEMA = pa.schema({"doc_id": pa.int64(), "size": pa.int64()})
_BLOCKS_SCHEMA = pa.schema(
    {"bucket": pa.int32(), "values": pa.binary(), "owners": pa.binary()}
)
_SETS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "size": pa.int64(), "tokens": pa.list_(pa.int64())}
)


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct hashes of each text's ``width``-word shingles, after ASCII lowercasing.

    A text with fewer than ``width`` words produces one shingle, and a text with no words produces none.
    """
    words = split_words(pc.ascii_lower(texts))
    vocabulary = words.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
        words.ids
    ]
    ngram_hashes = [hashes]
    for offset in range(1, width):
        prefix_hashes = ngram_hashes[-1][:-1]
        ngram_hashes.append(
            (prefix_hashes ^ prefix_hashes >> np.uint64(29)) * _HASH_MULTIPLIER
            + hashes[offset:]
        )
    sets = []
    for start, end in pairwise(words.offsets.tolist()):
        offset = max(min(width, end - start) - 1, 0)
        sets.append(distinct(ngram_hashes[offset][start : end - offset].view(np.int64)))
    return sets


def summarize_sets(
    docs: DataFrame, width: int, threshold: Fraction = Fraction(3, 4)
) -> DataFrame:
    """Materialize ``(doc_id, size, fingerprint, frequent, marked, marks)`` for each document's shingle set.

    Identical sets have the same 128-bit fingerprint. ``marks`` is a sketch with ``marked`` entries, enough to
    prefilter at ``threshold``.
    """
    max_sketch_hash = int(min(1 - threshold + SKETCH_MARGIN, 1) * (2**64 - 1)) - 2**63

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, sets in _iter_shingle_batches(batches, width):
            sizes = np.array([len(shingle_set) for shingle_set in sets])
            shingles = np.concatenate(sets)
            sorted_shingles = np.sort(shingles)
            lag = MIN_BATCH_FREQUENCY - 1
            batch_frequent = distinct(
                sorted_shingles[lag:][sorted_shingles[lag:] == sorted_shingles[:-lag]]
            )
            frequent_idx = np.flatnonzero(
                _lookup_indices(shingles, batch_frequent) >= 0
            )
            frequent = pa.ListArray.from_arrays(
                np.searchsorted(frequent_idx, np.r_[0, np.cumsum(sizes)]),
                shingles[frequent_idx],
            )
            fingerprints = [
                xxhash.xxh3_128_digest(shingle_set.tobytes()) for shingle_set in sets
            ]
            sketch_idx = np.flatnonzero(shingles <= max_sketch_hash)
            offsets, packed = np.searchsorted(
                sketch_idx, np.r_[0, np.cumsum(sizes)]
            ), _encode_sketch(shingles[sketch_idx])
            sketches = [
                packed[start:end]
                for start, end in pairwise(
                    (offsets * _SKETCH_ENTRY_DTYPE.itemsize).tolist()
                )
            ]
            yield pa.record_batch(
                [ids, sizes, fingerprints, frequent, np.diff(offsets), sketches],
                schema=_SUMMARY_SCHEMA,
            )

    return materialize(docs.mapInArrow(summarize, from_arrow_schema(_SUMMARY_SCHEMA)))


def find_shared_tokens(
    docs: DataFrame,
    summary: DataFrame,
    candidates: DataFrame,
    width: int,
    threshold: Fraction,
) -> DataFrame:
    """Materialize ``(doc_id, size, tokens)`` for candidates sharing at least ``threshold`` of their set with the others.

    Hot shingles are known to be shared, so they are salted by document ID to avoid skewing a single bucket.
    """
    spark = docs.sparkSession
    hot_shingles = spark.sparkContext.broadcast(_find_hot_shingles(summary))
    candidates = _prefilter_candidates(summary, candidates, hot_shingles, threshold)
    docs = lookup_join(
        docs, candidates.select("doc_id"), ["doc_id"], ["doc_id"], "left_semi"
    )
    num_buckets = task_count_for_work(
        spark, candidates.agg(F.sum("size")).first()[0] or 0, max_in_memory_rows(spark)
    )

    def partition_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for ids, sets in _iter_shingle_batches(batches, width):
            shingles = np.concatenate(sets)
            doc_ids = np.repeat(
                ids.to_numpy(), [len(shingle_set) for shingle_set in sets]
            )
            bucket_ids = shingles % num_buckets
            hot_positions = np.flatnonzero(
                _lookup_indices(shingles, hot_shingles.value[0]) >= 0
            )
            bucket_ids[hot_positions] = _doc_bucket(doc_ids[hot_positions], num_buckets)
            yield _pack_blocks(bucket_ids, shingles, doc_ids)

    def encode_shared_shingles(blocks: pa.Table) -> pa.Table:
        shingles, doc_ids = _unpack_blocks(blocks)
        order = np.argsort(shingles)
        bounds = run_bounds(shingles[order])
        counts = np.diff(bounds)
        hot_idx = _lookup_indices(shingles[order[bounds[:-1]]], hot_shingles.value[0])
        is_shared = (counts > 1) | (hot_idx >= 0)
        doc_ids = doc_ids[order[np.repeat(is_shared, counts)]]
        counts = counts[is_shared]
        hot_idx = hot_idx[is_shared]
        tokens = _tokens(
            counts, np.arange(len(counts)) * num_buckets + blocks["bucket"][0].as_py()
        )
        tokens[hot_idx >= 0] = hot_shingles.value[1][hot_idx[hot_idx >= 0]]
        order = np.argsort(doc_ids)
        tokens = np.repeat(tokens, counts)[order]
        doc_ids = doc_ids[order]
        return pa.Table.from_batches(
            [_pack_blocks(_doc_bucket(doc_ids, num_buckets), tokens, doc_ids)]
        )

    def build_token_sets(blocks: pa.Table, set_sizes: pa.Table) -> pa.Table:
        tokens, doc_ids = _unpack_blocks(blocks)
        order = np.argsort(doc_ids)
        candidate_ids = set_sizes["doc_id"].to_numpy()
        sizes = set_sizes["size"].to_numpy()
        starts, ends = (
            np.searchsorted(doc_ids, candidate_ids, side, order)
            for side in ("left", "right")
        )
        eligible_idx = np.flatnonzero(
            (ends - starts) * threshold.denominator >= sizes * threshold.numerator
        )
        token_sets = [np.sort(tokens[order[starts[i] : ends[i]]]) for i in eligible_idx]
        return pa.table(
            [candidate_ids[eligible_idx], sizes[eligible_idx], token_sets],
            schema=_SETS_SCHEMA,
        )

    block_schema = from_arrow_schema(_BLOCKS_SCHEMA)
    token_blocks = _group_by_bucket(
        docs.mapInArrow(partition_shingles, block_schema), num_buckets
    ).applyInArrow(encode_shared_shingles, block_schema)
    bucketed_candidates = candidates.select(
        _doc_bucket(F.col("doc_id"), num_buckets).cast("int").alias("bucket"),
        "doc_id",
        "size",
    )
    cogrouped = _group_by_bucket(token_blocks, num_buckets).cogroup(
        _group_by_bucket(bucketed_candidates, num_buckets)
    )
    return materialize(
        cogrouped.applyInArrow(build_token_sets, from_arrow_schema(_SETS_SCHEMA))
    )


def token_frequency(token: Column) -> Column:
    """Return the approximate document frequency encoded in a token."""
    return F.pow(
        2.0, F.shiftright(token, _SERIAL_BITS) % (1 << _HOT_BIT - _SERIAL_BITS) / 2
    )


def _prefilter_candidates(
    summary: DataFrame,
    candidates: DataFrame,
    hot_shingles: Broadcast,
    threshold: Fraction,
) -> DataFrame:
    """Materialize ``(doc_id, size)`` for ``candidates``, dropping those proven to share less than ``threshold``.

    Sketches are shuffled in batches of whole documents, each identified by its first ID (the ``portion`` column).
    Document IDs in ``summary`` must be unique.
    """
    spark = summary.sparkSession
    summary = summary.where("doc_id is not null")
    max_entries = SKETCH_ENTRIES_PER_ROW * max_in_memory_rows(spark)
    num_buckets = task_count_for_work(
        spark, summary.agg(F.sum("marked")).first()[0] or 0, max_entries
    )
    bucket_dtype = np.min_scalar_type(num_buckets - 1)

    def partition_sketches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_batch_slices(
                batch["marks"], max_entries * _SKETCH_ENTRY_DTYPE.itemsize
            ):
                ids, sizes, sketch_sizes = (
                    batch[name][rows].to_numpy()
                    for name in ("doc_id", "size", "marked")
                )
                entries = np.frombuffer(
                    b"".join(batch["marks"][rows].to_pylist()), _SKETCH_ENTRY_DTYPE
                )
                # Hot shingles are known to be shared, so their entries do not need to be counted.
                non_hot_idx = np.flatnonzero(
                    _lookup_indices(
                        entries["key"], hot_shingles.value[0].astype(np.uint32)
                    )
                    < 0
                )
                sent_counts = np.diff(
                    np.searchsorted(non_hot_idx, np.r_[0, np.cumsum(sketch_sizes)])
                )
                bucket_ids = (
                    entries["lane"][non_hot_idx].astype(np.int32) % num_buckets
                ).astype(bucket_dtype)
                manifest = {
                    "ids": ids,
                    "sizes": sizes,
                    "sent": sent_counts,
                    "routes": bucket_ids.tobytes(),
                }
                order = np.argsort(bucket_ids, kind="stable")
                keys, bucket_ids, manifest_bucket = (
                    entries["key"][non_hot_idx[order]],
                    bucket_ids[order],
                    int(_doc_bucket(ids[0], num_buckets)),
                )
                packed = {manifest_bucket: b""} | {
                    int(bucket_ids[run.start]): keys[run].tobytes()
                    for run in iter_runs(bucket_ids)
                }
                manifests = [
                    manifest if bucket == manifest_bucket else None for bucket in packed
                ]
                columns = [
                    list(packed),
                    np.full(len(packed), ids[0]),
                    manifests,
                    list(packed.values()),
                ]
                yield pa.record_batch(columns, schema=_SKETCH_BLOCKS_SCHEMA)

    def flag_singletons(blocks: pa.Table) -> pa.Table:
        keys = [
            np.frombuffer(buffer, np.uint32) for buffer in blocks["keys"].to_pylist()
        ]
        singleton_masks = np.split(
            _occurs_once(np.concatenate(keys)),
            np.cumsum([len(block_keys) for block_keys in keys[:-1]], dtype=int),
        )
        bitmaps = pa.array(
            [np.packbits(mask).tobytes() for mask in singleton_masks], pa.binary()
        )
        return (
            blocks.drop_columns("keys")
            .append_column("once", bitmaps)
            .cast(_SINGLETON_FLAGS_SCHEMA)
        )

    def filter_by_max_overlap(flags: pa.Table) -> pa.Table:
        manifest, flags = flags["roster"].drop_null()[0], flags.select(
            ["bucket", "once"]
        ).sort_by("bucket")
        ids, sizes, sent_counts = (
            manifest[name].values.to_numpy() for name in ("ids", "sizes", "sent")
        )
        bucket_ids = np.frombuffer(manifest["routes"].as_py(), bucket_dtype)
        lengths = np.bincount(bucket_ids, minlength=num_buckets)[
            flags["bucket"].to_numpy()
        ]
        bitmaps = (
            np.frombuffer(buffer, np.uint8) for buffer in flags["once"].to_pylist()
        )
        is_singleton = np.concatenate(
            [
                np.unpackbits(bitmap, count=length)
                for bitmap, length in zip(bitmaps, lengths)
            ]
        ).view(bool)
        doc_idx = np.repeat(np.arange(len(ids)), sent_counts)[
            np.argsort(bucket_ids, kind="stable")
        ]
        max_overlap = sizes - np.bincount(doc_idx[is_singleton], minlength=len(ids))
        is_eligible = max_overlap * threshold.denominator >= sizes * threshold.numerator
        return pa.table([ids[is_eligible], sizes[is_eligible]], schema=_SIZES_SCHEMA)

    blocks = summary.select("doc_id", "size", "marked", "marks").mapInArrow(
        partition_sketches, from_arrow_schema(_SKETCH_BLOCKS_SCHEMA)
    )
    singleton_flags = _group_by_bucket(blocks, num_buckets).applyInArrow(
        flag_singletons, from_arrow_schema(_SINGLETON_FLAGS_SCHEMA)
    )
    repartitioned = singleton_flags.withColumn(
        "home", _doc_bucket(F.col("portion"), num_buckets).cast("int")
    ).repartitionById(num_buckets, "home")
    eligible_docs = repartitioned.groupBy("home", "portion").applyInArrow(
        filter_by_max_overlap, from_arrow_schema(_SIZES_SCHEMA)
    )
    return materialize(
        eligible_docs.join(candidates.select("doc_id"), "doc_id", "left_semi")
    )


def _occurs_once(keys: np.ndarray) -> np.ndarray:
    # Sorting keys with their indices packed into the low 32 bits is several times faster than ``np.argsort``.
    packed = np.sort(keys.astype(np.int64) << 32 | np.arange(len(keys)))
    sorted_keys = (packed >> 32).astype(np.uint32)
    order = packed.astype(np.uint32)
    duplicate_idx = np.flatnonzero(sorted_keys[1:] == sorted_keys[:-1])
    is_singleton = np.ones(len(keys), bool)
    is_singleton[order[duplicate_idx]] = is_singleton[order[duplicate_idx + 1]] = False
    return is_singleton


def _find_hot_shingles(summary: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return shingles that could skew a bucket, and their tokens. Counts are lower bounds, so the cutoff is low."""
    counts = (
        summary.select(F.explode("frequent").alias("shingle"))
        .groupBy("shingle")
        .count()
    )
    hot_counts = counts.where(
        F.col("count") * 1000 >= max_in_memory_rows(summary.sparkSession)
    )
    top = (
        hot_counts.orderBy(F.desc("count"), "shingle").limit(MAX_HOT_SHINGLES).toArrow()
    )
    return (
        top["shingle"].to_numpy(),
        _tokens(top["count"].to_numpy(), np.arange(len(top))[::-1]) | 1 << _HOT_BIT,
    )


def _encode_sketch(shingles: np.ndarray) -> bytes:
    entries = np.empty(len(shingles), _SKETCH_ENTRY_DTYPE)
    entries["key"], entries["lane"] = shingles, shingles >> 32
    return entries.tobytes()


def _tokens(counts: np.ndarray, serials: np.ndarray) -> np.ndarray:
    return (2 * np.log2(counts)).astype(np.int64) << _SERIAL_BITS | serials


def _iter_shingle_batches(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[tuple[pa.Array, list[np.ndarray]]]:
    for batch in batches:
        for rows in iter_batch_slices(batch["text"], HASH_BATCH_BYTES):
            yield batch["doc_id"][rows], shingle_sets(batch["text"][rows], width)


def _lookup_indices(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    return (
        pc.index_in(pa.array(values), value_set=pa.array(value_set))
        .fill_null(-1)
        .to_numpy()
    )


def _doc_bucket(doc_id: Column | np.ndarray, num_buckets: int) -> Column | np.ndarray:
    """Return a document's bucket, using a multiplicative hash that gives the same result in Spark and NumPy."""
    prime = 2**31 - 1
    return (doc_id % prime + prime) * 950_706_376 % prime % num_buckets


def _group_by_bucket(df: DataFrame, num_buckets: int) -> GroupedData:
    return df.repartitionById(num_buckets, "bucket").groupBy("bucket")


def _pack_blocks(
    bucket_ids: np.ndarray, values: np.ndarray, doc_ids: np.ndarray
) -> pa.RecordBatch:
    """Pack one block per bucket. Input order is preserved because runs of the same document ID compress very well."""
    order = np.argsort(
        bucket_ids.astype(np.min_scalar_type(bucket_ids.max(initial=0))), kind="stable"
    )
    block_indices = [order[run] for run in iter_runs(bucket_ids[order])]
    packed = [
        [array[rows].tobytes() for rows in block_indices] for array in (values, doc_ids)
    ]
    return pa.record_batch(
        [[bucket_ids[rows[0]] for rows in block_indices], *packed],
        schema=_BLOCKS_SCHEMA,
    )


def _unpack_blocks(
    blocks: pa.Table, dtype: type = np.int64
) -> tuple[np.ndarray, np.ndarray]:
    values, doc_ids = (
        b"".join(blocks[name].to_pylist()) for name in ("values", "owners")
    )
    return np.frombuffer(values, dtype), np.frombuffer(doc_ids, np.int64)
