"""Tests for assigning groups of rows to size-balanced shards."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from siftwork import runtime
from siftwork.llm import queries
from siftwork.llm.sharding import assign_shards, schedule_longest_first, write_shards
from siftwork.llm.tables import DOCUMENTS
from tests.helpers import assert_same_rows, configured, read_table_rows
from tests.llm.corpus import documents, add_conflicting_columns


def get_shard_sizes(rows: list[tuple[str | None, int, int]]) -> list[int]:
    """Return the sorted shard sizes in bytes for ``(text, shard, slot)`` rows.

    Also assert that identical texts share a shard and that each shard's slots are contiguous from zero.
    """
    shard_by_text = {}
    slots_by_shard = defaultdict(list)
    shard_sizes = Counter()
    for text, shard, slot in rows:
        assert shard_by_text.setdefault(text, shard) == shard
        slots_by_shard[shard].append(slot)
        shard_sizes[shard] += len((text or "").encode()) + 1
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return sorted(shard_sizes.values())


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 50), max_size=30),
    st.lists(st.integers(0, 50), min_size=1, max_size=5),
)
def test_scheduler_picks_least_loaded_shard(sizes, loads):
    assignments = schedule_longest_first(np.array(sizes), loads)
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        assert assignments[i] == loads.index(min(loads))
        loads[assignments[i]] += sizes[i]


def test_balances_skewed_groups_with_multiple_tasks(spark, tmp_path):
    rng = random.Random(1)
    texts = (
        [f"{i}" + "é" * rng.randint(0, 40) for i in range(4000)]
        + ["hot" * 20] * 2000
        + ["warm" * 4000]
    )
    with configured(spark, {runtime.ROWS_PER_TASK_CONF: 300}):
        assigned_df = assign_shards(documents(spark, enumerate(texts)), 8)
    saved_df = write_shards(assigned_df, str(tmp_path / "shards"))
    assert_same_rows(saved_df.select("doc_id", "text"), enumerate(texts))
    *other_sizes, largest_size = get_shard_sizes(
        saved_df.select("text", "shard", "slot").collect()
    )
    assert largest_size == 61 * 2000 and other_sizes[-1] < 1.01 * other_sizes[0]
    slots_per_file = [
        pq.ParquetFile(file).read()["slot"].to_pylist()
        for file in tmp_path.glob("shards/shard=*/part-*")
    ]
    assert (
        all(slots == list(range(slots[0], slots[-1] + 1)) for slots in slots_per_file)
        and max(map(len, slots_per_file)) < 1000
    )


def test_supports_custom_group_key_and_weight(spark):
    docs_df = spark.range(40).selectExpr(
        "id as doc_id", "id % 4 as site", "if(id % 4 = 0, 3, 1) as tokens"
    )
    assigned_df = assign_shards(docs_df, 2, "site", F.col("tokens"))
    assert_same_rows(
        assigned_df.select("site", "shard").distinct(), [(0, 0), (1, 1), (2, 1), (3, 1)]
    )


def test_handles_edge_case_inputs(spark):
    rows = [
        (1, None),
        (2, None),
        (3, ""),
        (None, "a"),
        (4, "a"),
        (4, "a"),
        (5, "b"),
        (6, "x" * 3_000_000),
    ]
    docs_df = add_conflicting_columns(
        documents(spark, rows), "Shard", "slot", "key", "size", "first"
    )
    assigned_df = assign_shards(docs_df, 16)
    assert assigned_df.columns == [
        *docs_df.drop("Shard", "slot").columns,
        "shard",
        "slot",
    ]
    assert get_shard_sizes(assigned_df.select("text", "shard", "slot").collect()) == [
        1,
        2,
        2,
        6,
        3_000_001,
    ]
    assert assign_shards(docs_df.limit(0), 16).collect() == []


def test_report_lists_balanced_shards(spark, sample_folder):
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(DOCUMENTS, sample_folder)
    }
    actual = queries.balanced_shards(spark, sample_folder).collect()
    encoded = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    expected = [
        (doc_id, len(data) + 1, zlib.crc32(data), "bytes", None)
        for doc_id, data in encoded.items()
    ]
    assert_same_rows([(*row[:4], row.grown_shard) for row in actual], expected)
    shard_sizes = get_shard_sizes(
        [(texts[row.doc_id], row.shard, row.slot) for row in actual]
    )
    assert len(shard_sizes) == 16 and shard_sizes[-1] < 1.002 * shard_sizes[0]
