"""Tests for nearest neighbour search against brute-force all-pairs scoring."""

import numpy as np
import pytest

from siftwork import runtime
from siftwork.llm import queries
from siftwork.llm.nearest import build_index, exact_search, measure_recall, search
from siftwork.llm.polytopes import PROBE_DEPTHS, CrossPolytopeHasher, HashTables
from siftwork.llm.tables import EMBEDDINGS
from tests.helpers import assert_same_rows, configured, read_table_rows
from tests.llm.corpus import add_conflicting_columns

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def find_exact_neighbours(
    vectors: dict[int, list[float]], query_ids: list[int]
) -> list[tuple[int, int, int, float]]:
    unit_vectors = np.array(list(vectors.values()))
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    neighbours = []
    for query_id in query_ids:
        scores = zip(
            (unit_vectors * unit_vectors[list(vectors).index(query_id)]).sum(axis=1),
            vectors,
        )
        top_k = sorted(
            (-score, vec_id) for score, vec_id in scores if vec_id != query_id
        )[:5]
        neighbours += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(top_k, start=1)
        ]
    return neighbours


def test_rotations_preserve_inner_products():
    vectors = np.random.default_rng(1).normal(size=(5, 50))
    rotated = CrossPolytopeHasher(50, 2, 0).rotate(vectors)[:, 1, 0] / 64**1.5
    assert rotated @ rotated.T == pytest.approx(vectors @ vectors.T, abs=1e-3)


def test_probe_finds_close_neighbour_with_few_candidates():
    rng = np.random.default_rng(2)
    hasher = CrossPolytopeHasher(100, 32, 0)
    vectors = rng.normal(size=(3000, 100))
    tables = HashTables(hasher.buckets(vectors))
    depth = PROBE_DEPTHS[np.argmax(hasher.safe_cosines(0.95) <= 0.85)]
    query_preferences = hasher.preferences(
        vectors[:100] + 0.5 * rng.normal(size=(100, 100))
    )
    candidates = [
        tables.probe(preferences, 0, depth) for preferences in query_preferences
    ]
    assert np.mean([i in rows for i, rows in enumerate(candidates)]) >= 0.95
    assert np.mean(list(map(len, candidates))) < 0.02 * len(vectors)


@pytest.mark.parametrize("dimensions", [3, 64, 200])
def test_recall_on_random_vectors(spark, dimensions):
    vectors = dict(
        enumerate(np.random.default_rng(3).normal(size=(5000, dimensions)).tolist())
    )
    vectors_df = spark.createDataFrame(list(vectors.items()), VECTOR_SCHEMA)
    index = build_index(vectors_df)
    queries_df = vectors_df.filter("vec_id % 50 = 0")
    with configured(spark, {runtime.IN_MEMORY_ROWS_CONF: 40_000}):
        exact = exact_search(index, queries_df)
        approximate = search(index, queries_df)
    assert_same_rows(exact, find_exact_neighbours(vectors, list(range(0, 5000, 50))))
    assert measure_recall(approximate, exact) >= 0.95


def test_breaks_ties_between_duplicate_vectors_by_smallest_id(spark, tiny_tasks):
    vectors_df = spark.createDataFrame(
        [(i, [-1.0, i / 2] if i % 3 else [0.1, 0.7]) for i in range(40)], VECTOR_SCHEMA
    )
    neighbours = (
        search(build_index(vectors_df, tables=4), vectors_df.filter("vec_id = 6"))
        .orderBy("rank")
        .collect()
    )
    assert [row.vec_id for row in neighbours] == [0, 3, 9, 12, 15]


def test_handles_edge_case_rows(spark):
    rows = [
        (0, [1e200, 0.0]),
        (0, [1e200, 0.0]),
        (1, [-1e-200, 0.0]),
        (2, [0.0, 1.0]),
        (2, [3.0, 4.0]),
        (9, [1.0]),
    ]
    rows += [
        (3, None),
        (4, []),
        (5, [0.0, 0.0]),
        (6, [1.0, None]),
        (7, [np.nan, 1.0]),
        (8, [np.inf, 1.0]),
    ]
    vectors_df = add_conflicting_columns(
        spark.createDataFrame([*rows, (None, [1.0, 0.0])], VECTOR_SCHEMA),
        "buckets",
        "shard",
        "score",
    )
    index = build_index(vectors_df)
    queries_df = vectors_df.filter("vec_id not in (1, 2)")
    assert_same_rows(search(index, queries_df), [(0, 1, 2, 0.6), (0, 2, 1, -1.0)])
    assert (
        search(index, queries_df.limit(0)).collect()
        == search(build_index(vectors_df.limit(0)), queries_df).collect()
        == []
    )


def test_nearest_neighbours_query_has_high_recall(spark, sample_folder):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in read_table_rows(EMBEDDINGS, sample_folder)
        if row["embedding"]
    }
    expected = find_exact_neighbours(
        vectors, [vec_id for vec_id in vectors if vec_id % 50 == 0]
    )
    rows = queries.nearest_neighbours(spark, sample_folder).collect()
    actual = {(row.query_id, row.vec_id): row.score for row in rows}
    hits = [
        actual.get((query_id, vec_id)) == pytest.approx(score, abs=1e-12)
        for query_id, _, vec_id, score in expected
    ]
    assert len(actual) == len(expected) and np.mean(hits) >= 0.9
