"""Approximate nearest neighbour search by cosine similarity, using multiprobe cross-polytope LSH and exact reranking.

Every vector is hashed once. The index is partitioned by id into shards of bounded size, so even a hot bucket with a
third of all rows is spread evenly. Each shard processes the queries in blocks and emits only its top k per query. A
query probes deeper until any vector nearer than its k-th result would have been found with the target probability, so
close neighbours are cheap to find and recall does not depend on the data.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from siftwork.llm.arrays import iter_runs
from siftwork.llm.polytopes import PROBE_DEPTHS, CrossPolytopeHasher, HashTables
from siftwork.operators.ordering import top_n_per_group
from siftwork.runtime import max_in_memory_rows, materialize

MIN_SHARDS = 4
# Vector components allowed in a shard or query block, per narrow row of a task's in-memory budget.
VALUES_PER_ROW = 2

_NEIGHBOURS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


class VectorIndex(NamedTuple):
    """A materialized ``(vec_id, embedding, buckets)`` table and the parameters of its hash functions."""

    rows: DataFrame
    tables: int
    seed: int


def build_index(vectors: DataFrame, tables: int = 32, seed: int = 0) -> VectorIndex:
    """Build an LSH index over ``(vec_id, embedding)``. No training is needed, and other columns are ignored.

    Drops rows with a null id, and vectors that are null, empty, all zero or contain a null or non-finite value.
    """

    @F.arrow_udf("binary")
    def hash_vectors(embeddings: pa.Array) -> pa.Array:
        lengths = embeddings.value_lengths().to_numpy()
        signatures = []
        for run in iter_runs(lengths):
            hasher = CrossPolytopeHasher(int(lengths[run.start]), tables, seed)
            signatures += map(
                np.ndarray.tobytes,
                hasher.buckets(_ScaledVectors(embeddings[run]).values),
            )
        return pa.array(signatures, pa.binary())

    return VectorIndex(
        materialize(
            _filter_valid_vectors(vectors).withColumn(
                "buckets", hash_vectors("embedding")
            )
        ),
        tables,
        seed,
    )


def search(
    index: VectorIndex, queries: DataFrame, k: int = 5, recall: float = 0.95
) -> DataFrame:
    """Return ``(query_id, rank, vec_id, score)`` for the approximate top ``k`` of each ``(vec_id, embedding)`` query.

    Each true neighbour is found with a probability of at least ``recall``. The score is the cosine similarity in double
    precision, and ties go to the smaller id. Candidates have the query's dimension and a different id; if there are
    fewer than ``k``, all are returned. Queries that ``build_index`` would drop produce no rows. Duplicate ids count
    once, with their best score. An empty index or query table returns an empty result.
    """
    tables, seed = index.tables, index.seed

    def multiprobe(
        shard: pa.Table, index_vecs: _ScaledVectors, query_vecs: _ScaledVectors
    ) -> Callable[[int], Iterator]:
        hasher = CrossPolytopeHasher(index_vecs.values.shape[1], tables, seed)
        hash_tables = HashTables(
            np.frombuffer(b"".join(shard["buckets"].to_pylist()), np.int16).reshape(
                -1, tables
            )
        )
        stages = list(zip(pairwise((0, *PROBE_DEPTHS)), hasher.safe_cosines(recall)))

        def iter_candidates(query_idx: int) -> Iterator[tuple[np.ndarray, float]]:
            probe_order = hasher.preferences(query_vecs.values[query_idx, None])[0]
            return (
                (hash_tables.probe(probe_order, *depths), threshold)
                for depths, threshold in stages
            )

        return iter_candidates

    return _search_shards(index.rows, queries, k, multiprobe)


def exact_search(index: VectorIndex, queries: DataFrame, k: int = 5) -> DataFrame:
    """Return the exact neighbours that ``search`` approximates, scoring every vector against every query in blocks."""

    def full_scan(
        shard: pa.Table, index_vecs: _ScaledVectors, query_vecs: _ScaledVectors
    ) -> Callable[[int], Iterator]:
        return lambda query_idx: iter([(np.arange(len(shard)), -np.inf)])

    return _search_shards(index.rows, queries, k, full_scan)


def measure_recall(retrieved: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of ``exact`` neighbours present in ``retrieved``, or 1 if ``exact`` is empty."""
    join_keys = ["query_id", "vec_id"]
    joined = exact.select(*join_keys).join(
        retrieved.select(*join_keys, F.lit(1).alias("hit")), join_keys, "left"
    )
    return joined.agg(F.coalesce(F.avg(F.zeroifnull("hit")), F.lit(1.0))).first()[0]


class _ScaledVectors:
    """Equal-dimension vectors as doubles. Each is scaled by a power of two, which is exact and prevents overflow."""

    def __init__(self, embeddings: pa.Array):
        values = (
            embeddings.flatten().to_numpy().astype(float).reshape(len(embeddings), -1)
        )
        self.values = np.ldexp(
            values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1], out=values
        )
        self.norms = np.sqrt(np.einsum("ij,ij->i", values, values))


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    max_abs = F.greatest(F.array_max("embedding"), -F.array_min("embedding"))
    # array_contains returns null, not false, if the value is absent and the array contains a null.
    is_complete = ~F.array_contains("embedding", F.lit(float("nan")).cast("float"))
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_complete
        & (max_abs > 0)
        & (max_abs < float("inf"))
    )
    return vectors.select(F.col("vec_id").cast("long"), "embedding").where(is_valid)


def _search_shards(
    index_df: DataFrame, queries: DataFrame, k: int, strategy: Callable
) -> DataFrame:
    if k < 1:
        raise ValueError("A search asks for at least one neighbour.")
    spark = index_df.sparkSession
    queries = materialize(_filter_valid_vectors(queries))

    def estimate_partitions(df: DataFrame) -> int:
        # The hash tables take about as much memory per vector as 32 extra components.
        num_values = df.agg(F.sum(F.size("embedding") + 32)).first()[0] or 0
        return -(-num_values // (VALUES_PER_ROW * max_in_memory_rows(spark)))

    shards = max(estimate_partitions(index_df), MIN_SHARDS)
    grid = {
        "shard": shards,
        "block": max(
            estimate_partitions(queries),
            -(-spark.sparkContext.defaultParallelism // shards),
        ),
    }

    def assign_tiles(df: DataFrame, hash_col: str, replica_col: str) -> DataFrame:
        assigned = df.withColumn(
            hash_col, F.pmod(F.xxhash64("vec_id"), F.lit(grid[hash_col])).cast("int")
        )
        return assigned.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.lit(grid[replica_col] - 1)))
        )

    tile_keys = ["shard", "block", "length"]
    neighbours = (
        assign_tiles(index_df, "shard", "block")
        .unionByName(assign_tiles(queries, "block", "shard"), allowMissingColumns=True)
        .withColumn("length", F.size("embedding"))
        .repartition(min(2 * shards * grid["block"], 100_000), *tile_keys)
        .groupBy(*tile_keys)
        .applyInArrow(
            lambda tile: _search_tile(tile, k, strategy),
            from_arrow_schema(_NEIGHBOURS_SCHEMA),
        )
    )
    ranked = top_n_per_group(neighbours, ["query_id"], [F.desc("score"), "vec_id"], k)
    return ranked.select("query_id", F.col("rank").cast("int"), "vec_id", "score")


def _search_tile(tile: pa.Table, k: int, strategy: Callable) -> pa.Table:
    """Rerank candidates from ``strategy`` stage by stage, until a query's k-th score reaches the stage's threshold."""
    is_query = tile["buckets"].is_null().to_numpy()
    shard = tile.filter(~is_query)
    queries = tile.filter(is_query).sort_by("vec_id")
    if not len(shard) or not len(queries):
        return _NEIGHBOURS_SCHEMA.empty_table()
    index_vecs, query_vecs = (
        _ScaledVectors(table["embedding"].combine_chunks())
        for table in (shard, queries)
    )
    ids = shard["vec_id"].to_numpy()
    query_ids = queries["vec_id"].to_numpy()
    iter_candidates = strategy(shard, index_vecs, query_vecs)
    scored_by = np.full(len(ids), -1)
    results = []
    for run in iter_runs(query_ids):
        top_k: dict[int, float] = {}
        for i in range(run.start, run.stop):
            for rows, threshold in iter_candidates(i):
                rows = rows[(scored_by[rows] != i) & (ids[rows] != query_ids[i])]
                scored_by[rows] = i
                dot_products = np.einsum(
                    "ij,j->i",
                    index_vecs.values.take(rows, axis=0),
                    query_vecs.values[i],
                )
                top_k = _merge_top_k(
                    top_k,
                    ids[rows],
                    dot_products / (index_vecs.norms[rows] * query_vecs.norms[i]),
                    k,
                )
                if len(top_k) == k and min(top_k.values()) >= threshold:
                    break
        results += (
            {"query_id": query_ids[run.start], "vec_id": id_, "score": score}
            for id_, score in top_k.items()
        )
    return pa.Table.from_pylist(results, _NEIGHBOURS_SCHEMA)


def _merge_top_k(
    current: dict[int, float], ids: np.ndarray, scores: np.ndarray, k: int
) -> dict[int, float]:
    meets_cutoff = scores >= (min(current.values()) if len(current) == k else -np.inf)
    ids = np.concatenate([np.fromiter(current, np.int64), ids[meets_cutoff]])
    scores = np.concatenate([list(current.values()), scores[meets_cutoff]])
    top_k: dict[int, float] = {}
    for i in np.lexsort((ids, -scores)):
        top_k.setdefault(ids.item(i), scores.item(i))
        if len(top_k) == k:
            break
    return top_k
