"""Match names by token-set similarity.

Candidate pairs come from an equi-join on signatures (see ``functions.signatures``) with no false negatives. Long names
produce more false positives than short ones, so bitmasks prune candidates inside the join and few non-matches are
scored. For groups with a small row count, or reports that need even the lowest scores, names are scored in tiles of
bounded size and reduced inside the task, so the full cross product is never materialized as rows.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from siftwork.functions.signatures import (
    MIN_THRESHOLD,
    SIGNATURE_ROLES,
    name_signatures,
)
from siftwork.functions.similarity import (
    MATCH_THRESHOLD,
    key_score,
    score_matrix,
    token_key,
)
from siftwork.operators.columns import prefix_columns, union_by_name
from siftwork.operators.components import connected_components
from siftwork.operators.groups import split_by_size
from siftwork.operators.ordering import top_n_per_group
from siftwork.operators.skew import (
    group_into_tiles,
    find_hot_keys,
    lookup_join,
    tiled_join,
)
from siftwork.runtime import repartition_evenly, materialize, task_count, tile_side

# Maps a tile's score matrix to the row and column indices of the pairs to keep.
PairSelector = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]


def fuzzy_join(
    left: DataFrame,
    left_col: str,
    right: DataFrame,
    right_col: str,
    group_cols: Sequence[str] = (),
    threshold: int = MATCH_THRESHOLD,
) -> DataFrame:
    """Return ``(group_cols..., left_col, right_col, score)`` for distinct name pairs scoring above ``threshold``."""
    combined = left.select(
        *group_cols, F.col(left_col).alias("name"), F.lit(True).alias("side")
    ).union(right.select(*group_cols, right_col, F.lit(False)))
    side_flags = F.bool_or("side").alias("is_left"), F.bool_or(~F.col("side")).alias(
        "is_right"
    )
    names = combined.dropna().groupBy(*group_cols, "name").agg(*side_flags)
    return _matches(names, group_cols, threshold).toDF(
        *group_cols, left_col, right_col, "score"
    )


def cluster_names(
    mentions: DataFrame,
    name: str,
    group_cols: Sequence[str] = (),
    threshold: int = MATCH_THRESHOLD,
) -> DataFrame:
    """Cluster names by transitive matches, returning ``(group_cols..., name, mentions, canonical_name, cluster_size)``.

    The canonical name is the cluster's most frequent spelling, with ties broken by code-point order. Spellings with
    the same tokens share a ``family`` key and are matched once, using the top-ranked spelling as their representative.
    """
    # Spellings without tokens match nothing, not even each other.
    family_key = F.coalesce(
        F.nullif(token_key(F.col(name)), F.lit("")), F.concat(F.lit(" "), name)
    )
    mention_counts = (
        mentions.dropna(subset=[name])
        .groupBy(*group_cols, name)
        .agg(F.count("*").alias("mentions"))
    )
    spellings = materialize(mention_counts.withColumn("family", family_key))
    top_spelling = F.min(
        F.struct((-F.col("mentions")).alias("rank"), F.col(name).alias("name"))
    ).alias("best")
    families = spellings.groupBy(*group_cols, "family").agg(
        top_spelling, F.count("*").alias("size")
    )
    representatives = families.select(
        *group_cols,
        "best.name",
        F.lit(True).alias("is_left"),
        F.lit(True).alias("is_right"),
    )
    edges = _matches(representatives, group_cols, threshold).filter(
        F.col("left") < F.col("right")
    )
    components = connected_components(edges, "left", "right", group_cols).select(
        *group_cols, "node", "component"
    )
    assignments = families.withColumn("node", F.col("best.name")).join(
        components, [*group_cols, "node"], "left"
    )
    assignments = materialize(
        assignments.withColumn("component", F.coalesce("component", "node"))
    )
    clusters = assignments.groupBy(*group_cols, "component").agg(
        F.min("best")["name"].alias("canonical_name"),
        F.sum("size").alias("cluster_size"),
    )
    family_clusters = lookup_join(
        assignments, clusters, [*group_cols, "component"], ["family"]
    )
    clustered = lookup_join(spellings, family_clusters, [*group_cols, "family"], [name])
    return clustered.select(
        *group_cols, name, "mentions", "canonical_name", "cluster_size"
    )


def score_histogram(
    left: DataFrame,
    left_col: str,
    right: DataFrame,
    right_col: str,
    group_cols: Sequence[str],
) -> DataFrame:
    """Count the distinct name pairs at each ``score``, and the pairs that a threshold at that score would accept."""

    @F.arrow_udf("array<bigint>")
    def count_scores(left_keys: pa.Array, right_keys: pa.Array) -> pa.Array:
        counts = [
            np.bincount(scores.ravel(), minlength=101)
            for scores in _score_tiles(left_keys, right_keys)
        ]
        return pa.array(counts, pa.list_(pa.int64()))

    tiles = _build_name_tiles(left, left_col, right, right_col, group_cols)
    counts = tiles.select(F.posexplode(count_scores("left.key", "right.key"))).filter(
        "col > 0"
    )
    totals = counts.groupBy(F.col("pos").cast("long").alias("score")).agg(
        F.sum("col").alias("pairs")
    )
    # The unpartitioned window is safe: there are at most 101 rows, one per score.
    return totals.withColumn(
        "pairs_above",
        F.sum("pairs").over(Window.orderBy(F.desc("score"))) - F.col("pairs"),
    )


def find_closest_names(
    left: DataFrame,
    left_col: str,
    right: DataFrame,
    right_col: str,
    group_cols: Sequence[str],
    count: int,
) -> DataFrame:
    """Return the top ``count`` right names per left name, with ``score`` and ``rank``. No threshold is applied."""

    def select_top_per_row(scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        top_indices = np.argsort(-scores, axis=1, kind="stable")[:, :count]
        return (
            np.repeat(np.arange(len(top_indices)), top_indices.shape[1]),
            top_indices.ravel(),
        )

    # Sort the right side by name so that the stable sort on scores breaks ties by name.
    tiles = _build_name_tiles(left, left_col, right, right_col, group_cols).withColumn(
        "right", F.sort_array("right")
    )
    candidates = _select_pairs_in_tiles(tiles, group_cols, select_top_per_row).toDF(
        *group_cols, left_col, right_col, "score"
    )
    return top_n_per_group(
        candidates, [*group_cols, left_col], [F.desc("score"), right_col], count
    )


def _matches(names: DataFrame, group_cols: Sequence[str], threshold: int) -> DataFrame:
    """Match distinct ``(group_cols..., name, is_left, is_right)`` rows into ``(group_cols..., left, right, score)``."""
    if not MIN_THRESHOLD <= threshold < 100:
        raise ValueError(
            f"The threshold must be between {MIN_THRESHOLD} and 99, not {threshold}."
        )
    if not group_cols:
        return _match_by_signature(names, group_cols, threshold)
    small, large = split_by_size(
        materialize(names), group_cols, ["name"], 4 * tile_side(names.sparkSession)
    )
    return union_by_name(
        _match_in_one_tile(small, group_cols, threshold),
        None if large is None else _match_by_signature(large, group_cols, threshold),
    )


def _match_in_one_tile(
    names: DataFrame, group_cols: Sequence[str], threshold: int
) -> DataFrame:
    item = F.struct("name", token_key(F.col("name")).alias("key"))
    side_aggs = [
        F.collect_list(F.when(F.col(f"is_{side}"), item)).alias(side)
        for side in ("left", "right")
    ]
    tiles = (
        names.repartition(task_count(names.sparkSession), *group_cols)
        .groupBy(*group_cols)
        .agg(*side_aggs)
    )
    non_empty_tiles = tiles.filter(F.least(F.size("left"), F.size("right")) > 0)
    return _select_pairs_in_tiles(
        non_empty_tiles, group_cols, lambda scores: np.nonzero(scores > threshold)
    )


def _match_by_signature(
    names: DataFrame, group_cols: Sequence[str], threshold: int
) -> DataFrame:
    """Match names by joining on 64-bit hashes and ids. Collisions only add candidates, which are rejected later."""
    key = F.col("key")
    repartitioned = repartition_evenly(names, "name", *group_cols).withColumn(
        "key", token_key(F.col("name"))
    )
    signatures = materialize(
        repartitioned.withColumn("signatures", name_signatures(key, threshold)).select(
            *names.columns,
            F.monotonically_increasing_id().alias("id"),
            F.length(key).alias("length"),
            *(f"signatures.{name}" for name in ("letters", "tokens", "spare")),
            *(
                F.transform(
                    f"signatures.{role}", lambda text: F.xxhash64(*group_cols, text)
                ).alias(role)
                for role in SIGNATURE_ROLES
            ),
        )
    )
    joined = candidates = materialize(_generate_candidate_pairs(signatures, threshold))
    for side in ("left", "right"):
        join_keys = [f"{side}_id"]
        name_lookup = prefix_columns(
            signatures.select("id", "name", *group_cols), f"{side}_"
        )
        joined = lookup_join(
            joined,
            name_lookup,
            join_keys,
            candidates.columns,
            hot=find_hot_keys(candidates, join_keys),
        )
    for name in group_cols:
        joined = joined.filter(
            F.col(f"left_{name}") == F.col(f"right_{name}")
        ).withColumnRenamed(f"left_{name}", name)
    pairs = joined.selectExpr(*group_cols, "left_name as left", "right_name as right")
    return _verify(repartition_evenly(pairs, *pairs.columns), threshold)


def _generate_candidate_pairs(signatures: DataFrame, threshold: int) -> DataFrame:
    """Return the distinct ``(left_id, right_id)`` pairs that match on a signature and pass the bitmask filters."""
    probe_hashes = F.concat("needed", "unordered")
    index_hashes = F.when(
        F.size("shared") == 0, F.concat("offered", "unordered")
    ).otherwise(F.col("offered"))

    def explode_side(side: str, plain: Column, inverted: Column) -> DataFrame:
        """Explode one side's signatures. Each side inverts a different role, so probes match only index hashes."""
        signature = F.explode(
            F.concat("shared", plain, F.transform(inverted, F.bitwise_not))
        ).alias("signature")
        exploded = signatures.filter(f"is_{side}").select(
            signature, "id", "length", "letters", "tokens", "spare"
        )
        return prefix_columns(exploded, f"{side}_", ["signature"])

    def is_contained(side: str, other: str) -> Column:
        return F.expr(f"bit_count({side}_tokens & ~{other}_tokens) <= {side}_spare")

    joined = tiled_join(
        explode_side("left", probe_hashes, index_hashes),
        materialize(explode_side("right", index_hashes, probe_hashes)),
        ["signature"],
    )
    min_edit_distance = F.expr("bit_count(left_letters ^ right_letters)")
    within_edit_bound = 200 * min_edit_distance <= (199 - 2 * threshold) * (
        F.col("left_length") + F.col("right_length")
    )
    is_candidate = (
        within_edit_bound
        | is_contained("left", "right")
        | is_contained("right", "left")
    )
    return joined.filter(is_candidate).select("left_id", "right_id").distinct()


def _verify(candidates: DataFrame, threshold: int) -> DataFrame:
    keys = {
        "left_key": token_key(F.col("left")),
        "right_key": token_key(F.col("right")),
    }

    def filter_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = list(
                map(
                    key_score,
                    batch["left_key"].to_pylist(),
                    batch["right_key"].to_pylist(),
                )
            )
            scored = batch.drop_columns(["left_key", "right_key"]).append_column(
                "score", pa.array(scores, pa.int64())
            )
            yield scored.filter(pc.greater(scored["score"], threshold))

    schema = StructType([*candidates.schema, StructField("score", LongType())])
    return candidates.withColumns(keys).mapInArrow(filter_matches, schema)


def _build_name_tiles(
    left: DataFrame,
    left_col: str,
    right: DataFrame,
    right_col: str,
    group_cols: Sequence[str],
) -> DataFrame:
    item = F.struct("name", token_key(F.col("name")).alias("key")).alias("item")
    sides = [
        df.select(*group_cols, F.col(name).alias("name"))
        .dropna()
        .distinct()
        .select(*group_cols, item)
        for df, name in ((left, left_col), (right, right_col))
    ]
    return group_into_tiles(*sides, group_cols)


def _select_pairs_in_tiles(
    tiles: DataFrame, group_cols: Sequence[str], selector: PairSelector
) -> DataFrame:
    """Return ``(group_cols..., left, right, score)`` for the selected pairs in each tile of ``struct(name, key)``."""

    @F.arrow_udf("array<struct<left_at: int, right_at: int, score: bigint>>")
    def select_pairs(left_keys: pa.Array, right_keys: pa.Array) -> pa.Array:
        selected = []
        for scores in _score_tiles(left_keys, right_keys):
            indices = selector(scores)
            fields = *(idx.astype(np.int32) for idx in indices), scores[indices].astype(
                np.int64
            )
            selected.append(
                pa.StructArray.from_arrays(fields, ["left_at", "right_at", "score"])
            )
        return pa.ListArray.from_arrays(
            np.cumsum([0, *map(len, selected)]), pa.concat_arrays(selected)
        )

    pairs = tiles.select("*", F.inline(select_pairs("left.key", "right.key")))
    name_cols = [
        F.col(side)[F.col(f"{side}_at")]["name"].alias(side)
        for side in ("left", "right")
    ]
    return pairs.select(*group_cols, *name_cols, "score")


def _score_tiles(left_keys: pa.Array, right_keys: pa.Array) -> Iterator[np.ndarray]:
    return (
        score_matrix(left.as_py(), right.as_py())
        for left, right in zip(left_keys, right_keys)
    )
