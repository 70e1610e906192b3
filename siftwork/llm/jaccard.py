"""Exact near-duplicate grouping with a size-aware Jaccard similarity join (based on Deng, Tao and Li, SIGMOD 2018).

1. Identical sets are collapsed into one class. Token frequencies are used to prune sets that share too few tokens to
   match any other set.
2. Prefix filtering generates candidates, since similar sets overlap in their rarest tokens. A *light* (small) set
   enumerates fixed-size subsets of its prefix, which are highly selective. A *heavy* set has too many subsets and uses
   its tokens' posting lists instead. The size boundary between the two is chosen to minimise the estimated cost.
3. Posting lists with the same pivot set form a *block*. A task scans a block's posting lists to compute exact overlaps,
   skipping sets it has already connected. Candidate pairs are never materialised as rows, and a group of n near
   duplicates costs about n comparisons.
4. A block too large for one task is split into chunks. Sets left outside its largest component are then compared with
   all other sets in tiles, so no link is missed.

When all similar pairs are requested, every pair of chunks in a block is compared and no set is skipped.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from math import factorial, prod
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from siftwork.llm.arrays import ranges, run_bounds, iter_runs
from siftwork.llm.shingles import find_shared_tokens, summarize_sets, token_frequency
from siftwork.operators.components import connected_components
from siftwork.operators.skew import find_hot_keys, lookup_join
from siftwork.runtime import (
    max_in_memory_rows,
    materialize,
    task_count_for_work,
    tile_side,
)

# Cost model: the posting list entries that can be scanned for the cost of shuffling one signature, the maximum posting
# list length per task, and the set size above which subset enumeration is never cheaper.
ENTRIES_PER_SIGNATURE = 1000
MAX_POSTING_LIST_LENGTH = 5000
MAX_BOUNDARY = 4096
# Work can grow quadratically with chunk size, so a chunk is limited to a task's capacity divided by this factor.
CHUNKS_PER_TASK = 8
# A token found in at least one in this many of a tile's sets is cheaper as a bitmap than as a posting list.
DENSE_LIST_DIVISOR = 32

_LINKS_SCHEMA = pa.schema({"a": pa.int64(), "b": pa.int64(), "jaccard": pa.float64()})


class NearDuplicates(NamedTuple):
    """Result of ``jaccard_join``.

    ``groups`` has columns ``(doc_id, n_shingles, component_id, class_id)``, where a class contains identical sets.
    ``links`` has ``(a, b, jaccard)`` edges between classes: either enough verified pairs to connect every group, or
    all similar pairs.
    """

    groups: DataFrame
    links: DataFrame


def jaccard_join(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.75,
    subset_size: int = 2,
    boundary: int | None = None,
    all_links: bool = False,
) -> NearDuplicates:
    """Group ``(doc_id, text)`` rows by the Jaccard similarity of their ``width``-word shingle sets.

    Documents are linked if their similarity is at least ``threshold``, and each group is identified by its smallest id.
    Sets with fewer than ``boundary`` shingles are light. The boundary is chosen by estimated cost unless given, and
    never affects the groups.

    With ``all_links``, every similar pair of classes is returned, and the groups gain ``n_links``: the number of other
    documents similar to each one, including exact duplicates. Exact duplicates are never paired, but n mutually similar
    texts take O(n^2) work.

    Null texts and texts without words are never linked. Rows are deduplicated by id, keeping the smallest text. Rows
    with a null id are returned without a group. Other columns are ignored. Texts are compared in full, regardless of
    length. Empty input produces an empty result.
    """
    if width < 1 or subset_size < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "The join needs a positive width and subset size, and a threshold above 0 and up to 1."
        )
    filters = _CandidateFilters(
        Fraction(threshold).limit_denominator(10**6), subset_size
    )
    docs = _deduplicate_by_doc_id(docs.select(F.col("doc_id").cast("long"), "text"))
    summary = summarize_sets(docs, width, filters.threshold)
    is_linkable = F.col("doc_id").isNotNull() & (F.col("size") > 0)
    classes = summary.where(is_linkable).groupBy("fingerprint", "size")
    classes = materialize(
        classes.agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
    )
    sets = find_shared_tokens(docs, summary, classes, width, filters.threshold)
    signatures = filters.signatures(
        sets, filters.cheapest_boundary(sets) if boundary is None else boundary
    )
    links, components = (_link_all_pairs if all_links else _link_within_blocks)(
        filters.blocks(signatures), sets, filters.threshold
    )

    dupes = materialize(
        classes.where("copies > 1").selectExpr("fingerprint", "doc_id as node")
    )
    members = summary.select(
        "doc_id", "size", F.when(is_linkable, F.col("fingerprint")).alias("fingerprint")
    )
    members = lookup_join(members, dupes, ["fingerprint"], ["doc_id"]).withColumn(
        "node", F.coalesce("node", "doc_id")
    )
    groups = lookup_join(members, components, ["node"], ["doc_id"]).selectExpr(
        "doc_id",
        "size as n_shingles",
        "coalesce(component, node) as component_id",
        "node as class_id",
    )
    if all_links:
        groups = lookup_join(
            groups, _count_links(classes, links), ["class_id"], ["doc_id"]
        ).fillna(0, ["n_links"])
    return NearDuplicates(groups, links)


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.75
) -> DataFrame:
    """Keep one full row for the smallest id in each ``jaccard_join`` group, plus all rows with a null id."""
    groups = jaccard_join(docs, width, threshold).groups
    duplicate_ids = materialize(groups.where("doc_id != component_id").select("doc_id"))
    unique_docs = _deduplicate_by_doc_id(
        docs.select("doc_id", "text", F.struct("*").alias("row"))
    ).drop("text")
    return lookup_join(
        unique_docs, duplicate_ids, ["doc_id"], ["doc_id"], "left_anti"
    ).select("row.*")


@dataclass(frozen=True)
class _CandidateFilters:
    """Lossless candidate filters on ``(doc_id, size, tokens)``. A set's unshared shingles sort before its tokens."""

    threshold: Fraction
    subset_size: int

    @property
    def least_overlap(self) -> Column:
        numerator, denominator = self.threshold.as_integer_ratio()
        return F.expr(f"(size * {numerator} + {denominator - 1}) div {denominator}")

    def prefix(self, num_shared: int) -> Column:
        """Return the prefix that must contain the first ``num_shared`` tokens a set shares with any similar set."""
        return F.slice(
            "tokens",
            1,
            (F.size("tokens") - self.least_overlap + num_shared).cast("int"),
        )

    def cheapest_boundary(self, sets: DataFrame) -> int:
        """Return the lowest-cost size boundary. Smaller sets enumerate subsets, and the rest use posting lists."""
        prefix_length = F.size(self.prefix(self.subset_size)).cast("double")
        num_subsets = prod(
            prefix_length - i for i in range(self.subset_size)
        ) / factorial(self.subset_size)
        num_entries = F.aggregate(
            self.prefix(1),
            F.lit(0.0),
            lambda acc, token: acc
            + F.least(token_frequency(token), F.lit(MAX_POSTING_LIST_LENGTH)),
        )
        cost_aggs = (
            F.sum(num_subsets),
            F.sum(F.size(self.prefix(1))),
            F.sum(num_entries / ENTRIES_PER_SIGNATURE),
        )
        costs = np.zeros((MAX_BOUNDARY + 1, 3))
        for size, *size_costs in (
            sets.where(F.col("size") < MAX_BOUNDARY)
            .groupBy("size")
            .agg(*cost_aggs)
            .collect()
        ):
            costs[size + 1] = size_costs
        enumeration_cost, index_cost, scan_cost = np.cumsum(costs, axis=0).T
        min_indexed_size = np.ceil(
            np.arange(len(costs)) * float(self.threshold)
        ).astype(int)
        return int(
            np.argmin(enumeration_cost - index_cost[min_indexed_size] - scan_cost)
        )

    def signatures(self, sets: DataFrame, boundary: int) -> DataFrame:
        """Return subset signatures for light sets, and single-token ones for other sets and their possible matches."""
        numerator, denominator = self.threshold.as_integer_ratio()
        is_light = (F.col("size") < boundary) & (self.least_overlap >= self.subset_size)
        may_match_heavy = F.col("size") * denominator >= boundary * numerator
        may_match_tiny = (
            self.least_overlap <= (self.subset_size - 1) * denominator // numerator
        )
        token_signatures = self._subsets(
            sets.where(may_match_heavy | may_match_tiny), 1
        )
        return token_signatures.union(
            self._subsets(sets.where(is_light), self.subset_size)
        )

    def blocks(self, signatures: DataFrame) -> DataFrame:
        """Return materialised ``(block, doc_id, weight)`` rows in which every similar pair shares a block."""
        pivot = F.min(F.struct(F.col("size") - F.col("weight"), "doc_id")).doc_id
        aggs = (
            pivot.alias("block"),
            F.min("position").alias("earliest"),
            F.count("*").alias("sets"),
        )
        list_stats = materialize(
            signatures.groupBy("signature").agg(*aggs).where("sets > 1")
        )
        hot_keys = find_hot_keys(list_stats, ["signature"], F.col("sets"))
        postings = lookup_join(
            signatures,
            list_stats.drop("sets"),
            ["signature"],
            ["doc_id"],
            "inner",
            hot=hot_keys,
        )
        # Positional filter: tokens before the first shared token count towards the union but not the intersection.
        numerator, denominator = self.threshold.as_integer_ratio()
        may_match = (F.col("size") - F.col("position")) * denominator >= (
            F.col("size") + F.col("earliest")
        ) * numerator
        return materialize(
            postings.where(may_match).select("block", "doc_id", "weight").distinct()
        )

    def _subsets(self, sets: DataFrame, size: int) -> DataFrame:
        base_cols = ["doc_id", "size", "weight", "prefix"]
        df = sets.withColumns({"weight": F.size("tokens"), "prefix": self.prefix(size)})
        df = df.select(*base_cols, F.posexplode("prefix").alias("last", "signature"))
        df = df.withColumn("position", F.col("size") - F.col("weight") + F.col("last"))
        for _ in range(size - 1):
            extended = df.select(
                "*", F.posexplode("prefix").alias("next", "token")
            ).where("next > last")
            df = extended.selectExpr(
                *base_cols,
                "position",
                "next as last",
                "xxhash64(signature, token) as signature",
            )
        return df.select("signature", "doc_id", "size", "weight", "position")


def _link_within_blocks(
    members: DataFrame, sets: DataFrame, threshold: Fraction
) -> tuple[DataFrame, DataFrame]:
    """Return the spanning links within each block and the resulting ``(node, component)`` assignments."""
    spark = members.sparkSession
    chunk_size = -(-max_in_memory_rows(spark) // CHUNKS_PER_TASK)
    sizes = members.groupBy("block").agg(
        F.sum("weight").alias("total"), F.count("*").alias("sets")
    )
    blocks = materialize(sizes.where("sets > 1").select("block", "total"))
    total_weight, max_weight = (
        value or 0 for value in blocks.agg(F.sum("total"), F.max("total")).first()
    )
    members = lookup_join(members, blocks, ["block"], ["doc_id"], "inner")

    # Hash-partition a large block twice with different salts, so a large group is connected across chunks.
    num_chunks = F.ceil(F.col("total") / chunk_size)
    chunk_ids = [
        F.pmod(F.xxhash64("doc_id", F.lit(salt)), num_chunks) + salt * num_chunks
        for salt in range(2)
    ]
    tile = F.explode(
        F.when(num_chunks > 1, F.array(*chunk_ids)).otherwise(F.array(chunk_ids[0]))
    )
    chunked = members.select(
        "block", tile.alias("tile"), "doc_id", F.col("doc_id").alias("component")
    )
    bundle = F.pmod(
        F.xxhash64("block", "tile"),
        F.lit(4 * task_count_for_work(spark, total_weight, max_in_memory_rows(spark))),
    )
    links = _link_tiles(
        chunked.withColumn("bundle", bundle), sets, threshold, _find_spanning_links
    )
    components = _compute_components(links)
    if max_weight > chunk_size:
        tiles = _build_remaining_tiles(
            members.where(num_chunks > 1), components, chunk_size
        )
        new_links = _link_tiles(
            tiles.withColumn("bundle", F.xxhash64("block", "tile")),
            sets,
            threshold,
            _find_spanning_links,
        )
        if not new_links.isEmpty():
            links = links.union(new_links)
            components = _compute_components(links)
    return links.distinct(), components


def _link_all_pairs(
    members: DataFrame, sets: DataFrame, threshold: Fraction
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs and ``(node, component)`` assignments, using tiles with bounded token and set counts."""
    spark = members.sparkSession
    load = F.greatest(
        F.sum("weight") * CHUNKS_PER_TASK / max_in_memory_rows(spark),
        F.count("*") / tile_side(spark),
    )
    work = F.sum("weight") + F.count("*") * F.count("*")
    sizes = members.groupBy("block").agg(
        F.ceil(load).alias("chunks"), work.alias("work"), F.count("*").alias("sets")
    )
    blocks = materialize(sizes.where("sets > 1"))
    unsplit_work = (
        blocks.where("chunks = 1").agg(F.zeroifnull(F.sum("work"))).first()[0]
    )
    members = lookup_join(
        members, blocks.select("block", "chunks"), ["block"], ["doc_id"], "inner"
    )

    num_chunks = F.col("chunks")
    chunk_id = F.pmod(F.xxhash64("doc_id"), "chunks")
    replicated = members.withColumn(
        "other", F.explode(F.sequence(F.lit(0), num_chunks - 1))
    )
    replicated = replicated.withColumn(
        "tile", F.least(chunk_id, "other") * num_chunks + F.greatest(chunk_id, "other")
    )
    # Only sets with different labels are compared: all pairs in a diagonal tile, otherwise only cross-chunk pairs.
    label = F.when(chunk_id == F.col("other"), F.col("doc_id")).otherwise(chunk_id)
    bucket = F.pmod(
        F.xxhash64("block"),
        F.lit(4 * task_count_for_work(spark, unsplit_work, max_in_memory_rows(spark))),
    )
    bundle = F.when(num_chunks > 1, F.xxhash64("block", "tile")).otherwise(bucket)
    tiles = replicated.select(
        "block", "tile", "doc_id", label.alias("component"), bundle.alias("bundle")
    )
    links = materialize(
        _link_tiles(tiles, sets, threshold, _find_similar_pairs).distinct()
    )
    return links, _compute_components(links)


def _count_links(classes: DataFrame, links: DataFrame) -> DataFrame:
    """Return materialised ``(class_id, n_links)``, counting exact duplicates plus all members of linked classes."""
    edges = links.selectExpr("stack(2, a, b, b, a) as (class_id, doc_id)")
    matches = lookup_join(
        edges, classes.select("doc_id", "copies"), ["doc_id"], ["class_id"], "inner"
    )
    counts = matches.select("class_id", "copies").union(
        classes.where("copies > 1").selectExpr("doc_id", "copies - 1")
    )
    return materialize(counts.groupBy("class_id").agg(F.sum("copies").alias("n_links")))


def _build_remaining_tiles(
    members: DataFrame, components: DataFrame, chunk_size: int
) -> DataFrame:
    """Build the cross-chunk tiles that compare sets outside a block's largest component with the block's other sets."""
    labelled = members.join(
        components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    labelled = materialize(
        labelled.withColumn("component", F.coalesce("component", "doc_id"))
    )
    groups = labelled.groupBy("block", "component").agg(F.sum("weight").alias("weight"))
    main_components = materialize(
        groups.groupBy("block").agg(
            F.max(F.struct("weight", "component")).alias("main")
        )
    )
    unresolved = lookup_join(
        labelled, main_components, ["block"], ["doc_id"], "inner"
    ).where("main.weight < total")
    minor_chunks, main_chunks = (
        F.ceil(F.expr(expr) / chunk_size)
        for expr in ("total - main.weight", "main.weight")
    )
    num_chunks = minor_chunks + main_chunks
    is_minor = F.expr("component != main.component")
    id_hash = F.xxhash64("doc_id")
    chunk_id = F.when(is_minor, F.pmod(id_hash, minor_chunks)).otherwise(
        minor_chunks + F.pmod(id_hash, main_chunks)
    )
    other_chunk_ids = F.sequence(
        F.lit(0), F.when(is_minor, num_chunks).otherwise(minor_chunks) - 1
    )
    replicated = unresolved.withColumn("other", F.explode(other_chunk_ids))
    tile = F.least(chunk_id, "other") * num_chunks + F.greatest(chunk_id, "other")
    return replicated.where(chunk_id != F.col("other")).select(
        "block", tile.alias("tile"), "doc_id", "component"
    )


def _link_tiles(
    tiles: DataFrame, sets: DataFrame, threshold: Fraction, find_links: Callable
) -> DataFrame:
    def link_bundle(bundle: pa.Table) -> pa.Table:
        bundle = bundle.sort_by(
            [(name, "ascending") for name in ("block", "tile", "doc_id")]
        )
        ids, labels, sizes = (
            bundle[name].to_numpy() for name in ("doc_id", "component", "size")
        )
        token_lists = bundle["tokens"].combine_chunks()
        tokens = np.split(
            token_lists.values.to_numpy(), token_lists.offsets.to_numpy()[1:-1]
        )
        links = [
            dict(zip(_LINKS_SCHEMA.names, (*sorted(ids[tile][[a, b]]), similarity)))
            for tile in iter_runs(bundle["block"].to_numpy(), bundle["tile"].to_numpy())
            for a, b, similarity in find_links(
                tokens[tile], sizes[tile], labels[tile], threshold
            )
        ]
        return pa.Table.from_pylist(links, _LINKS_SCHEMA)

    return materialize(
        tiles.join(sets, "doc_id")
        .groupBy("bundle")
        .applyInArrow(link_bundle, from_arrow_schema(_LINKS_SCHEMA))
    )


class _InvertedIndex:
    """An inverted index from each token to the ``members`` of a tile that contain it.

    Among near duplicates, most posting lists contain almost every set, so long lists are stored as bitmaps with 64
    tokens per word.
    """

    def __init__(self, sets: list[np.ndarray], sizes: np.ndarray, members: np.ndarray):
        tokens = np.concatenate([sets[i] for i in members])
        order = np.argsort(tokens)
        self._bounds = run_bounds(tokens[order])
        self.members, self._sizes, self._tokens = (
            members,
            sizes[members],
            tokens[order[self._bounds[:-1]]],
        )
        self._owners = np.repeat(
            np.arange(len(members)), [len(sets[i]) for i in members]
        )[order]
        lengths = np.diff(self._bounds)
        self._dense = lengths * DENSE_LIST_DIVISOR >= len(members)
        self._bit = np.cumsum(self._dense) - 1
        bitmap = np.zeros(
            (len(members), (np.count_nonzero(self._dense) // 64 + 1) * 64), bool
        )
        is_dense_entry = np.repeat(self._dense, lengths)
        bitmap[
            self._owners[is_dense_entry], np.repeat(self._bit, lengths)[is_dense_entry]
        ] = True
        self._words = np.packbits(bitmap, axis=1).view(np.uint64).T.copy()

    def similar(
        self, tokens: np.ndarray, size: int, threshold: Fraction
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the members whose Jaccard similarity to the given set is at least ``threshold``, and their scores."""
        indices = self._tokens.searchsorted(tokens)
        indices = indices[self._tokens.take(indices, mode="clip") == tokens]
        is_dense = self._dense[indices]
        bits = np.zeros(64 * len(self._words), bool)
        bits[self._bit[indices[is_dense]]] = True
        overlap = np.bitwise_count(
            self._words & np.packbits(bits).view(np.uint64)[:, None]
        ).sum(axis=0, dtype=np.int64)
        if len(sparse_indices := indices[~is_dense]):
            entries = ranges(
                self._bounds[sparse_indices], self._bounds[sparse_indices + 1]
            )
            overlap += np.bincount(self._owners[entries], minlength=len(self.members))
        union = size + self._sizes - overlap
        hits = np.flatnonzero(
            overlap * threshold.denominator >= union * threshold.numerator
        )
        return self.members[hits], overlap[hits] / union[hits]


def _find_similar_pairs(
    sets: list[np.ndarray], sizes: np.ndarray, labels: np.ndarray, threshold: Fraction
) -> Iterator[tuple[int, int, float]]:
    """Yield each similar pair of sets with different labels exactly once."""
    if labels.min() < labels.max():
        index = _InvertedIndex(sets, sizes, np.flatnonzero(labels > labels.min()))
        for probe in np.flatnonzero(labels < labels.max()):
            matches, scores = index.similar(sets[probe], sizes[probe], threshold)
            higher_label = labels[matches] > labels[probe]
            yield from (
                (probe, match, score)
                for match, score in zip(matches[higher_label], scores[higher_label])
            )


def _find_spanning_links(
    sets: list[np.ndarray], sizes: np.ndarray, labels: np.ndarray, threshold: Fraction
) -> Iterator[tuple[int, int, float]]:
    """Yield spanning forest edges by probing an index of unvisited sets. Sets sharing a label are visited together."""
    pending = defaultdict(list)
    for i, label in enumerate(labels.tolist()):
        pending[label].append(i)
    # Start from the largest group last, so none of its sets need probing if no other group links to it.
    pending = dict(sorted(pending.items(), key=lambda group: -len(group[1])))
    unvisited = np.ones(len(sets), bool)
    frontier = []
    index = None

    def visit(members: list[int]) -> None:
        unvisited[members] = False
        frontier.extend(members)

    while len(pending) > (0 if frontier else 1):
        if not frontier:
            visit(pending.popitem()[1])
        if index is None or 2 * np.count_nonzero(unvisited) < len(index.members):
            index = _InvertedIndex(sets, sizes, np.flatnonzero(unvisited))
        probe = frontier.pop()
        matches, scores = index.similar(sets[probe], sizes[probe], threshold)
        for hit in np.flatnonzero(unvisited[matches]):
            if unvisited[matches[hit]]:
                visit(pending.pop(labels[matches[hit]]))
                yield probe, matches[hit], scores[hit]


def _compute_components(links: DataFrame) -> DataFrame:
    return materialize(
        connected_components(links, "a", "b").select("node", "component")
    )


def _deduplicate_by_doc_id(df: DataFrame) -> DataFrame:
    """Keep the row with the smallest text for each ``doc_id``. Only ids are shuffled unless there are duplicates."""
    duplicate_ids = (
        df.where("doc_id is not null")
        .groupBy("doc_id")
        .count()
        .where("count > 1")
        .select("doc_id")
    )
    if duplicate_ids.isEmpty():
        return df
    duplicate_ids = materialize(duplicate_ids)
    smallest = F.min_by(F.struct("*"), F.struct(F.isnull("text"), "text")).alias(
        "smallest"
    )
    deduplicated = (
        df.join(duplicate_ids, "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(smallest)
        .select("smallest.*")
    )
    return df.join(duplicate_ids, "doc_id", "left_anti").union(deduplicated)
