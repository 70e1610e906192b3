"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
import re
from fractions import Fraction
from itertools import combinations
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import GroupedData

from siftwork import runtime
from siftwork.llm import jaccard, queries, queries_sql
from siftwork.llm.arrays import ranges
from siftwork.llm.jaccard import drop_near_duplicates, jaccard_join
from siftwork.llm.shingles import find_shared_tokens, shingle_sets, summarize_sets
from tests import brute_force
from tests.helpers import assert_same_rows, configured, run_sql
from tests.llm.corpus import documents, generate_text, add_conflicting_columns


def get_shingles(text: str | None, width: int) -> set[tuple]:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, min(len(words), 1)))
    }


def mutate_text(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for _ in range(num_edits):
        i = rng.randrange(len(words) + 1)
        words[i : i + rng.randint(0, 1)] = rng.choices(
            ["x", "y", str(rng.random())], k=rng.randint(0, 1)
        )
    return " ".join(words)


def generate_near_duplicate_texts(seed: int) -> list[str]:
    """Generate varied-length texts with variants above and below the threshold, a transitive chain and a shared passage."""
    rng, texts = random.Random(seed), []
    for num_words in [1, 2, 3, 4, 5, 6, 7, 8, 9, 12, 16, 20, 30, 45, 70, 120]:
        original = generate_text(rng, num_words)
        texts += [
            mutate_text(rng, original, rng.randint(0, 1 + num_words // 15))
            for _ in range(60 if num_words == 45 else 8)
        ]
    chain_words = generate_text(rng, 100).split()
    shared_passage = generate_text(rng, 30)
    texts += [" ".join(chain_words[i : i + 40]) for i in range(0, 60, 4)]
    texts += [
        f"{shared_passage} {generate_text(rng, rng.randint(2, 12))}" for _ in range(30)
    ]
    return rng.sample(texts, len(texts))


def assert_matches_brute_force(
    result: jaccard.NearDuplicates,
    texts: list[str],
    width: int = 5,
    threshold: float = 0.75,
) -> None:
    sets = [get_shingles(text, width) for text in texts]
    pairs = ((a, b) for a, b in combinations(range(len(sets)), 2) if sets[a] & sets[b])
    scores = {(a, b): len(sets[a] & sets[b]) / len(sets[a] | sets[b]) for a, b in pairs}
    groups = brute_force.find_connected_components(
        range(len(sets)), [pair for pair, score in scores.items() if score >= threshold]
    )
    assert_same_rows(
        result.groups.drop("class_id"),
        [(i, len(sets[i]), min(group)) for group in groups for i in group],
    )
    assert all(
        scores[a, b] == score >= threshold for a, b, score in result.links.collect()
    )


def test_hashed_shingles_preserve_intersection_sizes():
    rng = random.Random(1)
    texts = [
        None,
        "",
        " \n",
        *(
            "".join(rng.choices("aAbÉé\xa0  \t\x0b", k=rng.randint(1, 40)))
            for _ in range(150)
        ),
    ]
    hashed = [set(hashes) for hashes in shingle_sets(pa.array(texts), 3)]
    unhashed = [get_shingles(text, 3) for text in texts]
    assert [len(a & b) for a in hashed for b in hashed] == [
        len(a & b) for a in unhashed for b in unhashed
    ]


@pytest.mark.parametrize(
    ("width", "threshold", "subset_size", "boundary"),
    [
        (5, 0.75, 2, None),
        (5, 0.75, 2, 0),
        (5, 0.75, 2, 10**6),
        (2, 0.75, 2, 44),
        (1, 0.5, 3, 14),
    ],
    ids=["by cost", "all heavy", "all light", "boundary inside a group", "triples"],
)
def test_groups_match_brute_force_for_any_size_boundary(
    spark, width, threshold, subset_size, boundary
):
    texts = generate_near_duplicate_texts(width + subset_size)
    result = jaccard_join(
        documents(spark, enumerate(texts)), width, threshold, subset_size, boundary
    )
    assert_matches_brute_force(result, texts, width, threshold)


def test_oversized_blocks_do_not_drop_links(spark):
    texts = generate_near_duplicate_texts(0)
    with configured(
        spark, {runtime.IN_MEMORY_ROWS_CONF: 150 * jaccard.CHUNKS_PER_TASK}
    ):
        assert_matches_brute_force(
            jaccard_join(documents(spark, enumerate(texts))), texts
        )


def test_all_links_returns_similar_class_pairs_and_per_document_link_counts(spark):
    texts = [*generate_near_duplicate_texts(5), None, ""]
    sets = [get_shingles(text, 5) for text in texts]
    scores = [
        {i: len(a & b) / len(a | b) for i, b in enumerate(sets) if a & b} for a in sets
    ]
    matches = [
        [b for b, score in doc_scores.items() if score >= 0.75 and b != a]
        for a, doc_scores in enumerate(scores)
    ]
    class_ids = {sets.index(shingles) for shingles in sets}
    with configured(spark, {runtime.TILE_SIDE_CONF: 6, runtime.SMALL_BYTES_CONF: 0}):
        result = jaccard_join(
            documents(spark, [*enumerate(texts), (None, texts[0])]), all_links=True
        )
        assert_same_rows(
            result.links,
            [
                (a, b, scores[a][b])
                for a in class_ids
                for b in class_ids & {*matches[a]}
                if a < b
            ],
        )
        assert_same_rows(
            result.groups.select("doc_id", "n_links"),
            [*enumerate(map(len, matches)), (None, 0)],
        )


def test_cost_based_boundary_separates_small_common_token_sets_from_large_sets(spark):
    rng = random.Random(2)
    texts = [" ".join(rng.sample("abcdefghijklmnopqrstuvwx", 12)) for _ in range(9000)]
    docs = documents(spark, enumerate(texts + [" ".join(map(str, range(300)))] * 2))
    summary = summarize_sets(docs, 1)
    threshold = Fraction(3, 4)
    sets = find_shared_tokens(docs, summary, summary, 1, threshold)
    assert 12 < jaccard._CandidateFilters(threshold, 2).cheapest_boundary(sets) <= 300


def test_large_near_duplicate_group_avoids_quadratic_link_count(spark):
    rng = random.Random(3)
    original = generate_text(rng, 150)
    result = jaccard_join(
        documents(spark, ((i, mutate_text(rng, original, 1)) for i in range(3000)))
    )
    assert result.groups.select("component_id").distinct().collect() == [(0,)]
    assert result.links.count() < 10 * 3000


def test_unmatched_texts_do_not_add_token_count_partitions(spark):
    texts = [
        " ".join(f"{doc_id}-{word_index}" for word_index in range(200))
        for doc_id in range(300)
    ]
    docs = documents(spark, enumerate([*texts, f"{texts[0]} more"]))
    repartition_patch = mock.patch.object(
        type(docs),
        "repartitionById",
        autospec=True,
        side_effect=type(docs).repartitionById,
    )
    with configured(
        spark, {runtime.IN_MEMORY_ROWS_CONF: 2000}
    ), repartition_patch as repartition_spy:
        summary = summarize_sets(docs, 5)
        sets = find_shared_tokens(docs, summary, summary, 5, Fraction(3, 4))
    assert_same_rows(
        sets.selectExpr("doc_id", "size", "size(tokens)"),
        [(0, 196, 196), (300, 197, 196)],
    )
    assert repartition_spy.call_args.args[1] == spark.sparkContext.defaultParallelism


def test_prefilter_keeps_set_when_all_unshared_shingles_are_sampled(spark):
    words = [f"word{i}" for i in range(400)]
    words_by_hash = [
        word
        for _, word in sorted(
            zip(np.concatenate(shingle_sets(pa.array(words), 1)), words)
        )
    ]
    for num_unshared, expected in [(100, [(0,), (1,)]), (101, [])]:
        docs = documents(
            spark,
            enumerate(
                [" ".join(words_by_hash), " ".join(words_by_hash[num_unshared:])]
            ),
        )
        summary = summarize_sets(docs, 1)
        assert_same_rows(
            find_shared_tokens(docs, summary, summary, 1, Fraction(3, 4)).select(
                "doc_id"
            ),
            expected,
        )


def test_prefilter_does_not_emit_a_row_per_text_and_bucket(spark):
    texts = [
        " ".join(
            f"{doc_id // 2 if word_index < 30 else doc_id}-{word_index}"
            for word_index in range(200)
        )
        for doc_id in range(400)
    ]
    docs = documents(spark, enumerate([*texts, f"{texts[0]} more"]))
    outputs = []
    original_apply = GroupedData.applyInArrow

    def apply_spy(*args):
        outputs.append(original_apply(*args))
        return outputs[-1]

    with configured(spark, {runtime.IN_MEMORY_ROWS_CONF: 2000}), mock.patch.object(
        GroupedData, "applyInArrow", apply_spy
    ):
        summary = summarize_sets(docs, 5)
        sets = find_shared_tokens(docs, summary, summary, 5, Fraction(3, 4))
    assert_same_rows(sets.select("doc_id"), [(0,), (400,)])
    assert max(df.count() for df in outputs) < len(texts)


def test_prefilter_keeps_sets_with_only_hot_shingles(spark):
    docs = documents(
        spark, enumerate([generate_text(random.Random(6), 50)] * 6)
    ).coalesce(1)
    with configured(spark, {runtime.IN_MEMORY_ROWS_CONF: 2000}):
        summary = summarize_sets(docs, 5)
        sets = find_shared_tokens(docs, summary, summary, 5, Fraction(3, 4))
    assert_same_rows(
        sets.selectExpr("doc_id", "size(tokens)"), [(i, 46) for i in range(6)]
    )


def test_inverted_index_scores_near_duplicates_exactly_without_scanning_common_tokens():
    rng = random.Random(5)
    sets = [
        {*rng.sample(range(300), 270), *rng.sample(range(300, 3000), 10)}
        for _ in range(200)
    ]
    tokens = [np.array(sorted(token_set)) for token_set in sets]
    sizes = np.full(200, 280)
    index = jaccard._InvertedIndex(tokens, sizes, np.arange(1, 200))
    with mock.patch.object(jaccard, "ranges", side_effect=ranges) as ranges_spy:
        actual = dict(zip(*index.similar(tokens[0], 280, Fraction(3, 4))))
    scores = {i: len(sets[0] & sets[i]) / len(sets[0] | sets[i]) for i in range(1, 200)}
    assert actual and actual == {
        i: score for i, score in scores.items() if score >= 0.75
    }
    assert sum(len(ranges(*call.args)) for call in ranges_spy.call_args_list) < 200


def test_handles_edge_case_rows(spark):
    long_text = generate_text(random.Random(4), 100_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " "),
        (4, "A b"),
        (5, "a\tB"),
        (5, "a\tB"),
        (6, "z"),
        (6, "a b"),
        (None, "a b"),
    ]
    rows += [
        (7, "1 2 3 4 5 6 7"),
        (-8, "1 2 3 4 5 6 7 8"),
        (9, long_text),
        (2**62, f"{long_text} more"),
    ]
    docs = add_conflicting_columns(
        documents(spark, rows), "size", "tokens", "component_id", "count"
    )
    expected_groups = {
        1: 1,
        2: 2,
        3: 3,
        4: 4,
        5: 4,
        6: 4,
        None: None,
        7: -8,
        -8: -8,
        9: 9,
        2**62: 9,
    }
    assert_same_rows(
        jaccard_join(docs).groups.select("doc_id", "component_id"),
        expected_groups.items(),
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_same_rows(
        deduplicated.select("doc_id"),
        [(doc_id,) for doc_id in set(expected_groups.values())],
    )


@pytest.mark.parametrize("all_links", [False, True])
def test_empty_input_returns_no_groups(spark, all_links):
    assert (
        jaccard_join(documents(spark, []), all_links=all_links).groups.collect() == []
    )


def test_near_duplicate_groups_query_matches_sql(spark, sample_folder):
    actual = queries.near_duplicate_groups(spark, sample_folder)
    expected = run_sql(queries_sql.NEAR_DUPLICATE_GROUPS, sample_folder)
    assert actual.columns == expected.column_names
    assert_same_rows(actual, expected.to_pylist())
