"""Tests for name matching. All names are synthetic."""

import math
import random
import string
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from siftwork.functions.signatures import NameSigner
from siftwork.functions.similarity import key_score, score_matrix, token_key
from siftwork.operators import fuzzy
from siftwork.operators.fuzzy import fuzzy_join
from siftwork.queries import names
from siftwork.sources.tables import COMMITTEE_SEATS, PEOPLE_ROWS
from tests import brute_force
from tests.awkward_tables import NAMES
from tests.brute_force import group_names_by_site, score
from tests.helpers import (
    assert_same_records,
    assert_same_rows,
    write_table_rows,
    read_table_rows,
)


def key(name: str) -> str:
    return " ".join(sorted(brute_force.tokens(name)))


def generate_similar_name_pair(rng: random.Random) -> tuple[str, str]:
    """Return token keys for a random name and a copy with random character, space and whole-word edits."""
    alphabet = rng.choice(["ab", "abcdefghijklmnopqrstuvwxyz", "aeiя7"])
    max_length = rng.choice([1, 2, 4, 9, 25])
    words = [
        "".join(rng.choices(alphabet, k=rng.randint(1, max_length)))
        for _ in range(rng.choice([1, 2, 3, 4, 5, 6, 14]))
    ]
    noisy_words = [word for word in words if rng.random() > 0.1] + ["extra", "x"][
        : rng.choice([0, 0, 0, 1, 2])
    ]
    noisy_chars = list(" ".join(noisy_words))
    for _ in range(rng.randint(0, 1 + len(noisy_chars) // 6)):
        index = rng.randint(0, len(noisy_chars))
        noisy_chars[index : index + rng.randint(0, 1)] = rng.choice(
            ["", " ", rng.choice(alphabet)]
        )
    return key(" ".join(words)), key("".join(noisy_chars))


@pytest.fixture
def people(folder):
    return read_table_rows(PEOPLE_ROWS, folder)


@pytest.fixture
def seats(folder):
    return read_table_rows(COMMITTEE_SEATS, folder)


@pytest.fixture
def ranked_names(people, seats) -> dict[tuple[str, str], list[tuple[str, int]]]:
    """Map each (site, roster name) to the site's listed names and their scores, by descending score."""
    names_by_site = group_names_by_site(
        [row for row in people if row["research_area"] is not None], "name"
    )
    return {
        (site, member): sorted(
            ((name, score(name, member)) for name in names_by_site[site]),
            key=lambda e: (-e[1], e[0]),
        )
        for site, members in group_names_by_site(seats, "committee_member").items()
        for member in members
    }


@pytest.fixture
def all_matches(people, seats) -> set[tuple[str, str, int]]:
    left = sorted({row["name"] for row in people} - {None})
    right = sorted({row["committee_member"] for row in seats} - {None})
    candidate_pairs = np.argwhere(
        score_matrix(list(map(key, left)), list(map(key, right))) > 80
    )
    scored_pairs = (
        (left[a], right[b], score(left[a], right[b])) for a, b in candidate_pairs
    )
    return {match for match in scored_pairs if match[2] > 90}


@pytest.mark.parametrize(
    ("left", "right", "expected"),
    [
        ("Ada Quill", "QUILL, Ada", 100),
        ("Ada Quill", "Ada M. Quill", 100),
        ("Jon Marlowe", "John Marlowe", 96),
        ("Katharine Johnsson", "Katharin Johnson", 94),
        ("Sara Lindt", "Sana Lindt", 90),
        ("Matt Vole", "Matthew Vole", 86),
        ("Ada Quill", "--", 0),
        ("abcdefgh", "aijklmno", 12),
        ("abcdefgh", "abcklmno", 38),
    ],
)
def test_known_scores(left, right, expected):
    assert key_score(key(left), key(right)) == expected


@settings(deadline=None, database=None)
@given(
    *[
        st.lists(
            st.text("ab я", max_size=14) | st.text("abc ", min_size=60, max_size=90),
            min_size=1,
            max_size=4,
        )
    ]
    * 2
)
def test_scores_match_reference_implementation(left, right):
    expected = [[score(a, b) for b in right] for a in left]
    assert [[key_score(key(a), key(b)) for b in right] for a in left] == expected
    assert (
        score_matrix(list(map(key, left)), list(map(key, right))).tolist() == expected
    )


def test_score_matrix_is_exact_with_common_tokens():
    rng = random.Random(2)
    words = [
        "ada",
        "ada",
        "ada",
        "quill",
        "quil",
        "m",
        "van",
        "marlowe",
        "marlow",
        "x" * 70,
    ]
    left, right = (
        [key(" ".join(rng.choices(words, k=rng.randint(0, 4)))) for _ in range(60)]
        for _ in range(2)
    )
    assert score_matrix(left, right).tolist() == [
        [key_score(a, b) for b in right] for a in left
    ]


@pytest.mark.parametrize("threshold", [80, 90])
def test_fuzzy_join_finds_all_noisy_pairs_above_threshold(spark, threshold):
    rng = random.Random(4)
    pairs = [generate_similar_name_pair(rng) for _ in range(300)]
    df = spark.createDataFrame(pairs, "a string, b string")
    expected = {
        (a, b, similarity)
        for a, _ in pairs
        for _, b in pairs
        if (similarity := key_score(a, b)) > threshold
    }
    assert_same_rows(fuzzy_join(df, "a", df, "b", threshold=threshold), expected)


def test_token_keys(spark):
    texts = [name for name in NAMES if name is not None] + [
        "ΟΔΟΣ İz",
        "a_b a-B ²x Ⅳ",
        "\U00010400 ｚ",
    ]
    keys_df = spark.createDataFrame([(text,) for text in texts], "name string").select(
        "name", token_key(F.col("name"))
    )
    assert_same_rows(keys_df, [(text, key(text)) for text in texts])


@pytest.mark.parametrize("threshold", [80, 85, 90, 95, 99])
def test_matching_names_always_share_a_signature(threshold):
    rng = random.Random(threshold)
    signer = NameSigner(threshold)
    match_count = 0
    for left, right in (generate_similar_name_pair(rng) for _ in range(8000)):
        if key_score(left, right) > threshold:
            match_count += 1
            a, b = signer.sign(left), signer.sign(right)
            signature_pairs = (
                (a.shared, b.shared),
                (a.needed, b.offered),
                (a.offered, b.needed),
            )
            signature_pairs += (
                () if a.shared and b.shared else ((a.unordered, b.unordered),)
            )
            assert any(
                set(left_sigs) & set(right_sigs)
                for left_sigs, right_sigs in signature_pairs
            ), (left, right)
    assert match_count > 1000


def test_fuzzy_join_rejects_threshold_too_low_for_signatures(spark):
    df = spark.createDataFrame([("Ada", "Ada")], "a string, b string")
    with pytest.raises(ValueError, match="threshold"):
        fuzzy_join(df, "a", df, "b", threshold=50)


def test_fuzzy_join_returns_all_matches(spark, folder, all_matches):
    assert_same_rows(names.fuzzy_name_join(spark, folder), all_matches)


def test_approx_fuzzy_join_has_high_recall_and_no_false_positives(
    spark, folder, all_matches
):
    match_counts = Counter(
        map(tuple, names.fuzzy_name_join_approx(spark, folder).collect())
    )
    false_negatives = all_matches - set(match_counts)
    assert set(match_counts) <= all_matches and set(match_counts.values()) == {1}
    assert len(false_negatives) <= math.ceil(0.05 * len(all_matches))
    assert all(key(left) != key(right) for left, right, _ in false_negatives)


@pytest.mark.parametrize("words", [2, 5, 12])
def test_approx_fuzzy_join_matches_names_with_typo_in_every_word(
    spark, tmp_path, words
):
    rng = random.Random(words)
    name_tokens = [
        [
            first + "".join(rng.choices("abcdefgh", k=11))
            for first in "ijklmnopqrst"[:words]
        ]
        for _ in range(60)
    ]
    pairs = [
        (" ".join(tokens), " ".join(f"{word[:6]}z{word[7:]}" for word in tokens))
        for tokens in name_tokens
    ]
    write_table_rows(
        PEOPLE_ROWS,
        [{"name": name} for name, _ in pairs],
        PEOPLE_ROWS.location(tmp_path),
    )
    write_table_rows(
        COMMITTEE_SEATS,
        [{"committee_member": misspelled} for _, misspelled in pairs],
        COMMITTEE_SEATS.location(tmp_path),
    )
    assert_same_rows(
        names.fuzzy_name_join_approx(spark, str(tmp_path)).drop("score"), pairs
    )


def test_blocking_prunes_most_pairs_of_unrelated_long_names(spark, monkeypatch):
    rng = random.Random(6)
    pair_counts = []
    original_verify = fuzzy._verify
    tokens = [
        "".join(rng.choices(string.ascii_lowercase + "aeio" * 3, k=rng.randint(3, 9)))
        for _ in range(150)
    ]
    rows = [[" ".join(rng.sample(tokens, 5)) for _ in "ab"] for _ in range(500)]
    monkeypatch.setattr(
        fuzzy,
        "_verify",
        lambda pairs_df, threshold: pair_counts.append(pairs_df.count())
        or original_verify(pairs_df, threshold),
    )
    df = spark.createDataFrame(rows, "a string, b string")
    fuzzy_join(df, "a", df, "b")
    assert pair_counts[0] < 0.002 * len(rows) ** 2


def test_score_histogram(spark, folder, people, seats):
    listed = group_names_by_site(people, "name")
    members = group_names_by_site(seats, "committee_member")
    counts = Counter(
        score(name, member)
        for site in listed
        for name in listed[site]
        for member in members[site]
    )
    expected = [
        (value, counts[value], sum(n for other, n in counts.items() if other > value))
        for value in counts
    ]
    assert_same_rows(names.candidate_score_histogram(spark, folder), expected)


def test_linked_records(spark, folder, people, seats):
    triples = {(row["site"], row["name"], row["research_area"]) for row in people}
    listings = [
        dict(zip(("site", "name", "research_area"), triple))
        for triple in triples
        if None not in triple
    ]
    seats_with_titles = [
        (
            {**seat, "committee_title": "Executive Committee"}
            if seat["committee_title"] == ""
            else seat
        )
        for seat in seats
    ]
    assert_same_records(
        names.link_records(spark, folder), brute_force.link(listings, seats_with_titles)
    )


def test_suggestions_for_unmatched_members(spark, folder, ranked_names):
    expected = [
        (*member, rank, *candidate)
        for member, candidates in ranked_names.items()
        for rank, candidate in enumerate(candidates[:3], start=1)
        if candidates[0][1] <= 90
    ]
    assert_same_rows(names.unmatched_member_suggestions(spark, folder), expected)


def test_ambiguous_matches(spark, folder, seats, ranked_names):
    seat_counts = Counter((seat["site"], seat["committee_member"]) for seat in seats)
    expected = []
    for member, candidates in ranked_names.items():
        matches = [candidate for candidate in candidates if candidate[1] > 90]
        expected += [
            (
                *member,
                *match,
                len(matches),
                seat_counts[member],
                match[1] == matches[0][1],
            )
            for match in matches
            if len(matches) > 1
        ]
    assert_same_rows(names.ambiguous_matches(spark, folder), expected)


def test_name_clusters(spark, folder, people, seats):
    rows = people + [
        {"site": seat["site"], "name": seat["committee_member"]} for seat in seats
    ]
    mention_counts = Counter((row["site"], row["name"]) for row in rows)
    expected = []
    for site, spellings in group_names_by_site(rows, "name").items():
        keys = {name: key(name) for name in spellings}
        edges = [
            (a, b)
            for a, b in combinations(spellings, 2)
            if key_score(keys[a], keys[b]) > 90
        ]
        for cluster in brute_force.find_connected_components(spellings, edges):
            _, canonical = min((-mention_counts[site, name], name) for name in cluster)
            expected += [
                (site, name, mention_counts[site, name], canonical, len(cluster))
                for name in cluster
            ]
    assert_same_rows(names.name_clusters(spark, folder), expected)
