"""Tests for the generic DataFrame operators on small hand-built inputs."""

import random
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from siftwork.functions.search import normalize_query, parse_timestamp
from siftwork.functions.text import sentinels_to_null, trim_space
from siftwork.operators import columns, dedupe, joins, ordering, skew
from siftwork.operators.languages import finalize_language
from siftwork.operators.skew import group_into_tiles, lookup_join, tiled_join
from siftwork.runtime import is_small, materialize
from tests.helpers import assert_same_rows


@pytest.fixture(params=["usual", "tiny"])
def any_sizing(request):
    if request.param == "tiny":
        request.getfixturevalue("tiny_tasks")


@pytest.fixture
def shuffles_as_planned(spark):
    """Disable automatic broadcast joins and AQE partition coalescing so tests can inspect shuffle partitioning."""
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "16",
    }
    original_settings = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key, value in original_settings.items():
        spark.conf.set(key, value)


def apply(spark, column_fn, texts):
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return [row[0] for row in df.select(column_fn(F.col("text"))).collect()]


def get_max_partition_fraction(df) -> float:
    sizes = [
        row["count"]
        for row in df.select(F.spark_partition_id().alias("at"))
        .groupBy("at")
        .count()
        .collect()
    ]
    return max(sizes) / sum(sizes)


def test_text_functions(spark):
    queries = ["q=%22Maps%22+topic%3Agis%3a&per_page=9&page=2&s=1", None]
    assert apply(spark, normalize_query, queries) == [
        "q=Maps+topic:gis%3a&per_page=9",
        None,
    ]
    assert apply(spark, sentinels_to_null, ["", " ", "  ", "None", "none"]) == [
        None,
        None,
        "  ",
        None,
        "none",
    ]
    assert apply(spark, trim_space, ["\xa0 a  b　\r\n"]) == ["a  b"]


def test_parse_timestamp_uses_default_only_for_null(spark):
    texts = [None, "2022-01-01T02:03:04.5", "", "junk", "2022-02-30", "0000-01-01"]
    expected = [
        datetime(2022, 10, 10),
        datetime(2022, 1, 1, 2, 3, 4, 500_000),
        None,
        None,
        None,
        None,
    ]
    assert apply(spark, parse_timestamp, texts) == expected


def test_column_operators(spark):
    df = spark.createDataFrame(
        [("a", "a", 1), ("a", "b", 2), ("a", None, 3), (None, None, 4)],
        "x string, y string, key int",
    )
    assert columns.prefix_columns(df, "tw_", ["key"]).columns == ["tw_x", "tw_y", "key"]
    assert columns.project_columns(df, {"a.b": "x", "again": "x"}, ["key"]).columns == [
        "key",
        "a.b",
        "again",
    ]
    assert_same_rows(
        columns.filter_mismatches(df, "x", "y").select("key"), [(2,), (3,), (4,)]
    )
    assert_same_rows(columns.filter_nulls(df, ["x", "y"]).select("key"), [(1,), (2,)])
    assert_same_rows(
        columns.filter_values(df, {"x": ["a"], "key": [2, 4]}).select("key"), [(2,)]
    )
    nulls_df = columns.filter_nulls(df, ["x", "y"], present=False)
    assert_same_rows(
        columns.ensure_columns(nulls_df, {"x": F.lit("no"), "z": F.lit(True)}),
        [(None, None, 4, True)],
    )
    assert_same_rows(
        columns.fill_missing(nulls_df, {"y": F.lit("filled")}), [(None, "filled", 4)]
    )
    assert_same_rows(
        columns.melt(nulls_df, ["key"], ["x", "y"]), [(4, "x", None), (4, "y", None)]
    )
    assert_same_rows(
        columns.union_by_name(nulls_df.select("key"), None, nulls_df),
        [(4, None, None)] * 2,
    )


def test_deduplicates_by_first_row_or_first_non_null_value(spark):
    df = spark.createDataFrame(
        [("k", 2, "late"), ("k", 1, None), (None, 3, "keyless")],
        "key string, ord int, value string",
    )
    assert_same_rows(
        dedupe.keep_first(df, ["key"], "ord"), [("k", 1, None), (None, 3, "keyless")]
    )
    assert_same_rows(
        dedupe.first_non_null(df, ["key"], ["value"], "ord"), [("k", "late")]
    )


def test_lookup_joins(spark, any_sizing):
    df = spark.createDataFrame(
        [(1, "a", "old"), (2, "b", "old"), (3, None, "old")],
        "id int, key string, value string",
    )
    updates_df = spark.createDataFrame(
        [("a", None), (None, "never")], "key string, value string"
    )
    mapping_df = spark.createDataFrame(
        [("a", 1, "first"), ("a", 2, "last")], "key string, at int, target string"
    )
    assert_same_rows(
        joins.update_by_key(df, updates_df, ["key"], "id"),
        [(1, "a", None), (2, "b", "old"), (3, None, "old")],
    )
    assert_same_rows(
        joins.semi_join(df, mapping_df, ["key"], "id").select("id"), [(1,)]
    )
    assert_same_rows(
        joins.anti_join(df, updates_df, ["key"], "id", nulls_match=True).select("id"),
        [(2,)],
    )
    for keep_last, target in ((False, "first"), (True, "last")):
        mapped_df = joins.map_through(df, mapping_df, ["key"], "at", "id", keep_last)
        assert_same_rows(
            mapped_df.select("id", "target"), [(1, target), (2, None), (3, None)]
        )


@pytest.mark.parametrize("nulls_match", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "full"])
def test_tiled_join_matches_standard_join(spark, any_sizing, how, nulls_match):
    left_keys = (
        ["hot"] * 30
        + [None] * 11
        + ["left only"] * 13
        + ["lopsided"] * 17
        + ["cold", "alone"]
    )
    right_keys = (
        ["hot"] * 9 + [None] * 10 + ["right only"] * 12 + ["lopsided", "cold", "apart"]
    )
    left_df = spark.createDataFrame(
        [(key, i // 8) for i, key in enumerate(left_keys)], "key string, a int"
    )
    right_df = spark.createDataFrame(
        [(key, i // 8) for i, key in enumerate(right_keys)], "key string, b int"
    )
    joined_df = left_df.join(
        right_df,
        (
            left_df.key.eqNullSafe(right_df.key)
            if nulls_match
            else left_df.key == right_df.key
        ),
        how,
    )
    expected = joined_df.select(
        F.coalesce(left_df.key, right_df.key), "a", "b"
    ).collect()
    assert_same_rows(tiled_join(left_df, right_df, ["key"], how, nulls_match), expected)


def test_hot_key_is_spread_across_partitions(spark, tiny_tasks, shuffles_as_planned):
    df = spark.range(900).selectExpr("if(id % 3 = 0, -1, id) as key", "id")
    lookup_df = df.groupBy("key").count()
    assert get_max_partition_fraction(df.join(lookup_df, "key")) > 1 / 3
    assert (
        get_max_partition_fraction(lookup_join(df, lookup_df, ["key"], ["id"], "inner"))
        < 0.15
    )
    assert (
        get_max_partition_fraction(
            tiled_join(df, df.withColumnRenamed("id", "other"), ["key"])
        )
        < 0.15
    )


def test_hot_keys_are_tiled_even_if_too_many_to_broadcast(
    spark, tiny_tasks, shuffles_as_planned, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", 10)
    df = spark.range(1100 * 12).selectExpr("id % 1100 as key", "id")
    pairs_df = tiled_join(df, df.withColumnRenamed("id", "other"), ["key"]).withColumn(
        "task", F.spark_partition_id()
    )
    key_stats = (
        pairs_df.groupBy("key")
        .agg(F.count("*").alias("pairs"), F.count_distinct("task").alias("tasks"))
        .collect()
    )
    assert len(key_stats) == 1100 and all(
        row.pairs == 144 and row.tasks > 1 for row in key_stats
    )


def test_lookup_join_matches_hot_key_with_narrower_lookup_type(spark, tiny_tasks):
    df = spark.range(50).selectExpr("7L as key", "id")
    lookup_df = spark.range(1).selectExpr("7 as key")
    assert lookup_join(df, lookup_df, ["key"], ["id"], "inner").count() == 50


def test_exploded_dataframe_is_small_only_after_materialization(spark):
    exploded_df = (
        spark.range(10)
        .select(F.explode(F.sequence("id", F.lit(99))).alias("at"))
        .filter("at > 3")
    )
    assert not is_small(exploded_df) and is_small(materialize(exploded_df))


def test_tiles_have_bounded_size_and_cover_each_pair_once(spark, tiny_tasks):
    items_df = spark.range(60).selectExpr("if(id < 50, 0, id) as key", "id as item")
    tiles = group_into_tiles(
        items_df, items_df.filter("item % 2 = 0"), ["key"]
    ).collect()
    assert max(max(len(tile.left), len(tile.right)) for tile in tiles) <= 12
    expected = [
        (a, b) for a in range(60) for b in range(0, 60, 2) if a == b or max(a, b) < 50
    ]
    assert_same_rows(
        [(a, b) for tile in tiles for a in tile.left for b in tile.right], expected
    )


def test_positions_are_consecutive_across_partitions(
    spark, tiny_tasks, shuffles_as_planned
):
    rng = random.Random(5)
    rows = [
        (rng.choice(["hot", "hot", None, str(rng.randrange(99))]), seq)
        for seq in rng.sample(range(9999), 500)
    ]
    df = spark.createDataFrame(rows, "group string, at int")
    expected_global = [
        (*row, position)
        for position, row in enumerate(sorted(rows, key=lambda row: -row[1]))
    ]
    assert (
        list(
            map(
                tuple,
                ordering.with_position(df, ordering.descending_order("at")).collect(),
            )
        )
        == expected_global
    )
    groups = {
        name: sorted(seq for group, seq in rows if group == name) for name, _ in rows
    }
    expected_grouped = [
        (name, seq, groups[name].index(seq), len(groups[name])) for name, seq in rows
    ]
    assert_same_rows(
        ordering.with_queue_position(df, ["at"], ["group"]), expected_grouped
    )
    assert_same_rows(
        ordering.with_position_in_groups(df, "at", ["group"], "position", "total"),
        expected_grouped,
    )


def test_preview_casts_values_to_strings(spark):
    assert ordering.preview_rows(spark.range(20), [F.desc("id")], 2).collect() == [
        ("19",),
        ("18",),
    ]


def test_language_rules_overwrite_labels_only_while_one_is_missing(spark):
    cases = [
        ("repo", "de", "yo", None, "yo"),
        ("repo", "de", "de", None, "de"),
        ("repo", "zh", "zh-CN", None, "zh-CN"),
        ("repo", "zh", "zh-TW", "en", "zh-TW"),
        ("user", "zh", "zh-TW", "en", "en"),
        ("user", "zh", "zh", None, "zh"),
        ("repo", "fr, it", "fr", None, "fr"),
        ("repo", "fr", "fr", "it", "fr"),
        ("user", "fr", "fr", "it", "it"),
        ("repo", "xh, zu", "nl", None, "nl"),
        ("repo", "es", "pt", None, None),
    ]
    column_names = [
        "kind",
        "natural_language",
        "detected_language",
        "finalized_language",
        "expected",
    ]
    finalized_df = finalize_language(spark.createDataFrame(cases, column_names))
    assert_same_rows(finalized_df, [(*case[:3], case[4], case[4]) for case in cases])
