"""Salted joins that keep partitions balanced when join keys are skewed.

Keys are counted with a map-side aggregate, and the hashes of the top ``MAX_HOT_KEYS`` are broadcast with their number
of salt buckets. All remaining keys are smaller, so they cannot cause stragglers in a lookup join. The cost of a
many-to-many join grows faster, so it salts every large key, with no limit on their number. A row's salt is a hash of
its own values, so partitioning is deterministic across task retries. Salting never drops rows.

Key counting is skipped when ``is_small`` shows that salting is unnecessary.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siftwork.functions.text import column
from siftwork.runtime import (
    repartition_evenly,
    is_small,
    materialize,
    rows_per_task,
    task_count,
    tile_side,
)

MAX_HOT_KEYS = 100_000


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    how: str = "left",
    nulls_match: bool = False,
    hot: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to a ``lookup`` table with one or a few rows per join key.

    Rows with a hot key are salted on the ``spread_by`` columns, which should distinguish them, and the matching lookup
    rows are replicated to every salt bucket. ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``. Pass the
    result of ``find_hot_keys`` as ``hot`` to reuse the key counts across joins.
    """
    if how not in ("left", "inner", "left_semi", "left_anti"):
        raise ValueError(f"A lookup cannot be joined as {how!r}.")
    join_keys = ["_key"] if nulls_match else list(on)
    left = _with_key_struct(rows, on)
    right = _with_key_struct(lookup, on)
    if is_small(lookup):
        right = F.broadcast(right)
    elif not is_small(rows):
        hot = find_hot_keys(rows, on) if hot is None else hot
        num_salts = F.coalesce("_slices", F.lit(1))
        key_hash = F.xxhash64(
            *(column(name).try_cast(rows.schema[name].dataType) for name in on)
        )
        left = _join_hot_keys(left, key_hash, hot).withColumn(
            "_slice", _assign_salt(spread_by, num_salts)
        )
        right = _join_hot_keys(right, key_hash, hot).withColumn(
            "_slice", _explode_salts(num_salts)
        )
        join_keys.append("_slice")
    return left.join(right.drop(*on) if nulls_match else right, join_keys, how).drop(
        "_key", "_slices", "_slice"
    )


def find_hot_keys(
    rows: DataFrame, on: Sequence[str], size: Column | None = None
) -> DataFrame:
    """Find the keys that exceed the target row count per task. ``size`` is the weight of each row, 1 by default."""
    total_weight = F.sum(F.lit(1) if size is None else size)
    num_salts = _salt_count(total_weight, rows_per_task(rows.sparkSession)).alias(
        "_slices"
    )
    hot_keys = (
        rows.groupBy(F.xxhash64(*map(column, on)).alias("_hot"))
        .agg(num_salts)
        .filter("_slices > 1")
    )
    return hot_keys.orderBy(F.desc("_slices"), "_hot").limit(MAX_HOT_KEYS)


def materialize_hot_keys(rows: DataFrame, on: Sequence[str]) -> DataFrame | None:
    """Materialize ``find_hot_keys`` for reuse in iterative joins, or return ``None`` if ``rows`` is small."""
    return None if is_small(rows) else materialize(find_hot_keys(rows, on))


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    nulls_match: bool = False,
) -> DataFrame:
    """Run a many-to-many ``inner``, ``left`` or ``full`` join, partitioning each hot key into a grid of tiles.

    Left rows are hashed to a grid row and right rows to a grid column, so each pair is joined in exactly one tile. If
    the right side is small, it is broadcast to the evenly repartitioned left side instead. Apart from ``on``, the
    sides must not share column names.
    """
    if how not in ("inner", "left", "full"):
        raise ValueError(f"Tiles cannot be joined as {how!r}.")
    join_keys = ["_key"] if nulls_match else list(on)
    sides = [_with_key_struct(df, on) for df in (left, right)]
    if is_small(right) and (how != "full" or is_small(left)):
        repartitioned = repartition_evenly(sides[0], *map(column, left.columns))
        joined = repartitioned.join(
            F.broadcast(sides[1]), join_keys, "inner" if how == "inner" else "left"
        )
        joined = joined.drop(*on) if nulls_match else joined.drop("_key")
        if how == "full":
            unmatched = sides[1].join(
                F.broadcast(sides[0].select(*join_keys)), join_keys, "left_anti"
            )
            joined = joined.unionByName(unmatched, allowMissingColumns=True)
    else:
        joined = _join_in_tiles(
            left,
            right,
            on,
            join_keys,
            how,
            materialize(_compute_tile_grids(left, right, on, nulls_match)),
        )
    value_cols = [
        column(name) for name in (*left.columns, *right.columns) if name not in on
    ]
    return joined.select(*(["_key.*"] if nulls_match else on), *value_cols)


def group_into_tiles(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return one row per key and tile, collecting each side's ``item`` column into the arrays ``left`` and ``right``.

    Each pair of items is in exactly one tile, so a task can aggregate the pairs without materializing them. Every large
    key is salted, not just the largest, which keeps array sizes near ``tile_side``. Items must be unique within a key.
    """
    spark = left.sparkSession
    key_counts = _count_rows_per_side(left, right, on).filter(
        F.least("_left", "_right") > 0
    )
    grids = key_counts.select(
        *on,
        _salt_count(F.col("_left"), tile_side(spark)).alias("_rows"),
        _salt_count(F.col("_right"), tile_side(spark)).alias("_columns"),
    )
    hot_keys = find_hot_keys(key_counts, on, F.col("_left") + F.col("_right"))
    items = lookup_join(
        _union_sides(left, right, [*on, "item"]),
        grids,
        on,
        ["item"],
        "inner",
        hot=hot_keys,
    )
    is_left = F.col("_is_left")
    salted = items.withColumn(
        "_own",
        _assign_salt(
            ["item"], F.when(is_left, F.col("_rows")).otherwise(F.col("_columns"))
        ),
    )
    replicated = salted.withColumn(
        "_other",
        _explode_salts(F.when(is_left, F.col("_columns")).otherwise(F.col("_rows"))),
    )
    tile_id = F.when(is_left, F.array("_own", "_other")).otherwise(
        F.array("_other", "_own")
    )
    return (
        replicated.select(*on, tile_id.alias("_tile"), "_is_left", "item")
        .repartition(task_count(spark), *on, "_tile")
        .groupBy(*on, "_tile")
        .agg(
            F.collect_list(F.when(is_left, F.col("item"))).alias("left"),
            F.collect_list(F.when(~is_left, F.col("item"))).alias("right"),
        )
        .filter(F.least(F.size("left"), F.size("right")) > 0)
        .drop("_tile")
    )


def _compute_tile_grids(
    left: DataFrame, right: DataFrame, on: Sequence[str], nulls_match: bool
) -> DataFrame:
    tile_size = tile_side(left.sparkSession)
    grids = _count_rows_per_side(left, right, on).withColumns(
        {
            "_size": F.greatest("_left", "_right"),
            "_rows": _salt_count(F.col("_left"), tile_size),
            "_columns": _salt_count(F.col("_right"), tile_size),
            "_paired": (F.least("_left", "_right") > 0)
            & (F.lit(nulls_match) | _all_not_null(on)),
        }
    )
    return grids.filter(F.col("_size") > tile_size).drop("_left", "_right")


def _join_in_tiles(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    keys: list[str],
    how: str,
    grids: DataFrame,
) -> DataFrame:
    tile_keys = [*keys, "_rows", "_columns"]
    hot_keys = find_hot_keys(grids, on, F.col("_size"))

    def partition_by_tile(
        df: DataFrame, salt_col: str, replica_col: str, match_col: str
    ) -> DataFrame:
        with_grids = lookup_join(
            df, grids.drop("_size"), on, df.columns, nulls_match=True, hot=hot_keys
        )
        salted = _with_key_struct(with_grids, on).withColumns(
            {
                salt_col: _assign_salt(df.columns, F.coalesce(salt_col, F.lit(1))),
                match_col: F.coalesce("_paired", F.lit(False)),
            }
        )
        replicated = salted.withColumn(
            replica_col,
            _explode_salts(F.when(F.col(match_col), F.col(replica_col)).otherwise(1)),
        )
        return replicated.repartition(task_count(df.sparkSession), *tile_keys)

    joined = partition_by_tile(left, "_rows", "_columns", "_left_paired").join(
        partition_by_tile(right, "_columns", "_rows", "_right_paired").hint("merge"),
        tile_keys,
        how,
    )
    if how == "inner":
        return joined
    # Drop replicas that are unmatched within their tile but whose key has matches in other tiles.
    return joined.filter(
        _all_not_null(["_left_paired", "_right_paired"])
        | ~F.coalesce("_left_paired", "_right_paired")
    )


def _union_sides(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> DataFrame:
    return left.select(*cols, F.lit(True).alias("_is_left")).union(
        right.select(*cols, F.lit(False))
    )


def _count_rows_per_side(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> DataFrame:
    is_left = F.col("_is_left")
    counts = F.count_if(is_left).alias("_left"), F.count_if(~is_left).alias("_right")
    return _union_sides(left, right, on).groupBy(*on).agg(*counts)


def _with_key_struct(rows: DataFrame, on: Sequence[str]) -> DataFrame:
    """Add the join keys as a struct for null-safe equality, because null is often the most frequent key."""
    return rows.withColumn("_key", F.struct(*on))


def _join_hot_keys(rows: DataFrame, key_hash: Column, hot: DataFrame) -> DataFrame:
    return (
        rows.withColumn("_hot", key_hash)
        .join(F.broadcast(hot), "_hot", "left")
        .drop("_hot")
    )


def _all_not_null(cols: Sequence[str]) -> Column:
    return ~F.array_contains(F.array(*(F.isnull(name) for name in cols)), True)


def _salt_count(rows: Column, rows_per_salt: int) -> Column:
    return F.greatest(F.ceil(rows / rows_per_salt), F.lit(1)).cast("int")


def _assign_salt(cols: Sequence[str], num_salts: Column) -> Column:
    return F.when(
        num_salts > 1, F.pmod(F.xxhash64(*map(column, cols)), num_salts).cast("int")
    ).otherwise(0)


def _explode_salts(num_salts: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), num_salts - 1))
