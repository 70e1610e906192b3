"""Spark session setup, sizing configuration and shared storage for intermediate results."""

import re
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siftwork.sources.files import get_fs_and_path

ROWS_PER_TASK_CONF = "spark.siftwork.rowsPerTask"
TILE_SIDE_CONF = "spark.siftwork.tileSide"
IN_MEMORY_ROWS_CONF = "spark.siftwork.inMemoryRows"
SMALL_BYTES_CONF = "spark.siftwork.smallBytes"
STATE_BUCKETS_CONF = "spark.siftwork.stateBuckets"

SHUFFLE_FILE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
PARTITION_SETTINGS = (
    "spark.sql.shuffle.partitions",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
)

# A Parquet input up to this multiple of the small-table threshold may be a single row group, read by only one task.
SINGLE_SPLIT_FACTOR = 12

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Jobs run many short stages, so reduce the per-stage planning and codegen overhead.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_scratch_dir: ContextVar[str | None] = ContextVar("scratch", default=None)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Omit ``master`` when running under ``spark-submit``."""
    builder = SparkSession.builder.appName("siftwork").config(
        map={**SESSION_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def rows_per_task(spark: SparkSession) -> int:
    """Return the per-key row count above which a skewed key is split across tasks."""
    return int(spark.conf.get(ROWS_PER_TASK_CONF, "50000"))


def tile_side(spark: SparkSession) -> int:
    """Return the number of rows per side of a tile when generating pairs within a group."""
    return int(spark.conf.get(TILE_SIDE_CONF, "500"))


def max_in_memory_rows(spark: SparkSession) -> int:
    """Return the maximum number of narrow rows an executor may hold in memory. Larger inputs are shuffled instead."""
    return int(spark.conf.get(IN_MEMORY_ROWS_CONF, "1000000"))


def state_buckets(spark: SparkSession) -> int:
    """Return the number of state buckets for a new streaming job. A micro-batch reads only the buckets it touches."""
    return int(spark.conf.get(STATE_BUCKETS_CONF, "32"))


def estimated_bytes(frame: DataFrame) -> int:
    """Return the optimizer's size estimate, which Spark also uses to choose broadcast joins.

    The estimate is based on file sizes and does not trigger a job. It is huge for joins and sources of unknown size.
    """
    return frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def is_small(frame: DataFrame) -> bool:
    """Return whether a DataFrame is small enough to broadcast, in which case it needs no skew handling either.

    Spark's estimate ignores rows added by ``explode``, so an exploded DataFrame must be materialized to count as small.
    """
    if estimated_bytes(frame) > _small_table_threshold(frame.sparkSession):
        return False
    return not re.search(
        r"(?m)^[ :+-]*Generate ",
        frame._jdf.queryExecution().optimizedPlan().treeString(),
    )


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count, which is also the minimum Spark accepts for a join without reshuffling."""
    return max(
        int(spark.conf.get(setting, None) or 0) for setting in PARTITION_SETTINGS
    )


def task_count(spark: SparkSession) -> int:
    """Return the partition count for a compute-heavy stage with a small input, which AQE would over-coalesce."""
    # An autoscaling cluster starts with few cores.
    return max(
        shuffle_partitions(spark),
        spark.sparkContext.defaultParallelism,
        0 if _is_local(spark) else 200,
    )


def task_count_for_work(spark: SparkSession, total_work: int, max_per_task: int) -> int:
    """Return the number of tasks needed to keep each within ``max_per_task``, with at least one task per core."""
    return max(-(-total_work // max_per_task), spark.sparkContext.defaultParallelism)


def repartition_evenly(frame: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition rows evenly into ``task_count`` partitions before an expensive per-row operation.

    The keys are hashed explicitly because Spark skips a repartition on the grouping keys of the preceding aggregation,
    and then coalesces that aggregation's small partitions.
    """
    return frame.repartition(task_count(frame.sparkSession), F.xxhash64(*keys))


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a table across all cores if its scan is too small to be split. The first column must be its id."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    is_large = estimated_bytes(df) >= SINGLE_SPLIT_FACTOR * _small_table_threshold(
        df.sparkSession
    )
    return (
        df
        if is_large or len(df.inputFiles()) >= cores
        else df.repartition(cores, df.columns[0])
    )


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names. Only a local session may do without one."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not _is_local(spark):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="siftwork-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in this application's scratch directory, which can be deleted once the application ends."""
    parent = (
        _scratch_dir.get()
        or f"{get_checkpoint_dir(spark)}/siftwork-{spark.sparkContext.applicationId}"
    )
    return f"{parent}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch(spark: SparkSession) -> Iterator[None]:
    """Write the block's intermediate tables to a new scratch directory, and delete that directory on exit."""
    directory = new_scratch_path(spark, "scratch")
    token = _scratch_dir.set(directory)
    try:
        yield
    finally:
        _scratch_dir.reset(token)
        fs, path = get_fs_and_path(spark, directory)
        fs.delete(path, True)


def materialize(frame: DataFrame) -> DataFrame:
    """Write ``frame`` to shared storage and read it back, so it is computed once and survives executor loss.

    Unlike a checkpoint, a Parquet table has a known size and supports column pruning downstream.
    The upstream shuffle files are cleaned up immediately, since they are no longer needed.
    """
    location = new_scratch_path(frame.sparkSession, "stage")
    with _override_conf(frame.sparkSession, SHUFFLE_FILE_CLEANUP_CONF, "true"):
        frame.write.parquet(location)
    return frame.sparkSession.read.schema(frame.schema).parquet(location)


def checkpoint(frame: DataFrame) -> DataFrame:
    """Checkpoint ``frame``. Unlike ``materialize``, this preserves partitioning and row order within partitions."""
    get_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


@contextmanager
def _override_conf(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def _small_table_threshold(spark: SparkSession) -> int:
    return int(spark.conf.get(SMALL_BYTES_CONF, str(10 << 20)))


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"
