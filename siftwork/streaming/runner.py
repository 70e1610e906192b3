"""Shared streaming utilities: trigger configuration and tables that apply each batch exactly once."""

import re
from collections import defaultdict
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siftwork.runtime import scratch, state_buckets
from siftwork.sources.files import escape_glob, exists, glob_locations
from siftwork.sources.versions import SnapshotStore

Step = Callable[[DataFrame], DataFrame]
ApplyBatch = Callable[[DataFrame, int], None]


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger settings. Without an ``interval`` such as ``1 minute``, a job processes the available data and stops."""

    files_per_batch: int | None = None
    interval: str | None = None


def run_stream(
    stream_df: DataFrame,
    output: str,
    apply_batch: ApplyBatch,
    result_store: SnapshotStore,
    pace: TriggerConfig,
) -> None:
    """Call ``apply_batch`` with each batch and its 1-based version, resuming from the checkpoint under ``output``.

    The last batch may be replayed after a restart, so ``apply_batch`` must be idempotent per version. If no data has
    ever arrived, it is called once with an empty batch as version 0, so ``result_store`` is always readable.
    Intermediate tables are removed after each batch.
    """

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch(stream_df.sparkSession):
            apply_batch(batch_df, batch_id + 1)

    checkpoint_path = f"{output}/progress"
    if result_store.complete() and not exists(stream_df.sparkSession, checkpoint_path):
        raise FileNotFoundError(
            f"{output} holds results but no progress, so new batches would pass for saved ones."
        )
    writer = stream_df.writeStream.foreachBatch(run_batch)
    writer = (
        writer.trigger(processingTime=pace.interval)
        if pace.interval
        else writer.trigger(availableNow=True)
    )
    query = writer.option("checkpointLocation", checkpoint_path).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not result_store.complete():
        apply_batch(stream_df.sparkSession.createDataFrame([], stream_df.schema), 0)


class MergeOnReadTable:
    """A table where each batch appends only its own changes, so the cost of a batch does not grow with the table.

    ``merge`` combines the changes on read and must be associative. Every ``compact_every`` batches are compacted into
    one run, every ``compact_every`` runs into a longer run, and so on. This tiered compaction keeps both write and
    read amplification logarithmic in the number of batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        merge: Step = lambda df: df,
        compact_every: int = 16,
    ):
        if compact_every < 2:
            raise ValueError("A run merges at least two parts.")
        self.changes = SnapshotStore(spark, f"{folder}/changes")
        self._runs = SnapshotStore(spark, f"{folder}/runs_of_{compact_every}")
        self._merge = merge
        self._compact_every = compact_every

    def add(self, df: DataFrame, version: int) -> DataFrame:
        """Write the merged changes of one batch unless already committed, and return the stored changes."""
        saved_df = self.changes.write(self._merge(df), version)
        if (run_length := self._run_length(version)) > 1:
            self._runs.write(self.read(version, after=version - run_length), version)
        return saved_df

    def current(self) -> DataFrame:
        """Read the table as of its last committed batch."""
        versions = self.changes.complete()
        if not versions:
            raise FileNotFoundError(
                f"No batch has been saved in {self.changes.folder} yet."
            )
        return self.read(max(versions))

    def read(self, max_version: int, after: int = -1) -> DataFrame | None:
        """Merge the batches with versions in ``(after, max_version]``, or return ``None`` if there are none."""
        change_paths, run_paths, paths = (
            self.changes.complete(),
            self._runs.complete(),
            [],
        )
        while max_version > after:
            paths.append(run_paths.get(max_version) or change_paths.get(max_version))
            max_version -= (
                self._run_length(max_version) if max_version in run_paths else 1
            )
        paths = [path for path in reversed(paths) if path]
        if not paths:
            return None
        df = self.changes.read(*paths)
        return self._merge(df) if len(paths) > 1 else df

    def _run_length(self, version: int) -> int:
        """Count the batches in the run ending at ``version``: the highest power of ``compact_every`` dividing it."""
        length = 1
        while version and version % (length * self._compact_every) == 0:
            length *= self._compact_every
        return length


class KeyedState:
    """State persisted across batches, bucketed by ``key`` so a batch's cost depends only on the buckets it touches.

    A batch reads, appends to and compacts only the buckets of its own keys. The bucket count is fixed by the first
    batch and recorded in its partition folder names. ``merge`` follows the same contract as in ``MergeOnReadTable``
    and must keep equal keys together.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        key: Column,
        merge: Step = lambda df: df,
        compact_every: int = 16,
    ):
        self._changes = SnapshotStore(spark, f"{folder}/changes")
        self._compacted = SnapshotStore(spark, f"{folder}/compacted")
        if glob_locations(spark, f"{escape_glob(self._changes.folder)}/v*/part-*"):
            raise ValueError(
                f"{folder} holds state without buckets. Start the job again with a new output folder."
            )
        bucket_paths = glob_locations(
            spark, f"{escape_glob(self._changes.folder)}/v*/bucket_of_*"
        )
        num_buckets = (
            int(re.findall(r"bucket_of_(\d+)", bucket_paths[0])[-1])
            if bucket_paths
            else state_buckets(spark)
        )
        self._name = f"bucket_of_{num_buckets}"
        self._bucket = F.pmod(F.xxhash64(key), F.lit(num_buckets))
        self._merge = merge
        self._compact_every = compact_every

    def around(self, df: DataFrame, max_version: int) -> DataFrame | None:
        """Return the state as of ``max_version`` for the buckets ``df`` maps to, or ``None`` if they are empty."""
        if not any(version <= max_version for version in self._changes.complete()):
            return None
        buckets = [row[0] for row in df.select(self._bucket).distinct().collect()]
        return self._read(self._parts(buckets, max_version).values())

    def add(self, df: DataFrame, version: int) -> None:
        """Write one batch unless already committed, then compact any of its buckets that reached the threshold."""
        self._changes.write(self._bucketed(df), version, [self._name])
        written_paths = glob_locations(
            df.sparkSession,
            f"{escape_glob(self._changes.complete()[version])}/{self._name}=*",
        )
        paths_by_bucket = self._parts(
            [path.rpartition("=")[2] for path in written_paths], version
        )
        compacted_df = self._read(
            paths
            for paths in paths_by_bucket.values()
            if len(paths) >= self._compact_every
        )
        if compacted_df is not None:
            self._compacted.write(self._bucketed(compacted_df), version, [self._name])

    def _bucketed(self, df: DataFrame) -> DataFrame:
        return df.withColumn(self._name, self._bucket).hint("rebalance", self._name)

    def _parts(self, buckets: list, max_version: int) -> dict[str, list[str]]:
        """Map each bucket to the paths of its latest compacted version and any later changes."""
        partitions = []
        for is_compacted, store in enumerate(
            (self._changes, self._compacted) if buckets else ()
        ):
            version_by_path = {
                path: version
                for version, path in store.complete().items()
                if version <= max_version
            }
            pattern = f"{escape_glob(store.folder)}/v*/{self._name}={{{','.join(map(str, buckets))}}}"
            for path in glob_locations(store.spark, pattern):
                version_path, _, bucket = path.rpartition("/")
                if version_path in version_by_path:
                    partitions.append(
                        (version_by_path[version_path], is_compacted, bucket, path)
                    )
        paths_by_bucket = defaultdict(list)
        for _, is_compacted, bucket, path in sorted(partitions):
            paths_by_bucket[bucket] = (
                [path] if is_compacted else [*paths_by_bucket[bucket], path]
            )
        return paths_by_bucket

    def _read(self, path_groups: Iterable[list[str]]) -> DataFrame | None:
        paths = [
            escape_glob(path) for bucket_paths in path_groups for path in bucket_paths
        ]
        return self._merge(self._changes.spark.read.parquet(*paths)) if paths else None
