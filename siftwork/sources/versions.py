"""Immutable, versioned snapshots, so an interrupted job cannot corrupt previously written data."""

import logging
import re
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from siftwork.sources.csv import write_csv
from siftwork.sources.files import escape_glob, glob_locations

logger = logging.getLogger(__name__)

_SUCCESS_MARKER_PATTERN = re.compile(r"(.*/v(\d+)-\w+)/_SUCCESS")


class SnapshotStore:
    """Versioned snapshots under one folder. Each write attempt has its own subfolder, committed by ``_SUCCESS``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._schema: StructType | None = None

    def complete(self) -> dict[int, str]:
        """Return a mapping from each committed version to its path, oldest first."""
        matches = map(
            _SUCCESS_MARKER_PATTERN.fullmatch,
            sorted(
                glob_locations(self.spark, f"{escape_glob(self.folder)}/v*/_SUCCESS")
            ),
        )
        return {int(match[2]): match[1] for match in matches if match}

    def latest_location(self) -> str | None:
        return next(reversed(self.complete().values()), None)

    def latest(self) -> DataFrame | None:
        """Read the latest committed Parquet version, or return ``None`` if there is none."""
        path = self.latest_location()
        return self.read(path) if path else None

    def read(self, *paths: str) -> DataFrame:
        reader = (
            self.spark.read.schema(self._schema) if self._schema else self.spark.read
        )
        return reader.parquet(*paths)

    def write(
        self,
        df: DataFrame,
        version: int | None = None,
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Write Parquet as ``version`` (default: the next one) unless it is already committed, and read it back."""
        self._schema = df.schema
        path = self.complete().get(version)
        if path is None:
            path = self._new_location(version)
            writer = df.write.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
            )
            writer.partitionBy(*partition_by).parquet(path)
        return self.read(path)

    def write_csv(self, df: DataFrame) -> str:
        """Write CSV as the next version and return its path."""
        path = self._new_location(None)
        write_csv(df, path)
        return path

    def _new_location(self, version: int | None) -> str:
        version = max(self.complete(), default=-1) + 1 if version is None else version
        logger.info("Writing version %d of %s", version, self.folder)
        return f"{self.folder}/v{version:010d}-{uuid.uuid4().hex[:8]}"


def load_or_build(
    spark: SparkSession, folder: str, build: Callable[[], DataFrame]
) -> DataFrame:
    """Return the latest committed snapshot in ``folder``, calling ``build`` and saving its result if there is none."""
    store = SnapshotStore(spark, folder)
    saved_df = store.latest()
    if saved_df is None:
        return store.write(build())
    logger.info("Reusing the result saved in %s", folder)
    return saved_df
