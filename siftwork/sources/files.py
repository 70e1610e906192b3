"""Path utilities for any file system Spark supports, and guards against overwriting unrelated data."""

import logging
import re
from collections.abc import Iterable
from contextlib import closing

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

logger = logging.getLogger(__name__)

# Name prefixes of the entries that Spark's file writers create in an output directory.
SPARK_OUTPUT_PREFIXES = ("part-", ".part-", "_SUCCESS", "._SUCCESS", "_temporary")


def get_fs_and_path(spark: SparkSession, location: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at a location."""
    fs, path = get_fs_and_path(spark, location)
    return fs.exists(path)


def escape_glob(location: str) -> str:
    """Escape glob metacharacters so the location is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", location)


def glob_locations(spark: SparkSession, pattern: str) -> list[str]:
    """Return the locations that match a glob pattern."""
    fs, path = get_fs_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(path) or []]


def find_first_data_file(spark: SparkSession, location: str) -> str | None:
    """Return the name of the first non-hidden file found at or below a location, if any."""
    fs, path = get_fs_and_path(spark, location)
    files = fs.listFiles(path, True)
    while files.hasNext():
        name = files.next().getPath().getName()
        if not name.startswith(("_", ".")):
            return name
    return None


def list_files(spark: SparkSession, locations: Iterable[str]) -> DataFrame:
    """Recursively list non-hidden files as ``(path, length, modificationTime)`` without opening them."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(map(escape_glob, locations)))
    )
    return files.select("path", "length", "modificationTime")


def first_line(spark: SparkSession, file: str) -> str:
    """Read a UTF-8 file, which may be compressed, only up to its first line feed."""
    fs, path = get_fs_and_path(spark, file)
    codec_factory = spark._jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(
        spark._jsc.hadoopConfiguration()
    )
    codec = codec_factory.getCodec(path)
    stream = fs.open(path)
    with closing(
        spark._jvm.java.util.Scanner(
            codec.createInputStream(stream) if codec else stream, "UTF-8"
        )
    ) as scanner:
        return scanner.findWithinHorizon(r"[^\n]*", 0) or ""


def fingerprint_files(spark: SparkSession, location: str) -> int | None:
    """Hash the file metadata at or below a location to detect added, removed or rewritten files. No file is opened."""
    if not exists(spark, location):
        return None
    return (
        list_files(spark, [location])
        .agg(F.bit_xor(F.xxhash64("path", "length", "modificationTime")))
        .first()[0]
    )


def validate_no_path_overlap(
    spark: SparkSession, output: str, inputs: Iterable[str | None]
) -> None:
    """Raise ``ValueError`` if the output location equals, contains or is nested under any input."""

    def qualify_path(location: str) -> str:
        fs, path = get_fs_and_path(spark, location)
        return fs.makeQualified(path).toString().rstrip("/") + "/"

    target = qualify_path(output)
    for source in map(qualify_path, filter(None, inputs)):
        if source.startswith(target) or target.startswith(source):
            raise ValueError(
                f"The output {output} overlaps the input {source.rstrip('/')}."
            )


def safe_overwrite_writer(df: DataFrame, directory: str) -> DataFrameWriter:
    """Return an overwrite-mode writer, or raise ``FileExistsError`` if ``directory`` has anything but Spark output."""
    fs, path = get_fs_and_path(df.sparkSession, directory)
    if fs.exists(path):
        for status in fs.listStatus(path):
            if not status.getPath().getName().startswith(SPARK_OUTPUT_PREFIXES):
                raise FileExistsError(
                    f"{status.getPath().toString()} is not part of an earlier result."
                )
    logger.info("Writing %s", directory)
    return df.write.mode("overwrite")
