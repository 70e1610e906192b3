"""Load and profile CSV files that have no declared schema yet."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from siftwork.operators.profiling import describe_columns
from siftwork.sources.csv import read_csv_with_inferred_schema
from siftwork.sources.files import validate_no_path_overlap
from siftwork.sources.tables import write_table


def load_csv(
    spark: SparkSession, files: Sequence[str], output: str, multiline: bool = True
) -> DataFrame:
    """Load CSV files into ``table`` with an inferred schema. Write a column profile to ``columns`` and return it."""
    validate_no_path_overlap(spark, output, files)
    df = write_table(
        read_csv_with_inferred_schema(spark, files, multiline), f"{output}/table"
    )
    return write_table(describe_columns(df), f"{output}/columns")
