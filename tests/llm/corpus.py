"""Helpers for building small test corpora. All languages, words and documents are synthetic."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = {
    "kal": "ka lo mi tu ra ne ki sho".split(),
    "vør": "ør sk ve dt æg br un lj".split(),
    "жим": "жи ма ру до ве ст ны ко".split(),
}


def generate_text(rng: random.Random, num_words: int, language: str = "kal") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def documents(spark: SparkSession, rows) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` pairs."""
    return spark.createDataFrame(list(rows), "doc_id long, text string")


def add_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns that collide with an operator's internal column names, plus one whose name needs quoting."""
    return df.withColumns(
        {name: F.lit("extra") for name in (*names, "row", "_key", "a.b")}
    )


def capture_python_plan_nodes(spark: SparkSession, action) -> list[str]:
    """Run ``action`` and return the physical plan nodes that executed Python in the queries it triggered."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    listener_bus = spark.sparkContext._jsc.sc().listenerBus()
    spark.range(1).count()
    listener_bus.waitUntilEmpty()
    baseline_id = status_store.executionsList().last().executionId()
    action()
    listener_bus.waitUntilEmpty()
    executions = [
        status_store.execution(i)
        for i in range(
            baseline_id + 1, status_store.executionsList().last().executionId() + 1
        )
    ]
    plans = [
        execution.get().physicalPlanDescription()
        for execution in executions
        if execution.isDefined()
    ]
    assert plans
    return re.findall(
        r"^\(\d+\) (\w*(?:Python|Pandas|Arrow)\w*|Scan ExistingRDD)",
        "\n".join(plans),
        re.MULTILINE,
    )
