"""Turn raw documents into packed training sequences in five stages, materializing the results between stages.

Each stage takes the SparkSession, the previous stage's output, and the directory containing the other corpus tables.
All stages except the last preserve the input columns, regardless of their names. Texts are never truncated, and every
stage returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siftwork.llm.jaccard import drop_near_duplicates
from siftwork.llm.language import identify_languages, train_language_model
from siftwork.llm.mixing import sample_mixture, mix_domains
from siftwork.llm.queries import DOMAIN_WEIGHTS, domain_labels, pack_corpus
from siftwork.llm.secrets import scan_secrets
from siftwork.llm.tables import DOCUMENTS, LABELS
from siftwork.runtime import materialize


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language identifier on the labelled documents and filter out the documents it rejects.

    Texts that are null, empty or contain no letters are dropped, as are all rows if no document is labelled. A null
    ``lang`` alone does not drop a row. Duplicate rows are either all kept or all dropped.
    """
    identified_df = identify_languages(
        _select_text_and_row(docs), train_language_model(docs)
    )
    return identified_df.filter("not rejected").select("row.*")


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the smallest id per near-duplicate group. Rows with a null id or no words are all kept."""
    return drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars`` for affected rows. No rows are dropped, and null text stays null."""
    row = F.col("row").withField("text", F.col("redacted_text"))
    if "n_chars" in docs.columns:
        length = F.when(F.size("secrets") > 0, F.length("redacted_text")).otherwise(
            F.col("row.n_chars")
        )
        row = row.withField("n_chars", length)
    return (
        scan_secrets(_select_text_and_row(docs))
        .select(row.alias("row"))
        .select("row.*")
    )


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Downsample domains that exceed their target weight. Never upsample, since the data was just deduplicated.

    The clean domain determines the mixture size, so it is never downsampled because another domain is scarce. Texts
    without tokens are kept, rows sharing an id are sampled together, and the input is unchanged if there are no labels.
    """
    labels = domain_labels(LABELS.load(spark, sf_dir))
    return sample_mixture(
        docs,
        mix_domains(docs, labels, DOMAIN_WEIGHTS, max_rate=1.0, keep_whole="clean"),
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's chunks with their token ids and sequence positions. Null text yields a single end token."""
    return pack_corpus(docs)


STAGES = [
    ("language_id", keep_identified_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("secret_scan", redact_secrets),
    ("domain_mix", mix_to_target_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Each stage reads the previous stage's Parquet output."""
    docs = DOCUMENTS.load(spark, sf_dir, spread=True)
    for stage_index, (_, stage) in enumerate(STAGES):
        docs = stage(spark, materialize(docs) if stage_index else docs, sf_dir)
    return docs


def _select_text_and_row(docs: DataFrame) -> DataFrame:
    """Select the text and the full row as a struct, so input columns cannot collide with those an operator adds."""
    return docs.select("text", F.struct("*").alias("row"))
