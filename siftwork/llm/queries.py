"""Predefined reports on a corpus stored as Parquet tables. Each report takes ``(spark, data_dir)``."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siftwork.llm.jaccard import jaccard_join
from siftwork.llm.language import identify_languages, train_language_model
from siftwork.llm.mixing import mix_domains
from siftwork.llm.nearest import build_index, search
from siftwork.llm.packing import pack_documents
from siftwork.llm.quality import judge_quality
from siftwork.llm.secrets import BASE_RULES, scan_secrets
from siftwork.llm.sharding import assign_shards, text_size, write_shards
from siftwork.llm.tables import DOCUMENTS, EMBEDDINGS, LABELS, PAGES
from siftwork.llm.templates import extract_main_text
from siftwork.llm.urls import ALLOW, BLOCK, UrlRule, classify_urls
from siftwork.runtime import new_scratch_path

URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)
DOMAIN_WEIGHTS = {"clean": 0.92, "low_quality": 0.05, "toxic": 0.03}
TOKENIZER = "word_bpe_49k.json"
END_ID = 2
SHARDS = 16


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's match count per base rule, a digest of those spans, and the spans from all rules."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    base_kinds = [rule.kind for rule in BASE_RULES]
    return scan_secrets(_load_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed by the rules, falling back to its host's trust and distrust scores."""
    return classify_urls(PAGES.load(spark, data_dir), URL_RULES)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in a 4,096-token sequence and a checksum of its token IDs."""
    chunks = pack_corpus(_load_documents(spark, data_dir)).withColumn(
        "ids_crc32", F.crc32("ids")
    )
    return chunks.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's five-word shingle count, near-duplicate cluster and class of identical shingle sets."""
    return jaccard_join(_load_documents(spark, data_dir)).groups


def domain_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, domain probabilities, and sampling rate and copies for the target mix."""
    rates = mix_domains(
        _load_documents(spark, data_dir),
        domain_labels(LABELS.load(spark, data_dir)),
        DOMAIN_WEIGHTS,
    ).rates
    posteriors = [
        F.coalesce(F.col("posterior")[name], F.lit(0.0)).alias(f"p_{name}")
        for name in DOMAIN_WEIGHTS
    ]
    return rates.select("doc_id", "n_tokens", *posteriors, "rate", "copies")


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A third of the documents are flagged ``held_out`` and not used for training."""
    docs = _load_documents(spark, data_dir).withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    )
    model = train_language_model(docs.filter("not held_out"))
    return identify_languages(docs.select("doc_id", "held_out", "text"), model).drop(
        "text"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word and repetition counts and whether it passes the rules for its language and source."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    failed_rules = F.array_join("failed_rules", ",").alias("failed_rules")
    return judge_quality(_load_documents(spark, data_dir)).select(
        "doc_id", *count_cols, "base_failed", "kept", failed_rules
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all vectors for the five nearest neighbours of each vector whose ID is divisible by 50."""
    vectors = EMBEDDINGS.load(spark, data_dir)
    return search(build_index(vectors), vectors.filter("vec_id % 50 = 0"), 5)


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write documents to 16 shards balanced by bytes, co-locating identical texts, and list the written rows."""
    written = write_shards(
        assign_shards(DOCUMENTS.load(spark, data_dir), SHARDS),
        new_scratch_path(spark, "shards"),
    )
    return written.select(
        "doc_id",
        text_size().alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main content as a single line and the number of site template blocks removed."""
    extracted = extract_main_text(
        PAGES.load(spark, data_dir, spread=True), separator=" "
    )
    return extracted.select(
        "page_id",
        "url",
        "text",
        F.length("text").cast("long").alias("n_chars"),
        "template_blocks",
    )


def pack_corpus(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Run ``pack_documents`` with the corpus tokenizer in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER
    )
    return pack_documents(docs, tokenizer_path, END_ID, by_word=True)


def domain_labels(labels: DataFrame) -> DataFrame:
    """Derive ``(doc_id, domain)`` from the quality and toxicity flags. The domain is null if they are inconclusive."""
    non_toxic_domain = F.when(F.col("quality") == 1, "clean").when(
        F.col("quality") == 0, "low_quality"
    )
    domain = F.when(F.col("toxic") == 1, "toxic").when(
        F.col("toxic") == 0, non_toxic_domain
    )
    return labels.select("doc_id", domain.alias("domain"))


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return DOCUMENTS.load(spark, data_dir, spread=True)
