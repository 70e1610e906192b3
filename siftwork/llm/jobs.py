"""Jobs that read input paths, apply a corpus operator and write output tables. Each job returns its main table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from siftwork.llm import (
    jaccard,
    language,
    mixing,
    nearest,
    packing,
    quality,
    secrets,
    sharding,
    templates,
    urls,
)
from siftwork.llm.tables import DOCUMENTS, DOMAIN_LABELS, EMBEDDINGS, PAGES, TEXTS
from siftwork.sources.files import validate_no_path_overlap
from siftwork.sources.tables import write_table


def extract_text(spark: SparkSession, pages: str, output: str) -> DataFrame:
    """Extract the main text of each page and write it to ``texts``."""
    validate_no_path_overlap(spark, output, [pages])
    return write_table(
        templates.extract_main_text(PAGES.read(spark, pages)), f"{output}/texts"
    )


def filter_urls(
    spark: SparkSession,
    pages: str,
    output: str,
    allow: Sequence[str] = (),
    block: Sequence[str] = (),
) -> DataFrame:
    """Classify page URLs with allow and block rules (e.g. example.org/docs/) and write the results to ``verdicts``."""
    validate_no_path_overlap(spark, output, [pages])
    raw_rules = {urls.ALLOW: allow, urls.BLOCK: block}
    rule_parts = [
        (verdict, *rule.partition("/"))
        for verdict in raw_rules
        for rule in raw_rules[verdict]
    ]
    rules = [
        urls.UrlRule(verdict, host.lower(), slash + path)
        for verdict, host, slash, path in rule_parts
    ]
    return write_table(
        urls.classify_urls(PAGES.read(spark, pages), rules), f"{output}/verdicts"
    )


def identify_languages(
    spark: SparkSession, documents: str, labelled: str, output: str
) -> DataFrame:
    """Train a classifier on the labelled documents and write ``documents`` with their predicted languages."""
    validate_no_path_overlap(spark, output, [documents, labelled])
    docs = TEXTS.read(spark, documents)
    model = language.train_language_model(DOCUMENTS.read(spark, labelled))
    return write_table(language.identify_languages(docs, model), f"{output}/documents")


def judge_quality(
    spark: SparkSession, documents: str, output: str, reach: float = 3.0
) -> DataFrame:
    """Write each document's counts and failed quality rules to ``verdicts``."""
    validate_no_path_overlap(spark, output, [documents])
    return write_table(
        quality.judge_quality(DOCUMENTS.read(spark, documents), reach=reach),
        f"{output}/verdicts",
    )


def deduplicate(
    spark: SparkSession,
    documents: str,
    output: str,
    width: int = 5,
    threshold: float = 0.75,
) -> DataFrame:
    """Keep one document per near-duplicate group and write the result to ``documents``."""
    validate_no_path_overlap(spark, output, [documents])
    deduplicated = jaccard.drop_near_duplicates(
        TEXTS.read(spark, documents), width, threshold
    )
    return write_table(deduplicated, f"{output}/documents")


def link_similar(
    spark: SparkSession,
    documents: str,
    output: str,
    width: int = 5,
    threshold: float = 0.75,
) -> DataFrame:
    """Write all similar pairs of distinct texts to ``links`` and each document's class and link count to ``groups``."""
    validate_no_path_overlap(spark, output, [documents])
    result = jaccard.jaccard_join(
        TEXTS.read(spark, documents), width, threshold, all_links=True
    )
    write_table(result.links, f"{output}/links")
    return write_table(result.groups, f"{output}/groups")


def redact(spark: SparkSession, documents: str, output: str) -> DataFrame:
    """Redact secrets and write ``documents`` with the redacted text and the original span of each secret."""
    validate_no_path_overlap(spark, output, [documents])
    scanned = secrets.scan_secrets(TEXTS.read(spark, documents))
    return write_table(
        scanned.withColumn("text", scanned.redacted_text).drop("redacted_text"),
        f"{output}/documents",
    )


def mix(
    spark: SparkSession,
    documents: str,
    labels: str,
    weights: Sequence[str],
    output: str,
    max_rate: float = 4.0,
) -> DataFrame:
    """Sample by domain weight (e.g. news=0.7) and write the sampling ``rates`` and the sampled ``documents``."""
    validate_no_path_overlap(spark, output, [documents, labels])
    targets = {
        domain: float(weight)
        for domain, _, weight in (spec.rpartition("=") for spec in weights)
    }
    docs = TEXTS.read(spark, documents)
    mixture = mixing.mix_domains(
        docs, DOMAIN_LABELS.read(spark, labels), targets, max_rate=max_rate
    )
    write_table(mixture.rates, f"{output}/rates")
    return write_table(mixing.sample_mixture(docs, mixture), f"{output}/documents")


def find_neighbours(
    spark: SparkSession, vectors: str, queries: str, output: str, count: int = 5
) -> DataFrame:
    """Find the nearest vectors for each query and write them to ``neighbours``."""
    validate_no_path_overlap(spark, output, [vectors, queries])
    hits = nearest.search(
        nearest.build_index(EMBEDDINGS.read(spark, vectors)),
        EMBEDDINGS.read(spark, queries),
        count,
    )
    return write_table(hits, f"{output}/neighbours")


def pack(
    spark: SparkSession,
    documents: str,
    tokenizer: str,
    end_id: int,
    output: str,
    length: int = 4096,
    pad_id: int = 0,
) -> DataFrame:
    """Tokenise the documents with a vocabulary file and write them as packed, padded ``sequences``."""
    validate_no_path_overlap(spark, output, [documents])
    segments = packing.pack_documents(
        TEXTS.read(spark, documents), tokenizer, end_id, length
    )
    return write_table(
        packing.assemble_sequences(segments, pad_id, length), f"{output}/sequences"
    )


def shard(
    spark: SparkSession, documents: str, output: str, shards: int = 16
) -> DataFrame:
    """Write the documents to ``shards`` of roughly equal byte size. That directory must not already exist."""
    validate_no_path_overlap(spark, output, [documents])
    return sharding.write_shards(
        sharding.assign_shards(TEXTS.read(spark, documents), shards), f"{output}/shards"
    )
