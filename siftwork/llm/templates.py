"""Extract the main text of web pages by removing each site's template (after Gibson, Punera and Tomkins, WWW 2005).

Each page is parsed once, before any shuffle, into hashed subtrees and text blocks. Spark counts the hashes per host,
and subtrees that recur on many of a host's pages are removed. Frequency counts miss page-specific boilerplate, such as
reader comments, and do not work for hosts with few pages, so markup heuristics handle the rest.
"""

from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from siftwork.llm.arrays import iter_batch_slices
from siftwork.llm.outline import Outline, parse_outline
from siftwork.llm.urls import url_host
from siftwork.operators.skew import lookup_join
from siftwork.runtime import materialize

PARSE_BATCH_BYTES = 4 << 20

_OUTLINE_TYPES = (
    pa.int64(),
    pa.int32(),
    pa.int8(),
    pa.string(),
    pa.int32(),
    pa.int32(),
)
_PARSED_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "content": pa.int64(),
        "outline": pa.struct(dict(zip(Outline._fields, map(pa.list_, _OUTLINE_TYPES)))),
    }
)
_EXTRACTED_TYPE = pa.struct({"text": pa.string(), "template_blocks": pa.int64()})


def extract_main_text(
    pages: DataFrame,
    separator: str = "\n",
    min_pages: int = 3,
    min_share: float = 0.03,
    sitewide_share: float = 0.8,
) -> DataFrame:
    """Return ``(page_id, url, text, template_blocks)`` for each ``(page_id, url, html)`` row.

    ``text`` holds the article's blocks in page order, with character references decoded and whitespace collapsed.
    ``template_blocks`` counts the blocks removed as part of the template; see ``detect_site_templates``.

    Null or empty HTML yields empty text. A page without a host belongs to no site. Duplicate rows are preserved, but
    copies of an article count as one page, so they are not mistaken for a template. Other columns are ignored. Pages
    are never truncated, and the share thresholds are inclusive. Empty input yields an empty result.
    """

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_batch_slices(batch["html"], PARSE_BATCH_BYTES):
                outlines = [parse_outline(page.as_py()) for page in batch["html"][rows]]
                articles = (
                    "\n".join(outline.main_blocks([False] * len(outline.roles)))
                    for outline in outlines
                )
                content_hashes = [
                    xxhash.xxh64_intdigest(article) >> 1 for article in articles
                ]
                yield pa.record_batch(
                    [
                        batch["page_id"][rows],
                        batch["url"][rows],
                        content_hashes,
                        outlines,
                    ],
                    schema=_PARSED_SCHEMA,
                )

    @F.arrow_udf(from_arrow_type(_EXTRACTED_TYPE))
    def remove_template(
        outlines: pa.Array, recurring: pa.Array, sitewide: pa.Array
    ) -> pa.Array:
        def extract_text(row: int) -> tuple[bytes, int]:
            outline = Outline(**outlines[row].as_py())
            is_template = outline.in_template(
                *({*(hashes[row].as_py() or ())} for hashes in (recurring, sitewide))
            )
            return separator.join(outline.main_blocks(is_template)).encode(), sum(
                is_template[i] for i in outline.owners
            )

        return pa.array(map(extract_text, range(len(outlines))), _EXTRACTED_TYPE)

    projected = pages.select(F.col("page_id").cast("long"), "url", "html")
    parsed = materialize(
        projected.mapInArrow(
            parse_batches, from_arrow_schema(_PARSED_SCHEMA)
        ).withColumn("host", url_host())
    )
    templates = detect_site_templates(
        parsed.select("host", "content", "outline.hashes"),
        min_pages,
        min_share,
        sitewide_share,
    )
    joined = lookup_join(
        parsed, materialize(templates), ["host"], ["page_id", "content"]
    )
    matched_hashes = [
        F.array_intersect(name, "outline.hashes") for name in ("recurring", "sitewide")
    ]
    extracted = joined.select(
        "page_id", "url", remove_template("outline", *matched_hashes).alias("extracted")
    )
    return extracted.select("page_id", "url", "extracted.*")


def detect_site_templates(
    pages: DataFrame, min_pages: int, min_share: float, sitewide_share: float
) -> DataFrame:
    """Return each host's template hashes as ``(host, recurring, sitewide)``, given ``(host, content, hashes)`` pages.

    Pages are deduplicated by host and content. A subtree is ``recurring`` if it appears on at least ``min_pages`` and
    ``min_share`` of its host's pages, and also ``sitewide`` if it appears on at least ``sitewide_share`` of them.
    Regardless of host size, each list is therefore bounded by ``1 / min_share`` times the mean subtree count per page.
    """
    unique_pages = materialize(
        pages.where("host != ''")
        .groupBy("host", "content")
        .agg(F.min("hashes").alias("hashes"))
    )
    subtrees = unique_pages.select(
        "host", F.explode(F.array_distinct("hashes")).alias("subtree")
    )
    subtree_counts = materialize(
        subtrees.groupBy("host", "subtree").count().where(F.col("count") >= min_pages)
    )
    page_counts = materialize(
        unique_pages.groupBy("host")
        .agg(F.count("*").alias("pages"))
        .where(F.col("pages") >= min_pages)
    )
    share = F.col("count") / F.col("pages")
    recurring = lookup_join(
        subtree_counts, page_counts, ["host"], ["subtree"], "inner"
    ).where(share >= min_share)
    return recurring.groupBy("host").agg(
        F.collect_list("subtree").alias("recurring"),
        F.collect_list(F.when(share >= sitewide_share, F.col("subtree"))).alias(
            "sitewide"
        ),
    )
