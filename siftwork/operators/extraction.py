"""Extract structured records from fetched HTML pages."""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siftwork.functions.html import Field, Selector, html_records
from siftwork.functions.text import ROLE_MARKERS, strip_markers, trim_space
from siftwork.operators.dedupe import keep_last
from siftwork.runtime import repartition_if_small


def parse_current_pages(
    pages: DataFrame, record_exprs: Mapping[str, Column]
) -> DataFrame:
    """Return ``(site, url, page_id, record_exprs...)`` for each page's latest successful fetch.

    Pages are parsed before deduplication so that only the much smaller parsed records are shuffled for that step.
    """
    fetched = repartition_if_small(
        pages.select("page_id", "site", "url", "html").dropna(subset=["html"])
    )
    return keep_last(
        fetched.withColumns(dict(record_exprs)).drop("html"), ["site", "url"], "page_id"
    )


def explode_records(
    df: DataFrame,
    keep_cols: Sequence[str],
    records_col: Column | str,
    position_col: str,
) -> DataFrame:
    """Explode an ``html_records`` array into one row per record, with its zero-based position in the page."""
    # With an inner explode, Spark infers a filter and pushes it down to the scan, which would parse every page twice.
    exploded = df.select(*keep_cols, F.posexplode_outer(records_col)).dropna(
        subset=["pos"]
    )
    return exploded.select(
        *keep_cols, F.col("pos").cast("long").alias(position_col), "col.*"
    )


def join_linked_pages(
    parents: DataFrame, link_col: str, parsed_pages: DataFrame, records_col: str
) -> DataFrame:
    """Left join ``records_col`` from each parent's linked page on the same site. Missing pages yield null."""
    return parents.join(
        parsed_pages.select("site", F.col("url").alias(link_col), records_col),
        ["site", link_col],
        "left",
    )


def paragraphs(html: Column, container: Selector, title: Selector) -> Column:
    """Extract the paragraphs of a page's first ``container`` as ``html_records`` for ``split_sections``."""
    return html_records(
        html, Selector("p"), {"title": Field(title), "text": Field()}, container
    )


def split_sections(
    df: DataFrame, keep_cols: Sequence[str], records_col: Column | str
) -> DataFrame:
    """Return one row per paragraph, with its ``title`` (``''`` if missing) and the remaining text as ``body``."""
    sections = explode_records(df, keep_cols, records_col, "section_index").fillna(
        {"title": ""}
    )
    return sections.withColumn("body", F.replace("text", "title")).drop("text")


def explode_roster(
    sections: DataFrame,
    markers: Sequence[str] = ROLE_MARKERS,
    stop_words: Sequence[str] = ("chair",),
    retrim: bool = True,
) -> DataFrame:
    """Explode each ``body`` into one ``committee_member`` row per name, numbered by ``seat_index``.

    Names are split on commas or CRLF. Role markers are removed, and entries that are shorter than two characters or
    still contain a stop word are dropped. If ``retrim`` is false, whitespace left by a removed marker is preserved.
    """

    def is_name(entry: Column) -> Column:
        is_valid = F.length(entry) > 1
        for word in stop_words:
            is_valid &= ~entry.rlike(f"(?iu){re.escape(word)}")
        return is_valid

    lines = F.flatten(
        F.transform(
            F.split("body", ","),
            lambda entry: F.split(strip_markers(entry, markers), "\r\n"),
        )
    )
    names = F.filter(F.transform(lines, trim_space) if retrim else lines, is_name)
    members = sections.select(
        "*", F.posexplode(names).alias("seat_index", "committee_member")
    )
    return members.withColumn("seat_index", F.col("seat_index").cast("long")).drop(
        "body"
    )
