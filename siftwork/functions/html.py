"""Extract repeated elements from stored HTML, tolerating malformed markup."""

import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from html.parser import HTMLParser
from sys import getsizeof

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

# Elements that never have content, and elements whose content is not text.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
CODE_TAGS = frozenset({"script", "style"})

# Approximate buffer limit per task. Nested records duplicate text, so a batch's output can be many times its size.
MAX_BUFFER_BYTES = 4 << 20

# Strip zero padding first. A character reference that is still this long is invalid and can exceed int()'s digit limit.
_ZERO_PADDED_CHARREF = re.compile(r"&#00+")
_OVERLONG_CHARREF = re.compile(r"&#[0-9]{1000,};?")

_CLASS_WITH_ENTITY = r"""(?i)class\s*=\s*(?:"[^"&]*+|'[^'&]*+|[^\s>&]*+)&"""


@dataclass(frozen=True)
class Selector:
    """Matches elements by tag and optional CSS class. A multi-word class must equal the entire class attribute."""

    tag: str
    css_class: str | None = None

    def matches(self, tag: str, attributes: Mapping[str, str]) -> bool:
        if tag != self.tag.lower():
            return False
        classes = attributes.get("class", "").split()
        return (
            self.css_class is None
            or self.css_class in classes
            or self.css_class == " ".join(classes)
        )

    def may_occur_in(self, html: Column) -> Column:
        """Build a prefilter that is false only for pages that cannot contain a match, so they can skip parsing."""
        if self.css_class is None:
            return html.rlike(f"(?i)<{re.escape(self.tag)}")
        return html.contains(self.css_class.partition(" ")[0]) | html.rlike(
            _CLASS_WITH_ENTITY
        )


@dataclass(frozen=True)
class Field:
    """The text or attribute to extract from a record's first descendant matching ``selector``, or the record itself."""

    selector: Selector | None = None
    attribute: str | None = None


@dataclass
class _Element:
    """A parsed element and its range of text fragments. Subsequent elements before index ``end`` are descendants."""

    tag: str
    attributes: dict[str, str]
    text_start: int
    text_end: int | None = None
    end: float = float("inf")


class TolerantParser(HTMLParser):
    """An ``HTMLParser`` that tolerates malformed pages.

    Unterminated markup is treated as text. The base class would rescan the rest of the page for each occurrence.
    """

    _no_comment_ends = False

    def parse(self, page: str) -> None:
        head, separator, tail = page.rpartition(">")
        page = head + separator + tail.replace("<", "&lt;")
        self.feed(
            _OVERLONG_CHARREF.sub(
                "\N{REPLACEMENT CHARACTER}", _ZERO_PADDED_CHARREF.sub("&#0", page)
            )
        )
        self.close()

    def parse_comment(self, i, report=1):
        end = -1 if self._no_comment_ends else super().parse_comment(i, report)
        self._no_comment_ends = end < 0
        return end

    def parse_marked_section(self, i, report=1):
        """Treat a malformed ``<![`` section as a comment instead of raising as the base class does."""
        try:
            return super().parse_marked_section(i, report)
        except AssertionError:
            return self.parse_bogus_comment(i)


class _ElementParser(TolerantParser):
    """Collects the elements with the target tags in document order.

    An end tag closes the nearest open element of its name, or is ignored. An unclosed element ends with its parent.
    """

    def __init__(self, page: str, target_tags: set[str]):
        super().__init__()
        self.elements: list[_Element] = []
        self.pieces: list[str] = []
        self._wanted = target_tags
        self._open: list[tuple[str, _Element | None]] = []
        self._open_counts: Counter[str] = Counter()
        self.parse(page)

    def handle_starttag(self, tag, attrs):
        element = None
        if tag in self._wanted:
            element = _Element(
                tag, {name: value or "" for name, value in attrs}, len(self.pieces)
            )
            self.elements.append(element)
        self._open.append((tag, element))
        self._open_counts[tag] += 1
        if tag in VOID_TAGS:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        closed_tag = None
        while self._open_counts[tag] and closed_tag != tag:
            closed_tag, element = self._open.pop()
            self._open_counts[closed_tag] -= 1
            if element:
                element.text_end, element.end = len(self.pieces), len(self.elements)

    def handle_data(self, data):
        if not (self._open and self._open[-1][0] in CODE_TAGS):
            self.pieces.append(data)

    def positions(self, selector: Selector) -> list[int]:
        return [
            i
            for i, element in enumerate(self.elements)
            if selector.matches(element.tag, element.attributes)
        ]

    def first_inside(self, parent: int, candidates: list[int]) -> int | None:
        i = bisect_right(candidates, parent)
        return (
            candidates[i]
            if i < len(candidates) and candidates[i] < self.elements[parent].end
            else None
        )

    def read(self, index: int | None, attribute: str | None) -> str | None:
        if index is None:
            return None
        element = self.elements[index]
        if attribute:
            return element.attributes.get(attribute.lower())
        return "".join(self.pieces[element.text_start : element.text_end])


def extract_page_records(
    page: str | None,
    record: Selector,
    fields: Mapping[str, Field],
    container: Selector | None = None,
) -> list[dict[str, str | None]]:
    """Extract ``fields`` from each ``record`` element in a page, restricted to the first ``container`` if given."""
    if not page:
        return []
    selectors = [record, container, *(field.selector for field in fields.values())]
    parser = _ElementParser(
        page, {selector.tag.lower() for selector in selectors if selector}
    )
    record_indices = parser.positions(record)
    if container:
        roots = parser.positions(container)
        record_indices = [
            i
            for i in record_indices
            if roots and roots[0] < i < parser.elements[roots[0]].end
        ]
    rows: list[dict[str, str | None]] = [{} for _ in record_indices]
    for name, field in fields.items():
        candidates = parser.positions(field.selector) if field.selector else None
        for row, record_index in zip(rows, record_indices):
            source_index = (
                record_index
                if candidates is None
                else parser.first_inside(record_index, candidates)
            )
            row[name] = parser.read(source_index, field.attribute)
    return rows


def html_records(
    html: Column,
    record: Selector,
    fields: Mapping[str, Field],
    container: Selector | None = None,
) -> Column:
    """Return an array of ``fields`` structs, one per ``record`` element in document order. Missing fields are null."""
    fields = dict(fields)
    arrow_type = pa.list_(pa.struct([(name, pa.string()) for name in fields]))

    @F.arrow_udf(
        ArrayType(StructType([StructField(name, StringType()) for name in fields]))
    )
    def extract_records(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for pages in batches:
            page_records = (
                extract_page_records(page.as_py(), record, fields, container)
                for page in pages
            )
            yield from (
                pa.array(batch, arrow_type)
                for batch in _iter_record_batches(page_records)
            )

    return extract_records(F.when((container or record).may_occur_in(html), html))


def _iter_record_batches(
    pages: Iterator[list[dict[str, str | None]]],
) -> Iterator[list[list[dict[str, str | None]]]]:
    """Yield batches of per-page records, flushing when the buffer reaches ``MAX_BUFFER_BYTES``. Pages are not split."""
    buffer, buffer_bytes = [], 0
    for rows in pages:
        buffer.append(rows)
        buffer_bytes += sum(
            getsizeof(row) + sum(map(getsizeof, row.values())) for row in rows
        )
        if buffer_bytes >= MAX_BUFFER_BYTES:
            yield buffer
            buffer, buffer_bytes = [], 0
    if buffer:
        yield buffer
