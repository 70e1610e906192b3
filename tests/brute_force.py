"""Brute-force reference implementations of logic that SQL cannot express. They share no code with the library."""

import ast
import html
import json
import math
import re
import unicodedata
from collections import defaultdict
from fractions import Fraction
from functools import cache


def tokens(name: str) -> set[str]:
    filtered_chars = (
        character for character in name if not 128 <= ord(character) <= 255
    )
    return set(
        "".join(
            c if unicodedata.category(c)[0] in "LN" else " " for c in filtered_chars
        )
        .lower()
        .split(" ")
    ) - {""}


def ratio(left: str, right: str) -> Fraction:
    row = [0] * (len(right) + 1)
    for left_char in left:
        prev_row, row = row, [0]
        for index, right_char in enumerate(right):
            row.append(
                prev_row[index] + 1
                if left_char == right_char
                else max(row[index], prev_row[index + 1])
            )
    return Fraction(200 * row[-1], len(left) + len(right))


@cache
def score(left: str, right: str) -> int:
    left_tokens = tokens(left)
    right_tokens = tokens(right)
    if not left_tokens or not right_tokens:
        return 0
    common_tokens = sorted(left_tokens & right_tokens)
    common_text, left_text, right_text = (
        " ".join(common_tokens + sorted(rest))
        for rest in ((), left_tokens - right_tokens, right_tokens - left_tokens)
    )
    return round(
        max(
            ratio(common_text, left_text),
            ratio(common_text, right_text),
            ratio(left_text, right_text),
        )
    )


def group_names_by_site(rows: list[dict], name_column: str) -> dict[str, set[str]]:
    names_by_site = defaultdict(set)
    for row in rows:
        if row[name_column] is not None:
            names_by_site[row["site"]].add(row[name_column])
    return names_by_site


def link(listings: list[dict], seats: list[dict]) -> list[dict]:
    names_by_site, links = group_names_by_site(listings, "name"), []
    for seat in seats:
        member = seat["committee_member"]
        scores = {
            name: score(name, member)
            for name in names_by_site[seat["site"]]
            if member is not None
        }
        matches = {name: value for name, value in scores.items() if value > 90} or {
            member: None
        }
        links += [
            {**seat, "name": name, "score": value} for name, value in matches.items()
        ]

    def find_matching_rows(row: dict, candidates: list[dict]) -> list[dict]:
        return [
            c
            for c in candidates
            if row["name"] is not None
            and c["name"] == row["name"]
            and c["site"] == row["site"]
        ]

    joined_rows = [
        {**listing, **match}
        for listing in listings
        for match in find_matching_rows(listing, links) or [{}]
    ]
    return joined_rows + [row for row in links if not find_matching_rows(row, listings)]


def find_connected_components(nodes, edges) -> list[set]:
    components = {node: {node} for node in nodes}
    for source, target in edges:
        if components[source] is not components[target]:
            merged = components[source] | components[target]
            components.update(dict.fromkeys(merged, merged))
    return list(
        {id(component): component for component in components.values()}.values()
    )


class Node:
    """An HTML element whose children are nested elements and text nodes."""

    MARKUP = re.compile(
        r"<!--.*?-->|<![^>]*>|<(script|style)\b.*?</\1>|<(/?)([a-z][a-z0-9]*)([^>]*)>",
        re.S | re.I,
    )
    ATTRIBUTE = re.compile(r"""([\w-]+)=(?:"([^"]*)"|'([^']*)'|(\S*))""")

    def __init__(self, tag: str = "", attributes: str = ""):
        self.tag, self.children = tag, []
        self.attributes = {
            name.lower(): html.unescape("".join(value))
            for name, *value in self.ATTRIBUTE.findall(attributes)
        }

    @classmethod
    def parse(cls, page: str | None) -> "Node":
        stack, offset = [cls()], 0
        for match in cls.MARKUP.finditer(page or ""):
            stack[-1].children.append(html.unescape(page[offset : match.start()]))
            offset, tag = match.end(), (match[3] or "").lower()
            if match[2]:
                del stack[
                    max(
                        (index for index, node in enumerate(stack) if node.tag == tag),
                        default=len(stack),
                    ) :
                ]
            elif tag:
                stack[-1].children.append(cls(tag, match[4]))
                if tag not in ("br", "img", "meta") and not match[4].endswith("/"):
                    stack.append(stack[-1].children[-1])
        stack[-1].children.append(html.unescape((page or "")[offset:]))
        return stack[0]

    @property
    def text(self) -> str:
        return "".join(
            child if isinstance(child, str) else child.text for child in self.children
        )

    def all(self, tag: str, css_class: str | None = None):
        for child in self.children:
            if isinstance(child, Node):
                classes = child.attributes.get("class", "")
                if child.tag == tag and css_class in (None, classes, *classes.split()):
                    yield child
                yield from child.all(tag, css_class)

    def text_of(self, tag: str, css_class: str | None = None) -> str | None:
        return next((node.text for node in self.all(tag, css_class)), None)

    def link_of(self, site: str, css_class: str) -> str | None:
        href = next(
            (node.attributes.get("href") for node in self.all("a", css_class)), None
        )
        return None if href is None else site + href

    def sections(
        self, container_tag: str, css_class: str | None, title_tag: str
    ) -> list[tuple[int, str, str]]:
        paragraphs = list(next(self.all(container_tag, css_class), Node()).all("p"))
        titles = [paragraph.text_of(title_tag) or "" for paragraph in paragraphs]
        return [
            (index, title, paragraphs[index].text.replace(title, ""))
            for index, title in enumerate(titles)
        ]


class ParsedCrawl:
    """Records parsed from the latest successful fetch of each site page."""

    def __init__(self, fetches: list[dict]):
        successful_fetches = sorted(
            (fetch for fetch in fetches if fetch["html"] is not None),
            key=lambda fetch: fetch["page_id"],
        )
        self.pages = {
            (fetch["site"], fetch["url"]): fetch["html"] for fetch in successful_fetches
        }
        sites = {fetch["site"] for fetch in fetches}
        self.areas = [
            {
                "site": site,
                "area_index": area_index,
                "research_area": item.text_of("a", "taxonomy-term__link"),
                "research_description": item.text_of(
                    "div", "taxonomy-term__description"
                ),
                "research_url": item.link_of(site, "taxonomy-term__link"),
            }
            for site in sites
            for area_index, item in enumerate(
                self._page(site, site + "/research/areas").all("li", "taxonomy-term")
            )
        ]
        self.listings = [
            {
                **area,
                "person_index": person_index,
                "name": item.text_of("div", "personnel-list__person-name"),
                "description": item.text_of("div", "personnel-list__person-role"),
                "url": item.link_of(area["site"], "personnel-list__person-link"),
            }
            for area in self.areas
            for person_index, item in enumerate(
                self._page(area["site"], area["research_url"]).all(
                    "li", "personnel-list__person-item"
                )
            )
        ]
        roster_selector = ("div", "text-plus-image text-plus-image__noimage", "strong")
        self.sections = [
            (site, *section)
            for site in sites
            for section in self._page(site, site + "/people/committees").sections(
                *roster_selector
            )
        ]
        self.seats = [
            {
                "site": site,
                "section_index": section_index,
                "seat_index": seat_index,
                "committee_title": title.strip() or "Executive Committee",
                "committee_member": member,
            }
            for site, section_index, title, body in self.sections
            for seat_index, member in enumerate(self._members(body))
        ]

    def _page(self, site: str, url: str | None) -> Node:
        return Node.parse(self.pages.get((site, url)))

    @staticmethod
    def _members(body: str) -> list[str]:
        for marker in ("(ex officio)", "(Chair)", "ex officio)", "(Chair"):
            body = body.replace(marker, "")
        names = map(str.strip, re.split(",|\r\n", body))
        return [
            name
            for name in names
            if len(name) >= 2 and not re.search("chair", name, re.I)
        ]


_TYPE_NAMES = {"str": "string", "int": "integer", "bool": "boolean", "NoneType": "none"}


def parse_literal(cell: str | None):
    """Parse a cell as a JSON-compatible Python literal, or return ``NotImplemented`` if it is not one."""

    def is_json_compatible(value) -> bool:
        if isinstance(value, dict):
            return all(isinstance(key, str) for key in value) and is_json_compatible(
                [*value, *value.values()]
            )
        if isinstance(value, (list, tuple)):
            return all(map(is_json_compatible, value))
        if isinstance(value, str):
            return all(unicodedata.category(character) != "Cs" for character in value)
        return (
            value is None
            or isinstance(value, int)
            or (isinstance(value, float) and math.isfinite(value))
        )

    try:
        value = ast.literal_eval(cell)
    except (ValueError, SyntaxError, TypeError):
        return NotImplemented
    return value if is_json_compatible(value) else NotImplemented


def decode(cell: str) -> tuple[str, str | None]:
    value = parse_literal(cell)
    type_name = (
        "text"
        if value is NotImplemented
        else _TYPE_NAMES.get(type(value).__name__, type(value).__name__)
    )
    if type_name not in ("string", "none"):
        value = (
            cell
            if type_name == "text"
            else json.dumps(value, ensure_ascii=False, separators=",:")
        )
    return type_name, None if value in ("", " ") else value


def auc(labels: list[bool | None], scores: list[float]) -> float:
    positives = [value for label, value in zip(labels, scores) if label is True]
    negatives = [value for label, value in zip(labels, scores) if label is False]
    return sum((p > n) + (p == n) / 2 for p in positives for n in negatives) / (
        len(positives) * len(negatives)
    )
