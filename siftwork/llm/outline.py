"""Parse an HTML page into hashed block-level subtrees and the text blocks they contain."""

import re
from collections import Counter
from collections.abc import Collection
from enum import IntEnum
from typing import NamedTuple

import xxhash

from siftwork.functions.html import VOID_TAGS, TolerantParser

# Tags grouped by their role in text extraction. All others are inline.
NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
PROSE_TAGS = frozenset(
    """blockquote caption dd dl dt figcaption figure h2 h3 h4 h5 h6 li ol p pre table tbody td tfoot th thead tr
    ul""".split()
)
LAYOUT_TAGS = frozenset(
    "address article body center details div fieldset form h1 header hgroup hr html legend main section summary".split()
)
BLOCK_TAGS = BOILERPLATE_TAGS | PROSE_TAGS | LAYOUT_TAGS
# Start tags that implicitly close an open element whose end tag is missing.
IMPLICITLY_CLOSED_BY = {
    "p": BLOCK_TAGS,
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "tr": {"tr"},
}
IMPLICITLY_CLOSED_BY |= dict.fromkeys(["td", "th"], {"td", "th", "tr"})

# ARIA roles, and words in class names and ids, that mark the boilerplate around an article.
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu menubar navigation search".split()
)
BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement advertising adverts aside banner breadcrumb breadcrumbs comment comments consent
    cookie cookies copyright disclaimer foot footer gdpr masthead menu modal nav navbar navigation newsletter notice
    pager pagination popup promo rail recommended related replies reply responses share sharing side sidebar signup
    social sponsor sponsored subscribe toolbar topbar widget""".split()
)
# Words that indicate an element's position or shape, the main content, and page state, respectively.
LAYOUT_WORDS = frozenset(
    "area bar block bottom box container left list main page right section site slot top wrapper".split()
)
CONTENT_WORDS = frozenset("article content entry main post story".split())
STATE_WORDS = frozenset("category has no tag with without".split())

_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_TAG_START = re.compile(r"<[A-Za-z/!?]")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class Role(IntEnum):
    """A subtree's role, inferred from markup alone. ``FURNITURE`` marks boilerplate."""

    LAYOUT = 0
    FURNITURE = 1
    PROSE = 2
    TITLE = 3
    ARTICLE = 4
    MAIN = 5


class Outline(NamedTuple):
    """Subtrees in document order (0 is the page root), and text blocks with their subtree and link text length."""

    hashes: list[int]
    parents: list[int]
    roles: list[int]
    texts: list[str]
    owners: list[int]
    linked: list[int]

    def in_template(
        self, recurring: Collection[int], sitewide: Collection[int]
    ) -> list[bool]:
        """Flag recurring subtrees and their descendants. Prose must be ``sitewide``, since articles share lines too."""
        nodes = zip(self.hashes, self.roles)
        return self._inherited(
            [
                digest in (sitewide if role >= Role.PROSE else recurring)
                for digest, role in nodes
            ]
        )

    def main_blocks(self, deleted: list[bool]) -> list[str]:
        """Return the article's text blocks, excluding ``deleted`` subtrees and those marked as boilerplate."""
        excluded = self._inherited(
            [flag or role == Role.FURNITURE for flag, role in zip(deleted, self.roles)]
        )
        blocks = [
            block
            for block in zip(self.texts, self.owners, self.linked)
            if not excluded[block[1]]
        ]
        weights = [0] * len(excluded)
        for text, owner, link_chars in blocks:
            weights[owner] += max(len(text) - link_chars, 1)
        for i in range(len(excluded) - 1, 0, -1):
            weights[self.parents[i]] += weights[i]
        roots = self._article_roots(weights)
        in_article = self._inherited([i in roots for i in range(len(excluded))])
        has_article_role = any(self.roles[root] == Role.ARTICLE for root in roots)
        return [
            text
            for text, owner, link_chars in blocks
            if in_article[owner]
            and (
                has_article_role
                or self.roles[owner] == Role.TITLE
                or link_chars < 0.6 * len(text)
            )
        ]

    def _article_roots(self, weights: list[int]) -> set[int]:
        """Return the subtree indices of the explicitly marked articles and their title.

        Falls back to the title's nearest ancestor with substantial body text, or the container with most of the text.
        """
        titles, articles, mains = (
            [
                i
                for i, node_role in enumerate(self.roles)
                if node_role == role and weights[i]
            ]
            for role in (Role.TITLE, Role.ARTICLE, Role.MAIN)
        )
        scope = max(mains, key=weights.__getitem__, default=0)
        path = (
            [
                max(
                    titles,
                    key=lambda i: (
                        self.roles[self.parents[i]],
                        weights[self.parents[i]],
                    ),
                )
            ]
            if titles
            else []
        )
        while path and path[-1]:
            path.append(self.parents[path[-1]])
        if titled_articles := {*articles} & {
            *path,
            *(self.parents[title] for title in titles),
        }:
            return titled_articles
        if articles and 4 * sum(weights[i] for i in articles) >= weights[scope]:
            return {*articles, *path[:1]}
        if scope in path:
            body_weight = weights[scope] - weights[path[0]]
            return {
                next(
                    i
                    for i in path
                    if 4 * (weights[i] - weights[path[0]]) >= body_weight
                )
            }
        containers = (
            i
            for i in self.parents
            if self.roles[i] == Role.LAYOUT and weights[i] >= 0.75 * weights[0]
        )
        return {scope or max(containers, default=0), *path[:1]}

    def _inherited(self, flags: list[bool]) -> list[bool]:
        for i, parent in enumerate(self.parents):
            flags[i] = flags[i] or flags[parent]
        return flags


def parse_outline(html: str | None) -> Outline:
    """Parse any markup into an outline. Subtree hashes cover tags and text, not attributes, which vary within a site.

    As in a browser, an unterminated tag or comment at the end of a truncated page is not treated as text.
    """
    html, parser = html or "", _OutlineParser()
    unterminated_tag = _TAG_START.search(html, html.rfind(">") + 1)
    parser.parse(html[: unterminated_tag.start()] if unterminated_tag else html)
    return parser.finish()


class _Subtree:
    """Accumulated parser state for a block element and its descendants."""

    def __init__(self, at: int, tag: str, in_content: bool = False):
        self.at = at
        self.tag = tag
        self.in_content = in_content
        self.digest = xxhash.xxh64(tag)
        self.children: dict[tuple, int] = {}
        self.length = self.body_length = 0
        self.has_title = tag == "h1"
        self.has_main = tag == "main"


class _OutlineParser(TolerantParser):
    def __init__(self):
        super().__init__()
        self._outline = Outline([0], [0], [Role.PROSE], [], [], [])
        self._blocks = [_Subtree(0, "")]
        self._suspects = []
        self._stack: list[tuple[str, str]] = []
        self._depths: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._linked = self._unseen = 0

    def handle_starttag(self, tag, attrs):
        while (
            tag in IMPLICITLY_CLOSED_BY.get(self._blocks[-1].tag, ())
            and not self._unseen
        ):
            self.handle_endtag(self._blocks[-1].tag)
        if tag in VOID_TAGS:
            self.handle_data(" " if tag in ("br", "hr") else "")
            return
        attributes = {name: value or "" for name, value in attrs}
        if (tag in BLOCK_TAGS or "-" in tag) and not self._unseen:
            kind = "block"
            self._begin_subtree(tag, attributes)
        elif (
            tag in NON_TEXT_TAGS
            or _is_hidden(attributes)
            or _has_boilerplate_name(attributes)
        ):
            kind = "unseen"
            self._unseen += 1
        else:
            kind = "inline"
        self._stack.append((tag, kind))
        self._depths[tag] += 1

    def handle_endtag(self, tag):
        closed_tag = None
        if not self._depths[tag] and tag in ("p", "br"):
            self.handle_data(" ")
        while self._depths[tag] and closed_tag != tag:
            closed_tag, kind = self._stack.pop()
            self._depths[closed_tag] -= 1
            self._unseen -= kind == "unseen"
            if kind == "block":
                self._end_subtree()

    def handle_data(self, data):
        if not self._unseen:
            self._pieces.append(data)
            self._linked += len(data.strip()) if self._depths["a"] else 0

    def parse_comment(self, i, report=1):
        if self.rawdata.startswith(("<!-->", "<!--->"), i):
            return self.rawdata.index(">", i) + 1
        end = super().parse_comment(i, report)
        return len(self.rawdata) if end < 0 else end

    def finish(self) -> Outline:
        while self._stack:
            self.handle_endtag(self._stack[-1][0])
        self._end_text()
        root = self._blocks[0]
        self._outline.hashes[0] = root.digest.intdigest() >> 1
        for subtree in self._suspects:
            contains_article = (
                subtree.has_main
                or subtree.has_title
                and 2 * subtree.body_length > root.body_length
            )
            if not contains_article:
                self._outline.roles[subtree.at] = Role.FURNITURE
        return self._outline

    def _begin_subtree(self, tag: str, attributes: dict[str, str]) -> None:
        self._end_text()
        parent = self._blocks[-1]
        role = _classify_role(tag, attributes)
        words = (
            _words(f"{tag} {attributes.get('class', '')} {attributes.get('id', '')}")
            if attributes
            else [tag]
        )
        is_page = tag in ("html", "body")
        in_content = not is_page and (
            parent.in_content or not CONTENT_WORDS.isdisjoint(words)
        )
        subtree = _Subtree(len(self._outline.roles), tag, in_content)
        if not is_page and (
            tag == "form"
            or "header" in words
            and not in_content
            or _has_boilerplate_name(attributes)
        ):
            self._suspects.append(subtree)
        self._blocks.append(subtree)
        self._outline.hashes.append(0)
        self._outline.parents.append(parent.at)
        self._outline.roles.append(Role.PROSE if is_page else role)
        # Treat repeated sibling containers as paragraphs when they are in the content or follow a title.
        sibling = parent.children.setdefault(
            (tag, attributes.get("class") if role == Role.LAYOUT else role), subtree.at
        )
        if (
            role == Role.LAYOUT
            and sibling != subtree.at
            and (parent.in_content or ("h1", Role.TITLE) in parent.children)
        ):
            self._outline.roles[sibling] = self._outline.roles[subtree.at] = Role.PROSE

    def _end_subtree(self) -> None:
        self._end_text()
        subtree = self._blocks.pop()
        parent = self._blocks[-1]
        self._outline.hashes[subtree.at] = subtree.digest.intdigest() >> 1
        if subtree.length:
            parent.digest.update(subtree.digest.digest())
            parent.length += subtree.length
            parent.body_length += subtree.body_length
            parent.has_title |= subtree.has_title
            parent.has_main |= subtree.has_main

    def _end_text(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            owner = self._blocks[-1]
            owner.digest.update(text)
            owner.length += len(text)
            owner.body_length += (
                0 if owner.tag == "h1" else max(len(text) - self._linked, 0)
            )
            self._outline.texts.append(text)
            self._outline.owners.append(owner.at)
            self._outline.linked.append(self._linked)
        self._pieces, self._linked = [], 0


def _classify_role(tag: str, attributes: dict[str, str]) -> Role:
    aria_role = attributes.get("role", "").lower()
    if (
        tag in BOILERPLATE_TAGS
        or aria_role in BOILERPLATE_ROLES
        or _is_hidden(attributes)
    ):
        return Role.FURNITURE
    if "article" in (tag, aria_role) or attributes.get("itemprop") == "articleBody":
        return Role.ARTICLE
    if "main" in (tag, aria_role):
        return Role.MAIN
    return (
        Role.TITLE if tag == "h1" else Role.PROSE if tag in PROSE_TAGS else Role.LAYOUT
    )


def _is_hidden(attributes: dict[str, str]) -> bool:
    return (
        "hidden" in attributes
        or "style" in attributes
        and bool(_HIDDEN_STYLE.search(attributes["style"]))
    )


def _has_boilerplate_name(attributes: dict[str, str]) -> bool:
    """Return whether a class name or id marks the element as boilerplate.

    Ids are often generated from headings, so an id matches only if all its non-layout words are boilerplate words.
    """
    for words in map(_words, attributes.get("class", "").split()):
        if not BOILERPLATE_WORDS.isdisjoint(words) and words[0] not in STATE_WORDS:
            return True
    id_words = (
        {*_words(attributes["id"])} - LAYOUT_WORDS if "id" in attributes else None
    )
    return bool(id_words) and id_words <= BOILERPLATE_WORDS


def _words(name: str) -> list[str]:
    return [word.lower() for word in _NAME_WORD.findall(name)]
