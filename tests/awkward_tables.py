"""Small, schema-valid tables of edge cases: skewed keys, nulls, duplicates, ties and malformed text.

All names, answers and malformed markup here are synthetic test data.
"""

import random
from datetime import datetime, timedelta
from pathlib import Path

from siftwork.sources import tables
from tests.helpers import write_table_rows

NAMES = [
    "Ada Quill",
    "QUILL, Ada",
    "Ada M. Quill",
    " Ada Quill ",
    "Ada\xa0Quill",
    "Quill",
    "Jon Marlowe",
    "John Marlowe",
    "Katharine Johnsson",
    "Katharin Johnson",
    "Sara Lindt",
    "Sana Lindt",
    "Matt Vole",
    "Matthew Vole",
    "Zoë Ängel",
    "Zoe\N{COMBINING DIAERESIS} Angel",
    "Дежижо Рякыдямам",
    "Дежижо Рякыдямм",
    "--",
    "??",
    "",
    'A & <B> "C"\r\n\tD',
    "Bell\x07 Tone",
    "Bell Tone",
    "\U0001f600 Smile",
    "\N{FULLWIDTH TILDE} Smile",
    "Maps",
    None,
    "two guests from the harbour office and one observer who is yet to be named by the board",
    "two guests from the harbor office and one observer who is yet to be named by a board",
]
GROUPS = [
    "Maps",
    "Art",
    "Art ",
    "Tides, Kilns",
    "Board",
    "",
    "Quill",
    "Jon Marlowe",
    "Ink\x0b",
    "Ink",
    None,
    None,
]
SITES = ["https://big.example", "https://b.example", "https://c.example"]
LANGUAGES = [
    None,
    None,
    "en",
    "de",
    "fr",
    "fr ",
    "zh",
    "zh-CN",
    "yo",
    "xh",
    "xh, zu",
    "fr, it",
    "EN",
    "None",
    "",
    " ",
    "  ",
]
TEXTS = [
    "the quiet harbour",
    "der stille hafen",
    "le port tranquille",
    "静かな港",
    "",
    " ",
    "1234",
    "None",
    "NA",
    None,
    None,
    ' say "hi", \\ then\r\nleave\n ',
    "\ttabbed\r",
    "\U0001f600",
    "#hash",
]
QUERIES = [
    "s?q=%22Maps%22+topic%3Agis&per_page=9&page=2",
    's?q="Maps"+topic:gis&per_page=9&page=1&page=3',
    "s?q=Maps+topic%3agis",
    "s?q=%22Humanities%22&page=1",
    "s?q=humanities",
    "&page=1",
    "s?q=%3%22A",
    "",
    None,
]
TIMES = [
    None,
    "2022-10-10",
    "2022-10-10 00:00:00",
    "2023-01-02T03:04:05.123456",
    "2023-01-02 03:04:05.1",
    "2021-05-06",
    "2023-02-30",
    "2023-1-2",
    "2023-01-02 24:00:00",
    "2023-01-02T03:04:05Z",
    "2023-01-02\n",
    "2023",
    "NaT",
    "",
    "2023-01-02 03:04:05.1234567",
]
TERMS = ["Digital Humanities", "Digital Humanities", "digital humanities", None]
ANSWERS = ["y", "n", "n", "N", "no", "n ", "", None]
CELLS = [
    "plain",
    None,
    None,
    "",
    " ",
    "  ",
    "' '",
    "''",
    "None",
    "'None'",
    "nan",
    "1985",
    "1985.0",
    "1.50",
    "050",
    "123-45",
    "4, 6",
    "(7,)",
    "(1861, None)",
    "(True, 1.0)",
    "(1, 2, 3)",
    "[1, 2]",
    "True",
    "False",
    "0",
    "1e999",
    "{1: 2}",
    "{1, 2}",
    "b'x'",
    "['a', None, 3, 'é']",
    '["a",None,3,"é"]',
    "[]",
    "{}",
    "['cut off",
    "{'a': }",
    "__import__('os')",
    "u'x'",
    "{'a': ' P ', 'b': 7, 'c': 1970}",
    "{'c': True, 'a': None}",
    "{'c': 99999999999999999999}",
    "{'c': '1970'}",
    "[{'a': 'S'}, {'a': 1}, 'x', {'z': 'y'}, {'a': 'S'}]",
    "'\\ud800'",
    " 12",
    "-3",
    "1_0",
]
COLUMN_NAMES = [
    "title",
    "Title",
    "place",
    "a.b",
    "year",
    "notes",
    "record_id",
    "gone",
    "unmapped",
    "fresh",
    "\U0001f600",
]
CATEGORIES = ["well suited for categorical", "could be categorical", None]


class _RandomDataGenerator(random.Random):
    def hot(self, values):
        """Sample with skew: return the first value with probability 1/3, otherwise choose uniformly."""
        return values[0] if self.random() < 1 / 3 else self.choice(values)

    def ids(self, count: int) -> list[int]:
        return self.sample(range(-5, 3 * count), count)

    def moment(self) -> datetime:
        return datetime(2024, 1, 1) + timedelta(hours=self.randrange(120))

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + [self.hot(rows) for _ in range(len(rows) // 2)]
        self.shuffle(rows)
        return rows


def write_all_tables(folder: Path, seed: int = 1) -> None:
    dice = _RandomDataGenerator(seed)
    generators = {
        tables.SITE_PAGES: _generate_site_pages,
        tables.WEB_PAGES: _generate_web_pages,
        tables.PEOPLE_ROWS: _generate_people,
        tables.COMMITTEE_SEATS: _generate_committee_seats,
        tables.REPO_RESULTS: _generate_search_results,
        tables.USER_RESULTS: _generate_search_results,
        tables.SERIAL_RECORDS: _generate_serial_records,
        tables.COLUMN_PROFILES: _generate_column_profiles,
        tables.COLUMN_MAPPING: _generate_column_mappings,
        tables.BORROW_EVENTS: _generate_loans,
        tables.ORDER_LINES: _generate_order_lines,
        tables.ENTITY_DECISIONS: _generate_entity_decisions,
        tables.ROW_DECISIONS: _generate_row_decisions,
        tables.FEATURE_DECISIONS: _generate_feature_decisions,
    }
    for table, generate_rows in generators.items():
        write_table_rows(table, generate_rows(dice), table.location(folder))


def _generate_markup(
    dice: _RandomDataGenerator, fragments: list[str], num_fragments: int
) -> str:
    noise = [
        "</li>",
        "</div>",
        "</p>",
        "</a>",
        "</em>",
        "<br>",
        "<br/>",
        "</br>",
        "<span>",
        "<p/>",
        "&amp;",
        "&nbsp;",
        "&#246;",
        "\r\n",
        "\n",
        ", ",
        " a < b ",
        "<!-- <p><li class='taxonomy-term'> -->",
        "<script>'</p><li>'</script>",
        "<STYLE>p > b {}</STYLE>",
    ]
    names = [name for name in NAMES if name and "<" not in name]
    return "".join(
        dice.choice(dice.choice([fragments, fragments, noise, names]))
        for _ in range(num_fragments)
    )


def _generate_site_pages(dice: _RandomDataGenerator) -> list[dict]:
    paths = [f"/a{number}" for number in range(5)]
    index_fragments = [
        *(
            f'<li class="x taxonomy-term"><a class="taxonomy-term__link" href="{path}">{path}</a>'
            for path in paths
        ),
        "<LI CLASS=taxonomy-term><A class='taxonomy-term__link' HREF=/gone>Board",
        '<li class="taxonomy-term-more">',
        '<li class="taxonomy-term"><a class="taxonomy-term__link">',
        '<div class="taxonomy-term__description">',
    ]
    listing_fragments = [
        *(
            f'<li class="personnel-list__person-item"><div class="personnel-list__person-name">{name}</div>'
            for name in NAMES[:14]
        ),
        '<li class="personnel-list__person-item"></li>',
        '<div class="personnel-list__person-role">',
        '<a class="personnel-list__person-link" href="/p?a=1&amp;b=2">',
    ]
    roster_fragments = [
        "</p><p>",
        "</p><p><strong> Board</strong>",
        "<p><strong>/a1</strong>",
        " (Chair), ",
        "(ex officio)",
        ", ",
        "Co-chair,",
    ]
    roster_prefix = '<div class="text-plus-image"><p>no</p></div><div class="text-plus-image text-plus-image__noimage">'
    pages = []
    for site in SITES:
        for _ in range(2):
            pages.append(
                (site, "/research/areas", _generate_markup(dice, index_fragments, 30))
            )
            pages.append(
                (
                    site,
                    "/people/committees",
                    roster_prefix
                    + "<div>" * 5
                    + _generate_markup(dice, roster_fragments, 120),
                )
            )
        pages += [
            (site, dice.hot(paths[:3]), _generate_markup(dice, listing_fragments, 25))
            for _ in range(9)
        ]
        pages += [(site, path, None) for path in ("/research/areas", "/a0", "/a3")] + [
            (site, "/a4", "")
        ]
    return [
        {"page_id": page_id, "site": site, "url": site + path, "html": html}
        for page_id, (site, path, html) in zip(dice.ids(len(pages)), pages)
    ]


def _generate_web_pages(dice: _RandomDataGenerator) -> list[dict]:
    fragments = [
        "<article>",
        "<ARTICLE id=1>",
        "</article>",
        "<p>",
        "<p>",
        "<P>",
        "<b>",
        "<b>Quill</b>",
        "</b>",
    ]
    return [
        {
            "page_id": page_id,
            "url": "same",
            "html": _generate_markup(dice, fragments, 60) if page_id % 9 else None,
        }
        for page_id in dice.ids(40)
    ]


def _generate_people(dice: _RandomDataGenerator) -> list[dict]:
    random_rows = [
        {
            "site": dice.hot(SITES),
            "name": dice.hot(NAMES),
            "committee_member": dice.hot(NAMES),
            "research_area": dice.hot(GROUPS),
            "committee_title": dice.hot(GROUPS[::-1]),
            **{
                name: dice.choice(TEXTS)
                for name in (
                    "description",
                    "url",
                    "research_url",
                    "research_description",
                )
            },
        }
        for _ in range(150)
    ]
    chain_rows = [
        {
            "site": "chain",
            "name": f"p{n * 7 % 41}",
            "research_area": f"g{n}",
            "committee_title": f"g{n + 1}",
        }
        for n in range(41)
    ]
    isolated_rows = [
        {"site": "lonely", "name": "Solo"},
        {"site": "lonely", "name": "Uno", "research_area": "Own"},
        {"site": "bare"},
    ]
    all_rows = random_rows + chain_rows + isolated_rows
    return [
        {"row_id": row_id, **row}
        for row_id, row in zip(dice.ids(len(all_rows)), all_rows)
    ]


def _generate_committee_seats(dice: _RandomDataGenerator) -> list[dict]:
    return [
        {
            "seat_id": seat_id,
            "site": dice.hot([*SITES, "lonely", "unlisted"]),
            "committee_title": dice.choice(GROUPS),
            "committee_member": dice.hot(NAMES),
        }
        for seat_id in dice.ids(130)
    ]


def _get_entity_keys() -> list[str | None]:
    return [
        "hot/one",
        "Hot/One",
        "",
        None,
        None,
        *(f"e{number}" for number in range(90)),
    ]


def _generate_search_results(dice: _RandomDataGenerator) -> list[dict]:
    rows = []
    for ordinal in dice.ids(400):
        entity_key = dice.hot(_get_entity_keys())
        text = dice.hot(TEXTS)
        rows.append(
            {
                "ord": ordinal,
                "snapshot": dice.choice(["saved", "older", "fresh", "fresh", "other"]),
                "full_name": entity_key,
                "login": entity_key,
                "description": text,
                "bio": text,
                "size": dice.choice([0, 0, -1, 1, 500, None]),
                "search_query": dice.hot(QUERIES),
                "search_query_time": dice.choice(TIMES),
                "keep_resource": dice.choice([True, False, None]),
                "search_term_source": dice.hot(TERMS),
                "detected_language_confidence": dice.choice(
                    [0.25, 0.5, 0.875, float("nan"), None]
                ),
                "natural_language": dice.choice(LANGUAGES),
                **{
                    name: dice.hot(LANGUAGES)
                    for name in ("detected_language", "finalized_language")
                },
                **{
                    name: dice.choice(TEXTS)
                    for name in ("type", "location", "html_url", "search_term")
                },
            }
        )
    return rows


def _generate_serial_records(dice: _RandomDataGenerator) -> list[dict]:
    classes = [
        "sampled_serials",
        "third_world_serials",
        "third_world_serials",
        "other",
        None,
    ]
    feature_columns = tables.SERIAL_RECORDS.schema.names[2:-2]
    rows = [
        {
            "record_id": record_id,
            "classification": dice.hot(classes),
            **{name: dice.hot(CELLS) for name in feature_columns},
        }
        for record_id in dice.ids(300)
    ]
    return [
        {**row, "f880_a": "one corpus" if row["classification"] == classes[0] else None}
        for row in rows
    ]


def _generate_column_profiles(dice: _RandomDataGenerator) -> list[dict]:
    return [
        {
            "profile_id": profile_id,
            "corpus": dice.choice(["tw", "serials", "tw", "serials", "TW"]),
            "column_name": dice.hot(COLUMN_NAMES),
            "unique_values": dice.choice([0, 3, 9, 12, None]),
            "category": dice.hot(CATEGORIES),
        }
        for profile_id in dice.ids(110)
    ]


def _generate_column_mappings(dice: _RandomDataGenerator) -> list[dict]:
    target_columns = [
        "f245_a",
        "f260",
        "f650",
        "f880_a",
        "f999_a",
        "F260",
        "f000",
        "classification",
        None,
    ]
    cleaned_names = [name for name in COLUMN_NAMES if name != "unmapped"] + [None]
    return [
        {
            "mapping_id": mapping_id,
            "cleaned_column_name": dice.hot(cleaned_names),
            "column_name": dice.hot(target_columns),
        }
        for mapping_id in dice.ids(50)
    ]


def _generate_loans(dice: _RandomDataGenerator) -> list[dict]:
    members = [7, None, -1, *range(40)]
    books = ["hot", "Hot", "", None, "\U0001f600", "～", *map(str, range(40))]
    pairs = [(dice.hot(members), dice.hot(books)) for _ in range(260)]
    pairs += [
        (100 + (n + step) * 11 % 31, f"chain{n}") for n in range(30) for step in (0, 1)
    ]
    pairs += [
        (900, None),
        (None, "unread"),
        (901, "once"),
        (902, "twice"),
        (902, "twice"),
    ]
    return dice.with_copies(
        [
            {
                "event_id": event_id,
                "member_id": member,
                "item_uri": book,
                "member_name": dice.choice(NAMES),
                "item_title": dice.choice(TEXTS),
                "item_year": dice.choice([1900, 2000, None]),
                "borrowed_at": dice.choice([dice.moment(), None]),
                "returned_at": dice.choice([dice.moment(), None]),
            }
            for event_id, (member, book) in zip(dice.ids(len(pairs)), pairs)
        ]
    )


def _generate_order_lines(dice: _RandomDataGenerator) -> list[dict]:
    return [
        {"l_orderkey": dice.hot(range(40)), "l_suppkey": dice.hot([*range(25), None])}
        for _ in range(250)
    ]


def _generate_entity_decisions(dice: _RandomDataGenerator) -> list[dict]:
    return dice.with_copies(
        [
            {
                "seq": seq,
                "entity_kind": dice.choice(["repo", "user", "repo", "user", "org"]),
                "entity_key": dice.hot([*_get_entity_keys(), "unknown"]),
                "stage": dice.hot(["review", "conflict", "conflict", "x"]),
                "keep_answer": dice.hot(ANSWERS),
                "language_answer": dice.hot(ANSWERS),
                "corrected_language": dice.choice(LANGUAGES),
                "decided_at": dice.moment(),
            }
            for seq in dice.ids(300)
        ]
    )


def _generate_row_decisions(dice: _RandomDataGenerator) -> list[dict]:
    return dice.with_copies(
        [
            {
                "seq": seq,
                "row_id": dice.randrange(dice.choice([12, 600])),
                "corrected_name": dice.hot([None, *NAMES]),
                "additional_areas": dice.hot([None, " Art , ,Maps", "\tInk", *GROUPS]),
                "decided_at": dice.moment(),
            }
            for seq in dice.ids(400)
        ]
    )


def _generate_feature_decisions(dice: _RandomDataGenerator) -> list[dict]:
    return dice.with_copies(
        [
            {
                "seq": seq,
                "column_name": dice.hot([*COLUMN_NAMES[:8], "unknown"]),
                "keep_answer": dice.hot(["y"] * 9 + ANSWERS),
                "source_answer": dice.choice(["tw", "serials", "", "", "both", None]),
                "category_answer": dice.choice(["1", "2", "3", "0", "-1", " 1", None]),
                "decided_at": dice.moment(),
            }
            for seq in dice.ids(40)
        ]
    )
