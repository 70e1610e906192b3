"""DuckDB SQL equivalents of the ``loans`` queries."""

_WITH_LOANS = """
WITH RECURSIVE complete_events AS (
    SELECT DISTINCT event_id, member_id, item_uri FROM borrow_events
    WHERE member_id IS NOT NULL AND item_uri IS NOT NULL
), loans AS (
    SELECT DISTINCT member_id, item_uri FROM complete_events
), book_sequences AS (
    SELECT a.item_uri AS earlier, b.item_uri AS later, member_id, count(*) AS counts
    FROM complete_events a JOIN complete_events b USING (member_id) WHERE a.event_id < b.event_id GROUP BY ALL
), member_sequences AS (
    SELECT a.member_id AS earlier, b.member_id AS later, item_uri, count(*) AS counts
    FROM complete_events a JOIN complete_events b USING (item_uri) WHERE a.event_id < b.event_id GROUP BY ALL
)"""

LOAN_GRAPH = """
SELECT 'members' AS element, member_id, NULL AS item_uri, 0::BIGINT AS bipartite,
    last(member_name ORDER BY event_id) AS label, NULL::INT AS item_year, NULL AS borrowed_at, NULL AS returned_at
FROM borrow_events WHERE member_id IS NOT NULL GROUP BY member_id
UNION ALL
SELECT 'books', NULL, item_uri, 1, last(item_title ORDER BY event_id), last(item_year ORDER BY event_id), NULL, NULL
FROM borrow_events WHERE item_uri IS NOT NULL GROUP BY item_uri
UNION ALL
SELECT 'edge', member_id, item_uri, NULL, NULL, NULL, last(borrowed_at ORDER BY event_id),
    last(returned_at ORDER BY event_id)
FROM borrow_events WHERE member_id IS NOT NULL AND item_uri IS NOT NULL GROUP BY member_id, item_uri"""

MEMBER_NETWORK = f"""{_WITH_LOANS}
SELECT least(earlier, later) AS source, greatest(earlier, later) AS target, item_uri, counts FROM member_sequences
QUALIFY row_number() OVER (PARTITION BY source, target ORDER BY earlier DESC, later DESC, item_uri DESC) = 1
UNION ALL
SELECT DISTINCT member_id, NULL, NULL, NULL FROM borrow_events
WHERE member_id IS NOT NULL AND member_id NOT IN (SELECT unnest([earlier, later]) FROM member_sequences)"""

BOOK_NETWORK = f"""{_WITH_LOANS}
SELECT least(earlier, later) AS source, greatest(earlier, later) AS target, member_id, counts FROM book_sequences
QUALIFY row_number() OVER (PARTITION BY source, target ORDER BY earlier DESC, later DESC, member_id DESC) = 1
UNION ALL
SELECT DISTINCT item_uri, NULL, NULL, NULL FROM borrow_events
WHERE item_uri IS NOT NULL AND item_uri NOT IN (SELECT unnest([earlier, later]) FROM book_sequences)"""

BOOK_SEQUENCES = f"{_WITH_LOANS} SELECT earlier AS source, later AS target, member_id, counts FROM book_sequences"

TOP_BOOK_NEIGHBOURS = f"""{_WITH_LOANS}
SELECT a.item_uri, row_number() OVER (PARTITION BY a.item_uri ORDER BY count(*) DESC, b.item_uri) AS neighbour_rank,
    b.item_uri AS neighbour_uri, count(*) AS weight
FROM loans a JOIN loans b USING (member_id) WHERE a.item_uri != b.item_uri GROUP BY a.item_uri, b.item_uri
QUALIFY neighbour_rank <= 10"""

CO_BORROWERS = f"""{_WITH_LOANS}
SELECT a.member_id AS source, b.member_id AS target, count(*) AS weight
FROM loans a JOIN loans b USING (item_uri) WHERE a.member_id < b.member_id GROUP BY ALL"""

MEMBER_COMPONENTS = f"""{_WITH_LOANS}, arcs AS (
    SELECT DISTINCT a.member_id, b.member_id AS neighbour FROM loans a JOIN loans b USING (item_uri)
    UNION
    SELECT member_id, member_id FROM borrow_events WHERE member_id IS NOT NULL
), walks(start, member_id) AS (
    SELECT member_id, member_id FROM arcs GROUP BY member_id HAVING member_id = min(neighbour)
    UNION
    SELECT start, neighbour FROM walks JOIN arcs USING (member_id) WHERE neighbour > start
), placed AS (
    SELECT member_id, min(start) AS component FROM walks GROUP BY member_id
), sizes AS (
    SELECT component, count(DISTINCT member_id) AS members, count(DISTINCT item_uri) AS books
    FROM placed LEFT JOIN loans USING (member_id) GROUP BY component
)
SELECT member_id, component, members, books FROM placed JOIN sizes USING (component)"""

SUPPLIER_LINKS = """
WITH served AS (SELECT DISTINCT l_suppkey, l_orderkey FROM lineitem)
SELECT a.l_suppkey AS source, b.l_suppkey AS target, count(*) AS weight
FROM served a JOIN served b USING (l_orderkey) WHERE a.l_suppkey < b.l_suppkey GROUP BY ALL"""
