"""DuckDB SQL equivalents of the ``people`` queries."""

# CTEs that build the affiliation graph from the rows in ``people``.
_GRAPH_CTES = """
ties AS (
    SELECT DISTINCT site, name, affiliation
    FROM (SELECT site, name, unnest([research_area, committee_title]) AS affiliation FROM people)
    WHERE affiliation IS NOT NULL
), persons AS (
    SELECT site, name, arg_min(description, row_id) AS description, arg_min(url, row_id) AS url
    FROM people WHERE name IS NOT NULL GROUP BY site, name
), areas AS (
    SELECT site, research_area AS affiliation, 'research_area' AS variable,
        arg_min(research_description, row_id) AS research_description, arg_min(research_url, row_id) AS research_url
    FROM people GROUP BY site, research_area
), links AS (
    SELECT site, a.name AS source, b.name AS target, count(*) AS weight
    FROM ties a JOIN ties b USING (site, affiliation) WHERE a.name < b.name GROUP BY ALL
)"""

_WITH_GRAPH = f"WITH RECURSIVE people AS (SELECT * FROM people_rows), {_GRAPH_CTES}"

_INVALID_XML_CHARS = r"[\x00-\x08\x0b\x0c\x0e-\x1f\x{fffe}\x{ffff}]"

_WITH_EXPORTED_GRAPH = f"""WITH people AS (
    SELECT row_id, regexp_replace(COLUMNS(* EXCLUDE row_id), '{_INVALID_XML_CHARS}', '', 'g') FROM people_rows
), {_GRAPH_CTES}"""

_CORRECTION_CTES = """
answers AS (
    SELECT row_id, arg_max(corrected_name, seq) AS corrected, string_agg(additional_areas, ', ' ORDER BY seq) AS added
    FROM (SELECT DISTINCT * FROM row_decisions) GROUP BY row_id
), corrected AS (
    SELECT * REPLACE (
        if(name = committee_member, name, coalesce(corrected, name)) AS name,
        if(name = committee_member, name, coalesce(corrected, committee_member)) AS committee_member
    ) FROM people_rows LEFT JOIN answers USING (row_id)
)"""

FIRST_ROWS = "SELECT COLUMNS(*)::VARCHAR FROM (SELECT * FROM people_rows ORDER BY row_id LIMIT 5)"

UNPIVOTED_PEOPLE = "SELECT * FROM people_rows UNPIVOT INCLUDE NULLS (value FOR variable IN (research_area, committee_title))"

AUDITED_CORRECTIONS = """
SELECT seq, row_id, deliveries,
    CASE
        WHEN corrected_name IS NULL THEN NULL
        WHEN site IS NULL THEN 'unknown_row'
        WHEN name = committee_member THEN 'names_agree'
        WHEN seq < max(seq) OVER (PARTITION BY row_id, corrected_name IS NULL) THEN 'superseded'
        ELSE 'applied' END AS name_status,
    CASE WHEN additional_areas IS NOT NULL THEN if(site IS NULL, 'unknown_row', 'applied') END AS areas_status
FROM (SELECT *, count(*) AS deliveries FROM row_decisions GROUP BY ALL) LEFT JOIN people_rows USING (row_id)"""

NULL_AFFILIATION_LINKS = """
WITH ties AS (
    SELECT DISTINCT site, name, unnest([research_area, committee_title]) AS affiliation FROM people_rows
), pairs AS (
    SELECT site, count(a.affiliation) AS weight FROM ties a JOIN ties b USING (site)
    WHERE a.name < b.name AND a.affiliation IS NOT DISTINCT FROM b.affiliation GROUP BY site, a.name, b.name
)
SELECT site, count(*) FILTER (weight > 0) AS links, count(*) FILTER (weight = 0) AS false_links
FROM pairs GROUP BY site"""

MISMATCH_QUEUE = """
SELECT row_id, row_number() OVER (ORDER BY row_id) - 1 AS queue_position, count(*) OVER () AS queue_length,
    site, name, committee_member, url
FROM people_rows WHERE (name = committee_member) IS NOT true"""

CLEANED_PEOPLE = f"""WITH {_CORRECTION_CTES}
SELECT row_id, site, name, description, url,
    coalesce(research_area || ', ' || added, research_area, added) AS research_area,
    research_url, research_description, committee_member, committee_title
FROM corrected"""

CORRECTED_COLUMNS = (
    f"SELECT row_id, name, committee_member, research_area FROM ({CLEANED_PEOPLE})"
)

AFFILIATION_NODES = f"""{_WITH_GRAPH}
SELECT site, 0::BIGINT AS bipartite, name AS label, description, url, NULL AS variable,
    NULL AS research_description, NULL AS research_url, count(affiliation) AS degree
FROM persons LEFT JOIN ties USING (site, name) GROUP BY ALL
UNION ALL
SELECT site, 1, affiliation, NULL, NULL, coalesce(variable, 'committee_title'), research_description, research_url,
    count(name)
FROM ties LEFT JOIN areas USING (site, affiliation) GROUP BY ALL"""

EXPORTED_PERSON_LINKS = f"{_WITH_EXPORTED_GRAPH} SELECT * FROM links"

EXPORTED_AFFILIATIONS = f"""{_WITH_EXPORTED_GRAPH}
SELECT site, name AS person, affiliation, description, url, coalesce(variable, 'committee_title') AS variable,
    research_url
FROM ties JOIN persons USING (site, name) LEFT JOIN areas USING (site, affiliation)"""

PERSON_LINKS = f"""{_WITH_GRAPH}
SELECT * FROM links
UNION ALL
SELECT site, name, NULL, 0
FROM persons ANTI JOIN (SELECT site, unnest([source, target]) AS name FROM links) USING (site, name)"""

AFFILIATION_LINKS = f"""{_WITH_GRAPH}, sized AS (
    SELECT *, count(name) OVER (PARTITION BY site, affiliation) AS size FROM ties
)
SELECT site, a.affiliation AS source, b.affiliation AS target, count(*) AS weight,
    count(*) / (max(a.size + b.size) - count(*)) AS overlap
FROM sized a JOIN sized b USING (site, name) WHERE a.affiliation < b.affiliation GROUP BY ALL"""

PERSON_LINKS_BEFORE_AND_AFTER = f"""{_WITH_GRAPH}, {_CORRECTION_CTES}, later_ties AS (
    SELECT site, name, unnest([research_area, committee_title]) AS affiliation FROM corrected
    UNION
    SELECT * FROM (SELECT site, name, trim(unnest(string_split(added, ',')), ' ') AS piece FROM corrected)
    WHERE piece != ''
), later_links AS (
    SELECT site, a.name AS source, b.name AS target, count(*) AS weight
    FROM later_ties a JOIN later_ties b USING (site, affiliation) WHERE a.name < b.name GROUP BY ALL
)
SELECT site, source, target, coalesce(links.weight, 0) AS weight_before, coalesce(later_links.weight, 0) AS weight_after
FROM links FULL JOIN later_links USING (site, source, target)"""

GRAPH_SIDES = f"""{_WITH_GRAPH}, arcs AS (
    SELECT site, unnest([name, affiliation]) AS label, unnest([affiliation, name]) AS neighbour
    FROM ties WHERE name IS NOT NULL
), walks(site, start, label, side) AS (
    SELECT site, label, label, 0 FROM arcs GROUP BY site, label HAVING label <= min(neighbour)
    UNION
    SELECT site, start, neighbour, 1 - side FROM walks JOIN arcs USING (site, label) WHERE neighbour >= start
)
SELECT site, label, start AS component, if(count(*) = 1, min(side), NULL)::BIGINT AS side, count(*) = 1 AS is_bipartite
FROM walks GROUP BY site, label, start QUALIFY start = min(start) OVER (PARTITION BY site, label)"""

AREA_QUEUE = f"""WITH {_CORRECTION_CTES}
SELECT row_id, row_number() OVER (ORDER BY row_id) - 1 AS queue_position, count(*) OVER () AS queue_length,
    (SELECT count(*) FROM people_rows) - count(*) OVER () AS answered_rows, site, name, research_area, research_url
FROM corrected WHERE added IS NULL"""
