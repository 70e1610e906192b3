"""DuckDB SQL equivalents of the ``names`` queries that can be expressed in SQL."""

EXACT_NAME_MERGE = """
SELECT row_id, seat_id, coalesce(p.site, s.site) AS site, coalesce(p.name, s.committee_member) AS name, research_area,
    s.committee_title
FROM people_rows p FULL JOIN committee_seats s ON p.site = s.site AND p.name IS NOT DISTINCT FROM s.committee_member"""
