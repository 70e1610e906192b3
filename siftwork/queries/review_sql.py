"""DuckDB SQL equivalents of the queries in ``review``."""

from siftwork.queries.results_sql import WITH_HITS

# Per-entity aggregates over ``under_review``, and the latest answer per entity and stage.
_ENTITIES_AND_ANSWERS = """
first_seen AS (
    SELECT kind, entity, field, language, min(ord) AS ord
    FROM (UNPIVOT under_review ON detected_language, natural_language INTO NAME field VALUE language) GROUP BY ALL
), listed AS (
    SELECT kind, entity, coalesce(
        string_agg(language, ', ' ORDER BY ord) FILTER (field = 'detected_language'),
        string_agg(language, ', ' ORDER BY ord) FILTER (field = 'natural_language')) AS candidates
    FROM first_seen GROUP BY kind, entity
), counted AS (
    SELECT kind, entity, min(ord) AS lowest_ord,
        count(*) FILTER (finalized_language IS NULL AND keep_resource IS NOT false) AS open_rows,
        min(ord) FILTER (finalized_language IS NULL AND keep_resource IS NOT false) AS first_ord,
        count(DISTINCT [finalized_language]) AS final_labels, count(DISTINCT [detected_language]) AS detected_labels,
        max(detected_language) AS only_detection
    FROM under_review WHERE entity IS NOT NULL GROUP BY kind, entity
), entities AS (
    SELECT *, CASE
        WHEN candidates NOT LIKE '%,%' THEN candidates
        WHEN candidates LIKE '%fr%' THEN 'fr'
        WHEN candidates LIKE '%en%' OR candidates LIKE '%xh%' THEN 'en'
        ELSE candidates END AS suggestion
    FROM counted LEFT JOIN listed USING (kind, entity)
), answers AS (
    SELECT entity_kind AS kind, entity_key AS entity, stage, seq, keep_answer IS NOT DISTINCT FROM 'n' AS is_rejected,
        language_answer IS NOT DISTINCT FROM 'n' AS is_overruled,
        CASE WHEN corrected_language NOT IN ('', ' ', 'None') THEN corrected_language END AS typed
    FROM entity_decisions QUALIFY row_number() OVER (PARTITION BY entity_kind, entity_key, stage ORDER BY seq DESC) = 1
), review_answers AS (
    SELECT * FROM answers WHERE stage = 'review'
), conflict_answers AS (
    SELECT * FROM answers WHERE stage = 'conflict'
)"""

_WITH_ALL = (
    f"{WITH_HITS}, under_review AS (SELECT * FROM labelled), {_ENTITIES_AND_ANSWERS}"
)

_WITH_RESUMED = f"""{WITH_HITS}, under_review AS (
    SELECT * FROM labelled QUALIFY snapshot = 'saved' OR (
        snapshot = 'fresh' AND (entity IS NULL OR NOT bool_or(snapshot = 'saved') OVER (PARTITION BY kind, entity))
    )
), {_ENTITIES_AND_ANSWERS}"""

_WITH_REVIEWED = f"""{_WITH_RESUMED}, answered AS (
    SELECT kind, entity, ord, detected_language, detected_labels,
        if(open_rows > 0 AND seq IS NOT NULL, if(is_overruled, typed, suggestion), finalized_language) AS language,
        if(open_rows > 0 AND seq IS NOT NULL, NOT is_rejected, keep_resource) AS keep_resource
    FROM under_review LEFT JOIN entities USING (kind, entity) LEFT JOIN review_answers USING (kind, entity)
), reviewed AS (
    SELECT kind, entity, ord, keep_resource, CASE
        WHEN entity IS NULL OR count(DISTINCT coalesce(language, '')) OVER (PARTITION BY kind, entity) = 1 THEN language
        WHEN detected_labels = 1 THEN detected_language
        WHEN seq IS NOT NULL THEN typed
        ELSE language END AS finalized_language
    FROM answered LEFT JOIN conflict_answers USING (kind, entity)
)"""

SUGGESTED_LANGUAGES = (
    f"{_WITH_ALL} SELECT kind, entity, candidates, suggestion FROM entities"
)

REVIEW_QUEUE = f"""{_WITH_ALL}
SELECT kind, entity, row_number() OVER (PARTITION BY kind ORDER BY first_ord) - 1 AS queue_position,
    count(*) OVER (PARTITION BY kind) AS queue_length, first_ord, open_rows, suggestion
FROM entities WHERE open_rows > 0"""

ENTITY_EVIDENCE = f"""{_WITH_ALL}, queued AS (
    SELECT under_review.* FROM under_review JOIN entities USING (kind, entity) WHERE open_rows > 0
)
SELECT kind, entity, field, row_number() OVER (PARTITION BY kind, entity, field ORDER BY min(ord)) - 1 AS value_index,
    value, count(*) AS hits
FROM queued UNPIVOT INCLUDE NULLS (value FOR field IN (
    html_url, natural_language, detected_language, search_query, search_term, search_term_source,
    description, bio, type, location
))
WHERE if(kind = 'repo', field NOT IN ('bio', 'type', 'location'), field != 'description')
GROUP BY kind, entity, field, value"""

RESUMED_HITS = f"""{_WITH_RESUMED}
SELECT kind, ord, entity, snapshot, finalized_language, keep_resource, coalesce(open_rows > 0, false) AS pending
FROM under_review LEFT JOIN entities USING (kind, entity)"""

DECIDED_HITS = f"""{_WITH_ALL}
SELECT kind, ord, entity,
    if(seq IS NULL, finalized_language, if(is_overruled, typed, suggestion)) AS finalized_language,
    coalesce(NOT is_rejected, keep_resource) AS keep_resource, seq AS decision_seq
FROM under_review LEFT JOIN entities USING (kind, entity) LEFT JOIN review_answers USING (kind, entity)"""

CONFLICTING_ENTITIES = f"""{_WITH_ALL}
SELECT kind, entity, final_labels, detected_labels, detected_labels > 1 AS needs_reviewer,
    row_number() OVER (PARTITION BY kind ORDER BY final_labels DESC, lowest_ord) - 1 AS queue_position
FROM entities WHERE final_labels > 1"""

CONFLICT_EVIDENCE = f"""{_WITH_ALL}
SELECT kind, ord, entity, row_number() OVER (PARTITION BY kind, entity ORDER BY ord) - 1 AS row_index,
    count(*) OVER (PARTITION BY kind, entity) AS hits, natural_language, detected_language, finalized_language
FROM under_review JOIN entities USING (kind, entity) WHERE final_labels > 1 AND detected_labels > 1"""

RESOLVED_HITS = f"""{_WITH_ALL}, judged AS (
    SELECT *, CASE WHEN final_labels > 1 THEN
        CASE WHEN detected_labels = 1 THEN 'detected' WHEN seq IS NOT NULL THEN 'decision' ELSE 'open' END
    END AS resolution
    FROM under_review LEFT JOIN entities USING (kind, entity) LEFT JOIN conflict_answers USING (kind, entity)
)
SELECT kind, ord, entity,
    CASE resolution WHEN 'detected' THEN only_detection WHEN 'decision' THEN typed ELSE finalized_language END
        AS finalized_language,
    resolution
FROM judged"""

REVIEW_PROGRESS = f"""{_WITH_ALL}
SELECT kind, count(entity) AS entities, count(*) FILTER (open_rows > 0) AS queued,
    count(seq) FILTER (open_rows > 0) AS decided, queued - decided AS remaining,
    count(*) FILTER (open_rows > 0 AND is_rejected) AS rejected,
    count(*) FILTER (open_rows > 0 AND is_overruled) AS overruled
FROM (VALUES ('repo'), ('user')) kinds(kind) LEFT JOIN entities USING (kind)
    LEFT JOIN review_answers USING (kind, entity)
GROUP BY kind"""

AUDITED_DECISIONS = f"""{WITH_HITS}, distinct_answers AS (
    SELECT *, count(*) AS deliveries FROM entity_decisions GROUP BY ALL
)
SELECT seq, entity_kind, entity_key, stage, deliveries,
    CASE
        WHEN NOT EXISTS (SELECT 1 FROM hits WHERE kind = entity_kind AND entity = entity_key) THEN 'unknown_entity'
        WHEN seq < max(seq) OVER (PARTITION BY entity_kind, entity_key, stage) THEN 'superseded'
        ELSE 'current' END AS status,
    stage = 'review' AND (
        coalesce(keep_answer, '') NOT IN ('y', 'n') OR coalesce(language_answer, '') NOT IN ('y', 'n')
    ) AS odd_answer
FROM distinct_answers"""

REVIEWED_REPOSITORIES = f"""{_WITH_REVIEWED}
SELECT ord, entity AS full_name, finalized_language, keep_resource FROM reviewed WHERE kind = 'repo'"""

REVIEWED_ACCOUNTS = f"""{_WITH_REVIEWED}
SELECT ord, entity AS login, finalized_language, keep_resource FROM reviewed WHERE kind = 'user'"""

DAILY_DECISIONS = """
SELECT entity_kind, stage, decided_on, count(*) AS decisions, count(*) FILTER (keep_answer = 'n') AS rejections,
    (sum(count(*)) OVER (PARTITION BY entity_kind, stage ORDER BY decided_on))::BIGINT AS decisions_so_far
FROM (SELECT DISTINCT *, decided_at::DATE AS decided_on FROM entity_decisions)
GROUP BY entity_kind, stage, decided_on"""

OPEN_CONFLICT_SHEETS = f"""{_WITH_REVIEWED}, conflicts AS (
    SELECT kind, entity, count(*) OVER (PARTITION BY kind) AS queue_length,
        row_number() OVER (PARTITION BY kind ORDER BY count(DISTINCT [finalized_language]) DESC, min(ord)) - 1 AS place
    FROM reviewed WHERE entity IS NOT NULL GROUP BY kind, entity HAVING count(DISTINCT [finalized_language]) > 1
), cells AS (
    FROM (
        SELECT kind, reviewed.entity, ord, html_url, search_query, search_term, search_term_source, entity_text,
            natural_language, detected_language, reviewed.finalized_language
        FROM reviewed JOIN under_review USING (kind, ord)
    ) UNPIVOT INCLUDE NULLS (value FOR name IN (
        html_url, search_query, search_term, search_term_source, entity_text,
        natural_language, detected_language, finalized_language
    ))
)
SELECT kind, entity, place AS queue_position, queue_length,
    if(name = 'entity_text', if(kind = 'repo', 'description', 'bio'), name) AS field, ord, value
FROM cells JOIN conflicts USING (kind, entity)
QUALIFY ends_with(name, '_language') OR ord = min(ord) OVER (PARTITION BY kind, entity, name, value)"""

# Variant of the review query that applies all answers, not only those for queued entities.
FULLY_REVIEWED = _WITH_REVIEWED.replace("open_rows > 0 AND ", "") + """
SELECT ord, entity, finalized_language, keep_resource, kind FROM reviewed"""
