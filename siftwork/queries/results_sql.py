"""DuckDB SQL equivalents of the ``results`` queries."""

# Shared CTEs: ``hits`` is the union of both result tables; ``labelled`` replaces its placeholder values with nulls.
WITH_HITS = r"""
WITH both_kinds AS (
    SELECT 'repo' AS kind, full_name AS entity, description AS entity_text, * FROM repo_results
    UNION ALL BY NAME
    SELECT 'user' AS kind, login AS entity, bio AS entity_text, * FROM user_results
), hits AS (
    SELECT *,
        string_split(replace(replace(replace(search_query, '%22', ''), '"', ''), '%3A', ':'), '&page')[1]
            AS cleaned_search_query,
        CASE
            WHEN search_query_time IS NULL THEN TIMESTAMP '2022-10-10'
            WHEN regexp_full_match(search_query_time, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?)?')
            THEN try_cast(search_query_time AS TIMESTAMP)
        END AS query_time,
        coalesce(search_term_source = 'Digital Humanities', false) AS in_scope
    FROM both_kinds
), labelled AS (
    SELECT * REPLACE (
        CASE WHEN natural_language NOT IN ('', ' ', 'None') THEN natural_language END AS natural_language,
        CASE WHEN detected_language NOT IN ('', ' ', 'None') THEN detected_language END AS detected_language,
        CASE WHEN finalized_language NOT IN ('', ' ', 'None') THEN finalized_language END AS finalized_language,
        if(isnan(detected_language_confidence), NULL, detected_language_confidence) AS detected_language_confidence
    ) FROM hits
)"""

NORMALIZED_SEARCHES = (
    f"{WITH_HITS} SELECT kind, ord, cleaned_search_query, query_time FROM hits"
)

MERGED_HISTORY = f"""{WITH_HITS}
SELECT kind, ord, snapshot, entity, cleaned_search_query FROM hits
QUALIFY snapshot = 'saved' OR (in_scope AND snapshot = 'fresh') OR (
    in_scope AND snapshot = 'older'
    AND NOT bool_or(snapshot = 'saved') OVER (PARTITION BY kind, entity, cleaned_search_query)
)"""

HARMONIZED_HITS = f"""{WITH_HITS}
SELECT kind, ord, entity,
    first_value(detected_language IGNORE NULLS) OVER whole AS detected_language,
    max(detected_language_confidence) OVER whole AS detected_language_confidence,
    first_value(finalized_language IGNORE NULLS) OVER whole AS finalized_language,
    first_value(keep_resource IGNORE NULLS) OVER whole AS keep_resource
FROM labelled WHERE entity IS NOT NULL
WINDOW whole AS (PARTITION BY kind, entity ORDER BY ord ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"""

FIRST_HITS = f"""{WITH_HITS}
SELECT kind, entity, cleaned_search_query, ord, search_query, search_query_time, natural_language, finalized_language,
    count(*) OVER one_search AS hits
FROM hits WINDOW one_search AS (PARTITION BY kind, entity, cleaned_search_query)
QUALIFY ord = min(ord) OVER one_search"""

NEWEST_HITS = f"""{WITH_HITS}
SELECT kind, entity, cleaned_search_query, ord, query_time, snapshot, entity_text, finalized_language, keep_resource
FROM hits
QUALIFY row_number() OVER (
    PARTITION BY kind, entity, cleaned_search_query ORDER BY query_time DESC NULLS LAST, ord
) = 1"""

NEWEST_REPOSITORY_HITS = f"""{WITH_HITS}
SELECT full_name, cleaned_search_query, ord, query_time, description, size, count(*) OVER one_search AS hits
FROM hits WHERE full_name IS NOT NULL WINDOW one_search AS (PARTITION BY full_name, cleaned_search_query)
QUALIFY row_number() OVER (one_search ORDER BY query_time DESC NULLS LAST, ord) = 1"""

REPAIRED_QUERIES = f"""{WITH_HITS}, affected AS (
    SELECT kind, entity, last(search_query ORDER BY ord) AS raw_query FROM hits WHERE in_scope
    GROUP BY ALL HAVING bool_or(contains(cleaned_search_query, 'q=Humanities'))
)
SELECT h.kind, h.ord, h.entity, if(a.kind IS NULL, cleaned_search_query, raw_query) AS cleaned_search_query,
    a.kind IS NOT NULL AS repaired
FROM hits h LEFT JOIN affected a ON h.kind = a.kind AND h.entity = a.entity"""

FINAL_LANGUAGES = f"""{WITH_HITS}, trusted AS (
    SELECT *,
        coalesce(finalized_language, CASE
            WHEN detected_language = natural_language
                OR detected_language IN ('en', 'ny', 'ha', 'ig', 'lb', 'mg', 'sm', 'sn', 'st', 'tl', 'yo')
            THEN detected_language END) AS after_trusted,
        detected_language LIKE '%zh%' AND natural_language = 'zh' AS is_chinese,
        detected_language LIKE '%fr%' AND natural_language LIKE '%fr%' AS is_french
    FROM labelled
), chinese AS (
    SELECT *, if(is_chinese AND bool_or(is_chinese AND after_trusted IS NULL) OVER (PARTITION BY kind),
        detected_language, after_trusted) AS after_chinese
    FROM trusted
), french AS (
    SELECT *, if(is_french AND bool_or(is_french AND after_chinese IS NULL) OVER (PARTITION BY kind),
        'fr', after_chinese) AS after_french
    FROM chinese
)
SELECT kind, ord,
    coalesce(after_french, if(natural_language = 'xh, zu', detected_language, NULL)) AS finalized_language,
    if(kind = 'repo' AND size < 1 AND coalesce(detected_language, after_french, description) IS NULL,
        false, keep_resource) AS keep_resource
FROM french"""

INCONSISTENT_ENTITIES = f"""{WITH_HITS}
SELECT kind, entity, count(*) AS hits, count(DISTINCT detected_language) AS detected_labels,
    count(DISTINCT finalized_language) AS final_labels, count(DISTINCT keep_resource) AS keep_flags,
    max(detected_language_confidence) AS max_confidence
FROM labelled WHERE entity IS NOT NULL GROUP BY kind, entity
HAVING final_labels != 1 OR detected_labels > 1 OR keep_flags > 1"""

LANGUAGE_COVERAGE = f"""{WITH_HITS}
SELECT kind, search_term_source, natural_language, count(*) AS hits, count(DISTINCT entity) AS entities,
    count(DISTINCT entity) FILTER (finalized_language IS NOT NULL) AS labelled,
    count(DISTINCT entity) FILTER (NOT keep_resource) AS rejected
FROM labelled WHERE entity IS NOT NULL GROUP BY ALL"""

DETECTION_CONFUSION = f"""{WITH_HITS}, entities AS (
    SELECT kind, entity, arg_min(detected_language, ord) AS detected_language,
        arg_min(finalized_language, ord) AS finalized_language, max(detected_language_confidence) AS confidence
    FROM labelled WHERE entity IS NOT NULL GROUP BY kind, entity
)
SELECT kind, detected_language, finalized_language, count(*) AS entities,
    count(*) / sum(count(*)) OVER (PARTITION BY kind, detected_language) AS share, avg(confidence) AS mean_confidence
FROM entities WHERE detected_language IS NOT NULL AND finalized_language IS NOT NULL
GROUP BY kind, detected_language, finalized_language"""

EXPORTED_ACCOUNTS = """
SELECT ord, nullif(COLUMNS(* EXCLUDE (ord, detected_language_confidence, finalized_language, keep_resource)), ''),
    if(isnan(detected_language_confidence), NULL, detected_language_confidence) AS detected_language_confidence,
    nullif(finalized_language, '') AS finalized_language, keep_resource
FROM user_results"""

UPSERTED_REPOSITORIES = f"""{WITH_HITS}, newest AS (
    SELECT * FROM hits WHERE full_name IS NOT NULL AND snapshot IN ('saved', 'fresh')
    QUALIFY row_number() OVER (
        PARTITION BY snapshot, full_name, cleaned_search_query ORDER BY query_time DESC NULLS LAST, ord
    ) = 1
)
SELECT full_name, cleaned_search_query,
    CASE WHEN snapshot = 'saved' THEN 'kept' WHEN count(*) OVER one_search = 2 THEN 'updated' ELSE 'inserted' END
        AS action,
    ord, query_time, description,
    first_value(finalized_language) OVER (one_search ORDER BY snapshot DESC) AS finalized_language,
    first_value(keep_resource) OVER (one_search ORDER BY snapshot DESC) AS keep_resource
FROM newest WINDOW one_search AS (PARTITION BY full_name, cleaned_search_query)
QUALIFY row_number() OVER (one_search ORDER BY query_time DESC NULLS LAST, snapshot DESC) = 1"""

REPOSITORIES_NEWEST_FIRST = f"""{WITH_HITS}
SELECT ord, row_number() OVER (ORDER BY query_time DESC NULLS LAST, ord) - 1 AS sort_position, query_time, full_name
FROM hits WHERE kind = 'repo'"""
