"""DuckDB equivalents of the ``catalogue`` queries that can be expressed in SQL."""

COMBINED_PROFILE = """
SELECT t.profile_id AS tw_profile_id, s.profile_id AS serials_profile_id, column_name,
    t.unique_values AS tw_unique_values, t.category AS tw_category,
    s.unique_values AS serials_unique_values, s.category AS serials_category,
    (t.category = s.category) IS NOT true AS disputed
FROM column_profiles t JOIN column_profiles s USING (column_name)
WHERE t.corpus = 'tw' AND s.corpus = 'serials' AND t.unique_values IS NOT NULL AND s.unique_values IS NOT NULL"""

CLASSIFIED_PROFILE = f"""
WITH combined AS ({COMBINED_PROFILE}), answers AS (
    SELECT *, keep_answer IS NOT DISTINCT FROM 'y' AS keep_feature FROM feature_decisions
    WHERE column_name IN (SELECT column_name FROM combined WHERE disputed)
    QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY seq DESC) = 1
)
SELECT tw_profile_id, serials_profile_id, column_name, keep_feature,
    CASE WHEN keep_feature THEN CASE source_answer
        WHEN 'tw' THEN tw_category
        WHEN 'serials' THEN serials_category
        WHEN '' THEN CASE category_answer
            WHEN '1' THEN 'well suited for categorical'
            WHEN '2' THEN 'could be categorical'
            WHEN '3' THEN 'too many for categorical'
        END
    END END AS feature_type
FROM combined LEFT JOIN answers USING (column_name)"""
