"""DuckDB reference SQL for the questionnaire queries."""

from etalage.queries.cleaning_sql import WHITESPACE_PATTERN

BAND_EXPR = """
CASE
    WHEN rating >= 9 THEN 'Excellent' WHEN rating >= 7 THEN 'Très bon' WHEN rating >= 5 THEN 'Bon'
    WHEN rating >= 3 THEN 'Passable' ELSE 'Médiocre'
END
"""

_ANSWERS = f"""
WITH documents AS (
    SELECT DISTINCT response_id, to_json(form_responses) AS document FROM form_responses
), cells AS (
    SELECT response_id, unnest(json_keys(document)) AS field_name, unnest(document -> '$.*') AS cell
    FROM documents
)
SELECT
    response_id, field_name, cell ->> '$' AS answer,
    if(json_type(cell) = 'ARRAY', cell ->> '$[*]', [answer]) AS given,
    if(json_type(cell) = 'ARRAY', len(given) = 0, coalesce(regexp_full_match(answer, '{WHITESPACE_PATTERN}*'), true))
        AS missing
FROM cells WHERE field_name NOT IN ('response_id', 'submitted_at')
"""

RESPONSE_CHECKS = f"""
WITH answers AS (FROM ({_ANSWERS}) JOIN form_fields USING (field_name))
SELECT response_id, field_name, 'required' AS rule
FROM answers WHERE is_required AND asked_if_field IS NULL AND missing
UNION
SELECT response_id, field_name, 'domain'
FROM (SELECT *, unnest(given) AS choice FROM answers WHERE choices IS NOT NULL AND NOT missing)
WHERE list_contains(choices, choice) IS NOT TRUE
UNION
SELECT response_id, 'rating', 'range' FROM form_responses WHERE rating NOT BETWEEN 0 AND 10
"""

SKIP_LOGIC_CHECKS = f"""
WITH answers AS ({_ANSWERS}), follow_ups AS (
    SELECT response_id, field_name, is_required, missing, coalesce(cue = asked_if_value, false) AS asked
    FROM answers
    JOIN form_fields USING (field_name)
    JOIN (SELECT response_id, field_name AS asked_if_field, answer AS cue FROM answers)
        USING (response_id, asked_if_field)
)
SELECT response_id, field_name, if(asked, 'required_follow_up', 'not_asked') AS rule
FROM follow_ups WHERE if(asked, is_required AND missing, NOT missing)
"""

SATISFACTION_BAND = f"SELECT DISTINCT response_id, rating, {BAND_EXPR} AS niveau_satisfaction FROM form_responses"

RESPONSE_INTAKE = f"""
SELECT response_id, rating, niveau_satisfaction, count(rule) AS n_violations, count(rule) = 0 AS accepted
FROM ({SATISFACTION_BAND})
LEFT JOIN (({RESPONSE_CHECKS}) UNION ALL ({SKIP_LOGIC_CHECKS})) USING (response_id)
GROUP BY ALL
"""

ANSWER_DISTRIBUTION = f"""
WITH options AS (
    SELECT DISTINCT field_name, unnest(choices) AS choice
    FROM form_fields
    WHERE field_name IN (SELECT column_name FROM (DESCRIBE form_responses))
        AND field_name NOT IN ('response_id', 'submitted_at')
), made AS (
    FROM options
    LEFT JOIN (SELECT DISTINCT response_id, field_name, unnest(given) AS choice FROM ({_ANSWERS}))
        USING (field_name, choice)
    WHERE choice IS NOT NULL
)
SELECT field_name, choice, count(response_id) AS n_chosen, n_answered, n_chosen / nullif(n_answered, 0) AS share
FROM made
JOIN (SELECT field_name, count(DISTINCT response_id) AS n_answered FROM made GROUP BY ALL) USING (field_name)
GROUP BY field_name, choice, n_answered
"""

_LIKERT_SCALE = "['Tout à fait en désaccord', 'En désaccord', 'Neutre', 'D''accord', 'Tout à fait d''accord']"

SATISFACTION_BY_SEGMENT = f"""
WITH scored AS (
    SELECT DISTINCT *,
        [list_position({_LIKERT_SCALE}, a) FOR a IN [interface_1, interface_2, interface_3, interface_4, interface_5]]
            AS interface_scores,
        [list_position({_LIKERT_SCALE}, a) FOR a IN [fonction_1, fonction_2, fonction_3, fonction_4, fonction_5]]
            AS function_scores
    FROM form_responses SEMI JOIN (FROM ({RESPONSE_INTAKE}) WHERE accepted) USING (response_id)
)
SELECT
    role, appareil, count(*) AS n_responses, avg(rating) AS mean_rating,
    list_avg(flatten(list(interface_scores))) AS interface_score,
    list_avg(flatten(list(function_scores))) AS function_score,
    count(*) FILTER (rating >= 9) / count(*) AS excellent_share,
    count(*) FILTER (problemes = 'Oui') / count(*) AS problem_share,
    count(*) FILTER (recommandation IN ('Oui, sans hésiter', 'Oui, probablement')) / count(*) AS recommend_share
FROM scored GROUP BY role, appareil
"""
