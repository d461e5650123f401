WITH tries AS (
    SELECT turn_id, len(made) AS available, generate_subscripts(made, 1) AS place, unnest(made) AS attempt
    FROM (SELECT turn_id, [a FOR a IN attempts IF a IS NOT NULL] AS made FROM ask_turns)
)
SELECT turn_id,
       CASE WHEN attempt.error_text IS NULL THEN 'valid'
            WHEN starts_with(attempt.error_text, 'Request timed out') THEN 'timeout'
            WHEN place = 4 THEN 'exhausted'
            WHEN place = available THEN 'no_reply' END AS outcome,
       (place - 1)::INT AS corrections, attempt.reply AS reply, attempt.error_text AS error_text
FROM tries WHERE outcome IS NOT NULL
QUALIFY place = min(place) OVER (PARTITION BY turn_id)
