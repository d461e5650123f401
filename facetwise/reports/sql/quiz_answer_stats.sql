WITH listed AS (
    SELECT json_extract(doc, '$.hints')::VARCHAR AS hints, unnest(json_extract(doc, '$.answers[*]')) AS answer
    FROM (SELECT try_cast(details AS JSON) AS doc FROM learning_records)
), answered AS (
    SELECT CASE WHEN json_type(answer, '$.quiz') = 'VARCHAR' THEN json_extract_string(answer, '$.quiz') END AS quiz,
           CASE lower(json_extract_string(answer, '$.correct')) WHEN 'true' THEN 1 WHEN 'false' THEN 0 END AS correct,
           json_extract(answer, '$.ms')::VARCHAR AS ms, hints
    FROM listed WHERE json_type(answer) = 'OBJECT'
)
SELECT quiz, count(*) AS answers, count(correct) AS graded, count(*) FILTER (correct = 1) AS correct_answers,
       avg(correct) AS correct_rate,
       avg(try_cast(trim(ms, '"') AS BIGINT)) FILTER (regexp_full_match(ms, '-?[0-9]+|"[0-9]+"')) AS mean_ms,
       avg(try_cast(trim(hints, '"') AS BIGINT)) FILTER (regexp_full_match(hints, '-?[0-9]+|"[0-9]+"')) AS mean_hints
FROM answered GROUP BY quiz
