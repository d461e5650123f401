WITH checks AS (
    SELECT 'learning_records' AS model_name, count(*) AS checked_rows,
           ['record_id', 'user_id', 'content_id', 'content_kind', 'rating', 'seconds_taken'] AS names,
           ['key', 'not_null', 'not_null', 'enum', 'enum', 'type'] AS rules,
           [count(*) FILTER (record_id IS NULL OR copies > 1),
            count(*) FILTER (user_id IS NULL),
            count(*) FILTER (content_id IS NULL),
            count(*) FILTER (content_kind NOT IN ('Video', 'Exercise', 'Exam', 'Article')),
            count(*) FILTER (rating NOT BETWEEN 1 AND 5),
            count(*) FILTER (seconds_taken NOT BETWEEN -32768 AND 32767)] AS breaches
    FROM (SELECT *, count(*) OVER (PARTITION BY record_id) AS copies FROM learning_records)
    UNION ALL
    SELECT 'learners', count(*),
           ['user_id', 'joined_at', 'user_role', 'birth_date'],
           ['key', 'not_null', 'enum', 'type'],
           [count(*) FILTER (user_id IS NULL OR copies > 1),
            count(*) FILTER (joined_at IS NULL),
            count(*) FILTER (user_role NOT IN ('student', 'teacher', 'parent', 'others')),
            count(*) FILTER (birth_date IS DISTINCT FROM try_cast(birth_date AS DATE)::VARCHAR)]
    FROM (SELECT *, count(*) OVER (PARTITION BY user_id) AS copies FROM learners)
)
SELECT model_name, unnest(names) AS column_name, unnest(rules) AS rule, checked_rows, unnest(breaches) AS bad_rows
FROM checks
