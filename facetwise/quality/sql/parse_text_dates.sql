WITH readings AS (
    SELECT user_id, birth_date, trim(birth_date, ' ') AS typed,
           CASE WHEN regexp_full_match(typed, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND typed NOT LIKE '0000%'
                THEN try_strptime(typed, '%Y-%m-%d')::DATE END AS iso,
           CASE WHEN regexp_full_match(typed, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND typed NOT LIKE '%0000'
                THEN try_strptime(typed, '%d/%m/%Y')::DATE END AS day_first
    FROM learners
)
SELECT user_id, birth_date,
       CASE WHEN coalesce(typed, '') = '' THEN 'missing'
            WHEN coalesce(iso, day_first) IS NULL THEN 'unreadable' ELSE 'parsed' END AS status,
       coalesce(iso, day_first) AS born_on,
       CASE WHEN iso IS NOT NULL THEN 1 WHEN day_first IS NOT NULL THEN 2 END AS pattern_no
FROM readings
