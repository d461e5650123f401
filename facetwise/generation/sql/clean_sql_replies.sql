WITH replies AS (
    SELECT turn_id, generate_subscripts(attempts, 1)::INT AS attempt_no, unnest(attempts) AS attempt FROM ask_turns
), tidied AS (
    SELECT turn_id, attempt_no,
           replace(regexp_replace(attempt.reply, '[\t-\r\x{85}\p{Z}]+', ' ', 'g'), '\n', ' ') AS one_line,
           trim(list_reduce([one_line, '```sql', '```json', '"""', repeat(chr(39), 3), '```', ';'],
                            lambda kept, wrapper: replace(kept, wrapper, '')), ' ') AS cleaned
    FROM replies
)
SELECT turn_id, attempt_no, cleaned,
       CASE WHEN NOT starts_with(cleaned, '{') THEN cleaned
            WHEN json_type(try_cast(cleaned AS JSON), '$.sql') = 'VARCHAR' THEN try_cast(cleaned AS JSON) ->> '$.sql'
       END AS sql_text
FROM tidied
