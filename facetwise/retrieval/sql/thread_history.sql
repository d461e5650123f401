WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY thread_id ORDER BY created_at, turn_id) AS place FROM ask_turns
), history AS (
    SELECT t.turn_id, e.turn_id AS earlier_id, coalesce(e.question, '') AS earlier_question, e.place
    FROM numbered t JOIN numbered e ON e.thread_id = t.thread_id AND t.place - e.place BETWEEN 1 AND 10
    WHERE e.sql_text <> ''
    QUALIFY row_number() OVER (PARTITION BY t.turn_id ORDER BY e.place DESC) <= 5
)
SELECT turn_id, thread_id,
       coalesce(list(earlier_id ORDER BY place) FILTER (earlier_id IS NOT NULL), []) AS history_ids,
       concat(string_agg(earlier_question, chr(10) ORDER BY place), chr(10), question) AS search_text
FROM ask_turns LEFT JOIN history USING (turn_id)
GROUP BY turn_id, thread_id, question
