WITH spells AS (
    SELECT user_id, unnest(classes) AS spell FROM learners
), credited AS (
    SELECT DISTINCT spell.class_id AS class_id, record_id, user_id, seconds_taken
    FROM learning_records JOIN spells USING (user_id)
    WHERE spell.class_id IS NOT NULL AND created_at::DATE >= spell.valid_from
      AND (spell.valid_to IS NULL OR created_at::DATE <= spell.valid_to)
)
SELECT class_id, count(*) AS records, count(DISTINCT user_id) AS users,
       coalesce(sum(seconds_taken), 0)::BIGINT AS seconds
FROM credited GROUP BY class_id
