WITH done AS (
    SELECT *, min(created_at) OVER (PARTITION BY user_id, mission_id) AS first_at
    FROM learning_records
    WHERE user_id IS NOT NULL AND is_completed AND mission_id IN ('finale-1', 'finale-2', 'finale-3')
      AND created_at::DATE = DATE '2025-06-30'
)
SELECT user_id, count(DISTINCT record_id) AS completions, max(first_at) AS finished_at
FROM done GROUP BY user_id HAVING count(DISTINCT mission_id) = 3
