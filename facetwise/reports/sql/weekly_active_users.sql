WITH visits AS (
    SELECT date_trunc('week', created_at)::DATE AS week, coalesce(user_city, 'unknown') AS city, user_id, user_role
    FROM learning_records LEFT JOIN learners USING (user_id)
    WHERE user_id IS NOT NULL
)
SELECT week, city, count(DISTINCT user_id) AS active_users,
       count(DISTINCT user_id) FILTER (user_role = 'teacher') AS active_teachers,
       (SELECT count(DISTINCT user_id) FROM visits other WHERE other.week = visits.week) AS week_users,
       week = (SELECT max(week) FROM visits) AS is_latest
FROM visits GROUP BY week, city
