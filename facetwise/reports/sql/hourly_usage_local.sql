-- The zones' offsets around the reported months are spelled out: Berlin's clocks moved on 2025-03-30.
WITH clocks AS (
    SELECT 'Asia/Taipei' AS zone, created_at + INTERVAL 8 HOUR AS clock, user_id, seconds_taken FROM learning_records
    UNION ALL
    SELECT 'Europe/Berlin', created_at + to_hours(if(created_at < TIMESTAMP '2025-03-30 01:00:00', 1, 2)),
           user_id, seconds_taken
    FROM learning_records
)
SELECT zone, hour(clock)::INT AS hour_of_day, count(DISTINCT (user_id, clock::DATE)) AS user_days,
       user_days / 92 AS avg_users, sum(seconds_taken) / 60 / user_days AS minutes_per_user
FROM clocks
WHERE clock >= TIMESTAMP '2025-03-01' AND clock < TIMESTAMP '2025-06-01' AND user_id IS NOT NULL AND seconds_taken > 0
GROUP BY 1, 2
