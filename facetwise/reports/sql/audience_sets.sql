WITH viewers AS (
    SELECT date_trunc('month', created_at)::DATE AS month, user_id FROM learning_records WHERE content_kind = 'Video'
), solvers AS (
    SELECT date_trunc('month', created_at)::DATE, user_id FROM learning_records WHERE content_kind = 'Exercise'
)
SELECT 'either' AS audience, * FROM (FROM viewers UNION FROM solvers)
UNION ALL SELECT 'both', * FROM (FROM viewers INTERSECT FROM solvers)
UNION ALL SELECT 'video_only', * FROM (FROM viewers EXCEPT FROM solvers)
UNION ALL SELECT 'never_active', NULL, user_id FROM learners ANTI JOIN learning_records USING (user_id)
