SELECT (SELECT count(*) FROM learners) AS total_users,
       (SELECT count(*) FROM learners WHERE school_level = 'elementary') AS elementary_users,
       (SELECT avg(coalesce(is_registered, false)::INT) FROM learners) AS registered_share,
       (SELECT count(DISTINCT content_id) FROM course_contents) AS total_contents,
       sign(sum(seconds_taken)) * ((abs(sum(seconds_taken)) + 18) // 36) / 100 AS total_hours,
       sum(points_earned)::BIGINT AS total_points,
       count(*) FILTER (content_kind = 'Exercise') AS exercise_uses,
       count(*) FILTER (content_kind = 'Video') AS video_uses,
       count(mission_id) AS mission_uses,
       count(DISTINCT user_id) FILTER (content_kind = 'Exercise') AS exercise_users,
       count(DISTINCT user_id) FILTER (content_kind = 'Video') AS video_users,
       count(DISTINCT user_id) FILTER (mission_id IS NOT NULL) AS mission_users,
       count(DISTINCT created_at::DATE) AS active_days
FROM learning_records WHERE seconds_taken > 0 OR points_earned > 0
