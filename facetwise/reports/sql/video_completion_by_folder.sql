SELECT subject, course, count(DISTINCT content_id) AS videos, count(DISTINCT user_id) AS viewers,
       count(DISTINCT (content_id, user_id)) AS views,
       count(DISTINCT user_id) FILTER (is_completed) AS completed_viewers,
       count(DISTINCT (content_id, user_id)) FILTER (is_completed) AS completed_views,
       ((20000 * completed_views + views) // (2 * views)) / 100 AS completion_percent,
       sum(seconds_taken)::BIGINT AS total_seconds,
       sign(sum(rating)) * ((200 * abs(sum(rating)) + count(rating)) // nullif(2 * count(rating), 0)) / 100
           AS avg_rating
FROM learning_records
JOIN learners USING (user_id)
JOIN (SELECT DISTINCT content_id, subject, course FROM course_contents) USING (content_id)
WHERE content_kind = 'Video' AND NOT is_moderator AND NOT is_developer
GROUP BY subject, course
