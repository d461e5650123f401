WITH assignments AS (SELECT user_id, assigned_tasks[1] AS first_task, unnest(assigned_tasks) AS content_id FROM learners)
SELECT content_id, count(DISTINCT user_id) AS assignees,
       count(DISTINCT user_id) FILTER (record_id IS NOT NULL) AS started,
       count(DISTINCT user_id) FILTER (is_completed) AS completed,
       count(DISTINCT user_id) FILTER (record_id IS NULL) AS not_started,
       count(DISTINCT user_id) FILTER (first_task = content_id) AS first_task_of
FROM assignments LEFT JOIN learning_records USING (user_id, content_id)
WHERE content_id IN (SELECT content_id FROM course_contents)
GROUP BY content_id
