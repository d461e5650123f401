WITH newest AS (
    SELECT date_trunc('minute', max(created_at)) AS moment FROM learning_records
), labels AS (
    SELECT content_id,
           list_aggregate(list_sort(list_distinct(flatten(list(topics)))), 'string_agg', ',') AS topic_list,
           list_aggregate(list_sort(list_distinct(flatten(list(skills)))), 'string_agg', ',') AS skill_list
    FROM course_contents GROUP BY content_id
)
SELECT DISTINCT record_id, user_id, school_id, content_id, created_at, topic_list, skill_list
FROM learning_records JOIN learners USING (user_id) LEFT JOIN labels USING (content_id)
WHERE content_kind = 'Exercise' AND created_at BETWEEN (FROM newest) - INTERVAL 5 MINUTE AND (FROM newest)
