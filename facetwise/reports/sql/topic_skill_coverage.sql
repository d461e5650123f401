WITH taught AS (
    SELECT DISTINCT content_id, topic, unnest(skills) AS skill
    FROM (SELECT *, unnest(topics) AS topic FROM course_contents)
)
SELECT topic, skill, count(DISTINCT content_id) AS contents,
       count(DISTINCT content_id) FILTER (record_id IS NOT NULL) AS used_contents, count(record_id) AS uses
FROM taught LEFT JOIN learning_records USING (content_id)
WHERE topic IS NOT NULL AND skill IS NOT NULL
GROUP BY topic, skill
