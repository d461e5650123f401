WITH found AS (
    SELECT DISTINCT term, content_id, title
    FROM (SELECT *, unnest(['Fractions', 'ÉQUATIONS', '分數', '100%']) AS term FROM course_contents)
    WHERE contains(lower(title), lower(term))
)
SELECT term, content_id, title, lower(title) = lower(term) AS is_exact,
       trim(regexp_replace(split_part(title, ':', 1), ' +', ' ', 'g'), ' ') AS heading,
       count(record_id) AS uses, count(DISTINCT user_id) AS users
FROM found LEFT JOIN learning_records USING (content_id)
GROUP BY term, content_id, title
