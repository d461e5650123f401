WITH left_keys AS (
    SELECT 'record_user' AS name, user_id::VARCHAR AS key, count(*) AS n FROM learning_records GROUP BY 2
    UNION ALL SELECT 'record_content', content_id, count(*) FROM learning_records GROUP BY 2
    UNION ALL SELECT 'line_order', l_orderkey::VARCHAR, count(*) FROM lineitem GROUP BY 2
), right_keys AS (
    SELECT 'record_user' AS name, user_id::VARCHAR AS key, count(*) AS n FROM learners GROUP BY 2
    UNION ALL SELECT 'record_content', content_id, count(*) FROM course_contents GROUP BY 2
    UNION ALL SELECT 'line_order', o_orderkey::VARCHAR, count(*) FROM orders GROUP BY 2
)
SELECT coalesce(l.name, r.name) AS relationship,
       coalesce(sum(l.n) FILTER (l.key IS NULL), 0)::BIGINT AS null_keys,
       coalesce(sum(l.n) FILTER (l.key IS NOT NULL AND r.n IS NULL), 0)::BIGINT AS orphans,
       coalesce(sum(r.n) FILTER (l.n IS NULL), 0)::BIGINT AS childless,
       coalesce(max(l.n) FILTER (r.n IS NOT NULL), 0) AS max_left,
       coalesce(max(r.n) FILTER (l.n IS NOT NULL), 0) AS max_right,
       coalesce(sum(l.n * r.n), 0)::BIGINT AS joined_rows,
       if(max_left > 1, 'MANY', 'ONE') || '_TO_' || if(max_right > 1, 'MANY', 'ONE') AS observed,
       max_right <= 1 AS holds
FROM left_keys l FULL JOIN right_keys r ON l.name = r.name AND l.key = r.key
GROUP BY 1
