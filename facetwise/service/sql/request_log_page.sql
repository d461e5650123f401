SELECT row_number() OVER (ORDER BY created_at DESC, request_id) AS "position",
       request_id, project_id, created_at, duration_ms, count(*) OVER () AS total, 5 + 50 < total AS has_more
FROM api_history
WHERE api_type = 'RUN_SQL' AND status_code = 200
  AND created_at BETWEEN TIMESTAMP '2025-01-08' AND TIMESTAMP '2025-06-23'
QUALIFY "position" BETWEEN 6 AND 55
