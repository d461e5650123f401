WITH calls AS (
    SELECT request_id, project_id, epoch_us(created_at)::HUGEINT AS started, started + 1000::HUGEINT * duration_ms AS ended
    FROM api_history WHERE duration_ms > 0
), totals AS (
    SELECT a.request_id, count(*) AS overlapping, count(DISTINCT b.project_id) AS projects,
           sum(least(a.ended, b.ended) - greatest(a.started, b.started)) / 1000 AS shared_ms,
           first(b.request_id ORDER BY b.started, b.request_id) AS first_request_id
    FROM calls a JOIN calls b ON a.started < b.ended AND b.started < a.ended AND a.request_id <> b.request_id
    GROUP BY 1
)
SELECT request_id, coalesce(overlapping, 0) AS overlapping, coalesce(projects, 0) AS projects,
       coalesce(shared_ms, 0)::DOUBLE AS shared_ms, first_request_id
FROM api_history LEFT JOIN totals USING (request_id)
