WITH days AS (
    SELECT content_kind, unnest(generate_series(DATE '2025-01-15', DATE '2025-07-05', INTERVAL 1 DAY))::DATE AS day
    FROM (SELECT DISTINCT content_kind FROM learning_records WHERE content_kind IS NOT NULL)
), daily AS (
    SELECT days.content_kind, day, count(record_id) AS records, coalesce(sum(points_earned), 0)::BIGINT AS points
    FROM days LEFT JOIN learning_records r ON r.content_kind = days.content_kind AND created_at::DATE = day
    GROUP BY 1, 2
)
SELECT *, (sum(points) OVER (PARTITION BY content_kind ORDER BY day))::BIGINT AS cumulative_points FROM daily
