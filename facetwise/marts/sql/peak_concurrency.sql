WITH calls AS (
    SELECT project_id, epoch_us(created_at) AS started,
           least(started + 1000::HUGEINT * duration_ms,
                 (SELECT epoch_us(date_trunc('hour', max(created_at)) + INTERVAL 1 HOUR) FROM api_history))::BIGINT AS ended
    FROM api_history WHERE duration_ms > 0
), hourly AS (
    SELECT project_id, hour, greatest(started, hour) AS since, least(ended, hour + 3600000000) AS until
    FROM (SELECT *, unnest(range(started - started % 3600000000, ended, 3600000000)) AS hour FROM calls)
), instants AS (
    SELECT *, lead(instant) OVER (PARTITION BY project_id, hour ORDER BY instant) - instant AS micros
    FROM (SELECT DISTINCT project_id, hour, unnest([since, until]) AS instant FROM hourly)
), levels AS (
    SELECT i.project_id, i.hour, instant, micros, count(*) AS level
    FROM instants i
    JOIN hourly h ON h.project_id IS NOT DISTINCT FROM i.project_id AND h.hour = i.hour AND since <= instant AND instant < until
    GROUP BY ALL
)
SELECT project_id, make_timestamp(hour) AS period_start, max(level) AS peak,
       make_timestamp(first(instant ORDER BY level DESC, instant)) AS peak_at,
       sum(micros) / 1e6 AS busy_seconds, sum(micros * level) / 1e6 AS total_seconds
FROM levels
GROUP BY project_id, hour
