SELECT grain, date_trunc(grain, created_at)::TIMESTAMP AS period_start,
       count(*) AS records, sum(points_earned)::BIGINT AS points
FROM (SELECT created_at, points_earned,
             unnest(['YEAR', 'QUARTER', 'MONTH', 'WEEK', 'DAY', 'HOUR', 'MINUTE', 'SECOND']) AS grain
      FROM learning_records)
GROUP BY 1, 2
