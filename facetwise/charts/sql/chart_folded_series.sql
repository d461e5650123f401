SELECT month, unnest(['records', 'users', 'points', 'mean_rating']) AS series, unnest(measures) AS value
FROM (SELECT date_trunc('month', created_at)::DATE AS month,
             [count(*), count(DISTINCT user_id), sum(points_earned), avg(rating)]::DOUBLE[] AS measures
      FROM learning_records GROUP BY 1)
