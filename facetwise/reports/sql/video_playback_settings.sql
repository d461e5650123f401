SELECT try_cast(doc ->> '$.speed' AS DOUBLE) AS speed,
       CASE lower(doc ->> '$.captions') WHEN 'true' THEN true WHEN 'false' THEN false END AS captions,
       count(*) AS views, count(*) FILTER (is_completed) AS completed_views, avg(seconds_taken) AS mean_seconds
FROM (SELECT *, try_cast(details AS JSON) AS doc FROM learning_records WHERE content_kind = 'Video')
GROUP BY 1, 2
