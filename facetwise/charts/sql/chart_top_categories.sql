WITH result AS (
    SELECT content_id, user_city, sum(seconds_taken)::BIGINT AS seconds
    FROM learning_records JOIN learners USING (user_id) GROUP BY 1, 2
), peaks AS (
    SELECT *, max(coalesce(seconds, 0)) OVER (PARTITION BY content_id) AS content_peak,
              max(coalesce(seconds, 0)) OVER (PARTITION BY user_city) AS city_peak
    FROM result
)
SELECT content_id, user_city, seconds,
       dense_rank() OVER (ORDER BY content_peak DESC, content_id NULLS LAST)::INT AS content_rank,
       dense_rank() OVER (ORDER BY city_peak DESC, user_city NULLS LAST)::INT AS city_rank
FROM peaks
QUALIFY content_rank <= 25 AND city_rank <= 25
