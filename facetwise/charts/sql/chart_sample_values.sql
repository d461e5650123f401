WITH cells AS (
    SELECT user_id,
           unnest(['user_role', 'user_city', 'school_id', 'school_level', 'is_registered', 'teacher_level'])
               AS column_name,
           unnest([user_role, user_city, school_id, school_level, is_registered::VARCHAR, teacher_level::VARCHAR])
               AS value
    FROM learners
)
SELECT column_name, row_number() OVER (PARTITION BY column_name ORDER BY min(user_id))::INT AS "position",
       value, min(user_id) AS first_user_id
FROM cells GROUP BY column_name, value
QUALIFY "position" <= 5
