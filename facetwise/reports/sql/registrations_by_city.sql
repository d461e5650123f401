SELECT lower(trim(user_city, ' ')) AS city,
       count(*) FILTER (user_role = 'student') AS students,
       count(*) FILTER (user_role = 'teacher') AS teachers,
       count(*) FILTER (user_role = 'parent') AS parents,
       count(*) FILTER (coalesce(user_role, '') NOT IN ('student', 'teacher', 'parent')) AS others,
       count(*) AS total,
       row_number() OVER (ORDER BY count(*) DESC, city)::INT AS "position"
FROM learners
WHERE is_registered AND city NOT IN ('', 'unknown')
GROUP BY city
