WITH staff AS (SELECT * FROM learners WHERE user_role = 'teacher' AND teacher_level IS NOT NULL)
SELECT user_city, school_level, teacher_level, count(*) AS teachers,
       (SELECT count(*) FROM staff other
        WHERE other.user_city IS NOT DISTINCT FROM staff.user_city
          AND other.teacher_level >= staff.teacher_level) AS at_or_above
FROM staff GROUP BY 1, 2, 3
