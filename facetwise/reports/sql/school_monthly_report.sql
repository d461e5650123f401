WITH usage AS (
    SELECT date_trunc('month', created_at)::DATE AS month, school_id, count(DISTINCT user_id) AS active_users,
           count(DISTINCT user_id) FILTER (is_registered) AS registered_users, sum(seconds_taken) AS spent
    FROM learning_records LEFT JOIN learners USING (user_id)
    WHERE seconds_taken > 0 AND user_id IS NOT NULL
    GROUP BY 1, 2
), spells AS (
    SELECT school_id AS school, user_id, unnest(classes) AS spell FROM learners WHERE user_role = 'teacher'
)
SELECT month, school_id, active_users, registered_users,
       ((200 * spent + 60) // 120) / 100 AS total_minutes,
       ((200 * spent + 60 * active_users) // (120 * active_users)) / 100 AS minutes_per_user,
       count(DISTINCT user_id) AS active_teachers, count(DISTINCT spell.class_id) AS active_classes
FROM usage
LEFT JOIN spells ON school = school_id AND month >= date_trunc('month', spell.valid_from)
                AND month <= coalesce(spell.valid_to, DATE '9999-12-31')
GROUP BY ALL
