WITH considered AS (
    SELECT turn_id, place, item.category AS category, item.question AS question,
           min(place) OVER (PARTITION BY turn_id, item.category) AS first_place
    FROM (SELECT turn_id, generate_subscripts(suggestions, 1) AS place, unnest(suggestions) AS item FROM ask_turns)
    WHERE item.is_valid AND item.category IS NOT NULL
)
SELECT turn_id, place::INT AS "position", category,
       dense_rank() OVER (PARTITION BY turn_id ORDER BY first_place)::INT AS category_no,
       row_number() OVER (PARTITION BY turn_id, category ORDER BY place)::INT AS question_no, question
FROM considered
QUALIFY category_no <= 3 AND question_no <= 5
