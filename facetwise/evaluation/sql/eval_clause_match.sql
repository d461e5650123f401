WITH parts AS (
    SELECT case_id, 1 AS gold, 0 AS predicted, unnest(gold_clauses) AS item FROM eval_cases
    UNION ALL SELECT case_id, 0, 1, unnest(predicted_clauses) FROM eval_cases
), components AS (
    SELECT case_id, item.clause AS clause, item.component, sum(gold) AS gold, sum(predicted) AS predicted
    FROM parts GROUP BY 1, 2, 3
), clauses AS (
    SELECT case_id, clause, sum(gold)::INT AS gold_count, sum(predicted)::INT AS predicted_count,
           sum(least(gold, predicted))::INT AS common_count,
           gold_count = common_count AND predicted_count = common_count AS clause_match
    FROM components GROUP BY 1, 2
)
SELECT *, bool_and(clause_match) OVER (PARTITION BY case_id) AS exact_match FROM clauses
