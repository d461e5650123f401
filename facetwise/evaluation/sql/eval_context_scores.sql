WITH labelled AS (
    SELECT *, list_distinct(coalesce(gold_context, [])) AS g, list_distinct(coalesce(retrieved_context, [])) AS r,
           list_distinct(coalesce(predicted_context, [])) AS p
    FROM eval_cases
)
SELECT case_id,
       len(list_intersect(g, r)) / nullif(len(g), 0) AS recall,
       len(list_intersect(g, r)) / nullif(len(retrieved_context), 0) AS relevancy,
       len(list_intersect(p, g)) / nullif(len(p), 0) AS answer_relevancy,
       len(list_intersect(p, r)) / nullif(len(p), 0) AS faithfulness,
       coalesce(list_sum([list_unique(list_intersect(gold_context[1:k], retrieved_context[1:k])) / k
                          FOR k IN generate_series(1, len(retrieved_context))
                          IF list_contains(gold_context[1:k], retrieved_context[k])])
                / nullif(len(list_intersect(g, r)), 0), 0) AS context_precision
FROM labelled
