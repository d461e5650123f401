WITH labelled AS (
    SELECT *, list_distinct(coalesce(gold_context, [])) AS g, list_distinct(coalesce(retrieved_context, [])) AS r,
           list_distinct(coalesce(predicted_context, [])) AS p
    FROM eval_cases
), scores AS (
    SELECT project_id, predicted_sql IS NOT NULL AS is_valid,
           unnest(['recall', 'relevancy', 'answer_relevancy', 'faithfulness', 'exact_match']) AS metric,
           unnest([len(list_intersect(g, r)) / nullif(len(g), 0),
                   len(list_intersect(g, r)) / nullif(len(retrieved_context), 0),
                   len(list_intersect(p, g)) / nullif(len(p), 0),
                   len(list_intersect(p, r)) / nullif(len(p), 0),
                   (list_sort(coalesce(gold_clauses, []))
                    IS NOT DISTINCT FROM list_sort(coalesce(predicted_clauses, [])))::INT]) AS score
    FROM labelled
)
SELECT project_id, metric, avg(coalesce(score, 0)) FILTER (is_valid) AS mean_score,
       count(*) FILTER (is_valid) AS valid_cases, count(*) FILTER (NOT is_valid) AS failed_cases
FROM scores GROUP BY 1, 2
