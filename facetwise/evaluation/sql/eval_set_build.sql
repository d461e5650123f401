WITH kept AS (
    SELECT * FROM eval_cases SEMI JOIN model_columns USING (project_id) WHERE len(gold_context) > 0
), used AS (
    SELECT case_id, column_id FROM kept JOIN model_columns USING (project_id)
    WHERE list_contains(gold_context, model_name || '.' || column_name)
), linked AS (
    SELECT a.case_id, relation_id
    FROM model_relations
    JOIN used a ON a.column_id = from_column_id
    JOIN used b ON b.column_id = to_column_id AND b.case_id = a.case_id
), examples AS (
    SELECT k.case_id, list(other.case_id ORDER BY other.case_id < k.case_id, other.case_id)[1:5] AS ids
    FROM kept k JOIN eval_cases other ON other.project_id = k.project_id AND other.case_id <> k.case_id
    GROUP BY 1
)
SELECT case_id, project_id, coalesce(ids, []) AS example_ids,
       coalesce((SELECT list_sort(list(column_id)) FROM used WHERE case_id = kept.case_id), []) AS column_ids,
       coalesce((SELECT list_sort(list(relation_id)) FROM linked WHERE case_id = kept.case_id), []) AS relation_ids,
       coalesce(evidence, '') AS instruction
FROM kept LEFT JOIN examples USING (case_id)
