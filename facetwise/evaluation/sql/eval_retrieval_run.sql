WITH ranked AS (
    SELECT case_id, d.* EXCLUDE (embedding),
           (1 + list_cosine_similarity(q.embedding::DOUBLE[], d.embedding::DOUBLE[])) / 2 AS score,
           row_number() OVER (PARTITION BY case_id ORDER BY score DESC, doc_id)::INT AS rank
    FROM eval_cases q JOIN knowledge_docs d USING (project_id)
    WHERE doc_kind = 'table_description'
      AND list_bool_and([coalesce(len(v) = 64 AND len([x FOR x IN v IF isfinite(x)]) = 64
                                  AND len([x FOR x IN v IF x <> 0]) > 0, false) FOR v IN [q.embedding, d.embedding]])
), retrieved AS (
    SELECT case_id, model_name, model_name || '.' || column_name AS label
    FROM ranked r JOIN model_columns c ON c.project_id = r.project_id AND model_name = item_id
    WHERE rank <= 10
)
SELECT case_id, count(DISTINCT model_name)::INT AS tables_found, count(DISTINCT label)::INT AS columns_found,
       (count(DISTINCT label) FILTER (list_contains(gold_context, label)))::INT AS hits,
       hits / nullif(list_unique(gold_context), 0) AS recall, hits / nullif(columns_found, 0) AS relevancy
FROM eval_cases LEFT JOIN retrieved USING (case_id)
GROUP BY case_id, gold_context
