WITH ranked AS (
    SELECT turn_id, d.* EXCLUDE (embedding),
           (1 + list_cosine_similarity(q.embedding::DOUBLE[], d.embedding::DOUBLE[])) / 2 AS score,
           row_number() OVER (PARTITION BY turn_id ORDER BY score DESC, doc_id)::INT AS rank
    FROM ask_turns q JOIN knowledge_docs d USING (project_id)
    WHERE doc_kind = 'table_description'
      AND list_bool_and([coalesce(len(v) = 64 AND len([x FOR x IN v IF isfinite(x)]) = 64
                                  AND len([x FOR x IN v IF x <> 0]) > 0, false) FOR v IN [q.embedding, d.embedding]])
), rendered AS (
    SELECT project_id, model_name, bool_or(is_calculated) AS has_calculated,
           'CREATE TABLE ' || model_name || ' (' || chr(10)
           || string_agg('  ' || column_name || ' ' || coalesce(data_type, 'string') || if(is_pk, ' PRIMARY KEY', ''),
                         ',' || chr(10) ORDER BY column_id)
           || chr(10) || ');' AS ddl
    FROM model_columns GROUP BY 1, 2
)
SELECT turn_id, model_name, ddl, has_calculated, ceil(length(ddl) / 4)::INT AS tokens,
       sum(tokens) OVER (PARTITION BY turn_id) > 500 AS needs_pruning
FROM (SELECT DISTINCT turn_id, project_id, item_id AS model_name FROM ranked WHERE rank <= 10)
JOIN rendered USING (project_id, model_name)
