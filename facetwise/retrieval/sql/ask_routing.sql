WITH ranked AS (
    SELECT turn_id, d.* EXCLUDE (embedding),
           (1 + list_cosine_similarity(q.embedding::DOUBLE[], d.embedding::DOUBLE[])) / 2 AS score,
           row_number() OVER (PARTITION BY turn_id, doc_kind ORDER BY score DESC, doc_id)::INT AS rank
    FROM ask_turns q JOIN knowledge_docs d USING (project_id)
    WHERE (doc_kind <> 'instruction' OR NOT is_default)
      AND list_bool_and([coalesce(len(v) = 64 AND len([x FOR x IN v IF isfinite(x)]) = 64
                                  AND len([x FOR x IN v IF x <> 0]) > 0, false) FOR v IN [q.embedding, d.embedding]])
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY thread_id ORDER BY created_at, turn_id) AS place FROM ask_turns
), history AS (
    SELECT t.turn_id, e.turn_id AS earlier_id, coalesce(e.question, '') AS earlier_question, e.place
    FROM numbered t JOIN numbered e ON e.thread_id = t.thread_id AND t.place - e.place BETWEEN 1 AND 10
    WHERE e.sql_text <> ''
    QUALIFY row_number() OVER (PARTITION BY t.turn_id ORDER BY e.place DESC) <= 5
), found AS (
    SELECT turn_id,
           min(doc_id) FILTER (doc_kind = 'view_question' AND rank = 1 AND score >= 0.9) AS saved_doc_id,
           list(doc_id ORDER BY rank) FILTER (doc_kind = 'table_description') AS described,
           list(doc_id ORDER BY rank) FILTER (doc_kind = 'sql_pair' AND score >= 0.7) AS examples,
           list(doc_id ORDER BY rank) FILTER (doc_kind = 'instruction' AND score >= 0.7) AS triggered
    FROM ranked WHERE rank <= 10 GROUP BY turn_id
), standing AS (
    SELECT project_id, list(doc_id ORDER BY doc_id) AS standing_ids
    FROM knowledge_docs WHERE doc_kind = 'instruction' AND is_default GROUP BY project_id
)
SELECT turn_id,
       CASE WHEN saved_doc_id IS NOT NULL THEN 'saved_answer' WHEN intent <> 'TEXT_TO_SQL' THEN 'not_sql'
            WHEN described IS NULL THEN 'no_relevant_data' ELSE 'generate' END AS route,
       saved_doc_id,
       if(route = 'generate', described, []) AS table_ids,
       if(route = 'generate', coalesce(examples, []), []) AS example_ids,
       if(route = 'generate', coalesce(standing_ids, []) || coalesce(triggered, []), []) AS instruction_ids,
       if(route = 'generate', coalesce(earlier_ids, []), []) AS history_ids
FROM ask_turns
LEFT JOIN found USING (turn_id)
LEFT JOIN standing USING (project_id)
LEFT JOIN (SELECT turn_id, list(earlier_id ORDER BY place) AS earlier_ids FROM history GROUP BY 1) USING (turn_id)
