WITH ranked AS (
    SELECT turn_id, d.* EXCLUDE (embedding),
           (1 + list_cosine_similarity(q.embedding::DOUBLE[], d.embedding::DOUBLE[])) / 2 AS score,
           row_number() OVER (PARTITION BY turn_id ORDER BY score DESC, doc_id)::INT AS rank
    FROM ask_turns q JOIN knowledge_docs d USING (project_id)
    WHERE doc_kind = 'sql_pair'
      AND list_bool_and([coalesce(len(v) = 64 AND len([x FOR x IN v IF isfinite(x)]) = 64
                                  AND len([x FOR x IN v IF x <> 0]) > 0, false) FOR v IN [q.embedding, d.embedding]])
)
SELECT turn_id, rank, doc_id, item_id AS pair_id, doc_text AS question, payload AS sql_text, score
FROM ranked WHERE rank <= 10 AND score >= 0.7
