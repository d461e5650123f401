WITH ranked AS (
    SELECT turn_id, d.* EXCLUDE (embedding),
           (1 + list_cosine_similarity(q.embedding::DOUBLE[], d.embedding::DOUBLE[])) / 2 AS score,
           row_number() OVER (PARTITION BY turn_id ORDER BY score DESC, doc_id)::INT AS rank
    FROM ask_turns q JOIN knowledge_docs d USING (project_id)
    WHERE doc_kind = 'instruction' AND NOT is_default
      AND list_bool_and([coalesce(len(v) = 64 AND len([x FOR x IN v IF isfinite(x)]) = 64
                                  AND len([x FOR x IN v IF x <> 0]) > 0, false) FOR v IN [q.embedding, d.embedding]])
), listed AS (
    SELECT turn_id, doc_id, item_id, payload, is_default, score FROM ranked WHERE rank <= 10 AND score >= 0.7
    UNION ALL
    SELECT turn_id, doc_id, item_id, payload, is_default, NULL
    FROM ask_turns JOIN knowledge_docs USING (project_id) WHERE doc_kind = 'instruction' AND is_default
)
SELECT turn_id, row_number() OVER (PARTITION BY turn_id ORDER BY score DESC NULLS FIRST, doc_id)::INT AS "position",
       doc_id, item_id AS instruction_id, payload AS instruction, is_default, score
FROM listed
