WITH requests AS (
    SELECT turn_id, project_id, [pick.model_name FOR pick IN picks] AS names FROM ask_turns WHERE len(picks) > 0
), found AS (
    SELECT turn_id, doc_id, doc_kind, item_id
    FROM requests JOIN knowledge_docs USING (project_id)
    WHERE doc_kind = 'table_description' AND list_contains(names, item_id) OR doc_kind = 'instruction' AND is_default
)
SELECT turn_id, doc_id, doc_kind, item_id, count(doc_id) OVER (PARTITION BY turn_id) AS matches
FROM requests LEFT JOIN found USING (turn_id)
