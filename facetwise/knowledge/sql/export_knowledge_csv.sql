WITH documents AS (
    SELECT *, doc_id = min(doc_id) OVER (PARTITION BY project_id, doc_kind, item_id, doc_text) AS is_first
    FROM knowledge_docs WHERE doc_kind IN ('sql_pair', 'instruction')
)
SELECT project_id, doc_kind,
       if(doc_kind = 'sql_pair', '', 'exported_instruction_' || item_id) AS instruction_id,
       coalesce(if(doc_kind = 'sql_pair', last(doc_text ORDER BY doc_id),
                   string_agg(doc_text, ';' ORDER BY doc_id) FILTER (is_first AND doc_text <> '')), '') AS questions,
       coalesce(last(payload ORDER BY doc_id), '') AS payload,
       if(doc_kind = 'sql_pair', '', if(last(is_default ORDER BY doc_id), 'true', 'false')) AS is_default
FROM documents GROUP BY project_id, doc_kind, item_id
