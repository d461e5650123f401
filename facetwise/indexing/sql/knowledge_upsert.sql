WITH winners AS (
    SELECT *, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$' AS padding
    FROM knowledge_changes
    WHERE change_type IN ('upsert', 'delete') AND doc_kind IN ('sql_pair', 'instruction') AND item_id <> ''
    QUALIFY row_number() OVER (PARTITION BY project_id, doc_kind, item_id ORDER BY changed_at DESC, change_id DESC) = 1
), upserts AS (
    SELECT *, coalesce(lower(regexp_replace(is_default, padding, '', 'g')) = 'true', false) AS applies_always,
           [regexp_replace(piece, padding, '', 'g') FOR piece IN string_split(question, ';')] AS pieces
    FROM winners WHERE change_type = 'upsert'
)
SELECT project_id, doc_kind, item_id, doc_text, payload, is_default, NULL::BIGINT AS change_id
FROM knowledge_docs ANTI JOIN winners USING (project_id, doc_kind, item_id)
WHERE doc_kind IN ('sql_pair', 'instruction')
UNION ALL
SELECT project_id, doc_kind, item_id,
       unnest(CASE WHEN doc_kind = 'sql_pair' THEN [coalesce(question, '')]
                   WHEN applies_always THEN ['']
                   ELSE [piece FOR piece IN pieces IF piece <> ''] END),
       coalesce(payload, ''), CASE WHEN doc_kind = 'instruction' THEN applies_always END, change_id
FROM upserts
