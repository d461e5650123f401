WITH live AS (
    SELECT project_id, try_cast(manifest AS JSON) AS doc FROM deploy_log WHERE status = 'SUCCESS'
    QUALIFY row_number() OVER (PARTITION BY project_id ORDER BY created_at DESC, deploy_id DESC) = 1
), saved AS (
    SELECT project_id, unnest(json_extract(doc, '$.views[*]')) AS item FROM live
), tags AS (
    SELECT DISTINCT project_id, lower(unnest(doc ->> '$.models[*].properties.boilerplate')) AS tag FROM live
)
SELECT project_id, 'view_question' AS doc_kind, coalesce(item ->> '$.properties.viewId', '') AS item_id,
       array_to_string([coalesce(asked, '') FOR asked IN
           list_append(item ->> '$.properties.historical_queries[*]', item ->> '$.properties.question')], ' ')
           AS doc_text,
       coalesce(item ->> '$.statement', '') AS payload
FROM saved
UNION ALL
SELECT project_id, 'sql_pair', id, 'Sample ' || id, 'SELECT 1'
FROM tags JOIN (VALUES ('crm', 'crm-1'), ('crm', 'crm-2'), ('shop', 'shop-1')) stock (tag, id) USING (tag)
