WITH live AS (
    SELECT project_id, try_cast(manifest AS JSON) AS doc FROM deploy_log WHERE status = 'SUCCESS'
    QUALIFY row_number() OVER (PARTITION BY project_id ORDER BY created_at DESC, deploy_id DESC) = 1
), lists AS (
    SELECT project_id, 'MODEL' AS object_kind, json_extract(doc, '$.models[*]') AS items FROM live
    UNION ALL SELECT project_id, 'METRIC', json_extract(doc, '$.metrics[*]') FROM live
    UNION ALL SELECT project_id, 'VIEW', json_extract(doc, '$.views[*]') FROM live
), objects AS (
    SELECT project_id, object_kind, generate_subscripts(items, 1)::INT AS "position", unnest(items) AS item FROM lists
)
SELECT project_id, object_kind, "position", item ->> '$.name' AS name,
       coalesce(item ->> '$.properties.description', '') AS description,
       coalesce(array_to_string([coalesce(c ->> '$.name', '') FOR c IN json_extract(item, '$.columns[*]')], ', '), '')
           AS column_names
FROM objects WHERE name IS NOT NULL
