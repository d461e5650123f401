WITH live AS (
    SELECT project_id, try_cast(manifest AS JSON) AS doc FROM deploy_log WHERE status = 'SUCCESS'
    QUALIFY row_number() OVER (PARTITION BY project_id ORDER BY created_at DESC, deploy_id DESC) = 1
), models AS (
    SELECT project_id, unnest(json_extract(doc, '$.models[*]')) AS model FROM live
), fields AS (
    SELECT *, unnest(json_extract(model, '$.columns[*]')) AS field FROM models
)
SELECT project_id,
       coalesce(model ->> '$.name', '') AS table_name,
       coalesce(model ->> '$.properties.displayName', '') AS table_alias,
       coalesce(model ->> '$.properties.description', '') AS table_description,
       coalesce(field ->> '$.name', '') AS column_name,
       coalesce(field ->> '$.properties.displayName', '') AS column_alias,
       coalesce(field ->> '$.properties.description', '') AS column_description
FROM fields
