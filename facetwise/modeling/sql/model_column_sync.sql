WITH selection AS (
    SELECT DISTINCT project_id, model_name, source_table, c.source_column, c.data_type AS source_type,
           coalesce(nullif(c.data_type, ''), 'string') AS new_type
    FROM model_columns JOIN source_catalog c USING (project_id, source_table)
    WHERE NOT starts_with(c.source_column, '_')
), present AS (
    SELECT * FROM model_columns SEMI JOIN source_catalog USING (project_id, source_table) WHERE NOT is_calculated
)
SELECT project_id, model_name, source_table, source_column, NULL::BIGINT AS column_id, 'create' AS action, new_type
FROM selection ANTI JOIN present USING (project_id, model_name, source_table, source_column)
UNION ALL
SELECT project_id, model_name, source_table, source_column, column_id, 'delete', NULL
FROM present ANTI JOIN selection USING (project_id, model_name, source_table, source_column)
UNION ALL
SELECT project_id, model_name, source_table, source_column, column_id, 'retype', new_type
FROM present JOIN selection USING (project_id, model_name, source_table, source_column)
WHERE data_type IS DISTINCT FROM source_type
