WITH drift AS (
    SELECT m.*, c.data_type AS new_type,
           CASE WHEN NOT EXISTS (FROM source_catalog t
                                 WHERE t.project_id = m.project_id AND t.source_table = m.source_table)
                     THEN 'deleted_table'
                WHEN c.ordinal_position IS NULL THEN 'deleted_column'
                WHEN c.data_type IS DISTINCT FROM m.data_type THEN 'modified_column' END AS change
    FROM model_columns m
    LEFT JOIN (SELECT DISTINCT * FROM source_catalog) c USING (project_id, source_table, source_column)
    WHERE NOT is_calculated
)
SELECT column_id, project_id, source_table, source_column, change, data_type AS old_type, new_type
FROM drift WHERE change IS NOT NULL
