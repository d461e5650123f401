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
), fields AS (
    SELECT *, CASE WHEN json_valid(lineage) AND regexp_full_match(lineage, '\s*\[[-0-9,\s]*[0-9]\s*\]\s*')
                   THEN try_cast(lineage AS BIGINT[]) END AS steps
    FROM model_columns WHERE is_calculated
), hit AS (
    SELECT d.project_id, d.model_name, change, relation_id
    FROM drift d JOIN model_relations r ON d.column_id IN (r.from_column_id, r.to_column_id)
    WHERE change IS NOT NULL
)
SELECT project_id, model_name, change, 'relationship' AS resource_kind, relation_id AS resource_id FROM hit
UNION
SELECT d.project_id, d.model_name, change, 'calculated_field', f.column_id
FROM drift d JOIN fields f ON f.steps[-1] = d.column_id WHERE change IS NOT NULL
UNION
SELECT h.project_id, h.model_name, change, 'calculated_field', f.column_id
FROM hit h JOIN fields f ON list_contains(array_pop_back(f.steps), h.relation_id)
