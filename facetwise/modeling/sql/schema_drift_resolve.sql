WITH fields AS (
    SELECT *, CASE WHEN json_valid(lineage) AND regexp_full_match(lineage, '\s*\[[-0-9,\s]*[0-9]\s*\]\s*')
                   THEN try_cast(lineage AS BIGINT[]) END AS steps
    FROM model_columns WHERE is_calculated
), gone AS (
    SELECT column_id FROM model_columns ANTI JOIN source_catalog USING (project_id, source_table, source_column)
    WHERE NOT is_calculated
), cut AS (
    SELECT relation_id FROM model_relations WHERE from_column_id IN (FROM gone) OR to_column_id IN (FROM gone)
), removed AS (
    FROM gone
    UNION SELECT column_id FROM fields ANTI JOIN source_catalog USING (project_id, source_table)
    UNION SELECT column_id FROM fields WHERE steps[-1] IN (FROM gone)
    UNION SELECT column_id FROM fields JOIN cut ON list_contains(array_pop_back(steps), relation_id)
)
SELECT if(is_calculated, 'calculated_field', 'column') AS resource_kind, column_id AS resource_id, project_id
FROM model_columns WHERE column_id NOT IN (FROM removed)
UNION ALL
SELECT 'relationship', relation_id, project_id
FROM model_relations WHERE from_column_id NOT IN (FROM removed) AND to_column_id NOT IN (FROM removed)
