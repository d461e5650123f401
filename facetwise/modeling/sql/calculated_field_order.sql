WITH RECURSIVE fields AS (
    SELECT *, CASE WHEN json_valid(lineage) AND regexp_full_match(lineage, '\s*\[[-0-9,\s]*[0-9]\s*\]\s*')
                   THEN try_cast(lineage AS BIGINT[]) END AS steps
    FROM model_columns WHERE is_calculated
), walk AS (
    SELECT column_id, project_id, [column_id] AS seen, steps[-1] AS target FROM fields
    UNION ALL
    SELECT w.column_id, w.project_id, list_append(seen, target), f.steps[-1]
    FROM walk w JOIN fields f ON f.column_id = target AND f.project_id = w.project_id
    WHERE NOT list_contains(seen, target)
), ends AS (
    SELECT * FROM walk QUALIFY row_number() OVER (PARTITION BY column_id ORDER BY len(seen) DESC) = 1
)
SELECT e.column_id, e.project_id,
       CASE WHEN c.column_id IS NULL THEN 'broken' WHEN c.is_calculated THEN 'cyclic' ELSE 'ok' END AS status,
       CASE WHEN status = 'ok' THEN len(seen)::INT END AS depth,
       CASE WHEN status = 'ok' THEN target END AS root_column_id
FROM ends e LEFT JOIN model_columns c ON c.column_id = target AND c.project_id = e.project_id
