WITH picked AS (
    SELECT turn_id, project_id, pick.model_name AS model_name, pick.column_names AS names
    FROM (SELECT turn_id, project_id, unnest(picks) AS pick, generate_subscripts(picks, 1) AS place FROM ask_turns)
    QUALIFY row_number() OVER (PARTITION BY turn_id, pick.model_name ORDER BY place DESC) = 1
), offered AS (
    SELECT turn_id, model_name, column_id, column_name, is_calculated,
           coalesce(len(names), 0) = 0 OR coalesce(list_contains(names, column_name), false) AS is_kept,
           column_id = min(column_id) OVER (PARTITION BY turn_id, model_name, column_name) AS is_first
    FROM picked JOIN model_columns USING (project_id, model_name)
), links AS (
    SELECT a.turn_id, unnest([a.model_name, b.model_name]) AS model_name, relation_id
    FROM model_relations
    JOIN offered a ON a.column_id = from_column_id
    JOIN offered b ON b.column_id = to_column_id AND b.turn_id = a.turn_id
    WHERE join_type <> 'MANY_TO_MANY'
)
SELECT turn_id, model_name,
       coalesce(list(column_name ORDER BY column_id) FILTER (is_kept AND is_first), []) AS kept_columns,
       coalesce((SELECT list_sort(list(DISTINCT relation_id)) FROM links l
                 WHERE l.turn_id = o.turn_id AND l.model_name = o.model_name), []) AS kept_relations,
       bool_or(is_kept AND is_calculated) AS has_calculated
FROM offered o GROUP BY turn_id, model_name
