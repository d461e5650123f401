SELECT DISTINCT a.column_id AS from_column_id, b.column_id AS to_column_id, k.project_id,
       a.model_name AS from_model, b.model_name AS to_model, 'ONE_TO_MANY' AS join_type
FROM source_catalog k
JOIN model_columns a
  ON a.project_id = k.project_id AND a.source_table = k.source_table AND a.source_column = k.source_column
JOIN model_columns b
  ON b.project_id = k.project_id AND b.source_table = k.ref_table AND b.source_column = k.ref_column
WHERE NOT a.is_calculated AND NOT b.is_calculated AND a.model_name <> b.model_name
  AND NOT EXISTS (FROM model_relations r WHERE r.from_column_id = a.column_id AND r.to_column_id = b.column_id)
  AND NOT EXISTS (FROM model_relations r WHERE r.from_column_id = b.column_id AND r.to_column_id = a.column_id)
