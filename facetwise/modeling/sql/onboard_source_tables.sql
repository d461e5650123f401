WITH cleaned AS (
    SELECT DISTINCT *, regexp_replace(source_column, '[ !@#$%^&*()+{}\[\]''",.-]', '_', 'g') AS name
    FROM source_catalog ANTI JOIN model_columns USING (project_id, source_table)
)
SELECT project_id, source_table, source_column, replace(source_table, '.', '_') AS model_name,
       if(regexp_matches(name, '^[A-Za-z]'), name, 'col_' || name) AS column_name,
       coalesce(nullif(data_type, ''), 'string') AS data_type,
       is_nullable IS NOT NULL AND lower(is_nullable) <> 'yes' AS not_null,
       coalesce(is_pk, false) AS is_pk,
       count(*) OVER (PARTITION BY project_id, source_table, column_name) > 1 AS name_clash
FROM cleaned
