WITH cells AS (
    SELECT 'learning_records' AS owner, name, value FROM learning_records
    UNPIVOT (value FOR name IN (content_id, content_kind, mission_id, details))
    UNION ALL SELECT 'learners' AS owner, name, value FROM learners
    UNPIVOT (value FOR name IN (user_role, user_city, school_id, school_level, birth_date))
    UNION ALL SELECT 'learners', 'assigned_tasks', unnest(assigned_tasks) FROM learners
    UNION ALL SELECT 'course_contents' AS owner, name, value FROM course_contents
    UNPIVOT (value FOR name IN (content_id, content_kind, title, subject, course, unit_name))
    UNION ALL SELECT 'course_contents', 'topics', unnest(topics) FROM course_contents
    UNION ALL SELECT 'course_contents', 'skills', unnest(skills) FROM course_contents
    UNION ALL SELECT 'source_catalog' AS owner, name, value FROM source_catalog
    UNPIVOT (value FOR name IN (source_table, source_column, data_type, is_nullable, ref_table, ref_column, table_comment, column_comment))
    UNION ALL SELECT 'model_columns' AS owner, name, value FROM model_columns
    UNPIVOT (value FOR name IN (model_name, column_name, source_table, source_column, data_type, aggregation, lineage, description))
    UNION ALL SELECT 'knowledge_docs' AS owner, name, value FROM knowledge_docs
    UNPIVOT (value FOR name IN (doc_kind, item_id, doc_text, payload))
    UNION ALL SELECT 'knowledge_changes' AS owner, name, value FROM knowledge_changes
    UNPIVOT (value FOR name IN (change_type, doc_kind, item_id, question, payload, is_default))
), held AS (
    SELECT owner, name, value, count(*) OVER (PARTITION BY owner, name) AS size,
           CASE WHEN max(count(*)) OVER (PARTITION BY owner, name) > 1 THEN 'MANY' ELSE 'ONE' END AS side
    FROM cells WHERE value <> '' GROUP BY owner, name, value
), pairs AS (
    SELECT c.owner AS child_table, c.name AS child_column, p.owner AS parent_table, p.name AS parent_column,
           count(*) AS shared, count(*) / max(c.size) AS containment, count(*) / max(p.size) AS coverage,
           max(c.side || '_TO_' || p.side) AS join_type
    FROM held c JOIN held p ON c.value = p.value AND c.owner <> p.owner
    GROUP BY 1, 2, 3, 4
)
SELECT *, row_number() OVER (
    PARTITION BY child_table, child_column ORDER BY child_column <> parent_column, coverage DESC, parent_table, parent_column
)::INTEGER AS rank
FROM pairs WHERE containment >= 0.95
