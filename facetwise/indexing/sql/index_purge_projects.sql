SELECT project_id, doc_kind, count(*) AS docs_before,
       count(*) FILTER (project_id NOT IN (SELECT project_id FROM knowledge_changes WHERE change_type = 'purge'))
           AS docs_after
FROM knowledge_docs GROUP BY 1, 2
