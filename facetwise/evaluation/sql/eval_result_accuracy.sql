WITH named AS (
    SELECT *, coalesce([n FOR n IN list_distinct(gold_columns) IF list_contains(predicted_columns, n)], []) AS shared,
           executions[1].gold_rows AS gold_rows, executions[1].predicted_rows AS predicted_rows
    FROM eval_cases
), gold AS (
    SELECT case_id, [cells[list_position(gold_columns, n)] FOR n IN shared]
    FROM (SELECT case_id, shared, gold_columns, unnest(gold_rows) AS cells FROM named)
), predicted AS (
    SELECT case_id, [cells[list_position(predicted_columns, n)] FOR n IN shared]
    FROM (SELECT case_id, shared, predicted_columns, unnest(predicted_rows) AS cells FROM named)
), compared AS (
    SELECT case_id,
           (SELECT count(*) FROM (FROM predicted EXCEPT FROM gold) WHERE case_id = named.case_id) AS extra_rows,
           (SELECT count(*) FROM (FROM gold EXCEPT FROM predicted) WHERE case_id = named.case_id) AS missing_rows
    FROM named WHERE len(shared) > 0 AND gold_rows IS NOT NULL AND predicted_rows IS NOT NULL
)
SELECT case_id, len(shared)::INT AS shared_columns, extra_rows, missing_rows,
       if(extra_rows = 0, len(shared) / len(gold_columns), 0) AS accuracy
FROM named LEFT JOIN compared USING (case_id)
