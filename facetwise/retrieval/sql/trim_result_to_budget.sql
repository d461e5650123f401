WITH results AS (
    SELECT case_id, generate_subscripts(executions, 1)::INT AS result_no, unnest(executions) AS run FROM eval_cases
), priced AS (
    SELECT case_id, result_no,
           [coalesce(list_sum([greatest(1, (length(coalesce(cell, '')) + 3) // 4) FOR cell IN cells]), 0)
            FOR cells IN coalesce(run.gold_rows, [])] AS costs
    FROM results
)
SELECT case_id, result_no, len(costs)::INT AS total_rows, coalesce(list_sum(costs), 0)::BIGINT AS total_tokens,
       coalesce(list_max([n FOR n IN range(len(costs), 0, -50) IF list_sum(costs[1:n]) <= 300]), 0)::INT AS kept_rows,
       coalesce(list_sum(costs[1:kept_rows]), 0)::BIGINT AS kept_tokens
FROM priced
