WITH history AS (
    SELECT *, row_number() OVER in_time AS turn,
           last_value(CASE WHEN status = 'SUCCESS' THEN manifest END IGNORE NULLS)
               OVER (in_time ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS live_before
    FROM deploy_log
    WINDOW in_time AS (PARTITION BY project_id ORDER BY created_at, deploy_id)
)
SELECT project_id,
       arg_max(deploy_id, turn) FILTER (status = 'SUCCESS') AS live_deploy_id,
       max(created_at) FILTER (status = 'SUCCESS') AS deployed_at,
       sha1(project_id || ' ' || arg_max(manifest, turn) FILTER (status = 'SUCCESS')) AS manifest_hash,
       coalesce(arg_max(manifest, turn) = arg_max(manifest, turn) FILTER (status = 'SUCCESS'), false) AS in_sync,
       count(*) FILTER (manifest = live_before) AS unchanged_deploys
FROM history GROUP BY project_id
