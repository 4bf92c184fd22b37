WITH v AS (
  SELECT msg_id, channel, CAST(received_at AS TIMESTAMP) AS received_at, try_cast(payload AS JSON) AS j FROM status_messages),
ok AS (
  SELECT msg_id, received_at, j->>'$.execution_id' AS execution_id, j->>'$.status' AS status,
         j->>'$.data.stage' AS stage, try_strptime(j->>'$.timestamp', ['%Y-%m-%dT%H:%M:%S.%f', '%Y-%m-%dT%H:%M:%S']) AS event_time,
         j->>'$.task_id' AS task_id, j->>'$.subtask_id' AS subtask_id, j->>'$.data.error_type' AS error_type, j->>'$.data.task_type' AS task_type, j->>'$.data.error' AS error, json_extract(j, '$.data.result')::VARCHAR AS result
  FROM v WHERE json_type(j) = 'OBJECT'),
valid AS (SELECT * FROM ok WHERE execution_id IS NOT NULL AND status IS NOT NULL AND event_time IS NOT NULL),
ev AS (
  SELECT execution_id, status, stage, event_time, max(task_id) AS task_id, max(subtask_id) AS subtask_id,
         max(error_type) AS error_type, max(task_type) AS task_type, max(error) AS error, max(result) AS result, min(received_at) AS first_received_at, count(*) AS copies
  FROM valid GROUP BY execution_id, status, stage, event_time)
, r AS (
  SELECT *, row_number() OVER (PARTITION BY execution_id ORDER BY event_time DESC,
         CASE WHEN status IN ('SUCCESS', 'FAILURE') THEN 2 WHEN status = 'RETRY' THEN 1 ELSE 0 END DESC,
         coalesce(stage, '') DESC, status DESC) AS rn,
         max(task_type) OVER (PARTITION BY execution_id) AS any_type,
         count(*) OVER (PARTITION BY execution_id) AS events
  FROM ev)
SELECT execution_id, task_id, subtask_id, any_type AS task_type, status, stage, event_time,
       CASE WHEN status = 'SUCCESS' THEN result END AS result, CASE WHEN status = 'FAILURE' THEN error END AS error, events
FROM r WHERE rn = 1
