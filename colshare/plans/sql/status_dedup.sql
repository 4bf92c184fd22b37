WITH v AS (
  SELECT msg_id, channel, CAST(received_at AS TIMESTAMP) AS received_at, try_cast(payload AS JSON) AS j FROM status_messages),
ok AS (
  SELECT msg_id, received_at, j->>'$.execution_id' AS execution_id, j->>'$.status' AS status,
         j->>'$.data.stage' AS stage, try_strptime(j->>'$.timestamp', ['%Y-%m-%dT%H:%M:%S.%f', '%Y-%m-%dT%H:%M:%S']) AS event_time,
         j->>'$.task_id' AS task_id, j->>'$.subtask_id' AS subtask_id, j->>'$.data.error_type' AS error_type
  FROM v WHERE json_type(j) = 'OBJECT'),
valid AS (SELECT * FROM ok WHERE execution_id IS NOT NULL AND status IS NOT NULL AND event_time IS NOT NULL),
ev AS (
  SELECT execution_id, status, stage, event_time, max(task_id) AS task_id, max(subtask_id) AS subtask_id,
         max(error_type) AS error_type, min(received_at) AS first_received_at, count(*) AS copies
  FROM valid GROUP BY execution_id, status, stage, event_time)
SELECT execution_id, status, stage, event_time, task_id, subtask_id, first_received_at, copies FROM ev
