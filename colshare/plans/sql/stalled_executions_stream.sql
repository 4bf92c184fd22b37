WITH v AS (
  SELECT msg_id, channel, CAST(received_at AS TIMESTAMP) AS received_at, try_cast(payload AS JSON) AS j FROM status_messages),
ok AS (
  SELECT msg_id, received_at, j->>'$.execution_id' AS execution_id, j->>'$.status' AS status,
         j->>'$.data.stage' AS stage, try_strptime(j->>'$.timestamp', ['%Y-%m-%dT%H:%M:%S.%f', '%Y-%m-%dT%H:%M:%S']) AS event_time,
         j->>'$.task_id' AS task_id, j->>'$.subtask_id' AS subtask_id, j->>'$.data.error_type' AS error_type, j AS j2
  FROM v WHERE json_type(j) = 'OBJECT'),
valid AS (SELECT * FROM ok WHERE execution_id IS NOT NULL AND status IS NOT NULL AND event_time IS NOT NULL),
ev AS (
  SELECT execution_id, status, stage, event_time, max(task_id) AS task_id, max(subtask_id) AS subtask_id,
         max(error_type) AS error_type, max(json_extract(j2, '$.data.result')::VARCHAR) AS result, min(received_at) AS first_received_at, count(*) AS copies
  FROM valid GROUP BY execution_id, status, stage, event_time)
, l AS (SELECT execution_id, max(event_time) AS last_event_at FROM ev GROUP BY execution_id),
t AS (SELECT execution_id, last_event_at, max(ev.stage) AS stage,
         bool_or(ev.status = 'SUCCESS' OR coalesce(ev.stage IN ('task_failed_final', 'task_timeout'), false)) AS finished
  FROM l JOIN ev USING (execution_id) WHERE ev.event_time = last_event_at GROUP BY ALL),
c AS (SELECT max(event_time) AS clock FROM ev)
SELECT execution_id, stage, last_event_at, epoch_us(clock) / 1e6 - epoch_us(last_event_at) / 1e6 AS silent_s
FROM t, c WHERE NOT finished AND clock - last_event_at > INTERVAL 3900 SECONDS
