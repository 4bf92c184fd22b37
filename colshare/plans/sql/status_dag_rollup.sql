WITH v AS (
  SELECT msg_id, channel, CAST(received_at AS TIMESTAMP) AS received_at, try_cast(payload AS JSON) AS j FROM status_messages),
ok AS (
  SELECT msg_id, received_at, j->>'$.execution_id' AS execution_id, j->>'$.status' AS status,
         j->>'$.data.stage' AS stage, try_strptime(j->>'$.timestamp', ['%Y-%m-%dT%H:%M:%S.%f', '%Y-%m-%dT%H:%M:%S']) AS event_time,
         j->>'$.task_id' AS task_id, j->>'$.subtask_id' AS subtask_id, j->>'$.data.error_type' AS error_type, j->>'$.worker_container' AS worker, j->>'$.data.task_type' AS task_type,
         CAST(j->>'$.data.retry_count' AS BIGINT) AS retry_count
  FROM v WHERE json_type(j) = 'OBJECT'),
valid AS (SELECT * FROM ok WHERE execution_id IS NOT NULL AND status IS NOT NULL AND event_time IS NOT NULL),
ev AS (
  SELECT execution_id, status, stage, event_time, max(task_id) AS task_id, max(subtask_id) AS subtask_id,
         max(error_type) AS error_type, max(worker) AS worker, max(task_type) AS task_type, max(retry_count) AS retry_count, min(received_at) AS first_received_at, count(*) AS copies
  FROM valid GROUP BY execution_id, status, stage, event_time)
, r AS (
  SELECT *, row_number() OVER (PARTITION BY execution_id ORDER BY event_time DESC,
         CASE WHEN status IN ('SUCCESS', 'FAILURE') THEN 2 WHEN status = 'RETRY' THEN 1 ELSE 0 END DESC,
         coalesce(stage, '') DESC, status DESC) AS rn,
         min(event_time) OVER (PARTITION BY execution_id) AS started_at,
         max(task_type) OVER (PARTITION BY execution_id) AS any_type,
         max(CASE WHEN status = 'RETRY' THEN 1 ELSE 0 END) OVER (PARTITION BY execution_id) AS retried
  FROM ev),
st AS (SELECT execution_id, task_id, subtask_id, status, stage, event_time, started_at, any_type AS task_type, retried FROM r WHERE rn = 1)
, nd AS (
  SELECT *, row_number() OVER (PARTITION BY task_id, subtask_id ORDER BY started_at DESC, execution_id DESC) AS k
  FROM st WHERE task_id IS NOT NULL),
cur AS (SELECT * FROM nd WHERE k = 1)
SELECT task_id, count(*) AS nodes, count(*) FILTER (WHERE status = 'SUCCESS') AS succeeded,
       count(*) FILTER (WHERE status = 'FAILURE') AS failed,
       CASE WHEN count(*) FILTER (WHERE status = 'FAILURE') > 0 THEN 'FAILURE'
            WHEN count(*) FILTER (WHERE status = 'SUCCESS') = count(*) THEN 'SUCCESS' ELSE 'RUNNING' END AS dag_status,
       count(*) FILTER (WHERE status = 'SUCCESS') / count(*) AS success_rate,
       avg(CASE WHEN status = 'SUCCESS' THEN (epoch_us(event_time) - epoch_us(started_at)) / 1e6 END) AS mean_duration_s
FROM cur GROUP BY task_id
