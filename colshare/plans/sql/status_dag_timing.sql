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
, t0 AS (SELECT execution_id, max(event_time) AS t_started FROM ev WHERE stage = 'task_started' GROUP BY 1),
la AS (SELECT ev.* FROM ev LEFT JOIN t0 USING (execution_id) WHERE t0.t_started IS NULL OR ev.event_time >= t0.t_started),
f AS (
  SELECT execution_id, max(t0.t_started) AS t_started,
         min(CASE WHEN stage = 'cluster_init' THEN event_time END) AS t_ci,
         min(CASE WHEN stage = 'cluster_initialized' THEN event_time END) AS t_cr,
         min(CASE WHEN stage = 'device_creation' THEN event_time END) AS t_dc,
         min(CASE WHEN stage = 'devices_initialized' THEN event_time END) AS t_dr,
         min(CASE WHEN stage = 'task_execution' THEN event_time END) AS t_ex,
         min(CASE WHEN stage = 'task_completed' THEN event_time END) AS t_done
  FROM la LEFT JOIN t0 USING (execution_id) GROUP BY execution_id),
tm AS (
  SELECT execution_id,
         (epoch_us(t_done) - epoch_us(t_started)) / 1e6 AS total,
         (epoch_us(t_cr) - epoch_us(t_ci)) / 1e6 AS ci,
         (epoch_us(t_dr) - epoch_us(t_dc)) / 1e6 AS di,
         (epoch_us(t_done) - epoch_us(t_ex)) / 1e6 AS al
  FROM f WHERE execution_id IN (SELECT execution_id FROM ev WHERE stage = 'task_completed'))
SELECT st.task_id, count(*) AS completed, avg(total) AS mean_total_s,
       quantile_cont(al, 0.5) AS median_algorithm_s, quantile_cont(al, 0.95) AS p95_algorithm_s
FROM tm JOIN st USING (execution_id) WHERE st.task_id IS NOT NULL GROUP BY st.task_id
