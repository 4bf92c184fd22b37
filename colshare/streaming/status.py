"""Job-status messages: validation, event deduplication, execution state and timings.

Every job emits status events (RUNNING, SUCCESS, FAILURE, RETRY) as JSON; each is usually
delivered on two channels and sometimes redelivered later, arrival order differs from event
time, and a FAILURE may be followed by a retry. These functions are plain DataFrame
transformations, so the same logic serves a batch table and every micro-batch of a stream.

Events are identified by (execution_id, status, stage, event_time). Groupings are by
execution or by event key, and every aggregate is partial-aggregatable (counts, min/max of
structs), so a hot DAG or execution costs one row per task in the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from colshare.functions.quantiles import exact_quantiles
from colshare.session import materialize, new_work_dir

ISO_TIME = r"^\d{4}-\d\d-\d\d[T ]\d\d:\d\d(:\d\d([.,]\d{1,9})?)?$"
EVENT_KEY = ["execution_id", "status", "stage", "event_time"]
TERMINAL = ("SUCCESS", "FAILURE")
STAGES = {
    "started": "task_started", "cluster_init": "cluster_init",
    "cluster_ready": "cluster_initialized", "device_creation": "device_creation",
    "devices_ready": "devices_initialized", "execution": "task_execution",
    "completed": "task_completed",
}
FINAL_FAILURE_STAGES = ("task_failed_final", "task_timeout")


def status_rank(status: Column) -> Column:
    """Order of statuses sharing an event time: terminal beats RETRY beats RUNNING."""
    return (F.when(status.isin(*TERMINAL), F.lit(2)).when(status == "RETRY", F.lit(1))
             .otherwise(F.lit(0)))


TOP_FIELDS = ["execution_id", "task_id", "subtask_id", "status", "timestamp",
              "worker_container", "task_name", "data"]
DATA_FIELDS = ["stage", "task_type", "result", "error", "error_type", "retry_count"]


def parse_messages(messages: DataFrame) -> DataFrame:
    """Add the payload's fields (top-level ones under their names, ``data`` fields as
    ``d_<name>``), ``event_time`` and ``reason`` (NULL for a valid message, else
    ``not_json``, ``missing_field`` or ``bad_timestamp``, the first that applies).

    ``json_tuple`` parses each payload once for all fields; being a generator, it also keeps
    the validity filter from being pushed below the parse and evaluated twice. Nested values
    such as ``data.result`` come back as their JSON text.
    """
    # Arrival times may be stored without a zone; the session runs in UTC.
    base = messages.withColumn("received_at", F.col("received_at").cast("timestamp")) \
        .withColumn("_object", F.json_object_keys(F.col("payload")).isNotNull())
    top = base.select("*", F.json_tuple(F.col("payload"), *TOP_FIELDS).alias(*TOP_FIELDS))
    full = top.select("*", F.json_tuple(F.col("data"), *DATA_FIELDS).alias(
        *[f"d_{f}" for f in DATA_FIELDS]))
    text = F.translate("timestamp", ",", ".")
    ts = F.when(text.rlike(ISO_TIME), text.try_cast("timestamp"))
    missing = F.col("execution_id").isNull() | F.col("status").isNull() | F.col("timestamp").isNull()
    reason = (F.when(~F.col("_object"), F.lit("not_json"))
               .when(missing, F.lit("missing_field"))
               .when(ts.isNull(), F.lit("bad_timestamp")))
    return full.withColumn("event_time", ts).withColumn("reason", reason)


def quarantine(messages: DataFrame) -> DataFrame:
    """Messages that cannot be used, unchanged, with their reason."""
    parsed = parse_messages(messages)
    return parsed.where(F.col("reason").isNotNull()).select(*messages.columns, "reason")



def valid_messages(messages: DataFrame) -> DataFrame:
    """One row per usable message with the event fields flattened."""
    parsed = parse_messages(messages).where(F.col("reason").isNull())
    return parsed.select(
        "msg_id", "channel", "received_at", "event_time", "execution_id", "status",
        F.col("d_stage").alias("stage"), "task_id", "subtask_id",
        F.col("worker_container").alias("worker"), F.col("d_task_type").alias("task_type"),
        F.col("d_result").alias("result"), F.col("d_error").alias("error"),
        F.col("d_error_type").alias("error_type"),
        F.col("d_retry_count").try_cast("bigint").alias("retry_count"))


def dedup_events(valid: DataFrame) -> DataFrame:
    """One row per event: key, payload fields, first arrival and number of copies."""
    return valid.groupBy(*EVENT_KEY).agg(
        F.max("task_id").alias("task_id"), F.max("subtask_id").alias("subtask_id"),
        F.max("worker").alias("worker"), F.max("task_type").alias("task_type"),
        F.max("result").alias("result"), F.max("error").alias("error"),
        F.max("error_type").alias("error_type"), F.max("retry_count").alias("retry_count"),
        F.min("received_at").alias("first_received_at"), F.count(F.lit(1)).alias("copies"))


def events(messages: DataFrame) -> DataFrame:
    return dedup_events(valid_messages(messages))


def execution_state(ev: DataFrame) -> DataFrame:
    """Per execution: its latest event (greatest event_time, then status rank) and summary.

    Columns: execution_id, task_id, subtask_id, status, stage, event_time, started_at,
    task_type, result (SUCCESS only), error (FAILURE only), events, retried.
    """
    latest = F.struct(F.col("event_time").alias("t"), status_rank(F.col("status")).alias("r"),
                      F.coalesce(F.col("stage"), F.lit("")).alias("s"), "status", "stage",
                      "task_id", "subtask_id", "result", "error")
    agg = ev.groupBy("execution_id").agg(
        F.max(latest).alias("last"), F.min("event_time").alias("started_at"),
        F.max("task_type").alias("task_type"), F.count(F.lit(1)).alias("events"),
        F.max((F.col("status") == "RETRY").cast("int")).alias("_retry"))
    return agg.select(
        "execution_id", F.col("last.task_id").alias("task_id"),
        F.col("last.subtask_id").alias("subtask_id"), F.col("last.status").alias("status"),
        F.col("last.stage").alias("stage"), F.col("last.t").alias("event_time"), "started_at",
        "task_type",
        F.when(F.col("last.status") == "SUCCESS", F.col("last.result")).alias("result"),
        F.when(F.col("last.status") == "FAILURE", F.col("last.error")).alias("error"),
        "events", (F.col("_retry") == 1).alias("retried"))


def seconds_between(a: Column, b: Column) -> Column:
    """b - a in seconds, exact to the microsecond."""
    return (F.unix_micros(b) - F.unix_micros(a)) / F.lit(1_000_000.0)


def stage_times(ev: DataFrame) -> DataFrame:
    """Per execution with a task_completed event: the unrounded stage seconds of its last
    attempt (events at or after its latest task_started)."""
    start = ev.where(F.col("stage") == STAGES["started"]).groupBy("execution_id").agg(
        F.max("event_time").alias("_t0"))
    done = ev.where(F.col("stage") == STAGES["completed"]).select("execution_id").distinct()
    last = ev.join(start, "execution_id", "left").where(
        F.col("_t0").isNull() | (F.col("event_time") >= F.col("_t0")))
    firsts = last.groupBy("execution_id").agg(
        F.max("_t0").alias("t_started"),
        *[F.min(F.when(F.col("stage") == s, F.col("event_time"))).alias(f"t_{k}")
          for k, s in STAGES.items() if k != "started"])
    t = firsts.join(done, "execution_id", "left_semi")
    spans = {"total": ("t_started", "t_completed"), "cluster_init": ("t_cluster_init", "t_cluster_ready"),
             "device_init": ("t_device_creation", "t_devices_ready"),
             "algorithm": ("t_execution", "t_completed")}
    us = {k: (F.unix_micros(b) - F.unix_micros(a)) for k, (a, b) in spans.items()}
    return t.select("execution_id", *[(us[k] / F.lit(1_000_000.0)).alias(k) for k in spans],
                    *[us[k].alias(f"{k}_us") for k in spans])


def _exact(us: Column, scale: int, factor: int = 1, over: Column | None = None) -> Column:
    """Round (us * factor / over) or (us / 1e6) to ``scale`` decimals, half away from zero,
    in decimal arithmetic on exact microsecond counts."""
    num = (us * F.lit(factor)).cast("decimal(38,0)")
    den = over.cast("decimal(38,0)") if over is not None else F.lit(1_000_000).cast("decimal(38,0)")
    return F.round(num / den, scale).cast("double")


def timing_report(times: DataFrame) -> DataFrame:
    """Rounded seconds (2 decimals) and shares (1 decimal, from unrounded values) of
    :func:`stage_times`; overhead counts missing stages as 0; shares are NULL at total 0.
    Rounding is half away from zero on the exact microsecond values."""
    tot = F.col("total_us")
    other = (F.coalesce(F.col("cluster_init_us"), F.lit(0)) + F.coalesce(F.col("device_init_us"), F.lit(0))
             + F.coalesce(F.col("algorithm_us"), F.lit(0)))

    def pct(c):
        return F.when(tot != 0, _exact(F.col(c), 1, 100, tot))
    return times.select(
        "execution_id", _exact(tot, 2).alias("total_s"),
        _exact(F.col("cluster_init_us"), 2).alias("cluster_init_s"),
        _exact(F.col("device_init_us"), 2).alias("device_init_s"),
        _exact(F.col("algorithm_us"), 2).alias("algorithm_s"),
        _exact(tot - other, 2).alias("overhead_s"),
        pct("cluster_init_us").alias("cluster_init_pct"),
        pct("device_init_us").alias("device_init_pct"), pct("algorithm_us").alias("algorithm_pct"))


def dag_rollup(states: DataFrame) -> DataFrame:
    """Per DAG (task_id): node counts by current status, DAG status, success rate and mean
    duration of succeeded nodes. A node's current execution has the latest started_at
    (ties: greatest execution_id)."""
    s = states.where(F.col("task_id").isNotNull())
    node = s.groupBy("task_id", "subtask_id").agg(F.max(F.struct(
        "started_at", "execution_id", "status", "event_time")).alias("cur"))
    dur = F.when(F.col("cur.status") == "SUCCESS",
                 seconds_between(F.col("cur.started_at"), F.col("cur.event_time")))
    per = node.groupBy("task_id").agg(
        F.count(F.lit(1)).alias("nodes"),
        F.count_if(F.col("cur.status") == "SUCCESS").alias("succeeded"),
        F.count_if(F.col("cur.status") == "FAILURE").alias("failed"),
        F.avg(dur).alias("mean_duration_s"))
    return per.select(
        "task_id", "nodes", "succeeded", "failed",
        F.when(F.col("failed") > 0, "FAILURE").when(F.col("succeeded") == F.col("nodes"), "SUCCESS")
         .otherwise("RUNNING").alias("dag_status"),
        (F.col("succeeded") / F.col("nodes")).alias("success_rate"), "mean_duration_s")


def failure_reasons(ev: DataFrame) -> DataFrame:
    f = ev.where(F.col("status") == "FAILURE")
    return f.groupBy("stage", "error_type").agg(
        F.count(F.lit(1)).alias("failures"), F.count_distinct("execution_id").alias("executions"),
        F.min("event_time").alias("first_at"), F.max("event_time").alias("last_at"))


def success_by_type(states: DataFrame) -> DataFrame:
    per = states.groupBy("task_type").agg(
        F.count(F.lit(1)).alias("executions"),
        F.count_if(F.col("status") == "SUCCESS").alias("succeeded"),
        F.count_if(F.col("status") == "FAILURE").alias("failed"),
        F.count_if(F.col("retried")).alias("retried"))
    fin = F.col("succeeded") + F.col("failed")
    return per.select("task_type", "executions", "succeeded", "failed",
                      (F.col("executions") - fin).alias("unfinished"), "retried",
                      F.when(fin > 0, F.col("succeeded") / fin).alias("success_rate"))


def retry_outcomes(ev: DataFrame, states: DataFrame) -> DataFrame:
    r = ev.where(F.col("status") == "RETRY").groupBy("execution_id").agg(
        F.count(F.lit(1)).alias("retries"), F.max("retry_count").alias("max_retry_count"))
    return r.join(states.select("execution_id", F.col("status").alias("final_status")),
                  "execution_id").select(
        "execution_id", "retries", F.col("max_retry_count").cast("bigint"), "final_status",
        (F.col("final_status") == "SUCCESS").alias("recovered"))


def _stored(timed: DataFrame) -> DataFrame:
    """Timed executions written once, since means and quantiles each read them."""
    return materialize(timed, new_work_dir(timed.sparkSession, "timed-executions") + "/rows")


def task_type_timing(times: DataFrame, states: DataFrame) -> DataFrame:
    t = _stored(times.join(states.select("execution_id", "task_type"), "execution_id").select(
        "task_type", "total", "cluster_init", "algorithm"))
    per = t.groupBy("task_type").agg(
        F.count(F.lit(1)).alias("completed"), F.avg("total").alias("mean_total_s"),
        F.avg(F.when(F.col("total") != 0, F.col("cluster_init") / F.col("total") * 100)
              ).alias("mean_cluster_init_pct"),
        F.max("total").alias("max_total_s"))
    med = exact_quantiles(t.select("task_type", F.col("algorithm").alias("value"))
                          .where(F.col("value").isNotNull()), [0.5], ["task_type"])
    med = med.select(F.col("task_type").alias("_tt"), F.col("q").alias("median_algorithm_s"))
    return per.join(med, per["task_type"].eqNullSafe(med["_tt"]), "left").select(
        "task_type", "completed", "mean_total_s", "median_algorithm_s", "mean_cluster_init_pct",
        "max_total_s")


def worker_load(ev: DataFrame, times: DataFrame) -> DataFrame:
    per = ev.groupBy("worker").agg(
        F.count_distinct("execution_id").alias("executions"),
        F.count_if(F.col("stage") == STAGES["started"]).alias("attempts"),
        F.count_if(F.col("status") == "FAILURE").alias("failures"),
        F.count_if(F.col("status") == "RETRY").alias("retries"))
    senders = ev.where(F.col("stage") == STAGES["completed"]).select(
        "worker", "execution_id").distinct()
    busy = senders.join(times.select("execution_id", "total"), "execution_id").groupBy(
        "worker").agg(F.sum("total").alias("busy_s"))
    busy = busy.select(F.col("worker").alias("_w"), "busy_s")
    return per.join(busy, per["worker"].eqNullSafe(busy["_w"]), "left").select(
        "worker", "executions", "attempts", "failures", "retries",
        F.coalesce(F.col("busy_s"), F.lit(0.0)).alias("busy_s"))


def hourly_outcomes(ev: DataFrame) -> DataFrame:
    w = ev.groupBy(F.window("event_time", "1 hour").alias("w")).agg(
        F.count_if(F.col("stage") == STAGES["started"]).alias("started"),
        F.count_if(F.col("stage") == STAGES["completed"]).alias("completed"),
        F.count_if(F.col("stage").isin(*FINAL_FAILURE_STAGES)).alias("failed_final"),
        F.count_if(F.col("status") == "RETRY").alias("retried"),
        F.count(F.lit(1)).alias("events"))
    return w.select(F.col("w.start").alias("window_start"), "started", "completed",
                    "failed_final", "retried", "events")


def late_events(valid: DataFrame, delay_s: float = 1800.0) -> DataFrame:
    """Messages whose event time is below the watermark in force when they arrive: the
    greatest event time among earlier arrivals (by received_at, msg_id) minus ``delay_s``.

    The running maximum over arrival order comes from range-partitioned running values, not
    a single-task window. A message equal to the running maximum cannot be late, so the
    inclusive maximum decides.
    """
    from colshare.functions.ordering import cumulative

    v = valid.select("msg_id", "execution_id", "status", "stage", "event_time", "received_at",
                     (F.unix_micros("event_time").cast("double")).alias("_et"))
    run = cumulative(v, ["received_at", "msg_id"], ["_et"], how="max")
    mark = F.col("cum__et") - F.lit(delay_s * 1_000_000.0)
    return run.where(F.col("_et") < mark).select(
        "msg_id", "execution_id", "status", "stage", "event_time", "received_at",
        ((mark - F.col("_et")) / F.lit(1_000_000.0)).alias("behind_s"))


def dedup_emissions(valid: DataFrame, horizon_s: float = 3600.0) -> DataFrame:
    """Messages emitted by arrival-time deduplication: a message is suppressed when the
    previous-arriving copy of its event arrived within ``horizon_s`` before it."""
    from pyspark.sql import Window

    w = Window.partitionBy(*EVENT_KEY).orderBy("received_at", "msg_id")
    prev = F.lag("received_at").over(w)
    return valid.select("msg_id", *EVENT_KEY, "received_at", prev.alias("_prev")).where(
        F.col("_prev").isNull()
        | (seconds_between(F.col("_prev"), F.col("received_at")) > F.lit(horizon_s))).drop("_prev")


def dag_timing(times: DataFrame, states: DataFrame) -> DataFrame:
    """Per DAG (task_id of the execution's latest event): finished executions, mean total
    seconds and the interpolated median and 95th percentile of algorithm seconds. The
    percentiles come from :func:`exact_quantiles`, which stays exact and bounded in memory
    even when one DAG holds a large share of all executions."""
    t = _stored(times.join(states.select("execution_id", "task_id"), "execution_id").where(
        F.col("task_id").isNotNull()).select("task_id", "total", "algorithm"))
    per = t.groupBy("task_id").agg(F.count(F.lit(1)).alias("completed"),
                                   F.avg("total").alias("mean_total_s"))
    q = exact_quantiles(t.select("task_id", F.col("algorithm").alias("value"))
                        .where(F.col("value").isNotNull()), [0.5, 0.95], ["task_id"])
    wide = q.groupBy("task_id").agg(
        F.max(F.when(F.col("p_index") == 0, F.col("q"))).alias("median_algorithm_s"),
        F.max(F.when(F.col("p_index") == 1, F.col("q"))).alias("p95_algorithm_s"))
    return per.join(wide, "task_id", "left").select(
        "task_id", "completed", "mean_total_s", "median_algorithm_s", "p95_algorithm_s")
