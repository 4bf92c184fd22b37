"""Batch jobs over the job-status message table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


from colshare.plans.common import job_dir, load
from colshare.session import materialize, spread
from colshare.streaming import status as S

MESSAGES = "status_messages"


def messages(spark: SparkSession, folder: str) -> DataFrame:
    return spread(load(spark, folder, MESSAGES))


def stored_events(spark: SparkSession, folder: str, job: str) -> DataFrame:
    """The events written once, for jobs that read them several times: the messages are parsed
    and deduplicated once only."""
    return materialize(S.events(messages(spark, folder)), job_dir(spark, job) + "/events")


def status_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Each event once, with its first arrival and number of copies."""
    ev = S.events(messages(spark, folder))
    return ev.select(*S.EVENT_KEY, "task_id", "subtask_id", "first_received_at", "copies")


def status_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Current status of every execution by event time (terminal states win ties)."""
    st = S.execution_state(S.events(messages(spark, folder)))
    return st.select("execution_id", "status", "stage", "event_time", "started_at", "result")


def status_stage_timing(spark: SparkSession, folder: str) -> DataFrame:
    return S.timing_report(S.stage_times(stored_events(spark, folder, "status_stage_timing")))


def status_dag_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return S.dag_rollup(S.execution_state(S.events(messages(spark, folder))))


def status_parse_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Unusable messages with their reason; they are also written, payload included, to a
    separate quarantine table."""
    q = S.quarantine(messages(spark, folder))
    path = job_dir(spark, "status_quarantine") + "/quarantine"
    q.write.parquet(path)
    return spark.read.parquet(path).select("msg_id", "channel", "received_at", "reason")


def status_failure_reasons(spark: SparkSession, folder: str) -> DataFrame:
    return S.failure_reasons(S.events(messages(spark, folder)))


def status_success_by_type(spark: SparkSession, folder: str) -> DataFrame:
    return S.success_by_type(S.execution_state(S.events(messages(spark, folder))))


def status_retry_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    ev = stored_events(spark, folder, "status_retry_outcomes")
    return S.retry_outcomes(ev, S.execution_state(ev))


def status_task_type_timing(spark: SparkSession, folder: str) -> DataFrame:
    ev = stored_events(spark, folder, "status_task_type_timing")
    return S.task_type_timing(S.stage_times(ev), S.execution_state(ev))


def status_worker_load(spark: SparkSession, folder: str) -> DataFrame:
    ev = stored_events(spark, folder, "status_worker_load")
    return S.worker_load(ev, S.stage_times(ev))


def status_dag_timing(spark: SparkSession, folder: str) -> DataFrame:
    """Per DAG: finished executions, mean total seconds, median and 95th-percentile
    algorithm seconds, to spot slow pipelines."""
    ev = stored_events(spark, folder, "status_dag_timing")
    return S.dag_timing(S.stage_times(ev), S.execution_state(ev))


def status_late_events(spark: SparkSession, folder: str) -> DataFrame:
    """Messages behind a 30-minute event-time watermark in arrival order; also written to
    a side table."""
    late = S.late_events(S.valid_messages(messages(spark, folder)), 1800.0)
    path = job_dir(spark, "status_late") + "/late"
    late.write.parquet(path)
    return spark.read.parquet(path)


def status_hourly_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    return S.hourly_outcomes(S.events(messages(spark, folder)))


def _source(folder: str) -> str:
    return f"{folder.rstrip('/')}/{MESSAGES}.parquet*"


def status_listener_job(spark: SparkSession, folder: str) -> DataFrame:
    """The status listener as a stream over the message table; returns its state table."""
    from colshare.streaming.listener import run_listener

    root = job_dir(spark, "status_listener")
    return run_listener(spark, _source(folder), root, f"{root}/checkpoint")


def status_stage_timing_stream(spark: SparkSession, folder: str) -> DataFrame:
    from colshare.streaming.listener import run_stage_timing

    root = job_dir(spark, "status_timing_stream")
    return run_stage_timing(spark, _source(folder), root, f"{root}/checkpoint")


def status_dag_rollup_stream(spark: SparkSession, folder: str) -> DataFrame:
    from colshare.streaming.listener import run_dag_rollup

    root = job_dir(spark, "status_rollup_stream")
    return run_dag_rollup(spark, _source(folder), root, f"{root}/checkpoint")


def status_dedup_stream(spark: SparkSession, folder: str) -> DataFrame:
    from colshare.streaming.listener import run_dedup

    root = job_dir(spark, "status_dedup_stream")
    return run_dedup(spark, _source(folder), root, f"{root}/checkpoint", 3600.0)


def status_hourly_outcomes_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Live counts per hour of event time, corrected when late events arrive."""
    from colshare.streaming.listener import run_hourly_outcomes

    root = job_dir(spark, "status_hours_stream")
    return run_hourly_outcomes(spark, _source(folder), root, f"{root}/checkpoint")


def stalled_executions_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Executions that fell silent for more than the hard time limit without finishing."""
    from colshare.streaming.listener import run_stalled_executions

    root = job_dir(spark, "stalled_executions")
    return run_stalled_executions(spark, _source(folder), root, f"{root}/checkpoint")
