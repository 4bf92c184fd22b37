"""Status-event jobs: parsing edge cases, latest state, timings, and streams that match the
batch result across several micro-batches and a restart.

Every message here is made up for the test.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from colshare.plans import status_jobs
from colshare.session import new_work_dir
from colshare.streaming import listener as L
from colshare.streaming import status as S
from colshare.streaming.store import VersionedTables
from tests.conftest import assert_same_rows

T0 = dt.datetime(2026, 10, 1, 12, 0, 0)


def msg(mid, exec_id, status, stage, secs, recv_secs, channel="status_pubsub", task="dag-1",
        node="n1", extra=None, worker="w1"):
    data = {"stage": stage, "task_type": "psi", **(extra or {})}
    payload = {"execution_id": exec_id, "task_id": task, "subtask_id": node, "status": status,
               "timestamp": (T0 + dt.timedelta(seconds=secs)).isoformat(),
               "worker_container": worker, "task_name": "t", "data": data}
    return (mid, channel, T0 + dt.timedelta(seconds=recv_secs), json.dumps(payload))


def sample_messages():
    rows = []
    stages = [("celery_task_started", 0), ("task_started", 1), ("cluster_init", 2),
              ("cluster_initialized", 6), ("device_creation", 7), ("devices_initialized", 8),
              ("task_execution", 9)]
    mid = 0
    for secs_stage, secs in stages:
        for ch in ("status_pubsub", "status_queue"):
            mid += 1
            rows.append(msg(mid, "e1", "RUNNING", secs_stage, secs, secs + 1, ch))
    mid += 1
    rows.append(msg(mid, "e1", "SUCCESS", "task_completed", 20, 21,
                    extra={"result": {"row_count": 5}}))
    # A redelivery five hours later, arriving late and out of order.
    mid += 1
    rows.append(msg(mid, "e1", "RUNNING", "task_started", 1, 5 * 3600))
    # e2 fails, retries and succeeds; e3 never finishes and has a NULL task id.
    mid += 1
    rows.append(msg(mid, "e2", "RUNNING", "task_started", 100, 101, node="n2"))
    mid += 1
    rows.append(msg(mid, "e2", "FAILURE", "task_failed", 110, 111, node="n2",
                    extra={"error": "boom", "error_type": "ClusterInitError"}))
    mid += 1
    rows.append(msg(mid, "e2", "RETRY", "task_retrying", 110, 112, node="n2",
                    extra={"retry_count": 0}))
    mid += 1
    rows.append(msg(mid, "e2", "RUNNING", "task_started", 170, 171, node="n2"))
    mid += 1
    rows.append(msg(mid, "e2", "RUNNING", "task_execution", 175, 176, node="n2"))
    mid += 1
    rows.append(msg(mid, "e2", "SUCCESS", "task_completed", 190, 191, node="n2",
                    extra={"result": {"ok": True}}))
    mid += 1
    rows.append(msg(mid, "e3", "RUNNING", "task_started", 300, 301, task=None, node="n3"))
    # e4 runs four hours later; it moves the event-time watermark past the redelivery.
    mid += 1
    rows.append(msg(mid, "e4", "RUNNING", "task_started", 4 * 3600, 4 * 3600 + 1, task="dag-2"))
    # Unusable messages.
    rows.append((900, "status_queue", T0, '{"execution_id": "e9", "status": "RUN'))
    rows.append((901, "status_queue", T0, ""))
    rows.append((902, "status_queue", T0, json.dumps({"execution_id": "e9", "status": "RUNNING"})))
    rows.append((903, "status_queue", T0, json.dumps({"execution_id": "e9", "status": "RUNNING",
                                                      "timestamp": "yesterday"})))
    rows.append((904, "status_queue", T0, "[1, 2]"))
    return rows


@pytest.fixture()
def messages(spark):
    return spark.createDataFrame(sample_messages(), L.MESSAGE_SCHEMA)


def test_quarantine_reasons(messages):
    got = {r["msg_id"]: r["reason"] for r in S.quarantine(messages).collect()}
    assert got == {900: "not_json", 901: "not_json", 902: "missing_field", 903: "bad_timestamp",
                   904: "not_json"}


def test_dedup_counts_copies(messages):
    ev = S.events(messages)
    valid = S.valid_messages(messages).count()
    assert ev.agg(F.sum("copies")).first()[0] == valid
    started = ev.where((F.col("execution_id") == "e1") & (F.col("stage") == "task_started")).first()
    assert started["copies"] == 3


def test_latest_state_ordering_and_result(messages):
    st = {r["execution_id"]: r for r in S.execution_state(S.events(messages)).collect()}
    assert st["e1"]["status"] == "SUCCESS" and json.loads(st["e1"]["result"]) == {"row_count": 5}
    assert st["e2"]["status"] == "SUCCESS" and st["e2"]["retried"]
    assert st["e3"]["status"] == "RUNNING" and st["e3"]["task_id"] is None


def test_retry_beats_failure_only_when_later(spark):
    rows = [msg(1, "e", "FAILURE", "task_failed", 10, 10), msg(2, "e", "RETRY", "task_retrying", 10, 11)]
    st = S.execution_state(S.events(spark.createDataFrame(rows, L.MESSAGE_SCHEMA))).first()
    assert st["status"] == "FAILURE"


def test_stage_timing_uses_last_attempt(messages):
    t = {r["execution_id"]: r for r in S.timing_report(S.stage_times(S.events(messages))).collect()}
    assert t["e1"]["total_s"] == 19.0 and t["e1"]["cluster_init_s"] == 4.0
    assert t["e1"]["algorithm_s"] == 11.0 and t["e1"]["overhead_s"] == 3.0
    assert t["e2"]["total_s"] == 20.0 and t["e2"]["cluster_init_s"] is None
    assert t["e2"]["algorithm_pct"] == 75.0
    assert "e3" not in t


@pytest.mark.parametrize("job", ["status_stage_timing", "status_retry_outcomes", "status_task_type_timing",
                                 "status_worker_load", "status_dag_timing"])
def test_messages_are_parsed_once(spark, messages, tmp_path, job):
    messages.write.parquet(f"{tmp_path}/status_messages.parquet")
    got = getattr(status_jobs, job)(spark, str(tmp_path))
    assert got.count() and not [f for f in got.inputFiles() if "status_messages" in f]


def test_dag_rollup(messages):
    r = {x["task_id"]: x for x in S.dag_rollup(S.execution_state(S.events(messages))).collect()}
    assert set(r) == {"dag-1", "dag-2"} and r["dag-2"]["dag_status"] == "RUNNING"
    assert (r["dag-1"]["nodes"], r["dag-1"]["succeeded"], r["dag-1"]["dag_status"]) == (2, 2, "SUCCESS")


def test_late_events_and_arrival_dedup(messages):
    late = S.late_events(S.valid_messages(messages)).collect()
    assert [r["msg_id"] for r in late] == [16]
    assert late[0]["behind_s"] == pytest.approx(4 * 3600 - 1800 - 1)
    emitted = S.dedup_emissions(S.valid_messages(messages)).collect()
    assert len(emitted) == S.events(messages).count() + 1


def split_into_files(spark, rows, folder, parts):
    """Write message rows in arrival order as several files, one per future micro-batch."""
    rows = sorted(rows, key=lambda r: (r[2], r[0]))
    size = -(-len(rows) // parts)
    for i in range(parts):
        chunk = rows[i * size:(i + 1) * size]
        if chunk:
            spark.createDataFrame(chunk, L.MESSAGE_SCHEMA).coalesce(1).write.parquet(f"{folder}/part{i}")
    return folder


def test_listener_stream_restart_matches_batch(spark, messages):
    work = new_work_dir(spark, "test_listener")
    rows = sample_messages()
    first, second = rows[: len(rows) // 2], rows[len(rows) // 2:]
    src = f"{work}/src"
    split_into_files(spark, first, f"{src}/a", 2)
    L.run_listener(spark, f"{src}/*/*", f"{work}/out", f"{work}/ck", max_files_per_trigger=1)
    split_into_files(spark, second, f"{src}/b", 2)
    got = L.run_listener(spark, f"{src}/*/*", f"{work}/out", f"{work}/ck", max_files_per_trigger=1)
    want = S.execution_state(S.events(messages)).select(*L.STATE_COLUMNS)
    assert_same_rows(got.select(*L.STATE_COLUMNS).collect(), want.collect())
    bad = VersionedTables(spark, f"{work}/out").read("quarantine", messages.columns)
    assert_same_rows(bad.select(*messages.columns, "reason").collect(), S.quarantine(messages).collect())


def run_all(spark, src, work, job, stop_at=None, monkeypatch=None):
    """Run a stream to its end; with ``stop_at``, it fails at that write, and a second one goes on."""
    if stop_at is not None:
        left, write = [stop_at], VersionedTables._write

        def stopping(self, name, rows):
            left[0] -= 1
            path = write(self, name, rows)
            if left[0] < 0:
                raise OSError("stopped for the test")
            return path
        with monkeypatch.context() as m:
            m.setattr(VersionedTables, "_write", stopping)
            with pytest.raises(Exception, match="stopped for the test"):
                job(spark, src, f"{work}/out", f"{work}/ck", max_files_per_trigger=1)
    return job(spark, src, f"{work}/out", f"{work}/ck", max_files_per_trigger=1)


def test_execution_leaves_the_dag_that_it_lost(spark):
    """Its latest event names no DAG, or another one; a late one does not bring it back."""
    rows = [msg(1, "e1", "RUNNING", "task_started", 1, 1), msg(2, "e2", "RUNNING", "task_started", 1, 2, task="dag-2"),
            msg(3, "e3", "SUCCESS", "task_completed", 5, 3, task="dag-2"), msg(4, "e1", "SUCCESS", "task_completed", 9, 4, task=None),
            msg(5, "e2", "SUCCESS", "task_completed", 9, 5, task="dag-3"), msg(6, "e1", "RUNNING", "task_execution", 4, 6)]
    work = new_work_dir(spark, "test_moves")
    src = split_into_files(spark, rows, f"{work}/src", 6)
    got = run_all(spark, f"{src}/*", work, L.run_dag_rollup).collect()
    want = S.dag_rollup(S.execution_state(S.events(spark.createDataFrame(rows, L.MESSAGE_SCHEMA)))).collect()
    assert {r["task_id"] for r in want} == {"dag-2", "dag-3"}
    assert_same_rows(got, want)


@pytest.mark.parametrize("stop_at", [0, 1, 2, 3, 5])
def test_streams_end_alike_wherever_they_stop(spark, messages, monkeypatch, stop_at):
    work = new_work_dir(spark, "test_stops")
    src = split_into_files(spark, sample_messages(), f"{work}/src", 3)
    jobs = {L.run_hourly_outcomes: S.hourly_outcomes(S.events(messages)), L.run_listener: S.execution_state(S.events(messages)).select(*L.STATE_COLUMNS)}
    for job, want in jobs.items():
        got = run_all(spark, f"{src}/*", f"{work}/{job.__name__}", job, stop_at, monkeypatch)
        assert_same_rows(got.select(*want.columns).collect(), want.collect())


def test_a_lost_checkpoint_and_any_order_change_nothing(spark, messages):
    work = new_work_dir(spark, "test_order")
    rows = sorted(sample_messages(), key=lambda r: r[0] * 7 % 11)
    for i in range(4):
        spark.createDataFrame(rows[i::4], L.MESSAGE_SCHEMA).coalesce(1).write.parquet(f"{work}/src/{i}")
    want = S.hourly_outcomes(S.events(messages)).collect()
    for turn in range(2):
        got = L.run_hourly_outcomes(spark, f"{work}/src/*", f"{work}/out", f"{work}/ck{turn}", max_files_per_trigger=1)
        assert_same_rows(got.select("window_start", *L.COUNTS).collect(), want)
    segments = VersionedTables(spark, f"{work}/out").segments
    assert len(segments["events"]) <= 3  # merged, not one for each batch


def test_silence_raises_and_withdraws_alerts(spark):
    """e1 gets no further event, e2 a late one, e3 ends, and e4 fails without an end; the clock moves on with e5."""
    rows = [msg(1, "e1", "RUNNING", "task_started", 0, 1), msg(2, "e2", "RUNNING", "task_started", 0, 2), msg(3, "e3", "RUNNING", "task_started", 0, 3),
            msg(4, "e4", "FAILURE", "task_failed", 10, 4), msg(5, "e5", "RUNNING", "task_started", 3901, 5), msg(6, "e2", "RUNNING", "task_execution", 3900, 6),
            msg(7, "e3", "SUCCESS", "task_completed", 1, 7), msg(8, "e5", "RUNNING", "task_execution", 3910, 8), msg(9, "e5", "RUNNING", "cluster_init", 3911, 9)]
    want = {5: {"e1": 3901.0, "e2": 3901.0, "e3": 3901.0}, 6: {"e1": 3901.0, "e3": 3901.0}, 8: {"e1": 3910.0}, 9: {"e1": 3911.0, "e4": 3901.0}}
    for order in (rows, rows[::-1]):
        work = new_work_dir(spark, "test_silence")
        for n, row in enumerate(order, 1):
            spark.createDataFrame([row], L.MESSAGE_SCHEMA).write.parquet(f"{work}/src/{n}")
            if n in want and (order is rows or n == 9):
                got = L.run_stalled_executions(spark, f"{work}/src/*", f"{work}/out", f"{work}/ck", max_files_per_trigger=3)
                assert {r["execution_id"]: r["silent_s"] for r in got.collect()} == want[n]


def test_streams_without_valid_messages_are_empty_tables(spark):
    work = new_work_dir(spark, "test_bad_only")
    split_into_files(spark, [(1, "status_queue", T0, "no json")], f"{work}/src", 1)
    for job in (L.run_listener, L.run_stage_timing, L.run_dag_rollup, L.run_hourly_outcomes, L.run_stalled_executions):
        got = job(spark, f"{work}/src/*", f"{work}/{job.__name__}", f"{work}/ck-{job.__name__}")
        assert got.count() == 0 and len(got.columns) > 3


def test_times_may_have_any_fraction(spark):
    times = ["2026-10-01T12:00", "2026-10-01T12:00:00.5", "2026-10-01T12:00:00.123456789", "2026-10-01T12:00:00Z", "2026-10-01"]
    rows = [(i, "c", T0, json.dumps({"execution_id": "e", "status": "RUNNING", "timestamp": t})) for i, t in enumerate(times)]
    got = {r["msg_id"]: r["event_time"] for r in S.valid_messages(spark.createDataFrame(rows, L.MESSAGE_SCHEMA)).collect()}
    assert got == {0: T0, 1: T0 + dt.timedelta(microseconds=500_000), 2: T0 + dt.timedelta(microseconds=123_456)}


def test_timing_and_rollup_streams_match_batch(spark, messages):
    work = new_work_dir(spark, "test_streams")
    src = split_into_files(spark, sample_messages(), f"{work}/src", 3)
    got_t = L.run_stage_timing(spark, f"{src}/*", f"{work}/t", f"{work}/ckt", max_files_per_trigger=1)
    want_t = S.timing_report(S.stage_times(S.events(messages)))
    assert_same_rows(got_t.select(*want_t.columns).collect(), want_t.collect())
    got_r = L.run_dag_rollup(spark, f"{src}/*", f"{work}/r", f"{work}/ckr", max_files_per_trigger=1)
    want_r = S.dag_rollup(S.execution_state(S.events(messages)))
    assert_same_rows(got_r.select(*want_r.columns).collect(), want_r.collect())


def test_dedup_stream_matches_batch_rule(spark, messages):
    work = new_work_dir(spark, "test_dedup_stream")
    src = split_into_files(spark, sample_messages(), f"{work}/src", 3)
    got = L.run_dedup(spark, f"{src}/*", f"{work}/out", f"{work}/ck", 3600.0, max_files_per_trigger=1)
    again = L.run_dedup(spark, f"{src}/*", f"{work}/out", f"{work}/ck", 3600.0, max_files_per_trigger=1)
    assert again.count() == got.count()
    want = S.dedup_emissions(S.valid_messages(messages))
    assert sorted(r["msg_id"] for r in got.collect()) == sorted(r["msg_id"] for r in want.collect())


