"""Structured Streaming jobs over the job-status message stream.

* :func:`run_listener`: quarantine bad messages and keep the current state of every execution.
* :func:`run_stage_timing`: keep per-execution stage timings up to date.
* :func:`run_dag_rollup`: keep a live DAG status table.
* :func:`run_hourly_outcomes`: keep counts per hour of event time, past hours included.
* :func:`run_stalled_executions`: alerts for executions that fell silent before they finished.
* :func:`run_dedup`: arrival-time deduplication with state bounded by a horizon.

All but the last keep their results in :class:`~colshare.streaming.store.VersionedTables`. A micro-batch
writes what it changes: the events not seen before, and the new rows of the executions, DAGs and hours
that its events touch. Folding a batch in again changes nothing, since an event that the log holds isn't
counted again and all else is a maximum, a minimum or a set. So a stop at any point, and even a stream
that begins anew without its checkpoint, leads to the same tables.

Copies of an event are expected to carry the same fields; where they differ, the greatest counts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from colshare.session import spread
from colshare.sources.models import path_exists
from colshare.streaming import status as S
from colshare.streaming.store import VersionedTables, remove_folder

MESSAGE_SCHEMA = "msg_id bigint, channel string, received_at timestamp, payload string"
STATE_COLUMNS = ["execution_id", "task_id", "subtask_id", "task_type", "status", "stage",
                 "event_time", "result", "error", "events"]
EXECUTION, DAG, HOUR = ["execution_id"], ["task_id"], ["window_start"]
COUNTS = ["started", "completed", "failed_final", "retried", "events"]


def message_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None,
                   schema: str = MESSAGE_SCHEMA) -> DataFrame:
    """Messages as a stream from a folder (or glob) of Parquet files."""
    reader = spark.readStream.schema(schema).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(source)


def _run(stream: DataFrame, batch_fn, checkpoint: str, available_now: bool = True):
    writer = stream.writeStream.foreachBatch(batch_fn).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    q = writer.start()
    if available_now:
        q.awaitTermination()
    return q


def table_updates(root: str, fold: Callable[[VersionedTables, DataFrame], None], keep_bad: bool = False):
    """The micro-batch function that lets ``fold`` update the tables under ``root`` from the batch's events;
    ``keep_bad`` adds messages that can't be used to the table ``quarantine``. Segments that a version made
    needless go one version later, so that its readers can end."""
    made: set[str] = set()
    waiting: list[str] = []

    def run(batch: DataFrame, epoch: int) -> None:
        tables = VersionedTables(batch.sparkSession, root, made)
        messages = spread(batch)
        if keep_bad:
            bad = S.quarantine(messages).distinct()
            tables.put("quarantine", batch.columns, bad)
        ev = S.events(messages).persist()
        try:
            fold(tables, ev)
        finally:
            ev.unpersist()
        tables.commit()
        tables.remove(waiting)
        waiting[:] = tables.unused
    return run


def _result(spark: SparkSession, root: str, name: str, keys: list[str], empty: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The table, or ``empty`` of no messages if no batch has run."""
    rows = VersionedTables(spark, root).read(name, keys)
    return empty(spark.createDataFrame([], MESSAGE_SCHEMA)) if rows is None else rows


def _at(micros: int | None, back_s: int = 0) -> Column:
    """A time given in microseconds, or ``back_s`` seconds before it."""
    return F.timestamp_micros(F.lit(None if micros is None else micros - back_s * 1_000_000).cast("long"))


def log_events(tables: VersionedTables, ev: DataFrame) -> DataFrame:
    """Add the batch's events to the log of events. Returns those that it didn't hold before.

    Segments are sorted by event time, so a batch reads the stretch of time that its own events cover.
    """
    keys = ev.select(*S.EVENT_KEY)
    past = tables.segments_of("events")
    if past is not None:
        # As numbers, since Python's local times may have an hour twice.
        low, high = ev.agg(F.unix_micros(F.min("event_time")), F.unix_micros(F.max("event_time"))).first()
        past = past.where(F.col("event_time").between(_at(low), _at(high))).select(*S.EVENT_KEY)
        old = past.withColumnsRenamed({k: f"_{k}" for k in S.EVENT_KEY})
        keys = keys.join(old, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in S.EVENT_KEY], "left_anti")
    return tables.put("events", S.EVENT_KEY, keys.sort("event_time"))


def _merge(rows: DataFrame) -> DataFrame:
    """One row of facts for each execution from any number of them."""
    return rows.groupBy("execution_id").agg(
        F.max("last").alias("last"), F.min("started_at").alias("started_at"), F.max("task_type").alias("task_type"),
        F.sum("events").alias("events"), F.array_distinct(F.flatten(F.collect_list("marks"))).alias("marks"))


def fold_executions(tables: VersionedTables, ev: DataFrame, new: DataFrame | None = None, marks: bool = False) -> tuple[DataFrame | None, DataFrame]:
    """Bring the facts about the batch's executions up to date. Returns them as they were (None: no table
    yet) and as they are now.

    Facts are the latest event, the first time, the task type, the number of events among ``new`` ones, and
    with ``marks`` the times of the stages from which timings come.
    """
    last = F.struct(F.col("event_time").alias("t"), S.status_rank(F.col("status")).alias("r"), F.coalesce("stage", F.lit("")).alias("s"),
                    "status", "stage", "task_id", "subtask_id", "result", "error")
    mark = F.when(F.lit(marks) & F.col("stage").isin(*S.STAGES.values()), F.struct("stage", "event_time"))
    facts = ev.groupBy("execution_id").agg(
        F.max(last).alias("last"), F.min("event_time").alias("started_at"), F.max("task_type").alias("task_type"),
        F.lit(0).cast("long").alias("events"), F.collect_set(mark).alias("marks"))
    if new is not None:
        facts = facts.unionByName(new.groupBy("execution_id").agg(F.count("*").alias("events")), allowMissingColumns=True)
    old = tables.read("executions", EXECUTION, ev.select("execution_id"))
    return old, tables.put("executions", EXECUTION, _merge(facts if old is None else facts.unionByName(old)))


def execution_states(facts: DataFrame) -> DataFrame:
    """The columns of :func:`status.execution_state` but ``retried``."""
    last = F.col("last")
    return facts.select(
        "execution_id", last["task_id"].alias("task_id"), last["subtask_id"].alias("subtask_id"), last["status"].alias("status"),
        last["stage"].alias("stage"), last["t"].alias("event_time"), "started_at", "task_type",
        F.when(last["status"] == "SUCCESS", last["result"]).alias("result"),
        F.when(last["status"] == "FAILURE", last["error"]).alias("error"), "events")


def fold_state(tables: VersionedTables, ev: DataFrame) -> None:
    fold_executions(tables, ev, log_events(tables, ev))


def run_listener(spark: SparkSession, source: str, root: str, checkpoint: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the listener over everything available at ``source``; return the state table.

    Bad messages stand, unchanged and with their reason, in the table ``quarantine``."""
    _run(message_stream(spark, source, max_files_per_trigger), table_updates(root, fold_state, keep_bad=True), checkpoint)
    facts = VersionedTables(spark, root).read("executions", EXECUTION)
    states = execution_states(facts) if facts is not None else S.execution_state(S.events(spark.createDataFrame([], MESSAGE_SCHEMA)))
    return states.select(*STATE_COLUMNS)


def _timings(ev: DataFrame) -> DataFrame:
    return S.timing_report(S.stage_times(ev))


def fold_timings(tables: VersionedTables, ev: DataFrame) -> None:
    """Time the batch's executions anew from all their stages. None loses its row, as stages are never taken back."""
    _, facts = fold_executions(tables, ev, marks=True)
    tables.put("timings", EXECUTION, _timings(facts.select("execution_id", F.inline("marks"))))


def run_stage_timing(spark: SparkSession, source: str, root: str, checkpoint: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    _run(message_stream(spark, source, max_files_per_trigger), table_updates(root, fold_timings), checkpoint)
    return _result(spark, root, "timings", EXECUTION, lambda none: _timings(S.events(none)))


def fold_dags(tables: VersionedTables, ev: DataFrame) -> None:
    """Move the batch's executions to the DAGs that they belong to now, then roll up the DAGs that they
    are in or have left. A DAG without executions keeps a row of no nodes, which readers leave out."""
    old, facts = fold_executions(tables, ev)
    member = ["task_id", "execution_id", "subtask_id", "status", "started_at", "event_time"]
    rows = execution_states(facts).select(*member, F.lit(True).alias("present"))
    if old is not None:
        before = execution_states(old).select(*member, F.lit(False).alias("present"))
        rows = rows.unionByName(before).groupBy("task_id", "execution_id").agg(
            F.max_by(F.struct(*member[2:], "present"), "present").alias("row")).select("task_id", "execution_id", "row.*")
    changed = tables.put("members", ["task_id", "execution_id"], rows.where("task_id is not null")).select("task_id").distinct()
    members = tables.read("members", ["task_id", "execution_id"], changed).where("present")
    rolled = S.dag_rollup(members)
    left = changed.join(rolled, "task_id", "left_anti").select("task_id", F.lit(0).cast("long").alias("nodes"))
    tables.put("dags", DAG, rolled.unionByName(left, allowMissingColumns=True))


def run_dag_rollup(spark: SparkSession, source: str, root: str, checkpoint: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    _run(message_stream(spark, source, max_files_per_trigger), table_updates(root, fold_dags), checkpoint)
    dags = _result(spark, root, "dags", DAG, lambda none: S.dag_rollup(S.execution_state(S.events(none))))
    return dags.where("nodes > 0")


def fold_hours(tables: VersionedTables, ev: DataFrame) -> None:
    """Add the counts of events not seen before to their hours, however long past."""
    added = S.hourly_outcomes(log_events(tables, ev))
    old = tables.read("hours", HOUR, added.select(*HOUR))
    rows = added if old is None else added.unionByName(old).groupBy(*HOUR).agg(*[F.sum(c).alias(c) for c in COUNTS])
    tables.put("hours", HOUR, rows)


def run_hourly_outcomes(spark: SparkSession, source: str, root: str, checkpoint: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    _run(message_stream(spark, source, max_files_per_trigger), table_updates(root, fold_hours), checkpoint)
    return _result(spark, root, "hours", HOUR, lambda none: S.hourly_outcomes(S.events(none)))


def fold_silence(tables: VersionedTables, ev: DataFrame, patience_s: int) -> None:
    """Raise and withdraw alerts for executions that fell silent before they finished.

    The clock is the greatest event time so far. When it moves on, it leaves behind the executions whose last
    event lies in the stretch that it has passed; these and the batch's own are judged anew, no others.
    """
    final = (F.col("status") == "SUCCESS") | F.coalesce(F.col("stage").isin(*S.FINAL_FAILURE_STAGES), F.lit(False))
    facts = ev.groupBy("execution_id").agg(F.max(F.struct("event_time", final.alias("final"))).alias("end"),
                                           F.max(F.struct("event_time", "stage")).alias("last"))
    old = tables.read("pulses", EXECUTION, facts.select("execution_id"))
    if old is not None:
        facts = facts.unionByName(old).groupBy("execution_id").agg(F.max("end").alias("end"), F.max("last").alias("last"))
    touched = tables.put("pulses", EXECUTION, facts).select("execution_id")
    before = tables.read("clock", ["name"])
    clock = ev.select(F.lit("events").alias("name"), F.unix_micros("event_time").alias("at"))
    clock = (clock if before is None else clock.unionByName(before)).groupBy("name").agg(F.max("at").alias("at"))
    now, then = tables.put("clock", ["name"], clock).first(), before and before.first()
    now, then = now and now["at"], then and then["at"]
    passed = F.col("last.event_time") < _at(now, patience_s)
    if then is not None:
        passed &= F.col("last.event_time") >= _at(then, patience_s)
    left = tables.segments_of("pulses").where(passed).select("execution_id")
    judged = tables.read("pulses", EXECUTION, touched.unionByName(left))
    silent = ~F.col("end.final") & F.coalesce(F.col("last.event_time") < _at(now, patience_s), F.lit(False))
    tables.put("alerts", EXECUTION, judged.select("execution_id", "last.stage", F.col("last.event_time").alias("last_event_at"), silent.alias("silent")))


def run_stalled_executions(spark: SparkSession, source: str, root: str, checkpoint: str, patience_s: int = 3900,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Unfinished executions without an event in the last ``patience_s`` seconds of the clock."""
    _run(message_stream(spark, source, max_files_per_trigger), table_updates(root, lambda tables, ev: fold_silence(tables, ev, patience_s)), checkpoint)
    tables = VersionedTables(spark, root)
    alerts, clock = tables.read("alerts", EXECUTION), tables.read("clock", ["name"])
    now = clock.first() if clock is not None else None
    if now is None:
        return spark.createDataFrame([], "execution_id string, stage string, last_event_at timestamp, silent_s double")
    return alerts.where("silent").select("execution_id", "stage", "last_event_at", S.seconds_between(F.col("last_event_at"), _at(now["at"])).alias("silent_s"))


DEDUP_OUT = ("msg_id bigint, execution_id string, status string, stage string, "
             "event_time timestamp, received_at timestamp")


def _latest_version(spark: SparkSession, folder: str, before: int) -> str | None:
    """Path of the newest ``epoch=<n>`` version under ``folder`` with n < ``before``."""
    if not path_exists(spark, folder):
        return None
    jvm = spark.sparkContext._jvm
    base = jvm.org.apache.hadoop.fs.Path(folder)
    fs = base.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    best = None
    for st in fs.listStatus(base):
        name = st.getPath().getName()
        if name.startswith("epoch="):
            n = int(name.split("=", 1)[1])
            if n < before and (best is None or n > best):
                best = n
    return None if best is None else f"{folder}/epoch={best}"


def dedup_batch(root: str, horizon_s: float):
    """Arrival-time deduplication of one micro-batch against a bounded state table.

    The state holds, per event, the last arrival time, and only for events seen within the
    horizon of the newest arrival. Each batch reads the previous state version and writes a
    new one (``state/epoch=<n>``) plus its emitted messages (``emitted/epoch=<n>``), both by
    overwrite, so a re-run batch reproduces the same files. A batch that Spark begins has the one
    before it behind it for good, so states of this run older than that are removed.
    """
    from pyspark.sql import Window

    made: list[int] = []

    def run(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        valid = S.valid_messages(spread(batch)).select("msg_id", *S.EVENT_KEY, "received_at")
        prev = _latest_version(spark, f"{root}/state", epoch)
        rows = valid.withColumn("_old", F.lit(False))
        if prev is not None:
            old = spark.read.parquet(prev).select(
                F.lit(None).cast("bigint").alias("msg_id"), *S.EVENT_KEY,
                F.col("last_received").alias("received_at"), F.lit(True).alias("_old"))
            rows = old.unionByName(rows)
        w = Window.partitionBy(*S.EVENT_KEY).orderBy("received_at", F.col("msg_id").asc_nulls_first())
        gap = S.seconds_between(F.lag("received_at").over(w), F.col("received_at"))
        marked = rows.withColumn("_emit", ~F.col("_old") & (gap.isNull() | (gap > F.lit(horizon_s))))
        marked = marked.persist()
        try:
            marked.where("_emit").select("msg_id", *S.EVENT_KEY, "received_at") \
                .write.mode("overwrite").parquet(f"{root}/emitted/epoch={epoch}")
            newest = marked.agg(F.max("received_at")).first()[0]
            if newest is None:
                return
            keep = F.col("last_received") >= F.lit(newest) - F.expr(f"INTERVAL {int(horizon_s)} SECONDS")
            (marked.groupBy(*S.EVENT_KEY).agg(F.max("received_at").alias("last_received"))
                   .where(keep).write.mode("overwrite").parquet(f"{root}/state/epoch={epoch}"))
            made.append(epoch)
            while len(made) > 2:
                remove_folder(spark, f"{root}/state/epoch={made.pop(0)}")
        finally:
            marked.unpersist()
    return run


def run_dedup(spark: SparkSession, source: str, root: str, checkpoint: str,
              horizon_s: float = 3600.0, max_files_per_trigger: int | None = None) -> DataFrame:
    """Deduplicate the message stream by arrival time; returns every emitted message.

    A message is emitted unless the previous-arriving copy of its event arrived within
    ``horizon_s`` before it. Messages must arrive in received_at order across batches.
    """
    _run(message_stream(spark, source, max_files_per_trigger), dedup_batch(root, horizon_s),
         checkpoint)
    if not path_exists(spark, f"{root}/emitted"):
        return spark.createDataFrame([], DEDUP_OUT)
    return spark.read.schema(DEDUP_OUT + ", epoch int").parquet(f"{root}/emitted").drop("epoch")
