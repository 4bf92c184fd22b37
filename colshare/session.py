"""Session helpers: building a session, finding shared work folders, materialising tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

WORK_SUBDIR = "colshare-work"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "colshare",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect.

    Timestamps in the inputs are naive wall-clock values, so the session time zone is pinned
    to UTC. AQE stays on so that joins and aggregations re-plan at run time and skewed join
    partitions are split.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    for k, v in (extra or {}).items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_root(spark: SparkSession) -> str:
    """The cluster-shared folder for intermediate tables.

    This is the folder the cluster names in ``spark.checkpoint.dir`` (or the one set with
    ``SparkContext.setCheckpointDir``). When neither is set, the SQL warehouse folder is
    used. On a cluster that must not be a local folder, which each executor has for itself.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        if jdir.isDefined():
            root = jdir.get()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
        if root.startswith("file:") and not spark.conf.get("spark.master", "local").startswith("local"):
            raise ValueError(f"set spark.checkpoint.dir to a folder that all executors share; {root} is local")
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder under the shared root for one run of ``job``."""
    return f"{shared_root(spark)}/{WORK_SUBDIR}/{job}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and read it back.

    Cuts the lineage, so later actions neither recompute the plan nor depend on executors
    that held cached blocks.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def spread(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the session's default parallelism when it arrives in fewer
    input partitions (a large file with few row groups), so CPU-heavy parsing uses every
    core. Inputs that already have enough splits are returned unchanged, with no shuffle."""
    target = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(target) if df.rdd.getNumPartitions() < target else df
