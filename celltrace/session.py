"""Session settings and the shared working folder.

Jobs that write tables or cut lineage keep their files under the folder the
cluster names in ``spark.checkpoint.dir``.  That setting is read from the
session; only a local session without it (tests, a laptop) gets a fresh
folder of its own.
"""

from __future__ import annotations

import hashlib
import math
import tempfile
from contextlib import contextmanager

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Layout version of resumable jobs' saved progress; a new layout starts afresh
# instead of resuming progress written in an older one.
STATE_FORMAT = 2

# Settings every job relies on: UTC clock labels, adaptive execution for
# coalescing and skewed joins, and no Spark web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.sources.partitionOverwriteMode": "static",
}


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  app: str = "celltrace", extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect.

    ``master`` and ``shuffle_partitions`` are left to the launcher (for
    example ``spark-submit``) unless given; tests pass a small local master.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder for tables and checkpoints of this session.

    Taken from ``spark.checkpoint.dir``.  When it is unset and the session is
    local, a fresh folder is created and set as the checkpoint folder; on a
    cluster an unset value is an error, since a machine-local folder would not
    be visible to the executors.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="celltrace-")
    spark.conf.set(CHECKPOINT_CONF, root)
    spark.sparkContext.setCheckpointDir(root + "/checkpoints")
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint()`` has a shared folder to write to."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(work_root(spark) + "/checkpoints")


def table_location(spark: SparkSession, name: str) -> str:
    """Fixed location of a result table, so a rerun replaces it."""
    return f"{work_root(spark)}/tables/{name}"


def state_location(spark: SparkSession, name: str, source: str) -> str:
    """Location of a resumable job's output and progress, one per job and input.

    A restarted job over the same input finds its progress again; a job over
    another input starts from scratch instead of resuming someone else's work.
    """
    digest = hashlib.sha1(f"{STATE_FORMAT}:{source.rstrip('/')}".encode()).hexdigest()[:12]
    return f"{work_root(spark)}/state/{name}-{digest}"


def materialize(df):
    """Store a DataFrame in the shared checkpoint folder and cut its lineage.

    The rows are persisted first, so writing the checkpoint reads them back
    instead of running the plan a second time.
    """
    ensure_checkpoint_dir(df.sparkSession)
    kept = df.persist()
    try:
        return kept.checkpoint(eager=True)
    finally:
        kept.unpersist()


@contextmanager
def shuffle_partitions_for(spark: SparkSession, rows: int, rows_per_partition: int = 200_000):
    """Size shuffles for an iterative job by its data, not by the session default.

    Iterative jobs run hundreds of small shuffles over state whose size is
    known (graph nodes, ranks); with a cluster-wide setting of thousands of
    partitions each iteration would schedule thousands of near-empty tasks.
    The setting is restored afterwards and never raised above the session's.
    """
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    wanted = max(1, min(int(previous), math.ceil(rows / rows_per_partition)))
    spark.conf.set(key, str(wanted))
    try:
        yield wanted
    finally:
        spark.conf.set(key, previous)
