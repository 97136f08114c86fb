"""Session helpers: building a session for local runs and finding the shared work folder."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

#: Folders of the tables written in the innermost block of ``temporary_tables``.
_temporary: ContextVar[list[str] | None] = ContextVar("temporary", default=None)


def build_session(master: str | None = None, app_name: str = "churnwise",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with settings suited to these jobs.

    Adaptive execution is on so shuffle partitions coalesce and skewed joins split at
    run time; the session time zone is UTC so dates derived from timestamps are UTC
    dates. The web UI is off.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the shared checkpoint directory named by ``spark.checkpoint.dir``.

    Jobs that cut lineage, keep streaming state or write intermediate tables put them
    here, so every executor and a restarted driver can reach them. The setting is read
    from the session. Only a local-mode session without the setting gets a fresh
    temporary folder of its own; a cluster session without it is an error, because a
    machine-local folder is not visible to other executors.
    """
    base = spark.conf.get(CHECKPOINT_CONF, None)
    if not base:
        master = spark.conf.get("spark.master", "") or ""
        if not master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; point it at a folder shared by the cluster")
        base = tempfile.mkdtemp(prefix="churnwise-")
        spark.conf.set(CHECKPOINT_CONF, base)
    return "/".join([base.rstrip("/")] + [p.strip("/") for p in parts if p])


def fresh_dir(spark: SparkSession, kind: str) -> str:
    """A new, unused folder under the work folder for one run of a job."""
    return work_dir(spark, kind, uuid.uuid4().hex)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Remove what ``materialize`` wrote in this block at its end, except ``lasting`` tables.

    For searches of many steps, whose tables would otherwise take disk until the session's
    work folder is cleared. Results that leave the block must not read the removed tables.
    """
    written: list[str] = []
    token = _temporary.set(written)
    try:
        yield
    finally:
        _temporary.reset(token)
        for folder in written:
            path = spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def materialize(df, kind: str = "stage", lasting: bool = False):
    """Write ``df`` once as Parquet under the shared work folder and read it back.

    Cuts the lineage in a single job (an RDD checkpoint computes its input twice) and
    lets later scans prune columns. Used where a result is scanned many times, such
    as a model's training rows across solver passes. Inside ``temporary_tables`` the table
    goes at the end of the block, unless it is ``lasting``.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, kind)
    df.write.mode("error").parquet(path)
    written = _temporary.get()
    if written is not None and not lasting:
        written.append(path)
    return spark.read.parquet(path)


def default_parallelism(spark) -> int:
    try:
        return spark.sparkContext.defaultParallelism
    except Exception:
        return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def spread(df):
    """Spread a small input over all cores before CPU-heavy narrow work.

    A table of fewer files than there are cores (a single file, say) would otherwise run
    such work in a few tasks, so it is repartitioned to the session's default
    parallelism. The files are known from the plan; no job runs to count partitions.
    """
    target = default_parallelism(df.sparkSession)
    return df if len(df.inputFiles()) >= target else df.repartition(target)
