"""Session settings and the shared folder that written tables and checkpoints use."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "gridmetrics",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session with the settings the library is planned for: AQE on, UTC, no UI."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    b = (b.config("spark.sql.adaptive.enabled", "true")
          .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
          .config("spark.sql.adaptive.skewJoin.enabled", "true")
          .config("spark.sql.session.timeZone", "UTC")
          .config("spark.ui.enabled", "false")
          .config("spark.sql.sources.partitionOverwriteMode", "dynamic"))
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return b.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by spark.checkpoint.dir.

    When it is unset on a local master (tests, a laptop), a fresh folder is made
    and set as the checkpoint folder.  On a cluster it must be configured,
    because a machine-local folder would not survive the loss of an executor.
    """
    conf = spark.conf.get("spark.checkpoint.dir", None)
    try:
        sc = spark.sparkContext
    except Exception:
        sc = None
    if sc is None:
        if conf:
            return conf
        raise RuntimeError("spark.checkpoint.dir must name a shared folder")
    d = sc.getCheckpointDir()
    if d:
        return d
    if conf:
        sc.setCheckpointDir(conf)
        return sc.getCheckpointDir() or conf
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="gridmetrics-"))
        return sc.getCheckpointDir()
    raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")


@contextmanager
def writes_spread(spark: SparkSession) -> Iterator[None]:
    """Let writes by day use all shuffle partitions, however few bytes they hold.

    A table of many small days takes its time by files, not by bytes.  Adaptive
    execution looks at bytes alone, and would leave thousands of files to one task.
    """
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    usual = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        yield
    finally:
        spark.conf.set(setting, usual)


def run_dir(spark: SparkSession, name: str) -> str:
    """A new folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
