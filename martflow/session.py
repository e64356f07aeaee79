"""Session settings and the shared scratch folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall clock for text times, adaptive
# execution for runtime broadcast / skew handling / partition coalescing.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "martflow",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs cut lineage and keep stream checkpoints and staged tables here, never
    on a machine-local path.  The folder must be configured on the session
    (``spark.checkpoint.dir`` or ``SparkContext.setCheckpointDir``).
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/")
    sc = spark.sparkContext
    if not sc.getCheckpointDir() and sc.master.startswith("local"):
        # One machine: a fresh local folder is reachable by every executor thread.
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="martflow-"))
    sc_dir = sc.getCheckpointDir()
    if sc_dir:
        return sc_dir.rstrip("/")
    raise ValueError("set spark.checkpoint.dir to a folder every executor can reach")


def run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/martflow/{purpose}-{uuid.uuid4().hex[:12]}"
