"""Session settings and the shared work folder used for job outputs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are designed around.  Adaptive execution re-plans joins
# and coalesces shuffle partitions at run time; skew-join splitting protects
# the few hot registrations that hold a large share of statement lines.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Archives reach Python in Arrow batches; cap a batch by bytes so a task
    # holds a bounded amount of archive data at once.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(256 * 1024 * 1024),
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = "local[*]", app_name: str = "claimlake",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings.  With
    ``master=None`` the master comes from ``spark-submit`` or the environment."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be a shared file system that every executor and the
    driver can reach; job outputs, streaming checkpoints and lineage cuts all
    live below it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        if jdir.isDefined():
            root = jdir.get()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder "
                "(for example an HDFS or object-store path) before running jobs")
        # A single-machine session: every task runs on this host, so a fresh
        # private folder here is shared by construction.
        root = tempfile.mkdtemp(prefix="claimlake-")
    if spark.sparkContext._jsc.sc().getCheckpointDir().isEmpty():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def job_folder(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A folder for one run of ``job`` below the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/claimlake/{job}/{run_id or uuid.uuid4().hex}"
