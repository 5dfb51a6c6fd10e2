"""Session settings and the shared work folder.

Jobs that write intermediate or final tables (ingest outputs, stream
checkpoints, reports) place them under the folder named by
``spark.checkpoint.dir``.  On a cluster that setting must point at shared
storage; it is only filled in here when a local session left it unset.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every kestrel job relies on: UTC for all calendar maths, adaptive
# execution for runtime re-planning (partition coalescing, skew splits, join
# strategy from measured sizes) and Arrow for the few Python stages.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split a join partition once it is 4x the median and over 128 MB: a hot
    # user or order key then spreads over several tasks.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "128m",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}

_LOCAL_WORK: dict[str, str] = {}


def build_session(master: str | None = None, app_name: str = "kestrel",
                  **conf: str) -> SparkSession:
    """Create (or reuse) a session with the recommended settings.

    Extra keyword settings use underscores for dots, e.g.
    ``spark_sql_shuffle_partitions="8"``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    for key, value in conf.items():
        builder = builder.config(key.replace("_", "."), value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """Root folder for tables and checkpoints written by jobs.

    Uses ``spark.checkpoint.dir`` from the session.  Only when it is unset
    in a local-mode session (tests, experiments) is a fresh private folder
    created and registered as the RDD checkpoint folder; on a cluster an
    unset value is an error, since executors cannot share a local folder.
    """
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            configured = None
    if configured:
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder on shared storage: "
                         "jobs write tables and checkpoints there")
    app_id = spark.sparkContext.applicationId
    if app_id not in _LOCAL_WORK:
        local = tempfile.mkdtemp(prefix="kestrel-work-")
        spark.sparkContext.setCheckpointDir(os.path.join(local, "rdd"))
        _LOCAL_WORK[app_id] = local
    return _LOCAL_WORK[app_id]


def job_dir(spark: SparkSession, job: str, run: str | None = None) -> str:
    """The folder for the outputs of one run of a job, under :func:`work_root`.

    Without a name for ``run`` it is a new one, so results that an earlier run
    returned stay readable and applications that share a work folder do not
    overwrite each other."""
    return f"{work_root(spark)}/{job}/run-{run or uuid.uuid4().hex[:12]}"
