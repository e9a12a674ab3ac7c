"""Session settings and the shared working folder of a job.

Jobs that write tables or cut lineage need a folder every executor can
reach.  That folder is the cluster's ``spark.checkpoint.dir``.  It is read
from the session; only a local-mode session without one gets a fresh
private folder, so that tests and laptops work without configuration.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

#: Settings the jobs are written for: AQE re-plans joins and shuffle reads
#: at run time (broadcast only when the measured side is small, split
#: skewed partitions -- even where that costs an extra shuffle, since a hot
#: key in one task costs more), stream state lives in RocksDB (the
#: de-duplication state holds every change id), and timestamps are read
#: without a zone.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "rowkeeper",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or get) a session with :data:`RECOMMENDED_CONF` applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The folder shared by all executors, as named by ``spark.checkpoint.dir``.

    A local-mode session without the setting gets a new private folder,
    which also becomes its checkpoint folder.  Any other session without it
    is refused: a machine-local folder is not shared on a cluster.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder that every "
            "executor can reach (for example an object-store or HDFS path)")
    folder = tempfile.mkdtemp(prefix="rowkeeper-")
    sc.setCheckpointDir(folder)
    spark.conf.set("spark.checkpoint.dir", folder)
    return folder


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, empty output folder for one run of ``job`` under :func:`shared_dir`."""
    return f"{shared_dir(spark)}/rowkeeper-runs/{job}-{uuid.uuid4().hex[:12]}"


def cut(df):
    """Materialise ``df`` with a reliable checkpoint in the shared folder.

    Cuts lineage, and fixes results that later steps read more than once, so
    a retried task on a lost executor reads the same rows.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def at_once(spark: SparkSession, *steps: Callable) -> list:
    """Run steps that do not need each other's results, two at a time; return their results in order.

    Each step starts Spark jobs of its own.  While one is planned or waits for its last tasks, the other uses the
    free executors.  More at a time would mostly add plans to the driver's memory.
    """
    with ThreadPoolExecutor(2) as pool:
        return [f.result() for f in [pool.submit(inheritable_thread_target(spark)(step)) for step in steps]]
