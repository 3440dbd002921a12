"""Spark session settings and the shared scratch folder.

Jobs that keep state between runs write it under a shared folder.  On a cluster
that folder is the one the cluster names in ``spark.checkpoint.dir``; only a
local session without that setting gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

#: Settings every stratum job relies on.  Timestamps are compared and rendered
#: in UTC, and AQE re-plans joins and coalesces partitions at run time.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "stratum",
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with the settings the operators expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from ``spark.checkpoint.dir``.

    A local session without the setting gets a new temporary folder as its
    checkpoint folder, the same one at every call.  A cluster session without it is
    an error, because a machine-local folder is not visible to other executors.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="stratum-"))
        folder = spark.sparkContext.getCheckpointDir()
    return folder.rstrip("/")


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A fresh, never used folder under the shared folder for one job's state."""
    return f"{shared_folder(spark)}/stratum/{label}-{uuid.uuid4().hex[:12]}"


@contextmanager
def grouped_listing(spark: SparkSession) -> Iterator[None]:
    """List the folders of a table with one task per core instead of one per folder.

    Spark lists more than 32 folders in a job.  Jobs that read a table once for
    every load it holds would otherwise spend their time on tiny tasks.
    """
    key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(key)
    spark.conf.set(key, spark.sparkContext.defaultParallelism)
    try:
        yield
    finally:
        spark.conf.set(key, before)
