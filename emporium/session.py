"""Spark session and shared-storage helpers.

Jobs that write (keyed tables, manifests, feeds, reports) keep their files under
the folder the cluster names in ``spark.checkpoint.dir``: on a cluster that is a
shared, durable location every executor can reach. Only a local-mode session
without that setting gets a private temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession


def local_session(cores: int = 8, app: str = "emporium", shuffle_partitions: int = 8) -> SparkSession:
    """A local session configured the way the jobs expect (UTC, AQE, no UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def shared_root(spark: SparkSession) -> str:
    """The shared folder for written tables: ``spark.checkpoint.dir``.

    A local-mode session without the setting gets a fresh temporary folder, which
    is then registered as its checkpoint folder. A cluster session without it is
    an error, because a machine-local folder would not survive a lost executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running write jobs")
    root = tempfile.mkdtemp(prefix="emporium-")
    spark.sparkContext.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def new_location(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared root for one job's tables."""
    return f"{shared_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def new_run_id() -> str:
    return uuid.uuid4().hex


def side_by_side(tasks: Sequence[Callable[[], object]], most: int = 3) -> list:
    """Runs independent Spark jobs at the same time, so that small ones don't wait for each other.

    Only a few run at once, as each job's plans and threads take memory in Spark's driver.
    Returns their results in order; the first failure is raised once all have ended.
    """
    with ThreadPoolExecutor(most) as pool:
        return [f.result() for f in [pool.submit(t) for t in tasks]]
