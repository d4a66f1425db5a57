"""Spark session settings and the shared folder the jobs keep their state in.

Jobs never read the clock or a machine-local path on their own: stateful work
(checkpoints, published tables) goes below the folder named by
``spark.checkpoint.dir``, which on a cluster must be shared storage.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_LOCAL_ROOTS: dict[str, str] = {}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "bolsaflow", **extra: str) -> SparkSession:
    """A session with the settings the jobs are written for.

    AQE re-plans joins at run time (broadcasts small sides, splits skewed
    partitions, coalesces small ones); the session clock is UTC; ANSI casts make
    bad text fail instead of silently turning into NULL. The web UI stays off.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.ansi.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    for key, value in extra.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def state_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job state.

    Taken from ``spark.checkpoint.dir``. Only a local-mode session without that
    setting gets a fresh folder of its own (as in tests); on a cluster the
    setting is required, since a machine-local folder is not visible to other
    executors.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    app = sc.applicationId
    if app not in _LOCAL_ROOTS:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder for job state")
        _LOCAL_ROOTS[app] = tempfile.mkdtemp(prefix="bolsaflow-")
    root = _LOCAL_ROOTS[app]
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root + "/checkpoints")
    return root


def together(spark: SparkSession, *steps: Callable[[], object]) -> None:
    """Run steps that don't need each other at the same time, so that one uses the cores that
    another leaves idle. All of them end before the first failure is raised."""
    inherit = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(steps)) as pool:
        running = [pool.submit(inherit(step)) for step in steps]
    for step in running:
        step.result()


def job_folder(spark: SparkSession, name: str) -> str:
    """A new folder below the state root for one run of one job."""
    return f"{state_root(spark)}/jobs/{name}-{uuid.uuid4().hex[:12]}"
