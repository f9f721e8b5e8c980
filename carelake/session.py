"""Session helpers: shared work folders and table loading."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

PARALLEL_STEPS = 4
"""Number of independent steps whose Spark jobs are submitted at the same time."""


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint directory). When neither is
    set in a local session (``local`` master), a fresh temporary folder is created and registered
    as the checkpoint directory so later calls agree. On a cluster a machine-local folder would not
    be shared by the executors, so an unset folder is an error there.
    """
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf.rstrip("/")
    jsc = spark.sparkContext._jsc
    current = jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get().rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder shared by the driver and all executors")
    base = tempfile.mkdtemp(prefix="carelake-")
    spark.sparkContext.setCheckpointDir(base)
    current = jsc.sc().getCheckpointDir()
    return current.get().rstrip("/") if current.isDefined() else base


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unique path under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def run_together(spark: SparkSession, *steps: Callable) -> list:
    """Results of steps that don't depend on each other; their jobs share the cluster instead of waiting in line.

    All steps are finished when this returns or raises the first error.
    """
    if len(steps) == 1:
        return [steps[0]()]
    with ThreadPoolExecutor(PARALLEL_STEPS) as pool:
        running = [pool.submit(inheritable_thread_target(spark)(step)) for step in steps]
    return [step.result() for step in running]
