"""Session settings and shared working folders used by the jobs."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import SparkSession

# Constraint propagation rewrites every pushed-down predicate once per
# matching alias of the projection above it.  The typed feed has a large
# validation predicate over many aliased conversions, which makes that
# rewrite grow exponentially and exhausts the driver while planning; the
# inferred constraints would add nothing here (every filter is explicit).
#
# Generated methods of the typing projection exceed the JVM's 8000-byte
# limit for JIT compilation; at that limit Spark compiles the stage per
# operator instead of as one huge method, which the JIT then optimises.
PLANNER_SETTINGS = {
    "spark.sql.constraintPropagation.enabled": "false",
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the planner settings the feed plans need; returns ``spark``."""
    for key, value in PLANNER_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that stage data or write their own output tables put them here.
    Raises when the setting is missing, since a machine-local folder would
    not be visible to every executor."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_output_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_folder(spark)}/orderflow/{job}/{uuid.uuid4().hex}"


def run_id_of(ts: dt.datetime) -> str:
    """Run ids are the run's start as yyyyMMdd_HHmmss."""
    return ts.strftime("%Y%m%d_%H%M%S")
