"""Session defaults and shared storage locations.

Jobs that write tables or checkpoints need a folder every executor can reach.
They take it from the session: ``spark.finmart.output.dir`` if set, else a
``finmart`` folder under ``spark.sql.warehouse.dir``. Checkpoints go to the
cluster's ``spark.checkpoint.dir``; only when that is unset (local runs and
tests) is one placed under the output folder.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "spark.finmart.output.dir"

# Settings every finmart job relies on: UTC timestamps, ANSI casts (bad values
# are handled with try_ functions), AQE for skewed tenants, and JSON objects
# whose repeated keys keep the last value instead of failing the parse.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Tenant ids in folder names stay text, as written.
    "spark.sql.sources.partitionColumnTypeInference.enabled": "false",
}


def build_session(master: str = "local[*]", app_name: str = "finmart",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with finmart's defaults, for local runs."""
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions)))
    for key, value in {**SESSION_DEFAULTS, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_defaults(spark)
    return spark


def apply_defaults(spark: SparkSession) -> None:
    """Set the session-level settings the operators depend on."""
    for key, value in SESSION_DEFAULTS.items():
        if key == "spark.sql.adaptive.skewJoin.enabled":
            continue
        spark.conf.set(key, value)


def output_root(spark: SparkSession) -> str:
    """Shared folder for tables written by jobs."""
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse")
    if warehouse.startswith("file:"):
        warehouse = warehouse[len("file:"):]
    return os.path.join(warehouse, "finmart")


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's checkpoint folder; one under the output folder if unset."""
    sc = spark.sparkContext
    configured = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured
    folder = os.path.join(output_root(spark), "_checkpoints")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job``. Runs never overwrite or delete an
    earlier run's output; each run's tables are complete snapshots."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return os.path.join(output_root(spark), job, f"run-{stamp}-{uuid.uuid4().hex[:8]}")
