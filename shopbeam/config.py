"""Session settings the jobs rely on, and the shared working folder.

The jobs are written for a large cluster: adaptive query execution re-plans
joins and shuffle sizes at run time, and splits skewed join partitions.
``recommended_conf`` lists those settings; ``apply_runtime_conf`` sets the
ones that may change on a running session.

Anything a job must persist between steps (stream checkpoints, key-value
stores, staged tables) lives under the folder the cluster names in
``spark.checkpoint.dir``. That folder must be shared by all executors, so
the jobs never fall back to a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

RUNTIME_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Stream state and shuffle keys are strings; keep the session zone fixed so
    # day and hour boundaries do not depend on the machine.
    "spark.sql.session.timeZone": "UTC",
}


def recommended_conf() -> dict[str, str]:
    """Settings to pass to ``SparkSession.builder.config`` for these jobs."""
    return dict(RUNTIME_CONF)


def apply_runtime_conf(spark: SparkSession) -> None:
    """Set the runtime settings the jobs assume on an existing session."""
    for key, value in RUNTIME_CONF.items():
        spark.conf.set(key, value)


WAREHOUSE_KEY = "spark.sql.warehouse.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and staged tables.

    Read from ``spark.checkpoint.dir``. A session that names none still has a
    warehouse for its managed tables, which the cluster shares by design; the
    jobs then work in a folder inside it.
    """
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not root:
        warehouse = spark.conf.get(WAREHOUSE_KEY, None)
        if not warehouse:
            raise RuntimeError(
                f"neither {CHECKPOINT_DIR_KEY} nor {WAREHOUSE_KEY} is set; "
                "point one at a folder shared by all executors"
            )
        root = f"{warehouse.rstrip('/')}/_shopbeam_work"
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder under the checkpoint root for one run of ``job``."""
    return f"{checkpoint_root(spark)}/{job}/{uuid.uuid4().hex}"
