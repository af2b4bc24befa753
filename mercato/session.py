"""Session and storage helpers.

Jobs write where the cluster says shared storage is: the folder named by
`spark.checkpoint.dir`. A caller may pass its own folder instead.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", partitions: int = 8, app: str = "mercato") -> SparkSession:
    """A session for local runs; on a cluster use the session the platform gives you."""
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def shared_root(spark: SparkSession) -> str:
    """The shared folder for lineage cuts, stream checkpoints and job output.

    Read from `spark.checkpoint.dir`; only when the session has none, as happens
    in local runs, it is a folder under the warehouse.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str, output: str | None = None) -> str:
    """A fresh folder for one run of a job, so no run overwrites a path being read."""
    base = output.rstrip("/") if output else f"{shared_root(spark)}/mercato/{job}"
    return f"{base}/run-{uuid.uuid4().hex[:12]}"


def ship_python_code() -> None:
    """Send this package's Python functions to workers by value.

    Pandas functions of the ledger and the streams run in Python workers; this
    lets them run where the package is not installed on the executors.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules["mercato"])
