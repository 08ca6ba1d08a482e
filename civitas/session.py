"""Session helpers: a configured SparkSession and the shared output folder.

Written tables (staged tables, marts, snapshots, stream state) go under the
folder the cluster names in ``spark.checkpoint.dir``.  That folder is shared
by every executor, so lineage can be cut by writing there and a lost
executor never takes a written table with it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "civitas",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """A session with AQE on, the UI off and UTC as the session zone.

    ``master`` and ``shuffle_partitions`` are set only when given, so what
    ``spark-submit`` or the cluster's defaults say holds otherwise.  Results
    never depend on the session zone (city times are computed with explicit
    zones), UTC only keeps printed instants readable.
    """
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


class SharedFolderError(RuntimeError):
    """The cluster names no folder that all executors share."""


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for written tables.

    It is the folder the cluster names in ``spark.checkpoint.dir`` (or, when
    that is unset, one set with ``setCheckpointDir``).  When neither is set, a
    local session uses a folder in the SQL warehouse; on a cluster that would be
    each executor's own disk, so the job fails.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise SharedFolderError("set spark.checkpoint.dir to a folder that all executors share")
        path = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_civitas_checkpoints"
        sc.setCheckpointDir(path)
        path = sc.getCheckpointDir() or path
    return path.rstrip("/")


def run_dir(spark: SparkSession, *parts: str) -> str:
    """A fresh folder under the shared folder, unique to this call."""
    return "/".join([shared_dir(spark), "civitas", *parts, uuid.uuid4().hex[:12]])
