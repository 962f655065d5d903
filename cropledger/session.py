"""Session helpers: a configured local session for tests and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8, checkpoint_dir: str | None = None) -> SparkSession:
    """A local session with AQE on, the web UI off and UTC time."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("cropledger")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
    )
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for written tables and lineage cuts.

    It is the session's ``spark.checkpoint.dir`` (or a checkpoint folder already
    set on the context). Only a local session may lack both; then a fresh folder
    under the system temp directory is taken and set as the checkpoint folder.
    """
    sc = spark.sparkContext
    base = sc.getConf().get("spark.checkpoint.dir", None)
    if not base:
        current = sc.getCheckpointDir()
        if current:
            base = os.path.dirname(current.rstrip("/"))
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder all executors share")
        base = tempfile.mkdtemp(prefix="cropledger-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(base)
    return base


def job_dir(spark: SparkSession, name: str, fresh: bool = False) -> str:
    """Folder for one job's outputs inside the shared folder.

    A fixed folder per job makes reruns overwrite their own output; ``fresh`` takes
    a new folder, for runs that must not see an earlier one.
    """
    path = os.path.join(shared_dir(spark), "cropledger", name)
    if fresh:
        path = os.path.join(path, uuid.uuid4().hex)
    return path
