"""Session helpers: tuning defaults and the shared folder for written tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings a batch session of this library should run with.  AQE coalesces
#: small shuffles and splits skewed partitions at run time; the session time
#: zone is pinned to UTC so that rendered timestamps match the stored instants.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "riskloom", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and written tables.

    It is read from the session (``spark.checkpoint.dir`` or the context's
    checkpoint directory).  Only a local-mode session without one gets a
    fresh folder of its own; a cluster session must name a shared folder.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not found:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        found = tempfile.mkdtemp(prefix="riskloom-checkpoints-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(found)
    return found.rstrip("/")


def output_path(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A fresh folder for the tables one run of ``job`` writes."""
    base = checkpoint_dir(spark)
    run_id = run_id or uuid.uuid4().hex[:12]
    return f"{base}/riskloom/{job}/{run_id}"


def materialize(df):
    """Cut the lineage of a table that several later steps read.

    The rows are written once to the session's checkpoint folder (a reliable
    checkpoint, so losing an executor does not recompute the upstream
    shuffle) and every later reader scans that copy.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
