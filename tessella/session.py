"""Session helpers: a sensible local/cluster session and the checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str | None = None, app_name: str = "tessella",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on.

    UTC session time, AQE with skew-join handling and the web UI off. On a
    cluster leave ``master`` as None so the launcher decides.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Taken from ``spark.checkpoint.dir`` when the cluster names one. Only a
    local-mode session without that setting gets a fresh temporary folder;
    a cluster session without it is an error, because a machine-local folder
    would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="tessella-ckpt-")
        sc.setCheckpointDir(folder)
        return sc.getCheckpointDir() or folder
    raise RuntimeError("set spark.checkpoint.dir to a shared folder for iterative jobs")


def settle(df: DataFrame) -> DataFrame:
    """Checkpoint rows that several later steps read, so that they are computed once.

    They go to the shared checkpoint folder, so this is meant for narrow rows
    (ids, sizes, digests) rather than for texts or tiles.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def result_folder(spark: SparkSession, out_dir: str | None, job: str) -> str:
    """Where a job stores its layers: ``out_dir``, or else a new folder in the shared checkpoint folder."""
    return out_dir or f"{checkpoint_dir(spark)}/{job}-{uuid.uuid4()}"
