"""Spark session settings the jobs expect, and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "flowtally",
                  shuffle_partitions: int | None = None, checkpoint_dir: str | None = None) -> SparkSession:
    """Create or get a session with UTC time, AQE and no web UI.

    On a cluster leave ``master`` unset and let spark-submit choose it; size
    ``shuffle_partitions`` to the data (AQE coalesces small partitions).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if checkpoint_dir:
        builder = builder.config(CHECKPOINT_CONF, checkpoint_dir)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def work_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and job state, from ``spark.checkpoint.dir``.

    On a cluster this must be a shared file system path set by the deployment.
    Only a local-mode session without the setting gets a fresh local folder.
    """
    root = spark.sparkContext.getConf().get(CHECKPOINT_CONF, None) or _LOCAL_ROOTS.get(_app(spark))
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_CONF} to a shared folder; jobs keep state and checkpoints there."
        )
    root = tempfile.mkdtemp(prefix="flowtally-")
    _LOCAL_ROOTS[_app(spark)] = root
    return root


# Work folders made for local sessions that were started without the setting.
_LOCAL_ROOTS: dict[str, str] = {}


def _app(spark: SparkSession) -> str:
    return spark.sparkContext.applicationId


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint`` has a reliable folder under the work root."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    root = work_root(spark)
    spark.sparkContext.setCheckpointDir(root + "/checkpoints")
    return spark.sparkContext.getCheckpointDir()


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df``, worked out once and kept as Parquet under the work root; readers take only the columns they need."""
    path = fresh_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the work root for one job's output."""
    return f"{work_root(spark)}/{purpose}/{uuid.uuid4().hex}"
