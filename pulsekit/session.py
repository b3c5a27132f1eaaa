"""Session settings the jobs rely on, and the shared folders they write to."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job assumes: instants are interpreted in UTC, and adaptive execution is on so
# that shuffle partition counts, join strategies and skewed partitions are re-planned at run time.
# Batches for Python are bounded in bytes, because their default bound lets long texts fill an executor.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8388608",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings in ``JOB_CONF`` to an existing session (idempotent)."""
    for key, value in JOB_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def local_session(app_name: str = "pulsekit", cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session for development and tests; on a cluster use the one spark-submit gives."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in JOB_CONF.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or the context's checkpoint folder).

    Only a local session may leave both unset; it gets a folder of this application under the
    warehouse directory. A cluster session without the setting is refused, because each executor
    would write to its own disk.
    """
    return _named_checkpoint_dir(spark) or output_dir(spark, "checkpoints", spark.sparkContext.applicationId)


def _named_checkpoint_dir(spark: SparkSession) -> str | None:
    return spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()


def output_dir(spark: SparkSession, *parts: str) -> str:
    """A folder for job outputs under the session's warehouse directory, which must be shared storage.

    Unless ``spark.sql.warehouse.dir`` is set, Spark takes a folder in the working directory, which only
    a local session can use. On a cluster, outputs then go to the shared checkpoint folder.
    """
    root = spark.conf.get("spark.sql.warehouse.dir")
    working_dir = spark._jvm.java.lang.System.getProperty("user.dir")
    unset = re.sub("^file:/+", "/", root).rstrip("/") == f"{working_dir.rstrip('/')}/spark-warehouse"
    if unset and not re.match(r"local(\[|$)", spark.sparkContext.master):
        root = _named_checkpoint_dir(spark)
        if not root:
            raise ValueError("set spark.sql.warehouse.dir or spark.checkpoint.dir to a folder that all executors share")
    return "/".join([root.rstrip("/"), "pulsekit", *parts])


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once as Parquet to the shared checkpoint folder and continue from the stored copy.

    Used where a job reads one intermediate result several times: each reader scans only the columns
    and row groups it needs instead of recomputing the lineage, and a lost executor costs a re-read.
    Every copy gets a new folder, which is deleted when the application ends.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/pulsekit-stored/{uuid.uuid4().hex}"
    df.write.parquet(path)
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(folder)
    return spark.read.schema(df.schema).parquet(path)
