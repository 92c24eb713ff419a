"""Session settings and the shared work folder.

Jobs that write intermediate tables or checkpoints put them under the folder that the
cluster names in ``spark.checkpoint.dir``, which every executor can reach.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the package relies on: UTC days, adaptive execution (runtime broadcast
# decisions, partition coalescing and skew-join splitting), and small tasks. Readings take
# about ten bytes each in Parquet and over a hundred in a sort or a hash table, so tasks of
# Spark's usual size would need gigabytes of memory, or spill.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
}

#: Spark's switch for removing shuffle files as soon as the job that wrote them has ended.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings above to a session and make sure it has a checkpoint folder."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)
    checkpoint_dir(spark)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    Read from ``spark.checkpoint.dir``. Only a session that runs on one machine may
    leave it unset and gets a fresh local folder; on a cluster that is an error,
    because executors could not see a folder of the driver's machine."""
    context = spark.sparkContext
    if not context.getCheckpointDir():
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if not configured:
            if not re.fullmatch(r"local(\[[^\]]*\])?", context.master):
                raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
            configured = tempfile.mkdtemp(prefix="anemo-checkpoint-")
        context.setCheckpointDir(configured)
    return context.getCheckpointDir()


def work_dir(spark: SparkSession, name: str) -> str:
    """Path of a new folder for one job's tables, inside the shared checkpoint folder.
    Spark's writers create it."""
    return f"{checkpoint_dir(spark)}/work/{name}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists on the file system that Spark resolves it to."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)


def file_count(spark: SparkSession, path: str) -> int:
    """Number of files in a folder and the folders below it."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).getContentSummary(target).getFileCount()


def saved(df: DataFrame, name: str, free_shuffles: bool = False) -> DataFrame:
    """Write a frame to the shared work folder and read it back, which cuts its lineage
    and lets several later jobs read it without computing it again. With
    ``free_shuffles`` the write's shuffle files are removed at its end, so a chain of such
    steps needs the disk of one."""
    path, conf = work_dir(df.sparkSession, name), df.sparkSession.conf
    before = conf.get(FREE_SHUFFLES, "false")
    conf.set(FREE_SHUFFLES, "true" if free_shuffles else before)
    try:
        df.write.parquet(path)
    finally:
        conf.set(FREE_SHUFFLES, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)
