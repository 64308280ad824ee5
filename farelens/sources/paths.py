"""File-system checks through Spark's Hadoop configuration, so the same
code works on local disk, HDFS or an object store."""

from __future__ import annotations

from pyspark.sql import SparkSession


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def finished_folders(spark: SparkSession, root: str) -> list[str]:
    """The folders directly below `root` whose write was completed."""
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{root}/*/_SUCCESS")
    fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [status.getPath().getParent().toString() for status in fs.globStatus(pattern) or []]


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller has made itself for its own use."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)
