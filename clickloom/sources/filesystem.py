"""Small metadata operations on the session's file systems (HDFS, object stores, local).

They run on the driver through Hadoop's FileSystem API and only ever touch
a handful of paths (markers, folder roots), never data.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Paths matching a Hadoop glob pattern (empty when nothing matches)."""
    fs, p = _fs_and_path(spark, pattern)
    statuses = fs.globStatus(p)
    if statuses is None:
        return []
    return sorted(str(s.getPath().toString()) for s in statuses)
