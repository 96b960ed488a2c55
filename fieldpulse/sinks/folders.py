"""Folders of tables on any file system that Spark writes to."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _located(spark: SparkSession, path: str):
    """The Hadoop path and its file system."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def folder_exists(spark: SparkSession, path: str) -> bool:
    found, files = _located(spark, path)
    return files.exists(found)


def folder_bytes(spark: SparkSession, path: str) -> int:
    """Size of a file, or of all files in a folder; 0 if it doesn't exist."""
    found, files = _located(spark, path)
    return files.getContentSummary(found).getLength() if files.exists(found) else 0


def folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in a folder; none if it doesn't exist."""
    found, files = _located(spark, path)
    return sorted(x.getPath().getName() for x in files.listStatus(found) if x.isDirectory()) if files.exists(found) else []


def move_folder(spark: SparkSession, source: str, target: str) -> bool:
    """Rename a folder. Returns False if it isn't there; a target that exists is an error.

    On a file system with real folders this is one step, which readers see
    wholly or not at all; object stores without them copy file by file.
    """
    old, files = _located(spark, source)
    new, _ = _located(spark, target)
    if not files.exists(old):
        return False
    if files.exists(new):
        raise FileExistsError(target)
    files.mkdirs(new.getParent())
    if not files.rename(old, new):
        raise OSError(f"{source} could not be renamed to {target}")
    return True
