"""Hadoop file system helpers for operations that Spark's readers and writers do not cover."""

from __future__ import annotations

import re
import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession


def resolve_path(spark: SparkSession, location: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the full paths that match a glob pattern, in sorted order."""
    fs, path = resolve_path(spark, pattern)
    statuses = fs.globStatus(path)
    if not statuses:
        return []
    # Fetch all paths as a single string, since every Py4J call is a round trip to the JVM.
    paths = spark._jvm.scala.Predef.genericWrapArray(
        spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
    )
    return sorted(paths.mkString("\0").split("\0"))


def list_input_files(df: DataFrame) -> DataFrame:
    """Return the `location` of each file in Spark's file index for `df`, keeping the list in the JVM."""
    spark = df.sparkSession
    locations = spark._jvm.scala.Predef.genericWrapArray(df._jdf.inputFiles()).toSeq()
    dataset = spark._jsparkSession.createDataset(
        locations, spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(dataset.toDF(), spark).toDF("location")


def size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a folder."""
    fs, path = resolve_path(spark, folder)
    return fs.getContentSummary(path).getLength()


def make_folder(spark: SparkSession, folder: str) -> str:
    """Create `folder` if it does not exist, and return its path."""
    fs, path = resolve_path(spark, folder)
    fs.mkdirs(path)
    return folder


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Create a small text file atomically by writing a temporary file and renaming it."""
    fs, temp_path = resolve_path(
        spark, f"{location.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}"
    )
    stream = fs.create(temp_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    _, path = resolve_path(spark, location)
    if not fs.rename(temp_path, path) and not fs.exists(path):
        raise OSError(f"Cannot create {location}")


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return `location` as a fully qualified path, including its scheme."""
    fs, path = resolve_path(spark, location)
    return fs.makeQualified(path).toString()


def strip_scheme(spark: SparkSession, location: str) -> str:
    """Return `location` as an absolute path without its scheme or authority."""
    fs, path = resolve_path(spark, location)
    return fs.makeQualified(path).toUri().getPath()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat `path` literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)
