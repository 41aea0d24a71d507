"""File and folder utilities for any Hadoop-compatible file system that Spark is configured to use."""

from contextlib import closing
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# Ids and hash keys are hex strings, which Spark's default codec, Snappy, barely compresses. Zstd halves their size.
ZSTD_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}


def hadoop_path(spark: SparkSession, location: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` for `location`."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at `location`."""
    file_system, path = hadoop_path(spark, location)
    return file_system.exists(path)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern, fetched from the JVM as a single string."""
    file_system, path = hadoop_path(spark, pattern)
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        file_system.globStatus(path)
    )
    return (
        sorted(
            spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\n").split("\n")
        )
        if paths
        else []
    )


def folder_size(spark: SparkSession, location: str) -> int:
    """Return the total size in bytes of all files under a folder."""
    file_system, path = hadoop_path(spark, location)
    return file_system.getContentSummary(path).getLength()


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Write `text` to a single small file, overwriting it if it exists."""
    file_system, path = hadoop_path(spark, location)
    with closing(file_system.create(path, True)) as file:
        file.write(text.encode())


def file_size(spark: SparkSession, uri: str) -> int:
    """Return a file's size in bytes, given its percent-encoded URI from `DataFrame.inputFiles`."""
    file_system, path = hadoop_path(spark, unquote(uri))
    return file_system.getFileStatus(path).getLen()
