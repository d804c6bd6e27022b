"""Path and marker file utilities for any Hadoop-compatible file system."""

import re

from pyspark.sql import SparkSession

# Writer option that makes Spark write a ``_SUCCESS`` file on commit, regardless of the cluster default.
SUCCESS_MARKER_KEY = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether the path exists and is a directory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.isDirectory(hadoop_path)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters, since Spark treats write paths as literals but read paths as patterns."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def glob_paths(spark: SparkSession, directory: str, pattern: str) -> list[str]:
    """Return the sorted paths in a directory that match a glob pattern."""
    fs, hadoop_path = _get_filesystem_and_path(
        spark, f"{escape_glob(directory)}/{pattern}"
    )
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file. Unlike a directory rename, this is atomic even on object stores."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.create(hadoop_path, False).close()


def next_sequence_number(spark: SparkSession, directory: str) -> str:
    """Return the zero-padded number that follows the highest numeric name prefix in the directory."""
    matches = (
        re.search(r"/(\d+)[^/]*$", path) for path in glob_paths(spark, directory, "*")
    )
    return f"{max((int(match[1]) for match in matches if match), default=0) + 1:010d}"
