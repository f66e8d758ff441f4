"""File and folder helpers for any Hadoop-compatible file system."""

import re
from contextlib import closing

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return glob matches relative to a folder, or an empty list if the folder is missing."""
    fs, path = _locate(spark, f"{escape_glob(folder)}/{pattern}")
    if not (statuses := fs.globStatus(path)):
        return []
    # Fetching one joined string over Py4J is much faster than fetching one object per match.
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    joined = getattr(spark._jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
    depth = pattern.count("/") + 1
    return ["/".join(match.split("/")[-depth:]) for match in joined.split("\0")]


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, path = _locate(spark, folder)
    fs.mkdirs(path)


def read_text(spark: SparkSession, file: str) -> str:
    """Read a small file into a string."""
    fs, path = _locate(spark, file)
    with closing(fs.open(path)) as stream:
        return stream.readAllBytes().decode()


def write_text(spark: SparkSession, file: str, text: str) -> None:
    """Create a small file atomically by writing to a temporary path and renaming it."""
    fs, temp_path = _locate(spark, f"{file}.draft")
    with closing(fs.create(temp_path, False)) as stream:
        stream.write(text.encode())
    fs.rename(temp_path, _locate(spark, file)[1])


def _locate(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
