"""Binary files written by Spark itself, so that any file system it reaches will do.

Spark's text writer puts a value's bytes into the file as they are and then the line separator.
A format whose records may be followed by a fixed run of ASCII bytes can therefore be written
by it: its committer makes a task's file appear whole or not at all, also when a task is repeated
after the loss of an executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_frames(frames: DataFrame, column: str, path: str, mark: str, frames_per_file: int = 0) -> None:
    """Write one file per partition: every value of a binary column, each followed by ``mark``.

    ``frames_per_file`` starts a further file after so many values; 0 never does.
    """
    (frames.select(F.col(column).cast("string")).write.option("lineSep", mark)
     .option("maxRecordsPerFile", frames_per_file).option("compression", "none").text(path))


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """(file, content) of every file that ``write_frames`` wrote; names follow the order of partitions."""
    files = spark.read.format("binaryFile").load(path)
    return files.select(F.element_at(F.split("path", "/"), -1).alias("file"), "content")
