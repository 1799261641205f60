"""Readers for the raw delivery tables.

A tap deployment records every file that lands in the flow folder as a row of
``tap_files`` (path, name, raw header line, size, arrival time) and each data
line as a row of ``tap_lines``; lookup files are recorded the same way in
``lookup_files`` and ``lookup_lines``. Keeping the raw text lets the jobs bind
columns per file, validate rows and report rejects themselves.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TAP_FILES = "tap_files"
TAP_LINES = "tap_lines"
LOOKUP_FILES = "lookup_files"
LOOKUP_LINES = "lookup_lines"
# Counters that tap points keep for every quarter-hour, apart from their files.
HISTORY_WINDOWS = "history_windows"
HISTORY_COUNTS = "history_counts"

TAP_FILES_COLUMNS = ["file_id", "path", "file_name", "header", "byte_size", "arrived_at"]
TAP_LINES_COLUMNS = ["file_id", "line_no", "line"]
LOOKUP_FILES_COLUMNS = ["file_id", "kind", "path", "file_name", "header", "byte_size", "arrived_at"]
LOOKUP_LINES_COLUMNS = ["file_id", "line_no", "line"]


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one delivery table stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name))


# Splits of a table that is small enough to be dealt out anew, about a gigabyte.
FEW_SPLITS = 8


def spread(df: DataFrame) -> DataFrame:
    """Use every core on a scan that arrives in fewer splits than cores.

    A large table already comes in many splits and is returned unchanged; a
    small one stored as a single row group would otherwise be parsed by one
    task.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < min(cores, FEW_SPLITS):
        return df.repartition(cores)
    return df


class DeliveryTables:
    """The four raw delivery tables of one deployment, read lazily."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @property
    def tap_files(self) -> DataFrame:
        return read_table(self.spark, self.folder, TAP_FILES).select(*TAP_FILES_COLUMNS)

    @property
    def tap_lines(self) -> DataFrame:
        return spread(read_table(self.spark, self.folder, TAP_LINES).select(*TAP_LINES_COLUMNS))

    @property
    def lookup_files(self) -> DataFrame:
        return read_table(self.spark, self.folder, LOOKUP_FILES).select(*LOOKUP_FILES_COLUMNS)

    @property
    def lookup_lines(self) -> DataFrame:
        return read_table(self.spark, self.folder, LOOKUP_LINES).select(*LOOKUP_LINES_COLUMNS)
