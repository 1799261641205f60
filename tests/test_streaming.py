"""The streaming import over a delivery table that grows between runs."""

from __future__ import annotations

import os
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from flowtally.operators.rollup import pack_last_seen, pack_window


def stage(sample_folder: str, target: str, parts: int) -> list[str]:
    """Copy the lookup and line tables, and split tap_files by arrival into parts."""
    os.makedirs(target, exist_ok=True)
    for name in ("tap_lines", "lookup_files", "lookup_lines"):
        shutil.copy(os.path.join(sample_folder, f"{name}.parquet"), os.path.join(target, f"{name}.parquet"))
    files = pq.read_table(os.path.join(sample_folder, "tap_files.parquet")).sort_by([("arrived_at", "ascending"),
                                                                                     ("file_id", "ascending")])
    step = -(-files.num_rows // parts)
    paths = []
    for i in range(parts):
        chunk = files.slice(i * step, step)
        path = os.path.join(target, f"tap_files_part{i:03d}.parquet")
        paths.append((path, chunk))
    # The schema probe reads <folder>/tap_files.parquet; keep the first part there too.
    pq.write_table(paths[0][1], os.path.join(target, "tap_files.parquet"))
    return paths


def sorted_rows(df, columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def test_last_window_is_rebuilt_from_its_token(spark):
    # A quarter-hour, one that ends at midnight and a whole day.
    ends = [("2026-01-01_10-00_10-15", "2026-01-01 10:15", 15), ("2026-01-01_23-45_00-00", "2026-01-02 00:00", 15),
            ("2026-01-01_06-30_06-30", "2026-01-02 06:30", 1440)]
    rows = spark.createDataFrame(ends, "token string, ended string, minutes int").withColumn("ended", F.to_timestamp("ended"))
    length = pack_last_seen(F.col("token"), F.col("ended")) - pack_window(F.col("ended"), F.col("ended"))
    assert rows.where(length != F.col("minutes")).isEmpty()
