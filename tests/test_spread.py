"""Work that one key or one order would hold together is spread over tasks, with the same rows; the input is made up."""

from __future__ import annotations

import statistics

import pytest
from pyspark.sql import functions as F

from flowtally.operators.prefix import ip_range_join, longest_prefix_match
from flowtally.operators.timeline import window_volume_anomalies


@pytest.fixture()
def shuffled(spark):
    """Plain shuffle joins over eight partitions."""
    changed = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "8"}
    before = {name: spark.conf.get(name) for name in changed}
    for name, value in changed.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def test_a_block_of_all_addresses_has_no_outlying_task(spark, shuffled):
    addresses = spark.range(80_000).select((F.col("id") * 40_009).alias("address_int"))
    blocks = [("0.0.0.0/0", "any", 0, 2**32 - 1, 0), ("10.0.0.0/8", "ten", 10 << 24, (11 << 24) - 1, 8), ("10.0.0.0/24", "near", 10 << 24, (10 << 24) + 255, 24)]
    hosts = spark.createDataFrame(blocks, "address string, hostname string, start_int bigint, end_int bigint, prefix_len int")
    joined = ip_range_join(addresses, hosts)
    by_task = [r[1] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(by_task) == 80_000 + addresses.where(f"address_int between {10 << 24} and {(11 << 24) - 1}").count() + addresses.where(
        f"address_int between {10 << 24} and {(10 << 24) + 255}").count()
    assert max(by_task) < 0.35 * sum(by_task)
    found = longest_prefix_match(addresses, hosts).groupBy("hostname").count().collect()
    assert {r.hostname for r in found} <= {"any", "ten", "near"} and sum(r["count"] for r in found) == 80_000


@pytest.mark.parametrize("stretch", [50, 137, 10_000])
def test_windows_are_scored_in_stretches(spark, stretch):
    volumes = [1000 + (i * 7919) % 101 + (5000 if i % 211 == 0 else 0) for i in range(900)]
    series = spark.createDataFrame([(f"{i:04d}", i * 900, v) for i, v in enumerate(volumes)], "file_token string, s bigint, total_volume bigint").select(
        "file_token", F.timestamp_seconds("s").alias("start_ts"), "total_volume")
    expected = {}
    for i in range(96, len(volumes)):
        before = volumes[i - 96:i]
        z = (volumes[i] - statistics.fmean(before)) / statistics.pstdev(before)
        if z > 3:
            expected[f"{i:04d}"] = round(z, 6)
    found = {r.file_token: round(r.z, 6) for r in window_volume_anomalies(series, stretch=stretch).collect()}
    assert found == expected and len(found) > 2
