"""Allow rules against the standard library's way of collapsing addresses; the flows are made up."""

from __future__ import annotations

import ipaddress
import random

from pyspark.sql import functions as F

from flowtally.operators.allow_rules import allow_rules


def test_fewest_blocks_of_exactly_the_sources(spark):
    r = random.Random(1)
    sources = {("10.0.0.9", 53): {r.randrange(0, 400) + (10 << 24) for _ in range(300)} | {2**32 - 1, 2**32 - 2, 0, 1, 2},
               ("10.0.0.9", 54): {(10 << 24) + 65_530 + i for i in range(12)}, ("10.0.0.8", 53): {5}}
    rows = [(dst, port, src, app, 3) for (dst, port), found in sources.items() for src in found for app in ("a", "b")]
    flows = spark.createDataFrame(rows, "dst string, dport int, src_int bigint, application string, total_volume bigint")
    expected = {(dst, port, str(block), block.num_addresses, 6 * block.num_addresses) for (dst, port), found in sources.items()
                for block in ipaddress.collapse_addresses(map(ipaddress.IPv4Address, found))}
    assert {tuple(row) for row in allow_rules(flows).collect()} == expected


def test_full_stretches_are_joined(spark):
    flows = spark.range(3 << 16, (8 << 16) + 2).select(
        F.lit("d").alias("dst"), F.lit(1).alias("dport"), F.col("id").alias("src_int"), F.lit(1).cast("bigint").alias("total_volume"))
    found = {(r.source_block, r.sources, r.total_volume) for r in allow_rules(flows).collect()}
    assert found == {("0.3.0.0/16", 1 << 16, 1 << 16), ("0.4.0.0/14", 1 << 18, 1 << 18), ("0.8.0.0/31", 2, 2)}
