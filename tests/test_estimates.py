"""Approximate, graph and learned reports against exact or brute-force answers."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from flowtally.operators import graph, sketches
from flowtally.plans import queries as q
from flowtally.plans.deployment import FlowDeployment


@pytest.fixture(scope="module")
def dep(spark, medium_folder):
    return FlowDeployment(spark, medium_folder)


def test_approx_distinct_sources(spark, medium_folder, dep):
    approx = {(r.dst, r.dport): r.sources for r in q.approx_distinct_sources_per_destination(spark, dep).collect()}
    exact = {(r.dst, r.dport): r.sources for r in q.distinct_sources_per_destination(spark, dep).collect()}
    assert approx.keys() == exact.keys()
    close = sum(1 for k in exact if abs(approx[k] - exact[k]) <= 0.1 * exact[k])
    assert close >= 0.95 * len(exact) and min(approx.values()) >= 1


def test_approx_quantiles_ranks(spark, medium_folder, dep):
    values = defaultdict(list)
    for r in dep.run.rollup.select("application", "total_volume").collect():
        values[r.application].append(r.total_volume)
    for r in q.approx_volume_quantiles_per_application(spark, dep).collect():
        vals = sorted(values[r.application])
        n = len(vals)
        assert r.n == n
        for quantile, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and any(abs(rank - quantile * n) <= 0.01 * n + 1 for rank in ranks)


def test_heavy_hitters(spark, medium_folder, dep):
    kept = dep.run.checked.where(F.col("reason").isNull()).join(dep.run.counted.select("file_id"), "file_id")
    positive = kept.where(F.col("total_value") > 0)
    exact = {r.src: r.v for r in positive.groupBy("src").agg(F.sum("total_value").alias("v")).collect()}
    total = sum(exact.values())
    got = {r.src: r.est_volume for r in q.approx_top_talkers(spark, dep).collect()}
    for src, volume in exact.items():
        if volume >= 0.01 * total:
            assert src in got
        if volume < 0.009 * total:
            assert src not in got
    for src, est in got.items():
        assert abs(est - exact[src]) <= 0.001 * total


def test_components_against_union_find(dep):
    edges = [(r.src_int, r.dst_int) for r in dep.flows.select("src_int", "dst_int").collect()]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for node in list(parent):
        groups[find(node)].append(node)
    expected = {n: (min(g), len(g)) for g in groups.values() for n in g}
    got = {r.address_int: (r.component, r.size) for r in graph.connected_components(dep.flows).collect()}
    assert got == expected


def test_pagerank_against_power_iteration(dep):
    flows = dep.flows.select("src_int", "dst_int", "total_volume").collect()
    nodes = sorted({r.src_int for r in flows} | {r.dst_int for r in flows})
    w = defaultdict(float)
    for r in flows:
        if r.src_int != r.dst_int:
            w[(r.src_int, r.dst_int)] += r.total_volume
    w = {k: v for k, v in w.items() if v > 0}
    out = defaultdict(float)
    for (u, _), v in w.items():
        out[u] += v
    n = len(nodes)
    rank = {v: 1.0 / n for v in nodes}
    for _ in range(300):
        dangling = sum(rank[v] for v in nodes if v not in out)
        new = {v: 0.15 / n + 0.85 * dangling / n for v in nodes}
        for (u, v), weight in w.items():
            new[v] += 0.85 * rank[u] * weight / out[u]
        rank = new
    got = {r.address_int: r.rank for r in graph.pagerank(dep.flows).collect()}
    assert abs(sum(got.values()) - 1.0) < 1e-6
    assert max(abs(got[v] - rank[v]) for v in nodes) < 1e-9


def test_hops_against_bfs(spark, medium_folder, dep):
    got = {r.address_int: r.hops for r in q.lateral_hops(spark, dep).collect()}
    adjacency = defaultdict(set)
    for r in dep.flows.select("src_int", "dst_int").collect():
        adjacency[r.src_int].add(r.dst_int)
    start = [a for a, h in got.items() if h == 0]
    assert len(start) == 5
    seen = {s: 0 for s in start}
    frontier = list(start)
    for hop in range(1, 4):
        nxt = []
        for node in frontier:
            for other in adjacency[node]:
                if other not in seen:
                    seen[other] = hop
                    nxt.append(other)
        frontier = nxt
    assert got == seen


def test_distinct_flows_per_day(spark, medium_folder, dep):
    exact = {r.day: r.n for r in dep.run.rollup.groupBy(F.to_date("start_ts").alias("day")).agg(
        F.countDistinct("src", "dst", "application", "dport").alias("n")).collect()}
    got = {r.day: r.flows for r in q.approx_distinct_flows_per_day(spark, dep).collect()}
    assert got.keys() == exact.keys()
    assert sum(1 for d in exact if abs(got[d] - exact[d]) <= 0.05 * exact[d]) >= 0.95 * len(exact)


def test_sketch_merge_is_exact_for_few_keys(spark, dep):
    # Made-up volumes for the test: fewer keys than counters, so nothing is dropped.
    df = spark.createDataFrame([("a", 5), ("b", 3), ("a", 2), ("c", 1)] * 10, "src string, v bigint").repartition(3)
    got = {r.src: r.est_volume for r in sketches.heavy_hitters(df, "src", "v", counters=10).collect()}
    assert got == {"a": 70, "b": 30, "c": 10}
