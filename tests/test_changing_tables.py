"""Tables that grow in a session or hold unusual rows; all rows are made up for the tests."""

from __future__ import annotations

import os
import shutil

from builders import Deliveries

from flowtally.operators import graph
from flowtally.operators.components import component_roots
from flowtally.plans import queries as q
from flowtally.plans.deployment import FlowDeployment
from flowtally.plans.imports import import_run
from flowtally.sources.flowstore import FlowStore

HOSTS = "Address,Hostname"
FLOWS = "src string, dst string, application string, dport int, total_volume bigint, src_int bigint, dst_int bigint"


def as_parts(source: str, target: str, name: str) -> None:
    """Put a written folder's tables into ``target`` as parts of Spark-like table folders."""
    for table in os.listdir(source):
        folder = os.path.join(target, table)
        os.makedirs(folder, exist_ok=True)
        shutil.copy(os.path.join(source, table), os.path.join(folder, f"part-{name}.parquet"))


def test_small_import_leaves_the_state_files(spark, scratch):
    d = Deliveries()
    for quarter in range(3):
        d.tap(f"TAP_2026-01-01_0{quarter}-00_0{quarter}-15.csv", ["10.0.0.1,10.0.0.2,A,1,5,5,0", f"10.0.0.{quarter},10.0.0.2,A,1,1,1,0"])
    tables = FlowDeployment(spark, d.write(os.path.join(scratch, "tables")))
    store, before = FlowStore(spark, os.path.join(scratch, "state")), []
    for file_id in (1000, 1001, 1002):
        import_run(store, tables.tap_files.where(f"file_id = {file_id}"), tables.tap_lines)
        assert store.flow_parts()[:len(before)] == before
        before = store.flow_parts()
    assert len(before) == 3
    columns = sorted(tables.flows.columns)
    assert sorted(store.flows().select(columns).collect()) == sorted(tables.flows.select(columns).collect())


def test_long_quoted_field(spark, scratch):
    name = 'a,""b' * 20_000
    d = Deliveries()
    d.tap("TAP_2026-01-01_00-00_00-15.csv", [f'10.0.0.1,10.0.0.2,"{name}",1,5,5,0'])
    row = q.flow_csv_scan(spark, d.write(scratch)).first()
    assert name.replace('""', '"') in tuple(row)


def test_long_chain_is_one_component(spark):
    chain = [0, *range(129, 0, -1)]
    edges = spark.createDataFrame(list(zip(chain, chain[1:])) + [(500, 500), (None, 3)], "a bigint, b bigint")
    roots = {r.node: r.root for r in component_roots(edges).collect()}
    assert roots == {n: 0 for n in chain} | {500: 500}
    assert graph.connected_components(edges.where("a < 500").selectExpr("a src_int", "b dst_int")).first().size == 130


def windows(spark, volumes):
    """One window an hour with the volumes given by day and hour."""
    rows = [(f"{d}-{h}", "A" if v else "B", f"10.0.0.{h}", v, d * 24 + h) for d, day in enumerate(volumes) for h, v in enumerate(day)]
    found = spark.createDataFrame(rows, "file_token string, application string, src string, total_volume bigint, hour int")
    return found.selectExpr("*", "timestamp'2026-01-01 00:00:00' + make_interval(0, 0, 0, 0, hour) AS start_ts")
