"""Corrected files take back what their windows had added before; all files are made up for the test."""

from __future__ import annotations

import os

import pytest
from builders import Deliveries

from flowtally.plans.corrections import corrected_windows, import_corrections
from flowtally.plans.deployment import FlowDeployment
from flowtally.sources.flowstore import FlowStore

FIRST, SECOND = "TAP_2026-01-01_00-00_00-15.csv", "TAP_2026-01-01_00-15_00-30.csv"


def flow(src: str, volume: int) -> str:
    return f"{src},10.0.0.9,A,1,{volume},0,{volume}"


def deliveries() -> Deliveries:
    d = Deliveries()
    d.tap(FIRST, [flow("10.0.0.1", 5), flow("10.0.0.2", 7)], arrived="2026-01-01T01:00:00")
    d.tap(SECOND, [flow("10.0.0.1", 100), flow("10.0.0.3", 1)], arrived="2026-01-01T02:00:00")
    # The correction leaves out one flow, changes one and adds one.
    d.tap(SECOND.lower(), [flow("10.0.0.2", 40), flow("10.0.0.4", 0)], arrived="2026-01-02T00:00:00")
    d.tap(SECOND, [flow("10.0.0.1", 9)], header="Source Address", arrived="2026-01-03T00:00:00")
    return d


@pytest.mark.parametrize("runs", [1, 2, 5])
def test_totals_are_restated(spark, scratch, runs):
    found = corrected_windows(spark, deliveries().write(scratch), runs).collect()
    assert {r.src: (r.total_volume, r.last_seen) for r in found} == {
        "10.0.0.1": (5, FIRST[4:-4]), "10.0.0.2": (47, SECOND[4:-4]), "10.0.0.4": (0, SECOND[4:-4])}


def test_ledger_names_what_was_replaced(spark, scratch):
    d = deliveries()
    store = FlowStore(spark, os.path.join(scratch, "state"))
    one = FlowDeployment(spark, d.write(os.path.join(scratch, "one")))
    for part in ("arrived_at < '2026-01-02'", "arrived_at >= '2026-01-02'"):
        assert import_corrections(store, one.tap_files.where(part), one.tap_lines)
        assert import_corrections(store, one.tap_files.where(part), one.tap_lines) is None
    ledger = spark.read.parquet(store.latest().outputs["ledger"])
    assert {(r.file_id, r.replaced_file_id) for r in ledger.collect()} == {(1000, None), (1002, 1001)}
    # A file with nothing but its header removes the window's traffic.
    d.tap(FIRST, [], arrived="2026-01-04T00:00:00")
    two = FlowDeployment(spark, d.write(os.path.join(scratch, "two")))
    import_corrections(store, two.tap_files, two.tap_lines)
    assert {r.src: r.total_volume for r in store.flows().collect()} == {"10.0.0.2": 40, "10.0.0.4": 0}
    assert store.ledger().count() == 2


def test_no_flow_is_looked_up_for_a_correction(spark, scratch, monkeypatch):
    store = FlowStore(spark, os.path.join(scratch, "state"))
    d = FlowDeployment(spark, deliveries().write(os.path.join(scratch, "tables")))
    written, commit = [], store.commit
    monkeypatch.setattr(store, "commit", lambda outputs: written.append(outputs) or commit(outputs))
    for part in ("arrived_at < '2026-01-02'", "arrived_at >= '2026-01-02'"):
        import_corrections(store, d.tap_files.where(part), d.tap_lines)
    # Deliveries are few and may be joined; a join by flow, or of the shares by window, would shuffle every row kept.
    for rows, column in ((written[1]["flows"], "src#"), (written[1]["shares"].rows, "file_token#")):
        plan = rows._jdf.queryExecution().optimizedPlan().toString()
        joins = [line for line in plan.splitlines() if "Join" in line]
        assert joins and not any(column in line for line in joins)
