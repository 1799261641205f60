"""The lasting flow history comes out the same in any number of runs; all files are made up for the test."""

from __future__ import annotations

import os

import pytest
from builders import Deliveries, at

from flowtally.plans import history
from flowtally.plans.deployment import FlowDeployment
from flowtally.sources.flowstore import FlowStore


def flow(volume: int, src: str = "10.0.0.1") -> str:
    return f"{src},10.0.0.9,A,1,{volume},0,{volume}"


def deliveries() -> Deliveries:
    d = Deliveries()
    d.tap("TAP_2026-01-01_00-15_00-30.csv", [flow(1)], arrived="2026-01-01T01:00:00")
    d.tap("TAP_2026-01-01_23-50_00-10.csv", [flow(2)], arrived="2026-01-02T01:00:00")
    d.tap("TAP_2026-04-01_10-00_10-15.csv", [flow(4)], arrived="2026-04-01T11:00:00")
    d.tap("TAP_2026-04-01_10-45_11-15.csv", [flow(8), flow(3, "10.0.0.2")], arrived="2026-04-01T12:00:00")
    d.tap("TAP_2026-04-20_10-00_10-15.csv", [flow(16)], arrived="2026-04-20T11:00:00")
    # Two windows with one start, and a window that comes months late.
    d.tap("TAP_2026-04-20_10-00_10-30.csv", [flow(32)], arrived="2026-04-20T12:00:00")
    d.tap("TAP_2026-01-01_05-00_06-00.csv", [flow(64)], arrived="2026-04-21T12:00:00")
    return d


KEPT = {
    ("day", at("2026-01-01T00:00:00"), "10.0.0.1", 67, 3),
    ("hour", at("2026-04-01T10:00:00"), "10.0.0.1", 12, 2),
    ("hour", at("2026-04-01T10:00:00"), "10.0.0.2", 3, 1),
    ("window", at("2026-04-20T10:00:00"), "10.0.0.1", 48, 2),
}


def rows(found) -> set[tuple]:
    found = found.selectExpr("grain", "unix_seconds(period_start) AS s", "src", "total_volume", "windows").collect()
    assert len(found) == len(set(found))
    return set(map(tuple, found))


@pytest.mark.parametrize("runs, parts", [(1, 24), (7, 24), (7, 1)])
def test_detail_falls_with_age(spark, scratch, monkeypatch, runs, parts):
    monkeypatch.setattr(history, "MOST_PARTS", parts)
    found = history.tiered_flow_history(spark, deliveries().write(scratch), runs)
    assert rows(found) == {(grain, int(start.timestamp()), *rest) for grain, start, *rest in KEPT}


def test_nothing_new_changes_nothing(spark, scratch):
    one = FlowDeployment(spark, deliveries().write(os.path.join(scratch, "tables")))
    store = FlowStore(spark, os.path.join(scratch, "state"))
    assert history.flow_history(store).count() == 0
    assert history.carry_on_history(store, one.tap_files, one.tap_lines)
    assert history.carry_on_history(store, one.tap_files, one.tap_lines) is None
    assert store.commits().count() == 1


def test_no_deliveries(spark, scratch):
    assert history.tiered_flow_history(spark, Deliveries().write(scratch)).count() == 0
