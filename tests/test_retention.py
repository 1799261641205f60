"""Old versions go, what is in use stays, and small imports leave the stored totals unread; all flows are made up."""

from __future__ import annotations

import glob
import os

import pytest
from builders import Deliveries

from flowtally.plans.deployment import FlowDeployment
from flowtally.plans.imports import import_run
from flowtally.sources import flowstore
from flowtally.sources.flowstore import FlowStore, RunInterrupted


@pytest.fixture()
def hours(spark, scratch):
    """Five windows, one delivery an hour; the last total is near the 64-bit limit."""
    d = Deliveries()
    volumes = [5, 6, 7, 2**63 - 30, 100]
    for i, volume in enumerate(volumes):
        d.tap(f"TAP_2026-01-01_0{i}-00_0{i}-15.csv", [f"10.0.0.1,10.0.0.2,A,1,{volume},0,1"], arrived=f"2026-01-01T0{i}:30:00")
    deployment = FlowDeployment(spark, d.write(os.path.join(scratch, "tables")))
    return [deployment.tap_files.where(f"file_id = {1000 + i}") for i in range(5)], deployment.tap_lines


def test_versions_and_leftovers_are_removed(spark, scratch, hours):
    parts, lines = hours
    root = os.path.join(scratch, "state")
    store = FlowStore(spark, root)
    import_run(store, parts[0], lines)
    first = store.latest()
    with store.reading(first) as flows:
        with pytest.raises(RunInterrupted):
            import_run(store, parts[1], lines, interrupt_after="flows")
        for part in parts[1:3]:
            import_run(store, part, lines)
            store.retain(1)
        assert flows.first().total_volume == 5 and len(glob.glob(f"{root}/ledger/*")) == 2
    store.retain(1)
    assert [v.version for v in store.versions()] == [3] and len(glob.glob(f"{root}/ledger/*")) == 1
    # The totals of three runs add up; the stopped run's folder is gone.
    assert len(glob.glob(f"{root}/flows/*")) == 3 and store.flows().first().total_volume == 18
    again = FlowStore(spark, root)
    assert import_run(again, parts[0], lines).commit is None
    # Another process's folders are not this one's to remove.
    import_run(again, parts[3], lines)
    again.retain(1)
    assert len(glob.glob(f"{root}/ledger/*")) == 2


def test_stored_totals_are_read_only_near_the_limit(spark, scratch, hours, monkeypatch):
    parts, lines = hours
    read = []
    monkeypatch.setattr(flowstore, "check_overflow", lambda *a, f=flowstore.check_overflow: read.append(1) or f(*a))
    store = FlowStore(spark, os.path.join(scratch, "state"))
    for part in parts[:4]:
        import_run(store, part, lines)
    assert not read
    with pytest.raises(Exception, match="2\\^63-1"):
        import_run(store, parts[4], lines)
    assert read and store.latest().version == 4
