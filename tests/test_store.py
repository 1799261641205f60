"""Committed state: reruns, interrupted runs, incremental merges, late files."""

from __future__ import annotations

import os

import pytest
from builders import Deliveries
from pyspark.sql import functions as F

from flowtally.plans.deployment import FlowDeployment
from flowtally.plans.imports import import_run, run_until_committed
from flowtally.schema import STATE_COLUMNS
from flowtally.sources.flowstore import FlowStore, RunInterrupted


def rows(df):
    return sorted(tuple(r) for r in df.select(*STATE_COLUMNS).collect())


def ledger_rows(df):
    return sorted((r.file_token, r.file_id) for r in df.collect())


@pytest.fixture(scope="module")
def sample(spark, sample_folder):
    dep = FlowDeployment(spark, sample_folder)
    return dep, rows(dep.flows), ledger_rows(dep.run.ledger)


def test_rerun_changes_nothing(spark, sample, scratch):
    dep, expected, expected_ledger = sample
    store = FlowStore(spark, os.path.join(scratch, "state"))
    first = import_run(store, dep.tap_files, dep.tap_lines)
    assert first.commit is not None
    second = import_run(store, dep.tap_files, dep.tap_lines)
    assert second.commit is None
    assert store.latest().version == 1
    assert rows(store.flows()) == expected
    assert ledger_rows(store.ledger()) == expected_ledger


def test_stop_between_state_and_ledger_then_rerun(spark, sample, scratch):
    dep, expected, expected_ledger = sample
    store = FlowStore(spark, os.path.join(scratch, "state"))
    with pytest.raises(RunInterrupted):
        import_run(store, dep.tap_files, dep.tap_lines, interrupt_after="flows")
    assert store.latest() is None
    run_until_committed(store, dep.tap_files, dep.tap_lines)
    assert rows(store.flows()) == expected
    assert ledger_rows(store.ledger()) == expected_ledger


def test_any_split_of_runs_gives_one_import(spark, sample, scratch):
    dep, expected, expected_ledger = sample
    store = FlowStore(spark, os.path.join(scratch, "state"))
    arrivals = sorted(r[0] for r in dep.tap_files.select("arrived_at").collect())
    cuts = [arrivals[len(arrivals) // 3], arrivals[2 * len(arrivals) // 3]]
    bounds = [None, *cuts, None]
    for lo, hi in zip(bounds, bounds[1:]):
        part = dep.tap_files
        if lo is not None:
            part = part.where(F.col("arrived_at") >= F.lit(lo))
        if hi is not None:
            part = part.where(F.col("arrived_at") < F.lit(hi))
        run_until_committed(store, part, dep.tap_lines, interrupt_after="ledger")
    assert rows(store.flows()) == expected
    assert ledger_rows(store.ledger()) == expected_ledger


def test_failed_file_retried_when_repaired(spark, scratch):
    line = "10.0.0.1,10.0.0.2,A,1,1,1,1"
    d = Deliveries()
    d.tap("TAP_2026-01-01_00-00_00-15.csv", [line], header="Source Address,Destination Address",
          arrived="2026-01-01T00:20:00")
    first = FlowDeployment(spark, d.write(os.path.join(scratch, "one")))
    store = FlowStore(spark, os.path.join(scratch, "state"))
    result = import_run(store, first.tap_files, first.tap_lines)
    assert result.failed.count() == 1 and store.flows().isEmpty() and store.ledger().isEmpty()
    assert import_run(store, first.tap_files, first.tap_lines).commit is None
    d.tap("TAP_2026-01-01_00-00_00-15.csv", [line], arrived="2026-01-01T05:00:00")
    second = FlowDeployment(spark, d.write(os.path.join(scratch, "two")))
    import_run(store, second.tap_files, second.tap_lines)
    assert store.flows().count() == 1
    assert ledger_rows(store.ledger()) == [("2026-01-01_00-00_00-15", 1001)]
