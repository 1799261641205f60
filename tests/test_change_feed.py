"""The change feed names what every month changed; files are made up for the test unless read from the samples."""

from __future__ import annotations

import os

import pytest
from builders import Deliveries
from pyspark.sql import functions as F

from flowtally.plans import change_feed
from flowtally.plans.deployment import FlowDeployment
from flowtally.sources.flowstore import FlowStore

HOSTS, MAP = "address,hostname", "destination address,destination port,appname"


def flow(src: str, volume: int) -> str:
    return f"{src},10.0.0.9,A,1,{volume},0,{volume}"


def deliveries() -> Deliveries:
    d = Deliveries()
    d.tap("TAP_2026-01-01_00-00_00-15.csv", [flow("10.0.0.1", 5), flow("10.0.0.2", 7)], arrived="2026-01-01T01:00:00")
    d.tap("TAP_2026-02-01_00-00_00-15.csv", [flow("10.0.0.1", 1), flow("10.0.0.3", 0)], arrived="2026-02-01T01:00:00")
    # Lookup files alone change old flows; one that gives the same names changes none.
    d.lookup("hosts", HOSTS, ["10.0.0.2,beta"], arrived="2026-03-01T00:00:00")
    d.lookup("hosts", HOSTS, ["10.0.0.2,beta"], arrived="2026-04-01T00:00:00")
    d.lookup("dest_map", MAP, ["10.0.0.9,1,web"], arrived="2026-05-01T00:00:00")
    return d


CHANGED = {
    ("2026-01", "insert", "10.0.0.1", 5, None, None), ("2026-01", "insert", "10.0.0.2", 7, None, None),
    ("2026-02", "update", "10.0.0.1", 6, None, None), ("2026-02", "insert", "10.0.0.3", 0, None, None),
    ("2026-03", "update", "10.0.0.2", 7, "beta", None),
    ("2026-05", "update", "10.0.0.1", 6, None, "web"), ("2026-05", "update", "10.0.0.2", 7, "beta", "web"),
    ("2026-05", "update", "10.0.0.3", 0, None, "web"),
}


def rows(feed) -> list[tuple]:
    return sorted(map(tuple, feed.select("run_month", "change", "src", "total_volume", "src_hostname", "app_name").collect()), key=repr)


def test_traffic_and_lookups_change_the_report(spark, scratch):
    assert rows(change_feed.report_change_feed(spark, deliveries().write(scratch))) == sorted(CHANGED, key=repr)


def test_a_month_is_published_once(spark, scratch):
    d = FlowDeployment(spark, deliveries().write(os.path.join(scratch, "tables")))
    tables = d.tap_files, d.tap_lines, d.lookup_files, d.lookup_lines
    stopped = FlowStore(spark, os.path.join(scratch, "state"))
    stopped._log_folder = lambda *_: "unknown-scheme://nowhere"
    with pytest.raises(Exception, match="unknown-scheme"):
        change_feed.publish_changes(stopped, "2026-01", *tables)
    store = FlowStore(spark, stopped.root)
    for month in ("2026-01", "2026-01", "2026-02"):
        change_feed.publish_changes(store, month, *tables)
    assert rows(store.output_history("changes")) == sorted((c for c in CHANGED if c[0] < "2026-03"), key=repr)


def test_published_rows_are_not_read_again(spark, scratch, monkeypatch):
    d = FlowDeployment(spark, deliveries().write(os.path.join(scratch, "tables")))
    store = FlowStore(spark, os.path.join(scratch, "state"))
    history = store.output_history

    def unpublished(name: str):
        assert name != "changes"
        return history(name)

    monkeypatch.setattr(store, "output_history", unpublished)
    for month in ("2026-01", "2026-02", "2026-03"):
        change_feed.publish_changes(store, month, d.tap_files, d.tap_lines, d.lookup_files, d.lookup_lines)
    assert rows(history("changes")) == sorted((c for c in CHANGED if c[0] < "2026-04"), key=repr)


def test_latest_changes_give_the_report(spark, sample_folder):
    feed = change_feed.report_change_feed(spark, sample_folder)
    latest = feed.groupBy("src", "dst", "application", "dport").agg(F.max_by(F.struct(*change_feed.SHOWN), "run_month").alias("row"))
    names = ["Source Address", "Destination Address", "Application", "Destination Port", "Total Volume", "Dest to Src Volume",
             "Src to Dest Volume", "MatchedSourceHostname", "MatchedDestHostname", "DestinationAppNameFromAddressandPort", "LastSeen"]
    report = FlowDeployment(spark, sample_folder).report.select(*names)
    found = latest.select("src", "dst", "application", "dport", "row.*")
    assert found.exceptAll(report).isEmpty() and report.exceptAll(found).isEmpty()


def test_no_deliveries(spark, scratch):
    assert change_feed.report_change_feed(spark, Deliveries().write(scratch)).count() == 0
