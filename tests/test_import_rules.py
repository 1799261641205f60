"""Import rules on small made-up deliveries: parsing, validation, windows, lookups."""

from __future__ import annotations

import os

import pytest
from builders import Deliveries

from flowtally.operators.ingest import file_status
from flowtally.plans.deployment import FlowDeployment

H = "Source Address,Destination Address,Application,Destination Port,Total Volume,Dest to Src Volume,Src to Dest Volume"


def deploy(spark, scratch, build) -> FlowDeployment:
    d = Deliveries()
    build(d)
    return FlowDeployment(spark, d.write(os.path.join(scratch, "tables")))


def flows(dep):
    return {(r.src, r.dst, r.application, r.dport): r for r in dep.flows.collect()}


def test_numbers_padding_and_ports(spark, scratch):
    def build(d):
        d.tap("TAP_2026-01-01_00-00_00-15.csv", [
            "10.0.0.1,10.0.0.2,HTTPS,0443,10,4,6",
            "10.0.0.1,10.0.0.2,HTTPS,443,5,2,3",
            "10.0.0.1,10.0.0.2,HTTPS,443,abc,1,1",
            "10.0.0.1,10.0.0.2,HTTPS,443,1.5,1,1",
            "10.0.0.1,10.0.0.2,HTTPS,443,1e3,1,1",
            "10.0.0.1,10.0.0.2,HTTPS,443, 12,1,1",
            "10.0.0.1,10.0.0.2,HTTPS,70000,-5,1,1",
            "10.0.0.1,10.0.0.2,,443,1,1,1",
            "10.0.0.1,10.0.0.2, ,443,1,1,1",
            "10.0.0.1,10.0.0.2,dns,53,1,1,1",
            "10.0.0.1,10.0.0.2,DNS,53,1,1,1",
        ])
    got = flows(deploy(spark, scratch, build))
    assert got[("10.0.0.1", "10.0.0.2", "HTTPS", 443)].total_volume == 15
    assert got[("10.0.0.1", "10.0.0.2", "HTTPS", 70000)].total_volume == -5
    assert ("10.0.0.1", "10.0.0.2", " ", 443) in got
    assert ("10.0.0.1", "10.0.0.2", "dns", 53) in got and ("10.0.0.1", "10.0.0.2", "DNS", 53) in got
    assert len(got) == 5


def test_addresses_repeats_direction_and_fingerprint(spark, scratch):
    def build(d):
        d.tap("TAP_2026-01-01_00-00_00-15.csv", [
            "10.01.0.1,10.0.0.2,A,1,1,1,1", "256.0.0.1,10.0.0.2,A,1,1,1,1", "10.0.0,10.0.0.2,A,1,1,1,1",
            "fe80::1,10.0.0.2,A,1,1,1,1", " 10.0.0.1,10.0.0.2,A,1,1,1,1",
            "0.0.0.0,255.255.255.255,A,1,7,3,4", "0.0.0.0,255.255.255.255,A,1,7,3,4",
            "255.255.255.255,0.0.0.0,A,1,1,1,1",
            "10.9.9.9,10.8.8.8,A,9,1,1,1", "10.9.9.9,10.8.8.8,B,9,1,1,1",
        ])
    got = flows(deploy(spark, scratch, build))
    row = got[("0.0.0.0", "255.255.255.255", "A", 1)]
    assert (row.src_int, row.dst_int, row.total_volume) == (0, 4294967295, 14)
    assert ("255.255.255.255", "0.0.0.0", "A", 1) in got
    assert got[("10.9.9.9", "10.8.8.8", "A", 9)].unique_key == got[("10.9.9.9", "10.8.8.8", "B", 9)].unique_key
    assert len(got) == 4


def test_last_seen_ties_and_late_windows(spark, scratch):
    line = ["10.0.0.1,10.0.0.2,A,1,1,1,1"]

    def build(d):
        d.tap("TAP_2026-01-02_10-00_10-30.csv", line, arrived="2026-01-02T10:31:00")
        d.tap("TAP_2026-01-02_10-15_10-30.csv", line, arrived="2026-01-02T10:32:00")
        d.tap("TAP_2026-01-01_10-00_10-15.csv", line, arrived="2026-01-05T00:00:00")
    row = flows(deploy(spark, scratch, build))[("10.0.0.1", "10.0.0.2", "A", 1)]
    assert row.total_volume == 3
    assert row.last_seen == "2026-01-02_10-00_10-30"


def test_headers_and_failed_files(spark, scratch):
    reordered = "Application,Src to Dest Volume,Source Address,Destination Port,Destination Address,Total Volume,Dest to Src Volume,Packets"

    def build(d):
        d.tap("TAP_2026-01-01_00-00_00-15.csv", ["A,3,10.0.0.1,80,10.0.0.2,5,2,99"], header=reordered)
        d.tap("TAP_2026-01-01_00-15_00-30.csv", ["10.0.0.1,10.0.0.2,A,80,1,1"],
              header="Source Address,Destination Address,Application,Destination Port,Total Volume,Dest to Src Volume")
        d.tap("TAP_2026-01-01_00-30_00-45.csv", ["10.0.0.1,10.0.0.2,A,80,1,1,1,extra", "10.0.0.1,10.0.0.2,A,80,1,1,1"])
        d.tap("TAP_2026-01-01_00-45_01-00.csv", ["10.0.0.1,10.0.0.2,A,3000000000,1,1,1"])
        d.tap("TAP_2026-01-01_01-00_01-15.csv", ["10.0.0.1,10.0.0.2,A,80,1,1", "10.0.0.1,10.0.0.2,A,80,1,1,1"])
        d.tap("TAP_2026-01-01_01-15_01-30.csv", [])
        d.tap("TAP_2026-01-01_01-30_01-45.csv", [], header=None, size=0)
        d.tap("TAP_2026-01-01_00-15_00-30.csv", ["10.0.0.1,10.0.0.2,A,80,4,2,2"], arrived="2026-01-02T00:00:00")
    dep = deploy(spark, scratch, build)
    got = flows(dep)
    assert got[("10.0.0.1", "10.0.0.2", "A", 80)].total_volume == 5 + 4 + 1
    assert got[("10.0.0.1", "10.0.0.2", "A", 80)].src_to_dst == 3 + 2 + 1
    status = {r.file_id: (r.status, r.reason) for r in file_status(dep.run, dep.tap_files, dep.tap_lines).collect()}
    assert status == {
        1000: ("counted", None), 1001: ("failed", "missing_columns"), 1002: ("failed", "long_row"),
        1003: ("failed", "port_overflow"), 1004: ("counted", None), 1005: ("counted", None),
        1006: ("failed", "empty"), 1007: ("counted", None),
    }
    tokens = {r.file_token for r in dep.run.ledger.collect()}
    assert "2026-01-01_01-15_01-30" in tokens and "2026-01-01_01-30_01-45" not in tokens


def test_names_folders_and_case_variants(spark, scratch):
    line = ["10.0.0.1,10.0.0.2,A,1,1,1,1"]

    def build(d):
        d.tap("TAP_2026-01-01_00-00_00-15.csv", line, arrived="2026-01-01T00:20:00")
        d.tap("tap_2026-01-01_00-00_00-15.CSV", line, arrived="2026-01-01T00:21:00")
        d.tap("TAP_2026-01-01_00-00_00-15.csv", line, folder="/data/tap/incoming/archive/")
        d.tap("TAP_notes_1.csv", line)
    dep = deploy(spark, scratch, build)
    assert flows(dep)[("10.0.0.1", "10.0.0.2", "A", 1)].total_volume == 1
    status = {r.file_id: r.status for r in file_status(dep.run, dep.tap_files, dep.tap_lines).collect()}
    assert status == {1000: "counted", 1001: "duplicate_token", 1002: "outside_folder", 1003: "bad_name"}


def test_overflow_fails_the_run(spark, scratch):
    big = 9223372036854775807

    def build(d):
        d.tap("TAP_2026-01-01_00-00_00-15.csv", [f"10.0.0.1,10.0.0.2,A,1,{big},1,1"])
        d.tap("TAP_2026-01-01_00-15_00-30.csv", ["10.0.0.1,10.0.0.2,A,1,1,1,1"])
    dep = deploy(spark, scratch, build)
    with pytest.raises(Exception, match="2\\^63-1"):
        dep.flows.collect()


def test_host_blocks_longest_prefix_and_ties(spark, scratch):
    def build(d):
        d.lookup("hosts", " HOSTNAME , address ", [
            "site,172.16.0.0/16", "lan,172.16.0.0/24", "gw-b,172.16.0.1", "gw-a,172.16.0.1/32",
            "all,0.0.0.0/0", "masked,10.0.0.77/255.255.255.0", "bad,10.1.0.0/33", "bad,10.2.0.0/255.0.255.0",
            "v6,2001:db8::/32", ",10.3.0.0/16", "\t10.4.0.0/16\t,tabbed",
        ])
        d.tap("TAP_2026-01-01_00-00_00-15.csv", [
            "172.16.0.1,172.16.0.9,A,1,1,1,1", "172.16.5.5,10.0.0.3,A,1,1,1,1", "8.8.8.8,9.9.9.9,A,1,1,1,1",
        ])
    dep = deploy(spark, scratch, build)
    labels = {(r["Source Address"], r["Destination Address"]): (r.MatchedSourceHostname, r.MatchedDestHostname)
              for r in dep.report.collect()}
    assert labels[("172.16.0.1", "172.16.0.9")] == ("gw-a", "lan")
    assert labels[("172.16.5.5", "10.0.0.3")] == ("site", "masked")
    assert labels[("8.8.8.8", "9.9.9.9")] == ("all", "all")
    assert dep.report.count() == 3


def test_dest_map_rules(spark, scratch):
    def build(d):
        d.lookup("dest_map", "Destination Address,Destination Port,AppName", ["10.0.0.2,443,Old"], arrived="2025-01-01T00:00:00")
        d.lookup("dest_map", "AppName,Destination Address,Destination Port,Destintation Port",
                 ["Web,10.0.0.2,0443,1", "Padded, 10.0.0.3,53,1", "NoPort,10.0.0.4,n/a,1"], arrived="2025-02-01T00:00:00")
        d.lookup("dest_map", "Destination Address,Destination Port,AppName",
                 ["10.0.0.2,443,A", "10.0.0.2,443,B"], arrived="2025-03-01T00:00:00")
        d.tap("TAP_2026-01-01_00-00_00-15.csv", ["10.0.0.1,10.0.0.2,X,443,1,1,1", "10.0.0.1,10.0.0.3,X,53,1,1,1"])
    dep = deploy(spark, scratch, build)
    assert sorted(map(tuple, dep.dest_map.collect())) == [(" 10.0.0.3", 53, "Padded"), ("10.0.0.2", 443, "Web")]
    apps = {r["Destination Address"]: r.DestinationAppNameFromAddressandPort for r in dep.report.collect()}
    assert apps == {"10.0.0.2": "Web", "10.0.0.3": None}
