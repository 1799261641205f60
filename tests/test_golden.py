"""The two-window walkthrough: import, label, order and export as CSV."""

from __future__ import annotations

import glob
import os

from builders import Deliveries

from flowtally.operators.enrich import report_order
from flowtally.plans.deployment import FlowDeployment
from flowtally.sources.export import export_report

A = "TAP_2025-09-25_00-00_00-15.csv"
B = "TAP_2025-09-26_14-30_14-45.csv"

EXPECTED_CSV = [
    "Source Address,Destination Address,Application,Destination Port,Total Volume,Dest to Src Volume,"
    "Src to Dest Volume,MatchedSourceHostname,MatchedDestHostname,DestinationAppNameFromAddressandPort,"
    "LastSeen,uniquekey",
    "10.2.2.2,8.8.8.8,DNS,53,200,100,100,SERVER2,,,2025-09-25_00-00_00-15,624fae549546bec95f0a197ad0690d52",
    "192.168.1.16,10.1.1.1,HTTPS,443,2000,1500,500,Site1-LAN,SERVER1,HostedWeb1,2025-09-25_00-00_00-15,"
    "4509ee655867044975de04378bc46649",
    "192.168.1.15,10.1.1.1,HTTPS,443,17000,16000,1000,Site1-LAN,SERVER1,HostedWeb1,2025-09-26_14-30_14-45,"
    "5066598f453b4bced27b5e53423a5726",
    "10.1.1.1,10.2.2.2,TCP_OTHER,10022,16000,15000,1000,SERVER1,SERVER2,HostedDB1,2025-09-26_14-30_14-45,"
    "940c2ef0c64e9173147c4706fab5af82",
]


def walkthrough_deliveries() -> Deliveries:
    d = Deliveries()
    d.lookup("hosts", "Address,Hostname", ["10.1.1.1,SERVER1", "10.2.2.2,SERVER2", "192.168.1.0/24,Site1-LAN"])
    d.lookup("dest_map", "Destination Address,Destintation Port,AppName",
             ["10.1.1.1,443,HostedWeb1", "10.2.2.2,10022,HostedDB1", "10.2.2.2,10023,HostedDB2"])
    d.tap(A, ["10.1.1.1,10.2.2.2,TCP_OTHER,10022,1000,500,500", "10.2.2.2,8.8.8.8,DNS,53,200,100,100",
              "192.168.1.15,10.1.1.1,HTTPS,443,2000,1500,500", "192.168.1.16,10.1.1.1,HTTPS,443,2000,1500,500"],
          arrived="2025-09-25T00:16:00")
    d.tap(B, ["10.1.1.1,10.2.2.2,TCP_OTHER,10022,15000,14500,500", "192.168.1.15,10.1.1.1,HTTPS,443,15000,14500,500"],
          arrived="2025-09-26T14:46:00")
    return d


def walkthrough(folder: str) -> str:
    return walkthrough_deliveries().write(folder)


def walkthrough_files(folder: str) -> tuple[str, str, str]:
    """The same deliveries as real files: the watched folder, the hosts file and the destination map."""
    d = walkthrough_deliveries()
    incoming = os.path.join(folder, "incoming")
    os.makedirs(incoming)
    texts = {r[0]: [] for r in d.tap_files + d.lookup_files}
    for file_id, _, line in d.tap_lines + d.lookup_lines:
        texts[file_id].append(line)
    paths = {r[0]: (os.path.join(incoming, r[2]), r[3]) for r in d.tap_files}
    paths |= {r[0]: (os.path.join(folder, r[3]), r[4]) for r in d.lookup_files}
    for file_id, (path, header) in paths.items():
        with open(path, "w", encoding="utf-8") as f:
            f.write("\n".join([header, *texts[file_id]]) + "\n")
    return incoming, os.path.join(folder, "hosts.csv"), os.path.join(folder, "dest_app_map.csv")


def test_report_rows_and_order(spark, scratch):
    folder = walkthrough(os.path.join(scratch, "tables"))
    report = report_order(FlowDeployment(spark, folder).report)
    rows = [",".join("" if v is None else str(v) for v in r) for r in report.collect()]
    assert rows == EXPECTED_CSV[1:]


def test_csv_export_text(spark, scratch):
    folder = walkthrough(os.path.join(scratch, "tables"))
    out = os.path.join(scratch, "export")
    export_report(report_order(FlowDeployment(spark, folder).report), out, "CSV", single_file=True)
    [part] = glob.glob(os.path.join(out, "part-*.csv"))
    with open(part, encoding="utf-8") as handle:
        assert handle.read().splitlines() == EXPECTED_CSV


def test_parquet_export_round_trip(spark, scratch):
    folder = walkthrough(os.path.join(scratch, "tables"))
    report = report_order(FlowDeployment(spark, folder).report)
    out = os.path.join(scratch, "export.parquet")
    export_report(report, out, "parquet")
    back = spark.read.parquet(out)
    assert back.columns == report.columns
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, report.collect()))


def test_unknown_export_format(spark, scratch):
    import pytest

    folder = walkthrough(os.path.join(scratch, "tables"))
    with pytest.raises(ValueError):
        export_report(FlowDeployment(spark, folder).report, os.path.join(scratch, "x"), "json")


def test_csv_export_quotes_round_trip(spark, scratch):
    import csv

    # Made-up application names with commas, quotes and padding for the test.
    d = Deliveries()
    d.tap(A, ['10.1.1.1,10.2.2.2,"Web, Legacy",443,5,2,3', '10.1.1.1,10.2.2.2,"Proxy ""Blue""",80,1,1,1',
              "10.1.1.1,10.2.2.2, ,53,1,1,1", '10.1.1.1,10.2.2.2,"HTTPS ",443,1,1,1'])
    folder = d.write(os.path.join(scratch, "tables"))
    report = report_order(FlowDeployment(spark, folder).report)
    out = os.path.join(scratch, "export")
    export_report(report, out, "csv", single_file=True)
    [part] = glob.glob(os.path.join(out, "part-*.csv"))
    with open(part, encoding="utf-8", newline="") as handle:
        rows = list(csv.reader(handle))
    expected = [["" if v is None else str(v) for v in r] for r in report.collect()]
    assert rows[1:] == expected
    assert {r[2] for r in rows[1:]} == {"Web, Legacy", 'Proxy "Blue"', " ", "HTTPS "}
