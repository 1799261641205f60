"""Reading a real folder of delivered files into the delivery-table shape."""

from __future__ import annotations

import glob
import os

from test_golden import EXPECTED_CSV, walkthrough_files

from flowtally.operators.enrich import report_order
from flowtally.operators.ingest import TapImport
from flowtally.plans.deployment import FlowDeployment
from flowtally.plans.imports import import_flows
from flowtally.sources.export import export_report
from flowtally.sources.folder import DeliveryFolders, read_delivery_folder

HEADER = "Source Address,Destination Address,Application,Destination Port,Total Volume,Dest to Src Volume,Src to Dest Volume"


def test_folder_files_and_lines(spark, scratch):
    # Made-up window files for the test.
    incoming = os.path.join(scratch, "incoming")
    os.makedirs(os.path.join(incoming, "archive"))
    with open(os.path.join(incoming, "TAP_2026-01-01_00-00_00-15.csv"), "w") as f:
        f.write(HEADER + "\n10.0.0.1,10.0.0.2,A,1,5,2,3\n10.0.0.1,10.0.0.2,A,1,5,2,3")
    with open(os.path.join(incoming, "TAP_2026-01-01_00-15_00-30.csv"), "w") as f:
        f.write(HEADER + "\n")
    with open(os.path.join(incoming, "archive", "TAP_2026-01-01_00-00_00-15.csv"), "w") as f:
        f.write(HEADER + "\n10.9.9.9,10.0.0.2,A,1,1,1,1\n")
    files, lines = read_delivery_folder(spark, incoming)
    by_name = {(os.path.dirname(r.path).endswith("archive"), r.file_name): r for r in files.collect()}
    assert len(by_name) == 3
    main = by_name[(False, "TAP_2026-01-01_00-00_00-15.csv")]
    assert main.header == HEADER
    assert sorted((r.line_no, r.line) for r in lines.where(f"file_id = {main.file_id}").collect()) == [
        (2, "10.0.0.1,10.0.0.2,A,1,5,2,3"), (3, "10.0.0.1,10.0.0.2,A,1,5,2,3")]
    run = TapImport(files, lines, folder=incoming + "/")
    totals = run.totals.collect()
    assert [(r.src, r.total_volume) for r in totals] == [("10.0.0.1", 10)]
    assert {r.file_token for r in run.ledger.collect()} == {"2026-01-01_00-00_00-15", "2026-01-01_00-15_00-30"}


def test_line_ends_are_found_without_a_pattern(spark, scratch):
    # Made-up text for the test: both kinds of line end, a lone carriage return and an empty last line.
    os.makedirs(scratch, exist_ok=True)
    with open(os.path.join(scratch, "TAP_2026-01-01_00-00_00-15.csv"), "wb") as f:
        f.write(b"head\r\na\nb\r\r\n\r\n\n")
    _, lines = read_delivery_folder(spark, scratch)
    assert sorted((r.line_no, r.line) for r in lines.collect()) == [(2, "a"), (3, "b\r"), (4, ""), (5, "")]
    assert "regexp_replace(content" not in lines._jdf.queryExecution().optimizedPlan().toString()


def test_real_files_to_exported_csv(spark, scratch):
    folders = DeliveryFolders(spark, *walkthrough_files(scratch))
    out = os.path.join(scratch, "export")
    export_report(report_order(FlowDeployment(spark, folders).report), out, "csv", single_file=True)
    [part] = glob.glob(os.path.join(out, "part-*.csv"))
    with open(part, encoding="utf-8") as handle:
        assert handle.read().splitlines() == EXPECTED_CSV


def test_later_files_join_the_state_and_leave_ids_alone(spark, scratch):
    paths = walkthrough_files(scratch)
    state = os.path.join(scratch, "state")
    total = lambda: import_flows(spark, DeliveryFolders(spark, *paths), state_root=state).groupBy().sum("total_volume").first()[0]
    ids = lambda: {r.file_name: r.file_id for r in DeliveryFolders(spark, *paths).tap_files.collect()}
    before = ids()
    assert total() == 35200
    assert total() == 35200
    # A made-up window whose name sorts before the others.
    with open(os.path.join(paths[0], "TAP_2025-09-01_00-00_00-15.csv"), "w") as f:
        f.write(HEADER + "\n10.0.0.1,10.0.0.2,A,1,5,2,3\n")
    assert total() == 35205
    assert before.items() < ids().items()
