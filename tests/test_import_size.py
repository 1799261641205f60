"""Imports and reports whose work and memory stay in step with the traffic."""

from __future__ import annotations

import os

from builders import FLOW_HEADER, Deliveries
from pyspark.sql import functions as F

from flowtally.functions.numbers import strict_long
from flowtally.operators.ingest import SHARE_BYTES, TapImport
from flowtally.plans import exports
from flowtally.sources.flowstore import LEDGER_SCHEMA
from flowtally.sources.folder import new_window_files
from flowtally.sources.tables import DeliveryTables


def counted(df, column, seen):
    """``df`` that adds 1 to ``seen`` whenever a row of ``column`` is worked out."""
    def look(value):
        seen.add(1)
        return value

    return df.withColumn(column, F.udf(look, df.schema[column].dataType)(column))


def test_lines_are_dealt_into_more_shares_for_more_text(spark, scratch):
    # Made-up deliveries for the test; the second claims to be large.
    d = Deliveries()
    d.tap("TAP_2026-01-01_00-00_00-15.csv", ["10.0.0.1,10.0.0.2,A,1,5,2,3", "10.0.0.1,10.0.0.2,A,1,5,2,3", "short"])
    d.tap("TAP_2026-01-01_00-15_00-30.csv", ["10.0.0.1,10.0.0.2,A,1,7,3,4"], size=8 * SHARE_BYTES)
    tables = DeliveryTables(spark, d.write(scratch))
    run = TapImport(tables.tap_files, tables.tap_lines)
    assert run.file_groups.rdd.getNumPartitions() == 9
    assert [(r.src, r.total_volume) for r in run.totals.collect()] == [("10.0.0.1", 17)]
    assert [(r.line_no, r.reason) for r in run.rejected_lines.collect()] == [(4, "short")]


def test_numbers_with_padding_or_nothing_but_a_sign_are_malformed(spark):
    texts = ["5 ", "5\n", "\t5", "\x005", "5\x7f", "+", "-", "+-5", "5-", "1 2", "\u0665", ",5", "/5", "-0", "+9"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(strict_long(F.col("t"))).collect()] == [None] * (len(texts) - 2) + [0, 9]


def test_reports_on_window_files_do_not_read_their_texts(spark, scratch, capsys):
    # Made-up window files for the test; the second is empty.
    for name, text in (("TAP_2026-01-01_00-00_00-15.csv", f"{FLOW_HEADER}\n10.0.0.1,10.0.0.2,A,1,5,2,3\n"), ("TAP_2026-01-01_00-15_00-30.csv", "")):
        with open(os.path.join(scratch, name), "w") as out:
            out.write(text)
    files, lines = new_window_files(spark, scratch, spark.createDataFrame([], LEDGER_SCHEMA))
    capsys.readouterr()
    files.explain()
    assert "content" not in capsys.readouterr().out
    assert [(r.header, r.byte_size > 0) for r in files.orderBy("file_name").collect()] == [(FLOW_HEADER, True), (None, False)]
    assert [(r.line_no, r.line) for r in lines.collect()] == [(2, "10.0.0.1,10.0.0.2,A,1,5,2,3")]


def test_extract_works_out_pseudonyms_once(spark, scratch, sample_folder, monkeypatch):
    seen, hide = spark.sparkContext.accumulator(0), exports.pseudonymous_flows
    monkeypatch.setattr(exports, "pseudonymous_flows", lambda flows, k: counted(hide(flows, k), "src", seen))
    assert exports.shared_flow_extract(spark, sample_folder, path=os.path.join(scratch, "extract")).count() == seen.value
