"""Column expressions against Python's own parsers, over many generated values."""

from __future__ import annotations

import csv
import io
import ipaddress

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from flowtally.functions.csvline import csv_fields
from flowtally.functions.ipv4 import ipv4_to_long, long_to_ipv4
from flowtally.functions.numbers import strict_long
from flowtally.operators.lookups import with_host_block
from flowtally.operators.windows import with_window

octet_text = st.one_of(st.integers(0, 300).map(str), st.sampled_from(["01", "00", "", " 1", "1 ", "+1", "-1", "a"]))
address_text = st.one_of(
    st.lists(octet_text, min_size=3, max_size=5).map(".".join),
    st.sampled_from(["fe80::1", "", " 10.0.0.1", "10.0.0.1 ", "1.2.3.4\n", "0.0.0.0", "255.255.255.255"]),
)


def python_ipv4(text):
    try:
        value = ipaddress.IPv4Address(text)
    except ValueError:
        return None
    return int(value) if str(value) == text else None


@settings(max_examples=5, deadline=None)
@given(st.lists(address_text, min_size=50, max_size=200))
def test_ipv4_matches_ipaddress(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r[0]: r[1] for r in df.select("t", ipv4_to_long(F.col("t"))).collect()}
    for text in texts:
        assert got[text] == python_ipv4(text), text


def test_long_to_ipv4_round_trip(spark):
    values = [0, 1, 255, 256, 167772160, 3232235777, 4294967295]
    df = spark.createDataFrame([(v,) for v in values], "v bigint")
    rows = df.select("v", long_to_ipv4(F.col("v")).alias("t")).collect()
    assert [r["t"] for r in rows] == [str(ipaddress.IPv4Address(v)) for v in values]


field = st.text(alphabet=st.sampled_from(list('ab ,"x1')), max_size=6)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.lists(field, min_size=1, max_size=6), min_size=20, max_size=60))
def test_csv_fields_match_csv_module(spark, records):
    lines = []
    for record in records:
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator="").writerow(record)
        lines.append(buffer.getvalue())
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "i int, line string")
    got = {r["i"]: r["f"] for r in df.select("i", csv_fields(F.col("line")).alias("f")).collect()}
    for i, line in enumerate(lines):
        expected = next(csv.reader([line]))
        quoted_empty = [part == '""' for part in _raw_fields(line)]
        normalised = [None if (v == "" and not q) else v for v, q in zip(expected, quoted_empty)]
        assert got[i] == normalised, line


def _raw_fields(line):
    out, cur, quoted = [], "", False
    for ch in line:
        if ch == '"':
            quoted = not quoted
        if ch == "," and not quoted:
            out.append(cur)
            cur = ""
        else:
            cur += ch
    out.append(cur)
    return out


def test_strict_long(spark):
    cases = {"443": 443, "0443": 443, "+7": 7, "-5": -5, "1.5": None, "1e3": None, " 12": None, "abc": None,
             "": None, "9223372036854775807": 9223372036854775807, "9223372036854775808": None}
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r[0]: r[1] for r in df.select("t", strict_long(F.col("t"))).collect()}
    assert got == cases


def test_window_names(spark):
    names = {
        "TAP_2025-12-31_23-45_00-00.csv": ("2025-12-31_23-45_00-00", "2025-12-31 23:45:00", "2026-01-01 00:00:00", 15),
        "tap_2025-01-01_10-00_10-00.CSV": ("2025-01-01_10-00_10-00", "2025-01-01 10:00:00", "2025-01-02 10:00:00", 1440),
        "TAP_2025-02-30_10-00_10-15.csv": None,
        "TAP_2025-01-01_10-00_24-00.csv": None,
        "TAP_notes.csv": None,
        "TAP_2025-01-01_10-00_10-15.csv.tmp": None,
        "TAP_2025-01-01_10-60_10-15.csv": None,
    }
    df = spark.createDataFrame([(n,) for n in names], "file_name string")
    rows = with_window(df).select(
        "file_name", "file_token", F.date_format("start_ts", "yyyy-MM-dd HH:mm:ss").alias("s"),
        F.date_format("end_ts", "yyyy-MM-dd HH:mm:ss").alias("e"), "minutes").collect()
    for r in rows:
        expected = names[r["file_name"]]
        got = None if r["file_token"] is None else (r["file_token"], r["s"], r["e"], r["minutes"])
        assert got == expected, r["file_name"]


def python_block(text):
    try:
        if "/" in text:
            net = ipaddress.ip_network(text, strict=False)
            if net.version != 4:
                return None
            return int(net.network_address), int(net.broadcast_address), net.prefixlen
        ip = ipaddress.ip_address(text)
        return (int(ip), int(ip), 32) if ip.version == 4 else None
    except ValueError:
        return None


mask_text = st.one_of(
    st.integers(0, 40).map(str),
    st.sampled_from(["255.255.255.0", "0.0.0.255", "255.0.255.0", "0.0.0.0", "255.255.255.255", "255.255.0.0",
                     "0.255.255.255", "024", "", "x"]),
)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(address_text, st.one_of(st.none(), mask_text)), min_size=30, max_size=100))
def test_host_blocks_match_ipaddress(spark, pairs):
    texts = sorted({a if m is None else f"{a}/{m}" for a, m in pairs})
    df = spark.createDataFrame([(t,) for t in texts], "address string")
    got = {r["address"]: (None if r["prefix_len"] is None else (r["start_int"], r["end_int"], r["prefix_len"]))
           for r in with_host_block(df).collect()}
    for text in texts:
        assert got[text] == python_block(text), text
