"""Reports over one deployment's delivery tables, each ``(spark, folder) -> DataFrame``.

``folder`` holds the raw delivery tables (``tap_files``, ``tap_lines``,
``lookup_files``, ``lookup_lines`` as Parquet). Optional keyword parameters
carry each report's knobs. Every function builds a lazy plan; nothing is
collected except single numbers where a report needs a scalar (a cutoff time,
a grand total) and the at most 33 prefix lengths of the hosts table.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowtally.functions.ipv4 import ipv4_to_long, long_to_ipv4
from flowtally.functions.numbers import strict_long
from flowtally.functions.timecols import utc_date
from flowtally.operators import graph, lookups, services, sketches, timeline, traffic
from flowtally.operators.allow_rules import allow_rules
from flowtally.operators.billing import burst_billing
from flowtally.operators.enrich import report_order
from flowtally.operators.ingest import ROLLUP_COLUMNS, file_status
from flowtally.operators.prefix import (
    address_hostname,
    flow_addresses,
    hosts_profile,
    ip_range_join,
    label_by_prefix,
)
from flowtally.operators.ranking import global_rank
from flowtally.operators.windows import manifest_columns
from flowtally.operators.windows import window_from_filename as parse_windows
from flowtally.plans.deployment import FlowDeployment
from flowtally.schema import DEFAULT_INCOMING, STATE_COLUMNS
from flowtally.sources.tables import HISTORY_COUNTS, HISTORY_WINDOWS, read_table


def _deployment(spark: SparkSession, folder: str | FlowDeployment, incoming: str = DEFAULT_INCOMING) -> FlowDeployment:
    """Reports take a folder, or a deployment whose finished stages the caller wants to share between them."""
    return folder if isinstance(folder, FlowDeployment) else FlowDeployment(spark, folder, incoming)


def arrival_midpoint(tap_files: DataFrame) -> datetime:
    """Midpoint of the deliveries' arrival range, rounded down to the microsecond."""
    row = tap_files.agg(
        F.min(F.unix_micros("arrived_at")).alias("lo"), F.max(F.unix_micros("arrived_at")).alias("hi")
    ).first()
    mid = row["lo"] + (row["hi"] - row["lo"]) // 2
    return datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(microseconds=mid)


# -- windows and files --------------------------------------------------------------

def window_from_filename(spark: SparkSession, folder: str) -> DataFrame:
    """Window token, UTC start, end and length of every delivered file name."""
    return parse_windows(_deployment(spark, folder).tap_files)


def window_file_manifest(spark: SparkSession, folder: str, incoming: str = DEFAULT_INCOMING) -> DataFrame:
    """Tap-like files directly in the watched folder, with their parsed window."""
    return manifest_columns(_deployment(spark, folder, incoming).run.manifest)


def pending_windows(spark: SparkSession, folder: str, cutoff: datetime | None = None) -> DataFrame:
    """Backlog a run at ``cutoff`` would import: new tokens, ordered by window start."""
    d = _deployment(spark, folder)
    cutoff = cutoff or arrival_midpoint(d.tap_files)
    prior = d.run_before(cutoff).ledger
    backlog = d.run.candidates.where(F.col("arrived_at") >= F.lit(cutoff)).join(
        prior.select("file_token"), "file_token", "left_anti"
    )
    ranked = global_rank(backlog, [F.col("start_ts"), F.col("file_token"), F.col("file_id")], "position")
    return ranked.select("position", "file_id", "file_name", "file_token", "start_ts", "end_ts")


def flow_header_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Required flow columns missing from each candidate file's header, and extras."""
    return _deployment(spark, folder).run.audit.select("file_id", "file_name", "missing", "extra", "ok")


def flow_csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Flow lines as seven string columns bound by each file's own header."""
    scan = _deployment(spark, folder).run.scan
    return scan.select(
        "file_id", "line_no", "src", "dst", "application", "dport", "total_volume", "dst_to_src", "src_to_dst",
        "n_fields",
    )


def flow_row_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Drop reason of every scanned flow line (NULL for kept rows)."""
    return _deployment(spark, folder).run.quarantine


def window_flow_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Volumes per counted window file and flow key."""
    return _deployment(spark, folder).run.rollup.select(*ROLLUP_COLUMNS)


def ingest_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Deliveries counted once each, with window token and UTC bounds."""
    return _deployment(spark, folder).run.ledger


def file_quality_report(spark: SparkSession, folder: str, incoming: str = DEFAULT_INCOMING) -> DataFrame:
    """Status and failure reason of every delivered flow file, with line counts."""
    d = _deployment(spark, folder, incoming)
    return file_status(d.run, d.tap_files, d.tap_lines)


def duplicate_token_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Window tokens delivered more than once: which delivery counted, which were ignored."""
    d = _deployment(spark, folder)
    counted = d.run.ledger.select("file_token", F.col("file_id").alias("counted_file_id"))
    grouped = d.run.candidates.groupBy("file_token").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.collect_list("file_id").alias("_ids"),
        F.array_sort(F.collect_set("file_name")).alias("names"),
    )
    repeated = grouped.where(F.col("deliveries") >= 2).join(counted, "file_token", "left")
    ignored = F.array_sort(
        F.filter("_ids", lambda i: F.coalesce(i != F.col("counted_file_id"), F.lit(True)))
    )
    return repeated.select("file_token", "deliveries", "counted_file_id", ignored.alias("ignored_file_ids"), "names")


def ingest_run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly import runs: skipped, new, counted and failed files, rollup and row counts."""
    d = _deployment(spark, folder)
    run = d.run
    month = F.date_format(utc_date(F.col("arrived_at")), "yyyy-MM")
    files = d.tap_files.select("file_id", "arrived_at", month.alias("run_month"))
    valid = run.candidates.select("file_id", F.lit(True).alias("valid"))
    counted = run.ledger.select("file_token", F.col("file_id").alias("counted_id"))
    counted_month = counted.join(
        d.tap_files.select(F.col("file_id").alias("counted_id"), F.date_format(utc_date(F.col("arrived_at")), "yyyy-MM").alias("counted_month")),
        "counted_id",
    )
    verdicts = run.verdicts.select("file_id", "file_token", "fail_reason").join(
        counted_month, "file_token", "left"
    )
    checks = run.file_checks.select("file_id", "rollup_rows", "kept_lines", "dropped_lines")
    per_file = (
        files.join(valid, "file_id", "left")
        .join(verdicts, "file_id", "left")
        .join(checks, "file_id", "left")
    )
    is_valid = F.coalesce(F.col("valid"), F.lit(False))
    is_new = is_valid & (F.col("counted_month").isNull() | (F.col("counted_month") >= F.col("run_month")))
    is_counted = F.coalesce(F.col("counted_id") == F.col("file_id"), F.lit(False))
    zero = F.lit(0)
    return per_file.groupBy("run_month").agg(
        F.count(F.when(~is_valid, 1)).alias("skipped"),
        F.count(F.when(is_new, 1)).alias("new_files"),
        F.count(F.when(is_counted, 1)).alias("counted"),
        F.count(F.when(is_new & F.col("fail_reason").isNotNull(), 1)).alias("failed"),
        F.coalesce(F.sum(F.when(is_counted, F.col("rollup_rows"))), zero).cast("bigint").alias("rollup_rows"),
        F.coalesce(F.sum(F.when(is_counted, F.col("kept_lines"))), zero).cast("bigint").alias("kept_rows"),
        F.coalesce(F.sum(F.when(is_counted, F.col("dropped_lines"))), zero).cast("bigint").alias("dropped_rows"),
    )


def ipv4_to_integer(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct address text of scanned flow rows with its integer value."""
    scan = _deployment(spark, folder).run.scan
    texts = scan.select(F.col("src").alias("address")).union(scan.select(F.col("dst").alias("address")))
    distinct = texts.where(F.col("address").isNotNull()).distinct()
    return distinct.select("address", ipv4_to_long(F.col("address")).alias("value"))


# -- flow state ------------------------------------------------------------------------

def import_flows_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Running totals per flow key over every counted delivery (one clean import)."""
    return _deployment(spark, folder).flows.select(*STATE_COLUMNS)


def direction_mismatch_flows(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.direction_mismatch_flows(_deployment(spark, folder).flows)


def fingerprint_collisions(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.fingerprint_collisions(_deployment(spark, folder).flows)


def application_volume_share(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.application_volume_share(_deployment(spark, folder).flows)


def application_port_profile(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.application_port_profile(_deployment(spark, folder).flows)


def source_fanout(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.source_fanout(_deployment(spark, folder).flows)


def distinct_sources_per_destination(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.distinct_sources_per_destination(_deployment(spark, folder).flows)


def approx_distinct_sources_per_destination(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.approx_distinct_sources_per_destination(_deployment(spark, folder).flows)


def subnet24_source_volume(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.subnet24_source_volume(_deployment(spark, folder).flows)


def flow_changes_after_cutoff(spark: SparkSession, folder: str, cutoff: datetime | None = None) -> DataFrame:
    """Keys added or changed by deliveries arriving at or after ``cutoff``."""
    d = _deployment(spark, folder)
    cutoff = cutoff or arrival_midpoint(d.tap_files)
    return traffic.flow_changes(d.run_before(cutoff).totals, d.flows)


def dormant_flows(spark: SparkSession, folder: str, days: int = 30) -> DataFrame:
    """Flow keys idle for ``days`` days before the latest imported window end."""
    d = _deployment(spark, folder)
    latest = d.run.ledger.agg(F.max(F.unix_micros("end_ts"))).first()[0]
    if latest is None:
        return d.flows.limit(0).select("src", "dst", "application", "dport", "last_seen", "total_volume",
                                       F.lit(0).alias("idle_days"))
    return traffic.dormant_flows(d.flows, latest, days)


# -- lookups -------------------------------------------------------------------------------

def load_hosts(spark: SparkSession, folder: str) -> DataFrame:
    """The current hosts table expanded to IPv4 ranges."""
    return _deployment(spark, folder).hosts


def load_dest_map(spark: SparkSession, folder: str) -> DataFrame:
    """The current destination map (last delivery that loads)."""
    return _deployment(spark, folder).dest_map


def host_row_rejects(spark: SparkSession, folder: str) -> DataFrame:
    d = _deployment(spark, folder)
    return lookups.host_row_rejects(d.lookup_files, d.lookup_lines)


def lookup_load_audit(spark: SparkSession, folder: str) -> DataFrame:
    d = _deployment(spark, folder)
    return lookups.lookup_load_audit(d.lookup_files, d.lookup_lines)


def host_block_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return lookups.host_block_conflicts(_deployment(spark, folder).hosts)


def ip_range_join_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every current host block containing each flow address."""
    d = _deployment(spark, folder)
    joined = ip_range_join(flow_addresses(d.flows), d.hosts)
    return joined.select(
        "address_int",
        long_to_ipv4(F.col("address_int")).alias("address_text"),
        F.col("address").alias("block_address"),
        "hostname",
        "start_int",
        "end_int",
        "prefix_len",
    )


def address_hostname_report(spark: SparkSession, folder: str) -> DataFrame:
    """Most specific hostname of every flow address."""
    d = _deployment(spark, folder)
    return address_hostname(flow_addresses(d.flows), d.hosts)


def host_label_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Flow addresses whose hostname changed with the latest hosts file; none if it is the first that loads."""
    d = _deployment(spark, folder)
    # A handful of deliveries; an empty previous list still counts as one.
    has_previous = lookups.loadable_hosts(d.lookup_files).count() > 1
    previous = lookups.load_hosts(d.lookup_files, d.lookup_lines, which="previous")
    return traffic.host_label_changes(d.flows, previous, d.hosts).where(F.lit(has_previous))


def unlabelled_addresses(spark: SparkSession, folder: str) -> DataFrame:
    d = _deployment(spark, folder)
    return traffic.unlabelled_addresses(d.flows, d.hosts)


# -- enriched report -------------------------------------------------------------------

def enriched_flows(spark: SparkSession, folder: str) -> DataFrame:
    """The labelled report in its export order."""
    return report_order(_deployment(spark, folder).report)


def unmapped_destinations(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.unmapped_destinations(_deployment(spark, folder).report)


def top_source_hosts(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    return traffic.top_source_hosts(_deployment(spark, folder).report, k)


def service_dependencies(spark: SparkSession, folder: str) -> DataFrame:
    """Which named services call which others, and which are called by plain clients."""
    d = _deployment(spark, folder)
    return services.service_dependencies(d.flows, d.dest_map)


def host_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """What every hostname of the current hosts file sends, receives and serves."""
    d = _deployment(spark, folder)
    return services.host_inventory(d.flows, d.hosts)


def monthly_service_chargeback(spark: SparkSession, folder: str) -> DataFrame:
    """Each month's traffic of every service by the hosts that used it, under the names valid at the time."""
    d = _deployment(spark, folder)
    return services.monthly_service_chargeback(d.run.rollup, d.lookup_files, d.lookup_lines)


def allow_list_rules(spark: SparkSession, folder: str) -> DataFrame:
    """The fewest address blocks that hold exactly the sources of each destination service."""
    return allow_rules(_deployment(spark, folder).flows)


def monthly_burst_billing(spark: SparkSession, folder: str) -> DataFrame:
    """The 95th percentile of each tap point's quarter-hour traffic by month."""
    return burst_billing(read_table(spark, folder, HISTORY_WINDOWS), read_table(spark, folder, HISTORY_COUNTS))


def host_pair_traffic_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.host_pair_traffic_matrix(_deployment(spark, folder).report)


# -- windows over time ---------------------------------------------------------------

def window_volume_series(spark: SparkSession, folder: str) -> DataFrame:
    run = _deployment(spark, folder).run
    return timeline.window_volume_series(run.ledger, run.rollup)


def hourly_application_volume(spark: SparkSession, folder: str) -> DataFrame:
    return timeline.hourly_application_volume(_deployment(spark, folder).run.rollup)


def daily_host_volume(spark: SparkSession, folder: str) -> DataFrame:
    d = _deployment(spark, folder)
    return timeline.daily_host_volume(d.run.rollup, d.hosts)


def weekly_top_applications(spark: SparkSession, folder: str) -> DataFrame:
    return timeline.weekly_top_applications(_deployment(spark, folder).run.rollup)


def busiest_windows(spark: SparkSession, folder: str) -> DataFrame:
    run = _deployment(spark, folder).run
    return timeline.busiest_windows(timeline.window_volume_series(run.ledger, run.rollup))


def port_scan_suspects(spark: SparkSession, folder: str, n: int = 100) -> DataFrame:
    return timeline.port_scan_suspects(_deployment(spark, folder).run.rollup, n)


def approx_distinct_flows_per_day(spark: SparkSession, folder: str) -> DataFrame:
    return timeline.approx_distinct_flows_per_day(_deployment(spark, folder).run.rollup)


def approx_volume_quantiles_per_application(spark: SparkSession, folder: str) -> DataFrame:
    return timeline.approx_volume_quantiles_per_application(_deployment(spark, folder).run.rollup)


def flow_first_last_seen(spark: SparkSession, folder: str) -> DataFrame:
    d = _deployment(spark, folder)
    return timeline.flow_first_last_seen(d.run.rollup, d.flows)


def new_flows_per_window(spark: SparkSession, folder: str) -> DataFrame:
    d = _deployment(spark, folder)
    firsts = timeline.flow_first_last_seen(d.run.rollup, d.flows)
    return timeline.new_flows_per_window(d.run.ledger, d.run.rollup, firsts)


def window_coverage_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return timeline.window_coverage_gaps(_deployment(spark, folder).run.ledger)


def overlapping_windows(spark: SparkSession, folder: str) -> DataFrame:
    return timeline.overlapping_windows(_deployment(spark, folder).run.ledger)


def late_deliveries(spark: SparkSession, folder: str, threshold_s: int = 3600) -> DataFrame:
    d = _deployment(spark, folder)
    return timeline.late_deliveries(d.run.ledger, d.tap_files, threshold_s)


def window_volume_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    run = _deployment(spark, folder).run
    return timeline.window_volume_anomalies(timeline.window_volume_series(run.ledger, run.rollup))


# -- graph ---------------------------------------------------------------------------

def communication_components(spark: SparkSession, folder: str) -> DataFrame:
    """Connected components of the undirected who-talks-to-whom graph."""
    return graph.connected_components(_deployment(spark, folder).flows)


def host_traffic_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Volume-weighted PageRank of every flow address."""
    return graph.pagerank(_deployment(spark, folder).flows)


def lateral_hops(spark: SparkSession, folder: str, start: list[str] | None = None, k: int = 3) -> DataFrame:
    """Addresses reachable within ``k`` directed hops from ``start``.

    ``start`` defaults to the five sources sending the most traffic.
    """
    flows = _deployment(spark, folder).flows
    if start is None:
        top = traffic.source_fanout(flows).orderBy(F.col("total_volume").desc(), F.col("src").asc()).limit(5)
        start_ints = [r[0] for r in top.select(ipv4_to_long(F.col("src"))).collect()]
    else:
        start_ints = [r[0] for r in spark.createDataFrame([(s,) for s in start], "src string").select(
            ipv4_to_long(F.col("src"))).collect() if r[0] is not None]
    return graph.reachable_within(flows, start_ints, k)


# -- learned ---------------------------------------------------------------------------


def approx_top_talkers(spark: SparkSession, folder: str) -> DataFrame:
    """Sources sending at least 1% of traffic, from a bounded-memory summary of kept rows."""
    run = _deployment(spark, folder).run
    kept = run.checked.where(F.col("reason").isNull()).join(
        run.per_file(run.counted.select("file_id")), "file_id", "left_semi"
    )
    return sketches.top_talkers(kept)


# -- operator-level views --------------------------------------------------------------
# Each exposes one stage of the import or lookup chain over the whole tables, so a
# stage can be inspected, tested or reused on its own.

def hosts_csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of every hosts delivery with usable headers, bound to (address, hostname) by name."""
    d = _deployment(spark, folder)
    rows = lookups.host_rows(d.lookup_files, d.lookup_lines)
    return rows.select("file_id", "line_no", F.col("raw_address").alias("address"),
                       F.col("raw_hostname").alias("hostname"))


def app_map_csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Kept lines of every destination-map delivery with usable headers, bound by name."""
    d = _deployment(spark, folder)
    return lookups.dest_map_rows(d.lookup_files, d.lookup_lines)


def host_row_cleaning(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of the current hosts file: trimmed texts, parsed block and reject reason."""
    d = _deployment(spark, folder)
    rows = lookups.host_rows(d.lookup_files, d.lookup_lines)
    current = lookups.load_status_current(d.lookup_files, d.lookup_lines, lookups.HOSTS)
    return rows.join(current, "file_id", "left_semi").select(
        "file_id", "line_no", "address", "hostname", "start_int", "end_int", "prefix_len", "reason"
    )


def cidr_to_range(spark: SparkSession, folder: str) -> DataFrame:
    """Every loadable hosts version expanded to inclusive ranges, with its version id."""
    d = _deployment(spark, folder)
    return lookups.loaded_hosts(d.lookup_files, d.lookup_lines).select(
        "version", "line_no", "address", "hostname", "start_int", "end_int", "prefix_len"
    )


def app_map_cleaning(spark: SparkSession, folder: str) -> DataFrame:
    """Every destination-map delivery: kept rows, and whether its keys repeat."""
    d = _deployment(spark, folder)
    return lookups.dest_map_version_status(d.lookup_files, d.lookup_lines)


def lenient_numeric_cast(spark: SparkSession, folder: str) -> DataFrame:
    """Port and volumes of every scanned line as 64-bit integers, NULL when malformed."""
    scan = _deployment(spark, folder).run.scan
    return scan.select(
        "file_id", "line_no",
        *[strict_long(F.col(c)).alias(f"{c}_value") for c in ("dport", "total_volume", "dst_to_src", "src_to_dst")],
    )


def required_field_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Scanned lines with every field present and numeric fields parsing (addresses unchecked)."""
    checked = _deployment(spark, folder).run.checked
    passing = checked.where(F.col("reason").isNull() | (F.col("reason") == "bad_address"))
    return passing.select("file_id", "line_no", "src", "dst", "application",
                          strict_long(F.col("dport")).alias("dport"),
                          strict_long(F.col("total_volume")).alias("total_volume"),
                          strict_long(F.col("dst_to_src")).alias("dst_to_src"),
                          strict_long(F.col("src_to_dst")).alias("src_to_dst"))


def ipv4_encode_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Kept lines with both addresses encoded as unsigned 32-bit integers."""
    checked = _deployment(spark, folder).run.checked.where(F.col("reason").isNull())
    return checked.select("file_id", "line_no", "src", "dst", ipv4_to_long(F.col("src")).alias("src_int"),
                          ipv4_to_long(F.col("dst")).alias("dst_int"))


def flow_fingerprint(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (src, dst, dport) endpoints of the flow totals with their fingerprint."""
    return _deployment(spark, folder).flows.select("src", "dst", "dport", "unique_key").distinct()


def last_seen_window(spark: SparkSession, folder: str) -> DataFrame:
    """Latest-ending window of each flow key (ties to the earlier start)."""
    return _deployment(spark, folder).flows.select("src", "dst", "application", "dport", "last_seen", "last_seen_ts")


def new_window_anti_join(spark: SparkSession, folder: str, cutoff: datetime | None = None) -> DataFrame:
    """Candidate files arriving from ``cutoff`` whose token the earlier ledger lacks."""
    d = _deployment(spark, folder)
    cutoff = cutoff or arrival_midpoint(d.tap_files)
    prior = d.run_before(cutoff).ledger.select("file_token")
    later = d.run.candidates.where(F.col("arrived_at") >= F.lit(cutoff))
    return later.join(prior, "file_token", "left_anti").select("file_id", "file_name", "file_token", "start_ts",
                                                                "end_ts", "arrived_at")


def window_backlog_order(spark: SparkSession, folder: str) -> DataFrame:
    """All candidate files in import order: window start, token, then file id."""
    candidates = _deployment(spark, folder).run.candidates
    ranked = global_rank(candidates, [F.col("start_ts"), F.col("file_token"), F.col("file_id")], "position")
    return ranked.select("position", "file_id", "file_name", "file_token", "start_ts", "end_ts")


def bad_file_isolation(spark: SparkSession, folder: str) -> DataFrame:
    """Each candidate file's verdict: failed files are left out, the rest go on."""
    run = _deployment(spark, folder).run
    counted = run.counted.select("file_id", F.lit(True).alias("counted"))
    return run.verdicts.join(counted, "file_id", "left").select(
        "file_id", "file_name", "file_token", "arrived_at", "fail_reason",
        F.coalesce(F.col("counted"), F.lit(False)).alias("counted"),
    )


def report_projection(spark: SparkSession, folder: str) -> DataFrame:
    """The 12 report columns, unordered."""
    return _deployment(spark, folder).report


def longest_prefix_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Flow keys with the most specific hostname of each end (per-length broadcast joins)."""
    d = _deployment(spark, folder)
    profile = hosts_profile(d.hosts)
    labelled = label_by_prefix(d.flows, "src_int", "src_hostname", d.hosts, profile)
    labelled = label_by_prefix(labelled, "dst_int", "dst_hostname", d.hosts, profile)
    return labelled.select("src", "dst", "application", "dport", "src_hostname", "dst_hostname")


def most_specific_match(spark: SparkSession, folder: str) -> DataFrame:
    """Per flow address, the first containing block by prefix length then hostname.

    The window-ranking form of the longest-prefix rule over every containing
    block; it gives the same labels as the per-length lookup.
    """
    d = _deployment(spark, folder)
    candidates = ip_range_join(flow_addresses(d.flows), d.hosts)
    order = Window.partitionBy("address_int").orderBy(F.col("prefix_len").desc(), F.col("hostname").asc())
    best = candidates.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") == 1)
    return best.select("address_int", "hostname", "prefix_len")


def dest_app_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Flow keys with the service name of their (destination text, port), if mapped."""
    d = _deployment(spark, folder)
    apps = d.dest_map.select(F.col("dest_address").alias("dst"), F.col("dest_port").alias("dport"), "app_name")
    return d.flows.select("src", "dst", "application", "dport").join(apps, ["dst", "dport"], "left").select(
        "src", "dst", "application", "dport", "app_name"
    )
