"""Label flow totals with hostnames and service names: the enriched report.

Labels are computed at read time from the current lookups, so loading a new
hosts file or destination map relabels all history. Hostnames come from the
longest-prefix match over the distinct addresses (far fewer than flows); the
labels then join the totals on ``src_int`` and ``dst_int``. The destination
map is a left equi-join on destination text and port.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowtally.operators.prefix import hosts_profile, label_by_prefix, stored_winners
from flowtally.schema import FLOW_COLUMNS, FLOW_HEADERS, REPORT_COLUMNS

REPORT_ORDER = ["LastSeen", "Destination Port", "Source Address", "Destination Address", "Application"]


def label_flows(flows: DataFrame, hosts: DataFrame, dest_map: DataFrame) -> DataFrame:
    """Flow state rows plus ``src_hostname``, ``dst_hostname`` and ``app_name``."""
    profile = hosts_profile(hosts)
    winners = stored_winners(hosts, profile)
    labelled = label_by_prefix(flows, "src_int", "src_hostname", hosts, profile, winners)
    labelled = label_by_prefix(labelled, "dst_int", "dst_hostname", hosts, profile, winners)
    apps = dest_map.select(
        F.col("dest_address").alias("dst"), F.col("dest_port").alias("dport"), "app_name"
    )
    return labelled.join(apps, ["dst", "dport"], "left")


def enriched_flows(flows: DataFrame, hosts: DataFrame, dest_map: DataFrame) -> DataFrame:
    """The 12-column report: flow columns, both hostnames, app name, last seen, fingerprint."""
    labelled = label_flows(flows, hosts, dest_map)
    renamed = [F.col(column).alias(header) for column, header in zip(FLOW_COLUMNS, FLOW_HEADERS)]
    return labelled.select(
        *renamed,
        F.col("src_hostname").alias("MatchedSourceHostname"),
        F.col("dst_hostname").alias("MatchedDestHostname"),
        F.col("app_name").alias("DestinationAppNameFromAddressandPort"),
        F.col("last_seen").alias("LastSeen"),
        F.col("unique_key").alias("uniquekey"),
    ).select(*REPORT_COLUMNS)


def report_order(report: DataFrame) -> DataFrame:
    """Sort by last seen, port, source, destination, application (a total order).

    Text compares by code point, so ``10.0.0.10`` sorts before ``10.0.0.2``.
    """
    return report.orderBy(*[F.col(c).asc() for c in REPORT_ORDER])
