"""Names shared across the library: flow headers, canonical columns, report columns."""

from __future__ import annotations

# The seven flow headers a tap export must carry, exact text, in report order.
FLOW_HEADERS = [
    "Source Address",
    "Destination Address",
    "Application",
    "Destination Port",
    "Total Volume",
    "Dest to Src Volume",
    "Src to Dest Volume",
]

# Canonical column for each flow header, in the same order.
FLOW_COLUMNS = ["src", "dst", "application", "dport", "total_volume", "dst_to_src", "src_to_dst"]

FLOW_KEY = ["src", "dst", "application", "dport"]
VOLUMES = ["total_volume", "dst_to_src", "src_to_dst"]

# Columns of the flow state (running totals per flow key).
STATE_COLUMNS = [
    "src",
    "dst",
    "application",
    "dport",
    "total_volume",
    "dst_to_src",
    "src_to_dst",
    "last_seen",
    "last_seen_ts",
    "src_int",
    "dst_int",
    "unique_key",
]

# Report column names of the enriched export, in order.
REPORT_COLUMNS = FLOW_HEADERS + [
    "MatchedSourceHostname",
    "MatchedDestHostname",
    "DestinationAppNameFromAddressandPort",
    "LastSeen",
    "uniquekey",
]

# Lower-cased, trimmed header names the lookup loads bind by.
HOSTS_ADDRESS = "address"
HOSTS_HOSTNAME = "hostname"
DEST_ADDRESS = "destination address"
DEST_PORT = "destination port"
DEST_PORT_MISSPELT = "destintation port"
DEST_APP = "appname"

# Folder a tap exporter drops window files into; only files directly inside count.
DEFAULT_INCOMING = "/data/tap/incoming/"
