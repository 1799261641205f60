"""Reports on named services and hosts: dependencies, inventory and monthly charges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowtally.functions.ipv4 import ipv4_to_long
from flowtally.functions.timecols import utc_date
from flowtally.operators import lookups
from flowtally.operators.joins import broadcast_if_bounded
from flowtally.operators.prefix import address_hostname, flow_addresses, longest_prefix_match


def service_dependencies(flows: DataFrame, dest_map: DataFrame) -> DataFrame:
    """Who calls whom: a flow calls the service at its destination and port.

    The caller is every service that the map has at the flow's source, on any
    port, so a source with several services counts once for each; a source with none is a
    plain client (NULL).
    """
    rows = dest_map.count()
    called = dest_map.select(F.col("dest_address").alias("dst"), F.col("dest_port").alias("dport"), F.col("app_name").alias("callee"))
    calling = dest_map.select(F.col("dest_address").alias("src"), F.col("app_name").alias("caller")).distinct()
    calls = flows.select("src", "dst", "dport", "total_volume").join(broadcast_if_bounded(called, rows), ["dst", "dport"]).join(
        broadcast_if_bounded(calling, rows), "src", "left"
    )
    return calls.groupBy("caller", "callee").agg(
        F.count_distinct("src").alias("callers"), F.count_distinct("dst").alias("servers"),
        F.count(F.lit(1)).alias("flows"), F.sum("total_volume").alias("total_volume"),
    )


def host_inventory(flows: DataFrame, hosts: DataFrame) -> DataFrame:
    """Every hostname with its blocks, labelled addresses and traffic, which may be none.

    Traffic is summed for each address first; names are joined to these sums.
    """
    sent = flows.groupBy(F.col("src_int").alias("address_int")).agg(
        F.sum("total_volume").alias("sent"), F.max("last_seen_ts").alias("last_seen_ts")
    )
    by_port = flows.groupBy("dst_int", "dport").agg(F.sum("total_volume").alias("volume"), F.max("last_seen_ts").alias("last_seen_ts"))
    received = by_port.groupBy(F.col("dst_int").alias("address_int")).agg(
        F.sum("volume").alias("received"), F.count(F.lit(1)).alias("services"), F.max("last_seen_ts").alias("last_seen_ts")
    )
    labels = address_hostname(flow_addresses(flows), hosts).where(F.col("hostname").isNotNull()).select("address_int", "hostname")
    traffic = sent.unionByName(received, allowMissingColumns=True).join(labels, "address_int").groupBy("hostname").agg(
        F.count_distinct("address_int").alias("addresses"), F.sum("sent").alias("sent"), F.sum("received").alias("received"),
        F.sum("services").alias("services"), F.max("last_seen_ts").alias("last_seen_ts"),
    )
    named = hosts.groupBy("hostname").agg(F.count(F.lit(1)).alias("blocks"))

    def or_zero(name: str) -> Column:
        return F.coalesce(F.col(name), F.lit(0)).cast("bigint")

    return named.join(traffic, "hostname", "left").select(
        "hostname", "blocks", or_zero("addresses").alias("addresses"), or_zero("sent").alias("sent_volume"),
        or_zero("received").alias("received_volume"), or_zero("services").alias("services"), "last_seen_ts",
    )


def _in_force(at: Column, versions: DataFrame) -> Column:
    """The version (``version``, ``arrived_at``) that had arrived last at time ``at``, or NULL before the first.

    There is one row for each lookup delivery, a handful, known on the driver.
    """
    order = versions.select("version", F.unix_micros("arrived_at").alias("us")).orderBy("us", "version").collect()
    found = F.lit(None).cast("bigint")
    for row in order:
        found = F.when(F.unix_micros(at) >= row["us"], F.lit(row["version"])).otherwise(found)
    return found


def monthly_service_chargeback(rollup: DataFrame, lookup_files: DataFrame, lookup_lines: DataFrame) -> DataFrame:
    """Monthly volume of every (service, hostname), named by the lookups in force when each window began.

    Deliveries that do not load were never in force. A lookup file that arrives
    later changes no window that had begun before.
    """
    host_files = lookups.loadable_hosts(lookup_files).withColumnRenamed("version_arrived_at", "arrived_at")
    map_files = lookups.dest_map_version_status(lookup_files, lookup_lines).where("loads").withColumnRenamed("file_id", "version")
    start = F.col("start_ts")
    # Windows of one month under the same lookups are added up before any join.
    used = rollup.groupBy(
        F.trunc(utc_date(start), "month").alias("month"), _in_force(start, host_files).alias("version"),
        _in_force(start, map_files).alias("map_version"), "src", "dst", "dport",
    ).agg(F.sum("total_volume").alias("total_volume")).withColumn("src_int", ipv4_to_long(F.col("src")))
    hosts = lookups.loaded_hosts(lookup_files, lookup_lines).select("version", *lookups.HOSTS_COLUMNS)
    labels = longest_prefix_match(
        used.where(F.col("version").isNotNull()).select("version", "src_int").distinct(), hosts, address_col="src_int", version_cols=("version",)
    ).select("version", "src_int", "hostname")
    names = lookups.dest_map_rows(lookup_files, lookup_lines).select(
        F.col("file_id").alias("map_version"), F.col("dest_address").alias("dst"), F.col("dest_port").alias("dport"), F.col("app_name").alias("service")
    )
    charged = used.join(labels, ["version", "src_int"], "left").join(names, ["map_version", "dst", "dport"], "left").groupBy(
        "month", "service", "hostname"
    ).agg(F.sum("total_volume").alias("total_volume"), F.count_distinct("src").alias("sources"))
    whole = F.sum("total_volume").over(Window.partitionBy("month", "service"))
    return charged.withColumn("share", F.when(whole != 0, F.col("total_volume") / whole))
