"""Traffic reports over the flow totals and the enriched report.

All are grouped aggregations that Spark runs with map-side partial
aggregation, so a hot key (the egress proxy, HTTPS on 443) is combined
inside each task before the shuffle. Distinct counts use Spark's two-level
plan (de-duplicate by group and value, then count per group), which also
spreads a hot group's values across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowtally.functions.ipv4 import long_to_ipv4
from flowtally.operators.prefix import address_hostname, flow_addresses
from flowtally.operators.ranking import global_rank, top_k
from flowtally.schema import FLOW_KEY


def grand_total(df: DataFrame, column: str = "total_volume") -> int:
    """Sum of a column over a whole table, as one number on the driver."""
    value = df.agg(F.sum(column)).first()[0]
    return int(value) if value is not None else 0


def share_of(total_col: str, whole: int) -> F.Column:
    return F.col(total_col) / F.lit(whole) if whole != 0 else F.lit(None).cast("double")


def application_volume_share(flows: DataFrame) -> DataFrame:
    per_app = flows.groupBy("application").agg(
        F.sum("total_volume").alias("total_volume"), F.count(F.lit(1)).alias("flows")
    )
    whole = grand_total(flows)
    return per_app.withColumn("share", share_of("total_volume", whole).cast("double"))


def application_port_profile(flows: DataFrame) -> DataFrame:
    per_port = flows.groupBy("application", "dport").agg(
        F.sum("total_volume").alias("total_volume"), F.count(F.lit(1)).alias("flows")
    )
    app = Window.partitionBy("application")
    ranked = Window.partitionBy("application").orderBy(F.col("total_volume").desc(), F.col("dport").asc())
    app_total = F.sum("total_volume").over(app)
    return per_port.select(
        "application",
        "dport",
        "total_volume",
        "flows",
        F.when(app_total != 0, F.col("total_volume") / app_total).cast("double").alias("share"),
        F.row_number().over(ranked).cast("int").alias("port_rank"),
    )


def direction_mismatch_flows(flows: DataFrame) -> DataFrame:
    difference = F.col("total_volume") - (F.col("dst_to_src") + F.col("src_to_dst"))
    return flows.where(difference != 0).select(
        *FLOW_KEY, "total_volume", "dst_to_src", "src_to_dst", difference.alias("difference")
    )


def fingerprint_collisions(flows: DataFrame) -> DataFrame:
    """Fingerprints held by several flow rows (they differ only in application)."""
    grouped = flows.groupBy("unique_key").agg(
        F.first("src").alias("src"),
        F.first("dst").alias("dst"),
        F.first("dport").alias("dport"),
        F.array_sort(F.collect_list("application")).alias("applications"),
        F.count(F.lit(1)).alias("rows"),
        F.sum("total_volume").alias("total_volume"),
    )
    return grouped.where(F.col("rows") >= 2)


def source_fanout(flows: DataFrame) -> DataFrame:
    return flows.groupBy("src").agg(
        F.countDistinct("dst").alias("destinations"),
        F.countDistinct("dst", "dport").alias("services"),
        F.countDistinct("application").alias("applications"),
        F.sum("total_volume").alias("total_volume"),
    )


def distinct_sources_per_destination(flows: DataFrame) -> DataFrame:
    return flows.groupBy("dst", "dport").agg(
        F.countDistinct("src").alias("sources"),
        F.sum("total_volume").alias("total_volume"),
        F.count(F.lit(1)).alias("flows"),
    )


def approx_distinct_sources_per_destination(flows: DataFrame, lg_size: int = 12) -> DataFrame:
    """HyperLogLog estimate of distinct sources per destination service, within about 2%.

    Sketches of few sources stay small, so the many small groups cost little to shuffle.
    """
    return flows.groupBy("dst", "dport").agg(
        F.greatest(F.hll_sketch_estimate(F.hll_sketch_agg("src", lg_size)), F.lit(1)).cast("bigint").alias("sources"),
        F.sum("total_volume").alias("total_volume"),
    )


def subnet24_source_volume(flows: DataFrame) -> DataFrame:
    network = F.col("src_int") - F.pmod(F.col("src_int"), F.lit(256))
    grouped = flows.groupBy(network.alias("network_int")).agg(
        F.sum("total_volume").alias("total_volume"),
        F.countDistinct("src").alias("sources"),
        F.count(F.lit(1)).alias("flows"),
    )
    return grouped.select(
        "network_int",
        F.concat(long_to_ipv4(F.col("network_int")), F.lit("/24")).alias("network_text"),
        "total_volume",
        "sources",
        "flows",
    )


def unmapped_destinations(report: DataFrame) -> DataFrame:
    unmapped = report.where(F.col("DestinationAppNameFromAddressandPort").isNull())
    grouped = unmapped.groupBy(
        F.col("Destination Address").alias("dst"), F.col("Destination Port").alias("dport")
    ).agg(
        F.sum("Total Volume").alias("total_volume"),
        F.count(F.lit(1)).alias("flows"),
        F.array_sort(F.collect_set("Application")).alias("applications"),
    )
    ranked = global_rank(grouped, [F.col("total_volume").desc(), F.col("dst").asc(), F.col("dport").asc()])
    return ranked.select("rank", "dst", "dport", "total_volume", "flows", "applications")


def top_source_hosts(report: DataFrame, k: int = 20) -> DataFrame:
    grouped = report.groupBy(F.col("MatchedSourceHostname").alias("hostname")).agg(
        F.sum("Total Volume").alias("total_volume"),
        F.count(F.lit(1)).alias("flows"),
        F.countDistinct("Source Address").alias("sources"),
    )
    order = [F.col("total_volume").desc(), F.col("hostname").asc_nulls_last()]
    return top_k(grouped, order, k).select(
        F.col("rank").cast("bigint"), "hostname", "total_volume", "flows", "sources"
    )


def host_pair_traffic_matrix(report: DataFrame) -> DataFrame:
    return report.groupBy(
        F.col("MatchedSourceHostname").alias("src_hostname"),
        F.col("MatchedDestHostname").alias("dst_hostname"),
    ).agg(
        F.sum("Total Volume").alias("total_volume"),
        F.sum("Dest to Src Volume").alias("dst_to_src"),
        F.sum("Src to Dest Volume").alias("src_to_dst"),
        F.count(F.lit(1)).alias("flows"),
    )


def address_traffic(flows: DataFrame) -> DataFrame:
    """Per address: volume sent, volume received, and flow rows touching it."""
    sent = flows.select(
        F.col("src_int").alias("address_int"),
        F.col("total_volume").alias("sent"),
        F.lit(0).cast("bigint").alias("received"),
        F.lit(1).alias("touch"),
    )
    received = flows.select(
        F.col("dst_int").alias("address_int"),
        F.lit(0).cast("bigint").alias("sent"),
        F.col("total_volume").alias("received"),
        F.when(F.col("dst_int") != F.col("src_int"), F.lit(1)).otherwise(F.lit(0)).alias("touch"),
    )
    return sent.unionByName(received).groupBy("address_int").agg(
        F.sum("sent").alias("sent_volume"),
        F.sum("received").alias("received_volume"),
        F.sum("touch").cast("bigint").alias("flows"),
    )


def unlabelled_addresses(flows: DataFrame, hosts: DataFrame) -> DataFrame:
    labels = address_hostname(flow_addresses(flows), hosts).where(F.col("hostname").isNull())
    return labels.join(address_traffic(flows), "address_int").select(
        "address_int", "address_text", "sent_volume", "received_volume", "flows"
    )


def host_label_changes(flows: DataFrame, old_hosts: DataFrame, new_hosts: DataFrame) -> DataFrame:
    addresses = flow_addresses(flows)
    old = address_hostname(addresses, old_hosts).select("address_int", "address_text", F.col("hostname").alias("old_hostname"))
    new = address_hostname(addresses, new_hosts).select("address_int", F.col("hostname").alias("new_hostname"))
    joined = old.join(new, "address_int")
    return joined.where(~F.col("old_hostname").eqNullSafe(F.col("new_hostname"))).select(
        "address_int", "address_text", "old_hostname", "new_hostname"
    )


def flow_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Keys of ``after`` that are new or whose volumes or last seen changed."""
    old = before.select(
        *FLOW_KEY,
        F.col("total_volume").alias("old_total"),
        F.col("dst_to_src").alias("old_d2s"),
        F.col("src_to_dst").alias("old_s2d"),
        F.col("last_seen").alias("old_last_seen"),
        F.lit(True).alias("_known"),
    )
    joined = after.join(old, FLOW_KEY, "left")
    is_new = F.col("_known").isNull()

    def delta(new: str, old_col: str):
        return (F.col(new) - F.coalesce(F.col(old_col), F.lit(0))).alias(f"delta_{new}" if new != "total_volume" else "delta_total")

    changed = is_new | (F.col("total_volume") != F.col("old_total")) | (F.col("dst_to_src") != F.col("old_d2s")) | (
        F.col("src_to_dst") != F.col("old_s2d")
    ) | (F.col("last_seen") != F.col("old_last_seen"))
    return joined.where(changed).select(
        *FLOW_KEY,
        is_new.alias("is_new"),
        delta("total_volume", "old_total"),
        delta("dst_to_src", "old_d2s"),
        delta("src_to_dst", "old_s2d"),
        "old_last_seen",
        F.col("last_seen").alias("new_last_seen"),
    )


def dormant_flows(flows: DataFrame, latest_end_micros: int, days: int = 30) -> DataFrame:
    """Flow keys not seen for ``days`` days before the latest imported window end.

    The end is given in epoch microseconds, so no machine time zone is involved.
    """
    day = 86_400_000_000
    cutoff = F.timestamp_micros(F.lit(latest_end_micros - days * day))
    idle = F.floor((F.lit(latest_end_micros) - F.unix_micros("last_seen_ts")) / F.lit(day))
    return flows.where(F.col("last_seen_ts") < cutoff).select(
        *FLOW_KEY, "last_seen", "total_volume", idle.cast("int").alias("idle_days")
    )
