"""Address-in-block joins: every containing block, and the longest prefix match.

A ``BETWEEN`` join of addresses against ranges plans as a nested-loop join
(addresses x blocks). Blocks are aligned, so an address lies in a block of
length ``p`` exactly when their top ``p`` bits agree. Each address is expanded
once per distinct prefix length present in the hosts table (at most 33, read
from the table), and the candidates equi-join the blocks on
``(prefix_len, network)``. The blocks side is small in practice and then
broadcast by the planner under its size threshold; when it is not, the join
is a shuffle join. A short prefix such as ``/0`` then has very many addresses, so
its blocks are repeated ``SALTS`` times and each address goes to one of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowtally.functions.ipv4 import long_to_ipv4, network_of
from flowtally.operators.joins import MAX_BROADCAST_ROWS
from flowtally.session import ensure_checkpoint_dir


# Blocks shorter than this are spread over several join keys; there are few of them.
SHORT_PREFIX = 16
SALTS = 64


def _salt(address: Column) -> Column:
    return F.when(F.col("prefix_len") < SHORT_PREFIX, F.pmod(address, F.lit(SALTS))).otherwise(0).cast("int")


def _repeated(blocks: DataFrame) -> DataFrame:
    """``blocks`` with one row for each ``salt`` that their addresses can have."""
    salts = F.when(F.col("prefix_len") < SHORT_PREFIX, F.sequence(F.lit(0), F.lit(SALTS - 1))).otherwise(F.array(F.lit(0)))
    return blocks.withColumn("salt", F.explode(salts))


def hosts_profile(hosts: DataFrame) -> tuple[list[int], int]:
    """Distinct prefix lengths (at most 33 by construction) and the row count."""
    rows = hosts.groupBy("prefix_len").count().collect()
    lengths = sorted(int(r["prefix_len"]) for r in rows if r["prefix_len"] is not None)
    return lengths, sum(int(r["count"]) for r in rows)


def prefix_lengths(hosts: DataFrame) -> list[int]:
    return hosts_profile(hosts)[0]


def _candidates(addresses: DataFrame, address_col: str, lengths: list[int], keys: list[str]) -> DataFrame:
    length_array = F.array(*[F.lit(p) for p in lengths]) if lengths else F.array().cast("array<int>")
    return addresses.select(*keys, address_col, F.explode_outer(length_array).alias("prefix_len")).withColumn(
        "network", network_of(F.col(address_col), F.col("prefix_len"))
    ).withColumn("salt", _salt(F.col(address_col)))


def ip_range_join(addresses: DataFrame, hosts: DataFrame, address_col: str = "address_int",
                  version_cols: tuple[str, ...] = ()) -> DataFrame:
    """Every (address, hosts row) pair where the block contains the address.

    Repeated blocks give one row per repetition; a /0 block matches all.
    """
    lengths = prefix_lengths(hosts)
    keys = list(version_cols)
    blocks = hosts.withColumn("network", network_of(F.col("start_int"), F.col("prefix_len")))
    cand = _candidates(addresses, address_col, lengths, keys)
    return cand.join(_repeated(blocks), [*keys, "prefix_len", "network", "salt"]).drop("network", "salt")


def block_winners(hosts: DataFrame, version_cols: tuple[str, ...] = ()) -> DataFrame:
    """One row per block (and version): the smallest hostname given to it."""
    return hosts.groupBy(
        *version_cols, "prefix_len", network_of(F.col("start_int"), F.col("prefix_len")).alias("network")
    ).agg(F.min("hostname").alias("hostname"))


def longest_prefix_match(addresses: DataFrame, hosts: DataFrame, address_col: str = "address_int",
                         version_cols: tuple[str, ...] = ()) -> DataFrame:
    """Label each address with its most specific block's hostname.

    Returns ``address_col``, ``hostname`` and ``prefix_len`` (both NULL without
    a match) for each input row's address; ``addresses`` should be distinct.
    Ties between equal blocks go to the smallest hostname.
    """
    keys = list(version_cols)
    lengths = prefix_lengths(hosts)
    winners = _repeated(block_winners(hosts, version_cols))
    cand = _candidates(addresses, address_col, lengths, keys)
    # Longest matching length per address (a hash aggregate on the address,
    # which keeps the partitioning of the distinct addresses), then the
    # winning block's name by one more equi-join on (length, network).
    hits = cand.join(winners, [*keys, "prefix_len", "network", "salt"], "left")
    best = hits.groupBy(*keys, address_col).agg(
        F.max(F.when(F.col("hostname").isNotNull(), F.col("prefix_len"))).alias("prefix_len")
    )
    best = best.withColumns({"network": network_of(F.col(address_col), F.col("prefix_len")), "salt": _salt(F.col(address_col))})
    return best.join(winners, [*keys, "prefix_len", "network", "salt"], "left").select(
        *keys, address_col, "hostname", "prefix_len"
    )


def address_hostname(addresses: DataFrame, hosts: DataFrame) -> DataFrame:
    """``address_int, address_text, hostname, prefix_len`` for distinct addresses."""
    labelled = longest_prefix_match(addresses, hosts)
    return labelled.select(
        "address_int",
        long_to_ipv4(F.col("address_int")).alias("address_text"),
        "hostname",
        F.col("prefix_len").cast("int").alias("prefix_len"),
    )


def flow_addresses(flows: DataFrame) -> DataFrame:
    """Distinct addresses on either side of the flow totals, as ``address_int``."""
    return (
        flows.select(F.col("src_int").alias("address_int"))
        .union(flows.select(F.col("dst_int").alias("address_int")))
        .distinct()
    )


def stored_winners(hosts: DataFrame, profile: tuple[list[int], int]) -> DataFrame | None:
    """The winning name of every block, stored once for several labellings, or None beyond the broadcast bound."""
    if profile[1] > MAX_BROADCAST_ROWS:
        return None
    ensure_checkpoint_dir(hosts.sparkSession)
    return block_winners(hosts).checkpoint()


def label_by_prefix(df: DataFrame, address_col: str, out_col: str, hosts: DataFrame,
                    profile: tuple[list[int], int] | None = None, winners: DataFrame | None = None) -> DataFrame:
    """Add ``out_col``: the longest-prefix hostname of ``address_col`` on each row.

    With a hosts table within the broadcast bound, each distinct prefix length
    is one broadcast left join on the address's network number, longest first,
    and the first hit wins: the rows of ``df`` are never shuffled. A larger
    hosts table goes through the distinct addresses instead
    (:func:`longest_prefix_match`) and joins back on the address. ``winners``
    may come from an earlier call of :func:`stored_winners`.
    """
    profile = profile or hosts_profile(hosts)
    lengths = profile[0]
    winners = winners or stored_winners(hosts, profile)
    if winners is None:
        addresses = df.select(F.col(address_col).alias("address_int")).distinct()
        labels = longest_prefix_match(addresses, hosts).select(
            F.col("address_int").alias(address_col), F.col("hostname").alias(out_col)
        )
        return df.join(labels, address_col, "left")
    # The blocks are bounded by the check above.
    hits = []
    result = df
    for p in sorted(lengths, reverse=True):
        net_col, hit_col = f"_{out_col}_net{p}", f"_{out_col}_host{p}"
        blocks = winners.where(F.col("prefix_len") == p).select(
            F.col("network").alias(net_col), F.col("hostname").alias(hit_col)
        )
        result = result.withColumn(net_col, network_of(F.col(address_col), F.lit(p))).join(
            F.broadcast(blocks), net_col, "left"
        ).drop(net_col)
        hits.append(hit_col)
    label = F.coalesce(*[F.col(h) for h in hits]) if hits else F.lit(None).cast("string")
    return result.withColumn(out_col, label).drop(*hits)
