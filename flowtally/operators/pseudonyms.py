"""Flow totals under pseudonymous addresses, to be shared with outside parties.

A pseudonym keeps which addresses share a network: two addresses agree in
exactly their first n bits if their pseudonyms do. Whether a bit is flipped
depends only on a secret and on the bits before it, so no table of addresses is
kept or joined, and equal secrets give equal pseudonyms in every extract.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowtally.functions.ipv4 import long_to_ipv4
from flowtally.operators.rollup import fingerprint
from flowtally.schema import VOLUMES


def pseudonym(address: Column, secret: str) -> Column:
    """The pseudonym, as a number, of an IPv4 address given as one; NULL stays NULL."""
    bits = F.lpad(F.bin(address), 32, "0")

    def with_next_bit(value: Column, i: Column) -> Column:
        digest = F.sha2(F.concat(F.lit(f"{secret}|"), F.substr(bits, F.lit(1), i - 1)), 256)
        flip = (F.substr(digest, F.lit(1), F.lit(1)) >= "8").cast("bigint")
        return value * 2 + F.substr(bits, i, F.lit(1)).cast("bigint").bitwiseXOR(flip)

    return F.aggregate(F.sequence(F.lit(1), F.lit(32)), F.lit(0).cast("bigint"), with_next_bit)


def pseudonymous_flows(flows: DataFrame, secret: str) -> DataFrame:
    """``flows`` with pseudonyms in place of both addresses, and the fingerprint that follows from them."""
    hidden = flows.withColumns({end: long_to_ipv4(pseudonym(F.col(f"{end}_int"), secret)) for end in ("src", "dst")})
    return hidden.select(
        "src", "dst", "application", "dport", *VOLUMES, "last_seen",
        fingerprint(F.col("src"), F.col("dst"), F.col("dport")).alias("unique_key"),
    )
