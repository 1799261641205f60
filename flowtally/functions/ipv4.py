"""IPv4 text and integer conversions as Spark column expressions.

Addresses are strict dotted quads: four decimal octets 0-255 with no leading
zeros, signs or white space, so valid texts and integers are one-to-one.
Integers are unsigned 32-bit values held in a ``bigint``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One octet 0-255 without leading zeros.
OCTET = r"(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])"
IPV4_PATTERN = r"\A" + r"\.".join([OCTET] * 4) + r"\z"

ALL_ONES = 4294967295  # 2**32 - 1


def ipv4_to_long(text: Column) -> Column:
    """Strict dotted quad to its unsigned value; NULL for anything else."""
    value = F.aggregate(
        F.split(text, r"\."), F.lit(0).cast("bigint"), lambda acc, octet: acc * 256 + octet.cast("bigint")
    )
    return F.when(text.rlike(IPV4_PATTERN), value)


def long_to_ipv4(value: Column) -> Column:
    """Unsigned 32-bit value to dotted-quad text."""
    parts = [
        F.shiftright(value, shift).bitwiseAND(F.lit(255)).cast("string")
        for shift in (24, 16, 8, 0)
    ]
    return F.concat_ws(".", *parts)


def block_size(prefix_len: Column) -> Column:
    """Number of addresses in a block of the given prefix length (a bigint)."""
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), F.lit(32) - prefix_len)


def network_of(address: Column, prefix_len: Column) -> Column:
    """Top ``prefix_len`` bits of an address, as the block's network number."""
    return F.call_function("shiftright", address, F.lit(32) - prefix_len)


def mask_prefix_length(mask: Column) -> Column:
    """Prefix length of a dotted mask value, or NULL if not contiguous.

    A netmask (leading ones, then zeros) is tried first, then a host mask
    (leading zeros, then ones), so 0.0.0.0 means /0.
    """
    inverted = F.lit(ALL_ONES) - mask
    is_netmask = (inverted.bitwiseAND(inverted + 1)) == 0
    is_hostmask = (mask.bitwiseAND(mask + 1)) == 0
    return (
        F.when(is_netmask, F.bit_count(mask))
        .when(is_hostmask, F.lit(32) - F.bit_count(mask))
        .cast("int")
    )

