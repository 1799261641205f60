"""Column expressions shared by the operators: CSV splitting, IPv4, time, numbers."""

from flowtally.functions.csvline import csv_fields, field_at, name_position
from flowtally.functions.ipv4 import (
    IPV4_PATTERN,
    block_size,
    ipv4_to_long,
    long_to_ipv4,
    mask_prefix_length,
    network_of,
)
from flowtally.functions.numbers import in_int_range, strict_long
from flowtally.functions.timecols import (
    epoch_minute,
    from_epoch_minute,
    utc_date,
    utc_hour,
    utc_week_monday,
    whole_minutes_between,
    whole_seconds_between,
    window_token,
)

__all__ = [
    "IPV4_PATTERN",
    "block_size",
    "csv_fields",
    "epoch_minute",
    "field_at",
    "from_epoch_minute",
    "in_int_range",
    "ipv4_to_long",
    "long_to_ipv4",
    "mask_prefix_length",
    "name_position",
    "network_of",
    "strict_long",
    "utc_date",
    "utc_hour",
    "utc_week_monday",
    "whole_minutes_between",
    "whole_seconds_between",
    "window_token",
]
