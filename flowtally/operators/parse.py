"""Bind flow lines to columns by each file's own header, then validate rows.

Tap files do not agree on column order, and some add columns, so one fixed
CSV schema would silently misread them. Instead every header is split once
(a small per-file table), the position of each required column is looked up,
and every data line picks its fields by those positions. The per-file table
joins the lines on ``file_id``; it holds one row per file, so Spark broadcasts
it while it stays under the broadcast threshold and falls back to a shuffle
join beyond that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowtally.functions.csvline import csv_fields, field_at, name_position
from flowtally.functions.ipv4 import IPV4_PATTERN
from flowtally.functions.numbers import strict_long
from flowtally.schema import FLOW_COLUMNS, FLOW_HEADERS

TEXT_COLUMNS = ["src", "dst", "application"]
# Parsed numbers of a row, by the column that holds their text.
NUMBER_VALUES = {"dport": "dport_value", "total_volume": "total_value", "dst_to_src": "d2s_value", "src_to_dst": "s2d_value"}


def flow_header_audit(candidates: DataFrame) -> DataFrame:
    """Check each candidate file's header for the seven required flow columns.

    ``missing`` lists absent required names in their canonical order; ``extra``
    lists header fields that are not required names, in header order. Names
    compare exactly. Files without a header line (zero bytes) are left out.
    """
    required = F.array(*[F.lit(name) for name in FLOW_HEADERS])
    fields = csv_fields(F.col("header"), empty_as_null=False)
    audited = candidates.where(F.col("header").isNotNull()).withColumn("header_fields", fields)
    missing = F.filter(required, lambda name: ~F.array_contains(F.col("header_fields"), name))
    extra = F.filter(F.col("header_fields"), lambda name: ~F.array_contains(required, name))
    return audited.select(
        "file_id",
        "file_name",
        missing.alias("missing"),
        extra.alias("extra"),
        (F.size(missing) == 0).alias("ok"),
        "header_fields",
    )


def header_bindings(audit: DataFrame) -> DataFrame:
    """Per file with a complete header: field count and 1-based column positions."""
    positions = {
        f"pos_{column}": name_position(F.col("header_fields"), header)
        for header, column in zip(FLOW_HEADERS, FLOW_COLUMNS)
    }
    return audit.where("ok").select(
        "file_id",
        F.size("header_fields").alias("header_n"),
        *[expr.alias(name) for name, expr in positions.items()],
    )


def flow_csv_scan(bindings: DataFrame, tap_lines: DataFrame) -> DataFrame:
    """Flow lines as seven string columns, bound by their file's header.

    A field the line does not reach is NULL; values are not trimmed.
    ``n_fields`` is the number of fields in the line; ``header_n`` that of
    its file's header.
    """
    # Split before the join: filters later pushed into the join then refer to
    # the field array instead of repeating the split for every field.
    split = tap_lines.select("file_id", "line_no", csv_fields(F.col("line")).alias("fields"))
    lines = split.join(bindings, "file_id")
    bound = {column: field_at(F.col("fields"), F.col(f"pos_{column}")) for column in FLOW_COLUMNS}
    return lines.select(
        "file_id",
        "line_no",
        *[expr.alias(name) for name, expr in bound.items()],
        F.size("fields").alias("n_fields"),
        "header_n",
    )


def quarantine_reason() -> F.Column:
    """First reason a scanned flow row with parsed numbers is dropped, NULL for a kept row."""
    texts_missing = F.lit(False)
    for column in TEXT_COLUMNS:
        texts_missing = texts_missing | F.col(column).isNull() | (F.length(column) == 0)
    for column in NUMBER_VALUES:
        texts_missing = texts_missing | F.col(column).isNull()
    bad_number = F.lit(False)
    for value in NUMBER_VALUES.values():
        bad_number = bad_number | F.col(value).isNull()
    bad_address = ~F.col("src").rlike(IPV4_PATTERN) | ~F.col("dst").rlike(IPV4_PATTERN)
    return (
        F.when(F.col("n_fields") < F.col("header_n"), F.lit("short"))
        .when(F.col("n_fields") > F.col("header_n"), F.lit("long"))
        .when(texts_missing, F.lit("missing"))
        .when(bad_number, F.lit("bad_number"))
        .when(bad_address, F.lit("bad_address"))
    )


def validate_rows(scan: DataFrame) -> DataFrame:
    """Scanned rows with ``reason`` and, for kept rows, parsed numbers.

    Kept rows get ``dport_value`` and the three volumes as bigints.
    """
    parsed = scan.withColumns({value: strict_long(F.col(text)) for text, value in NUMBER_VALUES.items()})
    checked = parsed.withColumn("reason", quarantine_reason())
    kept = F.col("reason").isNull()
    return checked.withColumns({value: F.when(kept, F.col(value)) for value in NUMBER_VALUES.values()})


def flow_row_quarantine(checked: DataFrame) -> DataFrame:
    """One row per scanned line with its drop reason (NULL when kept)."""
    return checked.select("file_id", "line_no", "reason", "dport_value")
