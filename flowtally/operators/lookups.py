"""Load the hosts list and the destination map from their raw deliveries.

Lookup files arrive in versions. Header names are matched after lower-casing
and trimming; each line is CSV bound by those names. A delivery that cannot
load (a required header is absent, or the destination map repeats a key)
leaves the previous version current, so a bad file never empties a table.

Every function works over all deliveries of a kind at once and keeps the
delivery's ``file_id`` as the version, so the current table, the previous one,
or the one in force at some time are all filters of the same DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowtally.functions.csvline import csv_fields, field_at
from flowtally.functions.ipv4 import (
    block_size,
    ipv4_to_long,
    mask_prefix_length,
)
from flowtally.functions.numbers import in_int_range, strict_long
from flowtally.schema import (
    DEST_ADDRESS,
    DEST_APP,
    DEST_PORT,
    DEST_PORT_MISSPELT,
    HOSTS_ADDRESS,
    HOSTS_HOSTNAME,
)

HOSTS = "hosts"
DEST_MAP = "dest_map"

HOSTS_COLUMNS = ["address", "hostname", "start_int", "end_int", "prefix_len"]
DEST_MAP_COLUMNS = ["dest_address", "dest_port", "app_name"]


def unicode_trim(text: Column) -> Column:
    """Strip Unicode white space at both ends (``trim`` removes spaces only)."""
    return F.regexp_replace(text, r"(?U)\A\s+|\s+\z", "")


def _normalized_header(header: Column) -> Column:
    return F.transform(csv_fields(header, empty_as_null=False), lambda name: F.lower(unicode_trim(name)))


def _position(names: Column, name: str) -> Column:
    return F.array_position(names, F.lit(name)).cast("int")


def lookup_versions(lookup_files: DataFrame, kind: str) -> DataFrame:
    """Deliveries of one kind with the column positions their headers give."""
    names = _normalized_header(F.col("header"))
    files = lookup_files.where(F.col("kind") == kind).withColumn("names", names)
    if kind == HOSTS:
        positions = {
            "pos_address": _position(F.col("names"), HOSTS_ADDRESS),
            "pos_hostname": _position(F.col("names"), HOSTS_HOSTNAME),
        }
    else:
        port = _position(F.col("names"), DEST_PORT)
        positions = {
            "pos_address": _position(F.col("names"), DEST_ADDRESS),
            "pos_port": F.when(port > 0, port).otherwise(_position(F.col("names"), DEST_PORT_MISSPELT)),
            "pos_app": _position(F.col("names"), DEST_APP),
        }
    has_headers = F.lit(True)
    for expr in positions.values():
        has_headers = has_headers & (F.coalesce(expr, F.lit(0)) > 0)
    return files.withColumns(positions).withColumn("has_headers", has_headers).drop("names")


def _bound_lines(versions: DataFrame, lookup_lines: DataFrame, positions: dict[str, str]) -> DataFrame:
    loadable = versions.where("has_headers").select("file_id", *positions.values())
    lines = lookup_lines.join(loadable, "file_id").withColumn("fields", csv_fields(F.col("line")))
    return lines.select(
        "file_id",
        "line_no",
        *[field_at(F.col("fields"), F.col(pos)).alias(name) for name, pos in positions.items()],
    )


# -- hosts -------------------------------------------------------------------

def with_host_block(df: DataFrame, address_col: str = "address") -> DataFrame:
    """Add ``start_int``, ``end_int`` and ``prefix_len`` for a trimmed host address.

    A bare IPv4 address is a /32. ``a.b.c.d/x`` takes ``x`` as a prefix length
    0-32, else as a contiguous dotted netmask, else as a contiguous host mask.
    Host bits are cleared. All three are NULL when the text does not parse.
    Each step is its own projection so no sub-expression is repeated.
    """
    parts = df.withColumn("_parts", F.split(F.col(address_col), "/", -1))
    parts = parts.withColumns(
        {
            "_n_parts": F.size("_parts"),
            "_addr": ipv4_to_long(F.get(F.col("_parts"), 0)),
            "_mask": F.get(F.col("_parts"), 1),
        }
    )
    as_length = F.when(F.col("_mask").rlike(r"\A[0-9]+\z"), F.col("_mask").try_cast("bigint"))
    as_mask = mask_prefix_length(ipv4_to_long(F.col("_mask")))
    block_prefix = F.coalesce(F.when(as_length <= 32, as_length), as_mask.cast("bigint"))
    prefix = F.when(F.col("_n_parts") == 1, F.lit(32)).when(F.col("_n_parts") == 2, block_prefix)
    with_prefix = parts.withColumn(
        "prefix_len", F.when(F.col("_addr").isNotNull(), prefix).cast("int")
    ).withColumn("_size", block_size(F.col("prefix_len")))
    with_start = with_prefix.withColumn(
        "start_int", F.col("_addr") - F.pmod(F.col("_addr"), F.col("_size"))
    )
    return with_start.withColumn("end_int", F.col("start_int") + F.col("_size") - 1).drop(
        "_parts", "_n_parts", "_addr", "_mask", "_size"
    )


def host_rows(lookup_files: DataFrame, lookup_lines: DataFrame) -> DataFrame:
    """Every line of every loadable hosts delivery, parsed, with a reject reason.

    ``reason`` is ``missing`` (address or hostname NULL or blank after
    trimming), ``bad_address`` (does not parse), or NULL for a loaded row.
    """
    versions = lookup_versions(lookup_files, HOSTS)
    bound = _bound_lines(versions, lookup_lines, {"raw_address": "pos_address", "raw_hostname": "pos_hostname"})
    trimmed = bound.withColumns(
        {"address": unicode_trim(F.col("raw_address")), "hostname": unicode_trim(F.col("raw_hostname"))}
    )
    parsed = with_host_block(trimmed)
    missing = (
        F.col("raw_address").isNull()
        | F.col("raw_hostname").isNull()
        | (F.length("address") == 0)
        | (F.length("hostname") == 0)
    )
    reason = F.when(missing, F.lit("missing")).when(F.col("prefix_len").isNull(), F.lit("bad_address"))
    return parsed.select(
        "file_id", "line_no", "raw_address", "raw_hostname", "address", "hostname",
        "start_int", "end_int", "prefix_len", reason.alias("reason"),
    )


def hosts_version_status(lookup_files: DataFrame, lookup_lines: DataFrame) -> DataFrame:
    """Per hosts delivery: whether it loads, why not, and rows it gives."""
    versions = lookup_versions(lookup_files, HOSTS)
    counts = host_rows(lookup_files, lookup_lines).where(F.col("reason").isNull()).groupBy("file_id").agg(
        F.count(F.lit(1)).alias("rows_loaded")
    )
    return versions.join(counts, "file_id", "left").select(
        "file_id",
        "kind",
        "arrived_at",
        F.col("has_headers").alias("loads"),
        F.when(~F.col("has_headers"), F.lit("missing_header")).alias("reason"),
        F.when(F.col("has_headers"), F.coalesce(F.col("rows_loaded"), F.lit(0))).cast("bigint").alias("rows_loaded"),
    )


# -- destination map -----------------------------------------------------------

def dest_map_rows(lookup_files: DataFrame, lookup_lines: DataFrame) -> DataFrame:
    """Kept rows of every destination-map delivery with complete headers.

    The port is an optional sign and ASCII digits; rows with a NULL address,
    port or name are dropped. Addresses and names are not trimmed.
    """
    versions = lookup_versions(lookup_files, DEST_MAP)
    bound = _bound_lines(
        versions, lookup_lines, {"dest_address": "pos_address", "raw_port": "pos_port", "app_name": "pos_app"}
    )
    port = strict_long(F.col("raw_port"))
    port = F.when(in_int_range(port), port).cast("int")
    return bound.select("file_id", "line_no", "dest_address", port.alias("dest_port"), "app_name").where(
        F.col("dest_address").isNotNull() & F.col("dest_port").isNotNull() & F.col("app_name").isNotNull()
    )


def dest_map_version_status(lookup_files: DataFrame, lookup_lines: DataFrame) -> DataFrame:
    """Per destination-map delivery: whether it loads, why not, and rows it gives."""
    versions = lookup_versions(lookup_files, DEST_MAP)
    rows = dest_map_rows(lookup_files, lookup_lines)
    per_key = rows.groupBy("file_id", "dest_address", "dest_port").agg(F.count(F.lit(1)).alias("n"))
    stats = per_key.groupBy("file_id").agg(
        F.sum("n").alias("rows_loaded"), F.max(F.col("n") > 1).alias("repeated")
    )
    joined = versions.join(stats, "file_id", "left")
    repeated = F.coalesce(F.col("repeated"), F.lit(False))
    loads = F.col("has_headers") & ~repeated
    return joined.select(
        "file_id",
        "kind",
        "arrived_at",
        loads.alias("loads"),
        F.when(~F.col("has_headers"), F.lit("missing_header"))
        .when(repeated, F.lit("repeated_key"))
        .alias("reason"),
        F.when(loads, F.coalesce(F.col("rows_loaded"), F.lit(0))).cast("bigint").alias("rows_loaded"),
    )


# -- versions -------------------------------------------------------------------

def lookup_status(lookup_files: DataFrame, lookup_lines: DataFrame) -> DataFrame:
    """Every lookup delivery: loads, reason, rows loaded, and which is current.

    Loadable deliveries of a kind are ranked by arrival, then file id; the
    last is current and ``previous_id`` names the loadable one before each.
    """
    status = hosts_version_status(lookup_files, lookup_lines).unionByName(
        dest_map_version_status(lookup_files, lookup_lines)
    )
    order = Window.partitionBy("kind", "loads").orderBy(F.col("arrived_at"), F.col("file_id"))
    ranked = status.withColumns(
        {
            "load_rank": F.when(F.col("loads"), F.row_number().over(order)),
            "loads_of_kind": F.when(F.col("loads"), F.count(F.lit(1)).over(Window.partitionBy("kind", "loads"))),
            "previous_id": F.when(F.col("loads"), F.lag("file_id").over(order)),
        }
    )
    return ranked.withColumn(
        "current", F.coalesce(F.col("loads") & (F.col("load_rank") == F.col("loads_of_kind")), F.lit(False))
    )


def lookup_load_audit(lookup_files: DataFrame, lookup_lines: DataFrame) -> DataFrame:
    return lookup_status(lookup_files, lookup_lines).select(
        "file_id", "kind", "arrived_at", "loads", "reason", "rows_loaded", "current"
    )


def loadable_hosts(lookup_files: DataFrame) -> DataFrame:
    """``version`` and arrival of every hosts delivery that loads, whether or not it has rows."""
    return lookup_versions(lookup_files, HOSTS).where("has_headers").select(
        F.col("file_id").alias("version"), F.col("arrived_at").alias("version_arrived_at")
    )


def loaded_hosts(lookup_files: DataFrame, lookup_lines: DataFrame) -> DataFrame:
    """All loadable hosts versions' kept rows, tagged with ``version`` and its arrival."""
    versions = loadable_hosts(lookup_files)
    rows = host_rows(lookup_files, lookup_lines).where(F.col("reason").isNull())
    return rows.join(versions, rows.file_id == versions.version).select(
        "version", "version_arrived_at", "line_no", *HOSTS_COLUMNS
    )


def _loadable(lookup_files: DataFrame, lookup_lines: DataFrame, kind: str) -> DataFrame:
    """Deliveries of a kind that load: hosts need only their headers; the
    destination map also needs no repeated key."""
    if kind == HOSTS:
        return lookup_versions(lookup_files, HOSTS).where("has_headers").select("file_id", "arrived_at")
    return dest_map_version_status(lookup_files, lookup_lines).where("loads").select("file_id", "arrived_at")


def _current_id(lookup_files: DataFrame, lookup_lines: DataFrame, kind: str, which: str = "current") -> DataFrame:
    """The loadable delivery of a kind that is current, or the one loaded before it.

    Lookup deliveries are a handful of rows, so one ordered window over them
    is cheap.
    """
    order = Window.orderBy(F.col("arrived_at").desc(), F.col("file_id").desc())
    ranked = _loadable(lookup_files, lookup_lines, kind).withColumn("_rank", F.row_number().over(order))
    wanted = 1 if which == "current" else 2
    return ranked.where(F.col("_rank") == wanted).select(F.col("file_id").alias("version"))


def load_status_current(lookup_files: DataFrame, lookup_lines: DataFrame, kind: str) -> DataFrame:
    """``file_id`` of the current delivery of ``kind`` (one row, or none)."""
    return _current_id(lookup_files, lookup_lines, kind).withColumnRenamed("version", "file_id")


def load_hosts(lookup_files: DataFrame, lookup_lines: DataFrame, which: str = "current") -> DataFrame:
    """The expanded hosts table of the current (or ``previous``) loadable version."""
    chosen = _current_id(lookup_files, lookup_lines, HOSTS, which)
    return loaded_hosts(lookup_files, lookup_lines).join(chosen, "version").select(*HOSTS_COLUMNS)


def host_row_rejects(lookup_files: DataFrame, lookup_lines: DataFrame) -> DataFrame:
    """Lines of the current hosts file that the load skips, with the reason."""
    chosen = _current_id(lookup_files, lookup_lines, HOSTS).withColumnRenamed("version", "file_id")
    rows = host_rows(lookup_files, lookup_lines).join(chosen, "file_id")
    return rows.where(F.col("reason").isNotNull()).select(
        "file_id",
        "line_no",
        F.col("raw_address").alias("address"),
        F.col("raw_hostname").alias("hostname"),
        "reason",
    )


def load_dest_map(lookup_files: DataFrame, lookup_lines: DataFrame) -> DataFrame:
    """The destination map of the last delivery that loads."""
    chosen = _current_id(lookup_files, lookup_lines, DEST_MAP).withColumnRenamed("version", "file_id")
    return dest_map_rows(lookup_files, lookup_lines).join(chosen, "file_id").select(*DEST_MAP_COLUMNS)


def host_block_conflicts(hosts: DataFrame) -> DataFrame:
    """Blocks given more than one distinct hostname, and the name that wins."""
    per_block = hosts.groupBy("start_int", "prefix_len").agg(
        F.array_sort(F.collect_set("hostname")).alias("hostnames"),
        F.count(F.lit(1)).alias("rows"),
    )
    return per_block.where(F.size("hostnames") >= 2).select(
        "start_int",
        "prefix_len",
        "hostnames",
        F.get(F.col("hostnames"), 0).alias("winner"),
        "rows",
    )
