"""Export and lookup-refresh jobs that write to the session's work folder.

Each writes to a fresh folder (never over data being read) and returns what
it wrote, read back, so the written result can be checked like any report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowtally.operators import lookups
from flowtally.operators.pseudonyms import pseudonymous_flows
from flowtally.plans import queries
from flowtally.plans.deployment import FlowDeployment
from flowtally.schema import FLOW_KEY, REPORT_COLUMNS
from flowtally.session import fresh_folder, stored
from flowtally.sources.export import export_report, read_report_text, write_report_text
from flowtally.sources.flowstore import FlowStore


def export_csv(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Write the ordered report as CSV (header, commas, NULL as empty) and read it back."""
    path = path or fresh_folder(spark, "exports")
    export_report(queries.enriched_flows(spark, folder), path, "csv")
    schema = T.StructType([T.StructField(c, T.StringType()) for c in REPORT_COLUMNS])
    return spark.read.schema(schema).options(header=True, escape='"').csv(path)


def export_parquet(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Write the ordered report as Parquet and read it back."""
    path = path or fresh_folder(spark, "exports")
    export_report(queries.enriched_flows(spark, folder), path, "parquet")
    return spark.read.parquet(path)


def export_report_text(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Write the labelled report as one CSV text and read its numbered lines back."""
    path = path or fresh_folder(spark, "exports")
    write_report_text(FlowDeployment(spark, folder).report, path)
    return read_report_text(spark, path)


def shared_flow_extract(spark: SparkSession, folder: str, k: str = "share-1", path: str | None = None) -> DataFrame:
    """Write the flow totals under pseudonymous addresses as Parquet and read them back.

    ``k`` is the secret behind the pseudonyms; neither it nor a true address gets into the files.
    """
    path = path or fresh_folder(spark, "shared-extract")
    hidden = pseudonymous_flows(FlowDeployment(spark, folder).flows, k)
    # Sorted, as the order that the true addresses leave would give hints on them. A sort
    # reads its rows twice, so the pseudonyms are stored first.
    stored(hidden, "pseudonyms").orderBy(*FLOW_KEY).write.parquet(path)
    return spark.read.parquet(path)


def lookup_refresh(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """Replay every lookup delivery in arrival order into a lookup store; return its hosts.

    A delivery that loads replaces its whole table in a new committed
    version (rows missing from it disappear); one that does not load leaves
    the previous version in place. The result is the hosts table in force
    after the last delivery.
    """
    d = FlowDeployment(spark, folder)
    store = FlowStore(spark, store_root or fresh_folder(spark, "lookup-state"))
    status = lookups.lookup_status(d.lookup_files, d.lookup_lines)
    # One row per lookup delivery: a handful, replayed in order on the driver.
    order = status.select("file_id", "kind", "loads").orderBy("arrived_at", "file_id").collect()
    hosts = lookups.loaded_hosts(d.lookup_files, d.lookup_lines)
    maps = lookups.dest_map_rows(d.lookup_files, d.lookup_lines)
    for row in order:
        if not row["loads"]:
            continue
        previous = store.latest()
        outputs = dict(previous.outputs) if previous else {}
        if row["kind"] == lookups.HOSTS:
            outputs["hosts"] = hosts.where(F.col("version") == row["file_id"]).select(*lookups.HOSTS_COLUMNS)
        else:
            outputs["dest_map"] = maps.where(F.col("file_id") == row["file_id"]).select(*lookups.DEST_MAP_COLUMNS)
        store.commit(outputs)
    found = store.read_output("hosts")
    if found is None:
        return spark.createDataFrame([], "address string, hostname string, start_int bigint, end_int bigint, "
                                         "prefix_len int")
    return found
