"""What each monthly run changed in the labelled flow report, for consumers that keep a copy of it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtally.operators import lookups
from flowtally.operators.enrich import label_flows
from flowtally.operators.ingest import TapImport
from flowtally.operators.rollup import compared_totals
from flowtally.plans.deployment import FlowDeployment
from flowtally.plans.imports import arrival_month, arrival_months, import_run
from flowtally.schema import DEFAULT_INCOMING, FLOW_KEY, VOLUMES
from flowtally.session import ensure_checkpoint_dir, fresh_folder
from flowtally.sources.flowstore import FlowStore

LABELS = ["src_hostname", "dst_hostname", "app_name"]
SHOWN = [*VOLUMES, *LABELS, "last_seen"]
CHANGES = "run_month string, change string, src string, dst string, application string, dport int, total_volume bigint, " \
          "dst_to_src bigint, src_to_dst bigint, src_hostname string, dst_hostname string, app_name string, last_seen string"


def publish_changes(store: FlowStore, month: str, tap_files: DataFrame, tap_lines: DataFrame,
                    lookup_files: DataFrame, lookup_lines: DataFrame, incoming: str = DEFAULT_INCOMING) -> None:
    """Import the deliveries of ``month`` (``yyyy-MM``) and publish the report rows that are new or changed.

    Totals and changes are committed together, once for each month: a stopped run leaves
    nothing behind, and running a month again does nothing. Months must come in order.
    Only flows with new traffic are labelled, unless lookup files came that can relabel all.
    """
    arrived = lookup_files.where(arrival_month() <= month)
    latest = store.latest()
    relabelled = latest is not None and not arrived.where(arrival_month() > latest.label).isEmpty()

    def loaded(files: DataFrame) -> tuple[DataFrame, DataFrame]:
        return tuple(load(files, lookup_lines).checkpoint() for load in (lookups.load_hosts, lookups.load_dest_map))

    def changes(run: TapImport, store: FlowStore) -> dict[str, DataFrame]:
        flows = compared_totals(store.flow_rows(), run.rollup)
        changed = F.col("moved")
        if relabelled:
            # The names that the last run gave follow from the lookups it had, so what it published is not read again.
            flows = label_flows(flows, *loaded(lookup_files.where(arrival_month() <= latest.label)))
            flows = flows.withColumnsRenamed({name: f"old_{name}" for name in LABELS})
            for name in LABELS:
                changed = changed | ~F.col(name).eqNullSafe(F.col(f"old_{name}"))
        else:
            flows = flows.where(changed)
        report = label_flows(flows, *loaded(arrived)).where(changed)
        change = F.when(F.col("known"), "update").otherwise("insert")
        return {"changes": report.select(F.lit(month).alias("run_month"), change.alias("change"), *FLOW_KEY, *SHOWN)}

    import_run(store, tap_files.where(arrival_month() == month), tap_lines, incoming, batch_id=int(month.replace("-", "")),
               extra_outputs=changes, label=month)


def report_change_feed(spark: SparkSession, folder: str, incoming: str = DEFAULT_INCOMING) -> DataFrame:
    """All changes of the labelled report, published by one run for each month in which any file arrived."""
    ensure_checkpoint_dir(spark)
    d = FlowDeployment(spark, folder, incoming)
    store = FlowStore(spark, fresh_folder(spark, "change-feed"))
    for month in arrival_months(d.tap_files.select("arrived_at").unionByName(d.lookup_files.select("arrived_at"))):
        publish_changes(store, month, d.tap_files, d.tap_lines, d.lookup_files, d.lookup_lines, incoming)
    published = store.output_history("changes")
    return spark.createDataFrame([], CHANGES) if published is None else published
