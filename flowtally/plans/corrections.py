"""Imports in which a corrected file replaces the earlier content of its window.

Besides the running totals the store keeps every window's share of them. A
correction takes the old share back: the totals are summed anew from the shares that
still count, since the last window a flow was seen in cannot be subtracted. A flow's
rows of one run lie together in the shares, so they are summed before they are
shuffled, and no flow has to be looked up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtally.operators.ingest import TapImport
from flowtally.operators.joins import broadcast_if_bounded
from flowtally.operators.rollup import flow_totals
from flowtally.operators.windows import window_file_manifest
from flowtally.plans.deployment import FlowDeployment
from flowtally.plans.imports import arrival_runs, new_state
from flowtally.schema import DEFAULT_INCOMING, STATE_COLUMNS
from flowtally.session import fresh_folder
from flowtally.sources.flowstore import Commit, FlowStore, History

# What the ledger of such a store records for each window: the delivery that counts and the one it replaced.
LEDGER = "file_token string, basename string, start_ts timestamp, end_ts timestamp, file_id bigint, ingested_at timestamp, " \
         "arrived_at timestamp, replaced_file_id bigint"


def _ledger(store: FlowStore) -> DataFrame:
    commit = store.latest()
    if commit is None:
        return store.spark.createDataFrame([], LEDGER)
    return store.spark.read.schema(LEDGER).parquet(commit.outputs["ledger"])


def import_corrections(store: FlowStore, tap_files: DataFrame, tap_lines: DataFrame, incoming: str = DEFAULT_INCOMING) -> Commit | None:
    """Import deliveries into ``store``; of a window's clean deliveries the latest counts, whichever run brings it.

    Totals, ledger and shares change in one commit; without a delivery that counts nothing is committed.
    A delivery that fails replaces nothing. The store must be used by this function alone.
    """
    ledger = _ledger(store)
    counts = ledger.select("file_token", F.struct("arrived_at", "file_id").alias("_counts"))
    later = F.col("_counts").isNull() | (F.struct("arrived_at", "file_id") > F.col("_counts"))
    fresh = window_file_manifest(tap_files, incoming).where("valid").join(counts, "file_token", "left").where(later).select(tap_files.columns)
    run = TapImport(fresh, tap_lines, incoming, materialize=True, latest=True)
    if run.counted.isEmpty():
        return None
    replaced = ledger.select("file_token", F.col("file_id").alias("replaced_file_id"))
    added = run.ledger.join(run.counted.select("file_id", "arrived_at"), "file_id").join(replaced, "file_token", "left")
    taken_back = added.where(F.col("replaced_file_id").isNotNull()).select(F.col("replaced_file_id").alias("file_id"))
    return store.commit({
        "flows": new_state(store, run.rollup) if taken_back.isEmpty() else _restated(store, ledger, run.shares, taken_back),
        "shares": History(run.shares),
        "ledger": ledger.join(added.select("file_token"), "file_token", "left_anti").unionByName(added),
    })


def _restated(store: FlowStore, ledger: DataFrame, shares: DataFrame, taken_back: DataFrame) -> DataFrame:
    """The whole state with the shares of replaced deliveries taken back and new ones added."""
    still = ledger.select("file_id").join(taken_back, "file_id", "left_anti")
    earlier = store.output_history("shares").join(broadcast_if_bounded(still, ledger.count()), "file_id", "left_semi")
    return flow_totals(earlier.unionByName(shares)).select(*STATE_COLUMNS)


def corrected_windows(spark: SparkSession, folder: str, runs: int = 3, incoming: str = DEFAULT_INCOMING) -> DataFrame:
    """The flow totals after importing all deliveries in ``runs`` runs by arrival, with corrections restated."""
    d = FlowDeployment(spark, folder, incoming)
    store = FlowStore(spark, fresh_folder(spark, "corrected-state"))
    for files in arrival_runs(d.tap_files, runs):
        import_corrections(store, files, d.tap_lines, incoming)
    return store.flows()
