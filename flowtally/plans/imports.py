"""Import jobs: bring new deliveries into a committed flow state, once each.

``import_run`` is the unit of work shared by batch runs and the streaming
import: it skips window tokens already in the committed ledger, leaves
failed files out (they are reported and retried next time), merges the new
window rollups into the state and commits state, ledger and per-run reports
as one version of a :class:`~flowtally.sources.flowstore.FlowStore`.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtally.functions.timecols import utc_date
from flowtally.operators.ingest import BY_ARRIVAL, BY_NAME, TapImport
from flowtally.operators.rollup import flow_totals, merge_state
from flowtally.plans.deployment import FlowDeployment
from flowtally.schema import DEFAULT_INCOMING, STATE_COLUMNS
from flowtally.session import fresh_folder
from flowtally.sources.flowstore import LEDGER_SCHEMA, MOST_PARTS, Added, Commit, FlowStore, History, RunInterrupted
from flowtally.sources.folder import DeliveryFolders, new_window_files

QUARANTINE_COLUMNS = ["file_id", "line_no", "reason"]


@dataclass
class RunResult:
    run: TapImport
    commit: Commit | None
    failed: DataFrame


def new_state(store: FlowStore, rollup: DataFrame) -> DataFrame | Added:
    """What a run writes: its own totals only, or now and then the whole state in one part again."""
    if 0 < len(store.flow_parts()) < MOST_PARTS:
        return Added(flow_totals(rollup).select(*STATE_COLUMNS))
    return merge_state(store.flows(), rollup)


def import_run(store: FlowStore, tap_files: DataFrame, tap_lines: DataFrame,
               incoming: str = DEFAULT_INCOMING, batch_id: int | None = None,
               interrupt_after: str | None = None,
               extra_outputs=None, prepared: TapImport | None = None,
               order: tuple[str, ...] = BY_ARRIVAL, label: str | None = None, prune_lines: bool = True) -> RunResult:
    """Import the given deliveries into ``store`` as one committed version.

    ``extra_outputs`` is an optional function ``(run, store) -> dict`` of
    further per-run DataFrames to commit alongside (used by the streaming
    reports). Nothing is committed when no delivery counts and none fails that
    was not reported before. ``prepared`` is
    an already built run over the same deliveries, usable when the store is
    still empty (its prior ledger is then empty too). Without ``prune_lines``
    all of ``tap_lines`` is read, for lines that belong to these deliveries anyway.
    """
    if batch_id is not None and store.has_batch(batch_id):
        run = TapImport(tap_files.limit(0), tap_lines, incoming, prior_ledger=store.ledger())
        return RunResult(run, None, run.verdicts.where("fail_reason IS NOT NULL"))
    prior_ledger = store.ledger()
    if prepared is not None and store.latest() is None:
        run = prepared
    else:
        run = TapImport(tap_files, tap_lines, incoming, prior_ledger=prior_ledger, materialize=True, order=order, prune_lines=prune_lines)
    failed = run.new_candidates.where(F.col("fail_reason").isNotNull())
    new_ledger = run.ledger
    failures = failed.select("file_id", "path", "file_name", "file_token", "arrived_at", "fail_reason")
    reports = {"quarantine": History(run.rejected_lines.select(*QUARANTINE_COLUMNS)), "failed": History(failures)}
    if new_ledger.isEmpty():
        known = store.output_history("failed")
        unknown = failures if known is None else failures.join(known.select("file_id", "fail_reason"), ["file_id", "fail_reason"], "left_anti")
        if extra_outputs is None and unknown.isEmpty():
            return RunResult(run, None, failed)
        # Nothing counted, but the per-run reports still belong to this batch.
        outputs = dict(reports)
        if extra_outputs is not None:
            outputs.update({name: History(rows) for name, rows in extra_outputs(run, store).items()})
        commit = store.commit(outputs, batch_id=batch_id, interrupt_after=interrupt_after, label=label)
        return RunResult(run, commit, failed)
    outputs = {
        "flows": new_state(store, run.rollup),
        "ledger": prior_ledger.unionByName(new_ledger.select(*LEDGER_SCHEMA.fieldNames())),
    } | reports
    if extra_outputs is not None:
        outputs.update({name: History(rows) for name, rows in extra_outputs(run, store).items()})
    commit = store.commit(outputs, batch_id=batch_id, interrupt_after=interrupt_after, label=label)
    return RunResult(run, commit, failed)


def run_until_committed(store: FlowStore, tap_files: DataFrame, tap_lines: DataFrame,
                        incoming: str = DEFAULT_INCOMING, interrupt_after: str | None = None) -> RunResult:
    """Run an import; if it is stopped part way, run it again to completion."""
    try:
        return import_run(store, tap_files, tap_lines, incoming, interrupt_after=interrupt_after)
    except RunInterrupted:
        return import_run(store, tap_files, tap_lines, incoming)


def import_folder(store: FlowStore, folder: str) -> RunResult:
    """Import the window files that lie in ``folder`` now and whose windows are not yet counted.

    Subfolders and other names are left alone. Of names that differ only in
    letter case the first by code point counts. A file that fails is reported
    by path and reason in the store's ``failed`` output and tried again by every
    later run, so a file replaced under its own name is picked up; one whose window
    is counted is not read again. Files should be moved into the folder whole.
    """
    files, lines = new_window_files(store.spark, folder, store.ledger())
    return import_run(store, files, lines, folder, order=BY_NAME, prune_lines=False)


# -- reports over a committed state ---------------------------------------------

def import_flows(spark: SparkSession, folder: str | DeliveryFolders, incoming: str = DEFAULT_INCOMING,
                 state_root: str | None = None) -> DataFrame:
    """Import every delivery into a flow state and return the committed totals.

    ``folder`` holds the delivery tables, or names the folders of real files.
    Without ``state_root`` a fresh store under the session's work folder is
    used; with one, a rerun imports only what is new and changes nothing else.
    """
    d = FlowDeployment(spark, folder, incoming)
    store = FlowStore(spark, state_root or fresh_folder(spark, "flow-state"))
    import_run(store, d.tap_files, d.tap_lines, d.incoming, prepared=d.run)
    return store.flows()


def ingest_ledger_committed(spark: SparkSession, folder: str, state_root: str) -> DataFrame:
    """The ledger of a committed store (after :func:`import_flows`)."""
    return FlowStore(spark, state_root).ledger()


def flow_state_upsert(spark: SparkSession, folder: str, cutoff: datetime | None = None,
                      incoming: str = DEFAULT_INCOMING) -> DataFrame:
    """Import deliveries before ``cutoff``, then merge those from ``cutoff`` on.

    The second run adds volumes to known keys and inserts new ones into a new
    version; the first version stays readable until the second commits.
    """
    from flowtally.plans.queries import arrival_midpoint

    d = FlowDeployment(spark, folder, incoming)
    cutoff = cutoff or arrival_midpoint(d.tap_files)
    store = FlowStore(spark, fresh_folder(spark, "flow-state"))
    before = F.col("arrived_at") < F.lit(cutoff)
    import_run(store, d.tap_files.where(before), d.tap_lines, incoming, prepared=d.run_before(cutoff))
    import_run(store, d.tap_files.where(~before), d.tap_lines, incoming)
    return store.flows()


def import_resume_after_stop(spark: SparkSession, folder: str, runs: int = 4,
                             incoming: str = DEFAULT_INCOMING) -> DataFrame:
    """Import in ``runs`` arrival-ordered runs, each first stopped between its
    flow-state and ledger writes and then run again; return the final state.

    The result equals a single clean import: the stopped attempt's folders
    are never committed, so no window is counted twice or lost.
    """
    d = FlowDeployment(spark, folder, incoming)
    bounds = d.tap_files.agg(
        F.min(F.unix_micros("arrived_at")).alias("lo"), F.max(F.unix_micros("arrived_at")).alias("hi")
    ).first()
    store = FlowStore(spark, fresh_folder(spark, "flow-state"))
    arrival = F.unix_micros("arrived_at")
    lo, hi = bounds["lo"], bounds["hi"]
    cuts = [lo + (hi - lo) * i // runs for i in range(1, runs)] + [hi + 1]
    previous = None
    for cut in cuts:
        window = arrival < cut if previous is None else (arrival >= previous) & (arrival < cut)
        run_until_committed(store, d.tap_files.where(window), d.tap_lines, incoming, interrupt_after="flows")
        previous = cut
    return store.flows().select(*STATE_COLUMNS)


def arrival_runs(tap_files: DataFrame, runs: int) -> Iterator[DataFrame]:
    """``tap_files`` dealt into ``runs`` equal stretches of arrival time; nothing if there are no files."""
    arrival = F.unix_micros("arrived_at")
    first, last = tap_files.agg(F.min(arrival), F.max(arrival)).first()
    for i in range(runs if first is not None else 0):
        begin, end = (first + (last + 1 - first) * k // runs for k in (i, i + 1))
        yield tap_files.where((arrival >= begin) & (arrival < end))


def arrival_month() -> Column:
    """UTC month of arrival as ``yyyy-MM``."""
    return F.date_format(utc_date(F.col("arrived_at")), "yyyy-MM")


def arrival_months(files: DataFrame) -> list[str]:
    """The UTC months in which any of ``files`` arrived, in order."""
    return [row[0] for row in files.select(arrival_month().alias("month")).distinct().orderBy("month").collect()]


def incremental_import(spark: SparkSession, folder: str, incoming: str = DEFAULT_INCOMING) -> DataFrame:
    """Import deliveries month by month into one store, then rerun the last month.

    Each run imports only windows the ledger lacks; the rerun finds nothing
    new and commits nothing. The final state equals one import of everything.
    """
    d = FlowDeployment(spark, folder, incoming)
    store = FlowStore(spark, fresh_folder(spark, "flow-state"))
    months = arrival_months(d.tap_files)
    for m in months + months[-1:]:
        import_run(store, d.tap_files.where(arrival_month() == m), d.tap_lines, incoming)
    return store.flows()


def flow_state_retention(spark: SparkSession, folder: str, k: int = 3, incoming: str = DEFAULT_INCOMING) -> DataFrame:
    """Import month by month while only the ``k`` newest versions of the state are kept; describe those that remain."""
    d = FlowDeployment(spark, folder, incoming)
    store = FlowStore(spark, fresh_folder(spark, "flow-state"))
    for m in arrival_months(d.tap_files):
        if import_run(store, d.tap_files.where(arrival_month() == m), d.tap_lines, incoming, label=m).commit:
            store.retain(k)
    found = spark.createDataFrame([], "run_month string, windows bigint, flows bigint, total_volume bigint")
    for version in store.versions():
        found = found.unionByName(store.flows(version).agg(
            F.lit(version.label).alias("run_month"), F.lit(store.ledger(version).count()).cast("bigint").alias("windows"),
            F.count(F.lit(1)).alias("flows"), F.coalesce(F.sum("total_volume"), F.lit(0)).alias("total_volume"),
        ))
    return found
