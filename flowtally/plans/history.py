"""A lasting history of every flow, carried on by each import.

The last quarter, kept as windows and hours, is written anew by every run. Days
beyond it are only added to, so a run never reads or writes the long past, except
that now and then the parts added are summed into one.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtally.functions.timecols import MICROS_PER_DAY
from flowtally.operators.ingest import TapImport
from flowtally.operators.periods import PERIOD_COLUMNS, by_window, coarsened, summed
from flowtally.plans.deployment import FlowDeployment
from flowtally.plans.imports import arrival_runs
from flowtally.schema import DEFAULT_INCOMING
from flowtally.session import fresh_folder
from flowtally.sources.flowstore import LEDGER_SCHEMA, MOST_PARTS, Commit, FlowStore, History

PERIODS = "grain string, period_start timestamp, src string, dst string, application string, dport int, " \
          "total_volume bigint, dst_to_src bigint, src_to_dst bigint, windows bigint"


def _last_midnight(ledger: DataFrame) -> datetime:
    """The UTC midnight at or before the end of the latest window."""
    end = ledger.agg(F.max(F.unix_micros("end_ts"))).first()[0]
    return datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(days=end // MICROS_PER_DAY)


def carry_on_history(store: FlowStore, tap_files: DataFrame, tap_lines: DataFrame, incoming: str = DEFAULT_INCOMING) -> Commit | None:
    """Add the deliveries whose windows are new to the history in ``store``; None, and no change, if there are none.

    Late windows are added to their period. The store must be used by this function alone.
    """
    ledger = store.ledger()
    run = TapImport(tap_files, tap_lines, incoming, prior_ledger=ledger, materialize=True)
    if run.ledger.isEmpty():
        return None
    ledger = ledger.unionByName(run.ledger.select(*LEDGER_SCHEMA.fieldNames()))
    recent, added = store.read_output("recent"), by_window(run.rollup)
    periods = coarsened(added if recent is None else recent.unionByName(added), _last_midnight(ledger))
    days = periods.where("grain = 'day'")
    many = len(store.latest().parts("days")) >= MOST_PARTS if recent is not None else False
    return store.commit({
        "ledger": ledger,
        "recent": periods.where("grain <> 'day'"),
        "days": summed(store.output_history("days").unionByName(days)) if many else History(days),
    })


def flow_history(store: FlowStore) -> DataFrame:
    """The history in ``store``: one row for each period and flow."""
    if store.latest() is None:
        return store.spark.createDataFrame([], PERIODS)
    return store.read_output("recent").unionByName(summed(store.output_history("days"))).select(*PERIOD_COLUMNS)


def tiered_flow_history(spark: SparkSession, folder: str, runs: int = 3, incoming: str = DEFAULT_INCOMING) -> DataFrame:
    """Every flow's traffic by window for a week, by hour for a quarter and by day beyond, imported in ``runs`` runs."""
    d = FlowDeployment(spark, folder, incoming)
    store = FlowStore(spark, fresh_folder(spark, "flow-history"))
    for files in arrival_runs(d.tap_files, runs):
        carry_on_history(store, files, d.tap_lines, incoming)
    return flow_history(store)
