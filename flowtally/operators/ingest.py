"""One import run over a set of tap file deliveries, as lazy DataFrames.

The run lists candidate files, audits their headers, binds and validates every
line, decides per file whether it fails, picks the delivery that counts for
each window token, and sums the kept rows per window and flow key.

Plan shape: the lines are scanned once and shuffled once. Each line is reduced
to ``(file_id, reason, flow key)`` with partial sums (dropped lines keep only
their reason, so they collapse to one group per file and reason). Per-file
checks (long rows, port overflow, line counts) and the window rollup both read
that one aggregate, so Spark reuses its exchange. Everything per file (the
manifest, header bindings, verdicts, the ledger) is one row per delivery and is
joined to line-sized data as the small side.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowtally.functions.numbers import in_int_range
from flowtally.operators.joins import broadcast_if_bounded
from flowtally.operators.parse import (
    flow_csv_scan,
    flow_header_audit,
    flow_row_quarantine,
    header_bindings,
    validate_rows,
)
from flowtally.operators.rollup import flow_totals, no_overflow
from flowtally.operators.windows import in_folder, looks_like_tap_export, window_file_manifest
from flowtally.schema import DEFAULT_INCOMING, FLOW_KEY, VOLUMES
from flowtally.session import ensure_checkpoint_dir, stored

LEDGER_COLUMNS = ["file_token", "basename", "start_ts", "end_ts", "file_id", "ingested_at"]
ROLLUP_COLUMNS = ["file_token", "start_ts", "end_ts", *FLOW_KEY, *VOLUMES, "rows"]

# Which of several clean deliveries of a window counts: the first in one of these orders.
BY_ARRIVAL = ("arrived_at", "file_id")
BY_NAME = ("file_name", "file_id")

# Most deliveries whose ids a run pushes into its line scan.
MAX_PRUNED_FILES = 100_000

# Text whose rows one task sums, and the most such shares.
SHARE_BYTES = 16_000_000
MOST_SHARES = 20_000

# Why a file fails, in the order the checks apply.
FAIL_EMPTY = "empty"
FAIL_MISSING_COLUMNS = "missing_columns"
FAIL_LONG_ROW = "long_row"
FAIL_PORT_OVERFLOW = "port_overflow"


class TapImport:
    """Lazy DataFrames for importing ``tap_files`` deliveries.

    ``prior_ledger`` holds windows already imported by earlier runs (columns
    ``file_token`` and ``file_id`` at least); their tokens are skipped.
    """

    def __init__(self, tap_files: DataFrame, tap_lines: DataFrame,
                 folder: str = DEFAULT_INCOMING, prior_ledger: DataFrame | None = None,
                 materialize: bool = False, prune_lines: bool = True, order: tuple[str, ...] = BY_ARRIVAL,
                 latest: bool = False):
        self.tap_files = tap_files
        self.tap_lines = tap_lines
        self.folder = folder
        self.prior_ledger = prior_ledger
        # Store the per-file aggregate on first use, so the ledger, the rollups
        # and every report built on them read the columns they need of it
        # instead of parsing the lines again.
        self.materialize = materialize
        # A run over a subset of the deliveries pushes their ids into the line
        # scan; a run known to cover every delivery skips that step.
        self.prune_lines = prune_lines
        self.order = order
        self.latest = latest

    # -- files --------------------------------------------------------------

    @cached_property
    def delivery_count(self) -> int:
        """Row bound of every per-file table of this run (one row per delivery)."""
        return self._delivered[0]

    @cached_property
    def _delivered(self) -> tuple[int, int]:
        """Number of deliveries of this run, and the bytes of their files."""
        return tuple(self.tap_files.agg(F.count(F.lit(1)), F.coalesce(F.sum("byte_size"), F.lit(0))).first())

    @property
    def line_shares(self) -> int:
        """Into how many shares the lines are dealt: more for more text, so that each fits in a task's memory."""
        return min(max(1, -(-self._delivered[1] // SHARE_BYTES)), MOST_SHARES)

    def per_file(self, df: DataFrame) -> DataFrame:
        """Hint a broadcast of a per-file table when the delivery count allows."""
        return broadcast_if_bounded(df, self.delivery_count)

    @cached_property
    def manifest(self) -> DataFrame:
        return window_file_manifest(self.tap_files, self.folder)

    @cached_property
    def candidates(self) -> DataFrame:
        return self.manifest.where("valid")

    @cached_property
    def audit(self) -> DataFrame:
        return flow_header_audit(self.candidates)

    @cached_property
    def bindings(self) -> DataFrame:
        return header_bindings(self.audit)

    # -- lines --------------------------------------------------------------

    @cached_property
    def delivery_lines(self) -> DataFrame:
        """Lines of every delivery of this run (bound or not), pruned by id when bounded."""
        if not self.prune_lines or self.delivery_count > MAX_PRUNED_FILES:
            return self.tap_lines.join(self.tap_files.select("file_id"), "file_id", "left_semi")
        ids = sorted(r[0] for r in self.tap_files.select("file_id").collect())
        return self.tap_lines.where(F.col("file_id").isin(ids))

    @cached_property
    def scan(self) -> DataFrame:
        return flow_csv_scan(self.per_file(self.bindings), self.run_lines)

    @cached_property
    def run_lines(self) -> DataFrame:
        """Lines of this run's files only.

        An incremental run or a micro-batch imports a few files out of a large
        line table. With a bounded number of deliveries their ids go into the
        scan as an ``IN`` filter, which Parquet uses to skip row groups of
        other files; a run over very many files scans everything and lets the
        join select its lines.
        """
        if not self.prune_lines or self.delivery_count > MAX_PRUNED_FILES:
            return self.tap_lines
        ids = sorted(r[0] for r in self.bindings.select("file_id").collect())
        return self.tap_lines.where(F.col("file_id").isin(ids))

    @cached_property
    def checked(self) -> DataFrame:
        return validate_rows(self.scan)

    @cached_property
    def quarantine(self) -> DataFrame:
        return flow_row_quarantine(self.checked)

    @cached_property
    def file_groups(self) -> DataFrame:
        """Partial sums per (file, reason, flow key) for kept lines; one group per dropped line.

        Dropped lines keep only their line number, so the same aggregate also
        yields the quarantine table without a second pass over the lines.
        Few lines of a file share a flow, so they are dealt out before they are
        summed, in shares of bounded size. A flow's rows of all files lie together.
        """
        kept = F.col("reason").isNull()

        def kept_only(column):
            return F.when(kept, column)

        grouped = self.checked.select(
            "file_id",
            "reason",
            F.when(~kept, F.col("line_no")).alias("line_no"),
            kept_only(F.col("src")).alias("src"),
            kept_only(F.col("dst")).alias("dst"),
            kept_only(F.col("application")).alias("application"),
            F.col("dport_value").alias("dport"),
            F.col("total_value").alias("total_volume"),
            F.col("d2s_value").alias("dst_to_src"),
            F.col("s2d_value").alias("src_to_dst"),
        ).repartition(self.line_shares, "line_no", *FLOW_KEY).groupBy("file_id", "reason", "line_no", *FLOW_KEY).agg(
            F.count(F.lit(1)).alias("rows"),
            *[F.try_sum(v).alias(v) for v in VOLUMES],
        )
        return stored(grouped, "file-groups") if self.materialize else grouped

    @cached_property
    def rejected_lines(self) -> DataFrame:
        """``file_id, line_no, reason`` of every dropped line of the scanned files."""
        return self.file_groups.where(F.col("reason").isNotNull()).select("file_id", "line_no", "reason")

    @cached_property
    def file_checks(self) -> DataFrame:
        """Per scanned file: line counts, rollup size, long rows and port overflow."""
        kept = F.col("reason").isNull()
        return self.file_groups.groupBy("file_id").agg(
            F.sum("rows").alias("scanned_lines"),
            F.coalesce(F.sum(F.when(kept, F.col("rows"))), F.lit(0)).cast("bigint").alias("kept_lines"),
            F.coalesce(F.sum(F.when(~kept, F.col("rows"))), F.lit(0)).cast("bigint").alias("dropped_lines"),
            F.count(F.when(kept, F.lit(1))).alias("rollup_rows"),
            F.max(F.col("reason") == "long").alias("has_long_row"),
            F.max(kept & ~in_int_range(F.col("dport"))).alias("has_port_overflow"),
        )

    # -- verdicts and ledger -------------------------------------------------

    @cached_property
    def verdicts(self) -> DataFrame:
        """Each candidate with its failure reason (NULL if it imports cleanly)."""
        audit = self.audit.select("file_id", "ok")
        checks = self.file_checks.select("file_id", "has_long_row", "has_port_overflow")
        joined = self.candidates.join(self.per_file(audit), "file_id", "left").join(
            self.per_file(checks), "file_id", "left"
        )
        fail = (
            F.when((F.col("byte_size") == 0) | F.col("header").isNull(), F.lit(FAIL_EMPTY))
            .when(~F.col("ok"), F.lit(FAIL_MISSING_COLUMNS))
            .when(F.coalesce(F.col("has_long_row"), F.lit(False)), F.lit(FAIL_LONG_ROW))
            .when(F.coalesce(F.col("has_port_overflow"), F.lit(False)), F.lit(FAIL_PORT_OVERFLOW))
        )
        return joined.select(
            "file_id", "path", "file_name", "file_token", "start_ts", "end_ts", "arrived_at",
            fail.alias("fail_reason"),
        )

    @cached_property
    def new_candidates(self) -> DataFrame:
        """Candidates whose token is not in the prior ledger."""
        if self.prior_ledger is None:
            return self.verdicts
        known = self.prior_ledger.select("file_token")
        return self.verdicts.join(known, "file_token", "left_anti")

    @cached_property
    def counted(self) -> DataFrame:
        """Per token, the first (or latest) non-failing new delivery in the run's order."""
        clean = self.new_candidates.where(F.col("fail_reason").isNull())
        first = clean.groupBy("file_token").agg(
            (F.max if self.latest else F.min)(F.struct(*self.order)).getField("file_id").alias("file_id")
        )
        counted = clean.join(first, ["file_token", "file_id"])
        if self.materialize:
            # One row per counted delivery; stored once so the ledger, the
            # rollups and the emptiness check do not re-derive the verdicts.
            ensure_checkpoint_dir(counted.sparkSession)
            return counted.checkpoint()
        return counted

    @cached_property
    def ledger(self) -> DataFrame:
        """Ledger rows this run adds: one per counted delivery."""
        return self.counted.select(
            "file_token",
            F.col("file_name").alias("basename"),
            "start_ts",
            "end_ts",
            "file_id",
            F.current_timestamp().alias("ingested_at"),
        )

    # -- rollups and totals ---------------------------------------------------

    @cached_property
    def shares(self) -> DataFrame:
        """Per counted delivery, with its id, and flow key: summed volumes and kept line count."""
        windows = self.counted.select("file_id", "file_token", "start_ts", "end_ts")
        kept = self.file_groups.where(F.col("reason").isNull())
        return kept.join(self.per_file(windows), "file_id").select(
            "file_id",
            "file_token",
            "start_ts",
            "end_ts",
            "src",
            "dst",
            "application",
            F.col("dport").try_cast("int").alias("dport"),
            *[no_overflow(F.col(v)).alias(v) for v in VOLUMES],
            "rows",
        )

    @cached_property
    def rollup(self) -> DataFrame:
        """The shares by window, without the ids of the deliveries."""
        return self.shares.select(*ROLLUP_COLUMNS)

    @cached_property
    def totals(self) -> DataFrame:
        """Running totals per flow key over this run's counted deliveries."""
        return flow_totals(self.rollup)


def file_status(imp: TapImport, tap_files: DataFrame, tap_lines: DataFrame) -> DataFrame:
    """Status and failure reason of every delivery, with its line counts.

    Status is the first that applies: ``outside_folder``, ``bad_name``,
    ``duplicate_token`` (an earlier delivery of its token counts), ``failed``,
    ``counted``.
    """
    verdicts = imp.verdicts.select("file_id", "file_token", "arrived_at", "fail_reason")
    counted = imp.counted.select("file_token", F.col("arrived_at").alias("counted_at"),
                                 F.col("file_id").alias("counted_id"))
    if imp.prior_ledger is not None:
        prior = imp.prior_ledger.select(
            "file_token", F.lit(None).cast("timestamp").alias("counted_at"),
            F.col("file_id").alias("counted_id"),
        )
        counted = counted.unionByName(prior)
    earlier_counted = (
        (F.col("counted_id").isNotNull())
        & (
            F.col("counted_at").isNull()
            | (F.col("counted_at") < F.col("arrived_at"))
            | ((F.col("counted_at") == F.col("arrived_at")) & (F.col("counted_id") < F.col("file_id")))
        )
    )
    judged = verdicts.join(counted, "file_token", "left").groupBy("file_id").agg(
        F.first("fail_reason").alias("fail_reason"),
        F.max(earlier_counted).alias("duplicate"),
        F.lit(True).alias("candidate"),
    )
    line_counts = tap_lines.groupBy("file_id").agg(F.count(F.lit(1)).alias("lines"))
    checks = imp.file_checks.select("file_id", "kept_lines")
    files = tap_files.select(
        "file_id", "file_name", "path",
        (in_folder(F.col("path"), imp.folder)).alias("inside"),
        looks_like_tap_export(F.col("file_name")).alias("tap_like"),
    )
    status = (
        F.when(~F.col("inside"), F.lit("outside_folder"))
        .when(F.col("candidate").isNull(), F.lit("bad_name"))
        .when(F.col("duplicate"), F.lit("duplicate_token"))
        .when(F.col("fail_reason").isNotNull(), F.lit("failed"))
        .otherwise(F.lit("counted"))
    )
    return (
        files.join(judged, "file_id", "left")
        .join(line_counts, "file_id", "left")
        .join(checks, "file_id", "left")
        .select(
            "file_id",
            "file_name",
            status.alias("status"),
            F.when(status == "failed", F.col("fail_reason")).alias("reason"),
            F.coalesce(F.col("lines"), F.lit(0)).cast("bigint").alias("lines"),
            F.coalesce(F.col("kept_lines"), F.lit(0)).cast("bigint").alias("kept_lines"),
        )
    )
