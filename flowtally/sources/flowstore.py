"""A versioned, restartable store for the flow state and its ledger.

Parquet tables have no ``MERGE`` and no transactions, so the store gets its
atomicity from a commit log:

* every run writes its outputs (flow state, ledger, and any per-run outputs
  such as window rollups or alerts) to fresh folders named for the run;
* only then does it append one commit record naming those folders;
* readers take the highest committed version and ignore everything else.

A run stopped at any point leaves folders no commit names; the next run
writes new ones, so nothing being read is ever overwritten and a window is
never counted twice. The commit record is itself written by Spark into the
log folder, which makes it visible only once its job commits. One writer at a
time is assumed (a scheduler runs imports serially).

Totals and reports grow by parts: a run writes its own rows only, and the record
lists the parts that belong together. Now and then a run writes them as one part
again, so their number stays bounded, and :meth:`FlowStore.retain` removes what no
recent version needs.
"""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowtally.operators.rollup import check_overflow, combined_totals
from flowtally.schema import STATE_COLUMNS, VOLUMES

# Parts that readers put together before a run writes them as one again.
MOST_PARTS = 24
LARGEST_LONG = 2**63 - 1

STATE_SCHEMA = T.StructType(
    [
        T.StructField("src", T.StringType()),
        T.StructField("dst", T.StringType()),
        T.StructField("application", T.StringType()),
        T.StructField("dport", T.IntegerType()),
        T.StructField("total_volume", T.LongType()),
        T.StructField("dst_to_src", T.LongType()),
        T.StructField("src_to_dst", T.LongType()),
        T.StructField("last_seen", T.StringType()),
        T.StructField("last_seen_ts", T.TimestampType()),
        T.StructField("src_int", T.LongType()),
        T.StructField("dst_int", T.LongType()),
        T.StructField("unique_key", T.StringType()),
    ]
)

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("file_token", T.StringType()),
        T.StructField("basename", T.StringType()),
        T.StructField("start_ts", T.TimestampType()),
        T.StructField("end_ts", T.TimestampType()),
        T.StructField("file_id", T.LongType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("version", T.LongType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("committed_at", T.TimestampType()),
        T.StructField("outputs", T.MapType(T.StringType(), T.StringType())),
        T.StructField("label", T.StringType()),
        T.StructField("largest", T.LongType()),
    ]
)


class RunInterrupted(RuntimeError):
    """Raised by a run asked to stop at a given step (used to exercise recovery)."""


@dataclass
class Added:
    """Flow totals to add to the committed state, whose own files stay as they are."""

    rows: DataFrame


@dataclass
class History:
    """Rows of a report that grows with every run."""

    rows: DataFrame


@dataclass
class Commit:
    """A committed version. ``outputs`` has the parts of each table, one path a line.

    No flow total is larger than ``largest``, up or down.
    """

    version: int
    run_id: str
    batch_id: int | None
    outputs: dict[str, str]
    label: str | None = None
    largest: int = LARGEST_LONG

    def parts(self, name: str) -> list[str]:
        return self.outputs[name].split("\n") if name in self.outputs else []


class FlowStore:
    """Flow state and ledger kept as committed versions under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log = f"{self.root}/_commits"
        self._records: list | None = None
        # Folders written by this object: the only ones it may remove.
        self._made: set[str] = set()
        self._read_now: Counter = Counter()

    def _commit_records(self) -> list:
        """Commit records, read once and refreshed after each commit of this writer."""
        if self._records is None:
            self._records = [
                Commit(r["version"], r["run_id"], r["batch_id"], dict(r["outputs"]), r["label"],
                       LARGEST_LONG if r["largest"] is None else r["largest"])
                for r in self.commits().collect()
            ]
        return self._records

    def refresh(self) -> None:
        """Forget cached commit records (another writer may have committed)."""
        self._records = None

    # -- reading -----------------------------------------------------------------

    def commits(self) -> DataFrame:
        """All commit records (empty before the first commit)."""
        try:
            return self.spark.read.schema(COMMIT_SCHEMA).option("recursiveFileLookup", True).json(self.log)
        except Exception as err:
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                return self.spark.createDataFrame([], COMMIT_SCHEMA)
            raise

    def latest(self) -> Commit | None:
        records = self._commit_records()
        return max(records, key=lambda c: c.version) if records else None

    def has_batch(self, batch_id: int) -> bool:
        return any(c.batch_id == batch_id for c in self._commit_records())

    def _read(self, commit: Commit | None, name: str, schema: T.StructType) -> DataFrame:
        if commit is None or name not in commit.outputs:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(commit.outputs[name])

    def flows(self, commit: Commit | None = None) -> DataFrame:
        """The flow state (running totals per flow key) of the latest version, or of ``commit``."""
        parts = commit.parts("flows") if commit else self.flow_parts()
        stored = self._flow_rows(parts)
        return (stored if len(parts) < 2 else combined_totals(stored)).select(*STATE_COLUMNS)

    def flow_rows(self) -> DataFrame:
        """The rows whose totals add up to the latest flow state, as stored: a flow may have one in each part."""
        return self._flow_rows(self.flow_parts())

    def _flow_rows(self, parts: list[str]) -> DataFrame:
        return self.spark.read.schema(STATE_SCHEMA).parquet(*parts) if parts else self.spark.createDataFrame([], STATE_SCHEMA)

    def flow_parts(self) -> list[str]:
        """Folders whose totals add up to the committed state: one full version, then what was added since."""
        commit = self.latest()
        return commit.parts("flows") if commit else []

    def ledger(self, commit: Commit | None = None) -> DataFrame:
        """The ledger (one row per imported window) of the latest version, or of ``commit``."""
        return self._read(commit or self.latest(), "ledger", LEDGER_SCHEMA)

    def read_output(self, name: str) -> DataFrame | None:
        """The latest committed version of a named output, or None if never written."""
        for commit in sorted(self._commit_records(), key=lambda c: c.version, reverse=True):
            if name in commit.outputs:
                return self.spark.read.parquet(commit.outputs[name])
        return None

    def output_history(self, name: str) -> DataFrame | None:
        """All rows that runs have added to a :class:`History`, or None if there was none."""
        commit = self.latest()
        paths = commit.parts(name) if commit else []
        return self.spark.read.parquet(*paths) if paths else None

    def versions(self) -> list[Commit]:
        """Versions of totals and ledger, oldest first; runs that only added to reports made none."""
        found: dict[str, Commit] = {}
        for commit in sorted(self._commit_records(), key=lambda c: c.version):
            if "ledger" in commit.outputs:
                found.setdefault(commit.outputs["ledger"], commit)
        return list(found.values())

    @contextmanager
    def reading(self, commit: Commit) -> Iterator[DataFrame]:
        """The flow state of ``commit``, none of whose files is removed while the block runs."""
        self._read_now[commit.version] += 1
        try:
            yield self.flows(commit)
        finally:
            self._read_now[commit.version] -= 1

    # -- writing -----------------------------------------------------------------

    def commit(self, outputs: dict[str, DataFrame | Added | History | str], batch_id: int | None = None,
               interrupt_after: str | None = None, label: str | None = None) -> Commit:
        """Write ``outputs`` to fresh folders, then record them as the next version.

        A value replaces the table of its name, or adds to it if it is :class:`Added`
        or :class:`History` rows, or is the path of an already committed folder.
        Tables that are not named stay as they are. Flow totals that pass the
        64-bit range stop the run before it commits.
        ``interrupt_after`` names an output after whose write the run stops
        without committing.
        """
        previous = self.latest()
        version = (previous.version if previous else 0) + 1
        run_id = uuid.uuid4().hex
        written: dict[str, str] = dict(previous.outputs) if previous else {}
        largest = previous.largest if previous else 0
        for name, df in outputs.items():
            if isinstance(df, str):
                written[name] = df
                continue
            earlier = previous.parts(name) if previous and isinstance(df, (Added, History)) else []
            if isinstance(df, (Added, History)):
                df = df.rows
            if len(earlier) >= MOST_PARTS:
                df, earlier = self.spark.read.parquet(*earlier).unionByName(df), []
            path = f"{self.root}/{name}/v={version:06d}-{run_id}"
            self._made.add(path)
            df.write.mode("errorifexists").parquet(path)
            written[name] = "\n".join([*earlier, path])
            if name == "flows":
                largest = self._largest_total(path, previous if earlier else None)
            if interrupt_after == name:
                raise RunInterrupted(f"stopped after writing {name} of version {version}")
        record = self.spark.createDataFrame(
            [(version, run_id, batch_id, datetime.now(timezone.utc), written, label, largest)], COMMIT_SCHEMA
        )
        log = self._log_folder(version, run_id)
        self._made.add(log)
        record.coalesce(1).write.mode("errorifexists").json(log)
        commit = Commit(version, run_id, batch_id, written, label, largest)
        self._commit_records().append(commit)
        return commit

    def _log_folder(self, version: int, run_id: str) -> str:
        return f"{self.log}/{version:06d}-{run_id}"

    def _largest_total(self, part: str, added_to: Commit | None) -> int:
        """A bound on all totals once ``part`` is added.

        While the bounds of the parts add up to less than the 64-bit range, no total
        can pass it and the stored state is not read.
        """
        rows = self.spark.read.schema(STATE_SCHEMA).parquet(part)
        ends = rows.agg(*(f(v) for v in VOLUMES for f in (F.min, F.max))).first()
        largest = max((abs(v) for v in ends if v is not None), default=0) + (added_to.largest if added_to else 0)
        if largest > LARGEST_LONG and added_to:
            check_overflow(self.flows(added_to), rows)
        return min(largest, LARGEST_LONG)

    def retain(self, newest: int = 3) -> None:
        """Remove what the ``newest`` versions, and versions being read, do not need.

        To be called after a commit. Only folders that this object has written
        are removed, those of its stopped runs too. The ledger has all windows ever
        imported, so none counts again.
        """
        kept_from = min((c.version for c in self.versions()[-newest:]), default=0)
        kept = [c for c in self._commit_records() if c.version >= kept_from or self._read_now[c.version]]
        needed = {path for c in kept for name in c.outputs for path in c.parts(name)}
        needed |= {self._log_folder(c.version, c.run_id) for c in kept}
        # Records go first: a version without one is never read.
        for path in sorted(self._made - needed, key=lambda p: not p.startswith(self.log)):
            target = self.spark._jvm.org.apache.hadoop.fs.Path(path)
            target.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(target, True)
            self._made.discard(path)
        self._records = None
