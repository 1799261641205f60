"""Wire one deployment's raw tables into the import and lookup DataFrames.

``FlowDeployment`` reads the delivery tables of a folder and exposes the
lazily built stages that the reports share: the import run over all
deliveries (ledger, window rollups, flow totals) and the current lookups.
Nothing runs until a result is requested, so each report only pays for the
stages it uses; Catalyst prunes the rest.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtally.operators import lookups
from flowtally.operators.enrich import enriched_flows
from flowtally.operators.ingest import TapImport
from flowtally.schema import DEFAULT_INCOMING
from flowtally.session import ensure_checkpoint_dir
from flowtally.sources.folder import DeliveryFolders
from flowtally.sources.tables import DeliveryTables


class FlowDeployment:
    """One deployment's tables and stages, as they are when this object is made.

    Stages are worked out once for each object; make a new one to see new deliveries.
    ``tables`` is the folder of the delivery tables, or the :class:`DeliveryFolders`
    of a deployment that keeps real files; these name their own ``incoming`` folder.
    """

    def __init__(self, spark: SparkSession, tables: str | DeliveryFolders, incoming: str = DEFAULT_INCOMING):
        self.spark = spark
        real_files = isinstance(tables, DeliveryFolders)
        self.tables = tables if real_files else DeliveryTables(spark, tables)
        self.incoming = tables.incoming if real_files else incoming
        self._runs_before: dict = {}

    @cached_property
    def tap_files(self) -> DataFrame:
        return self.tables.tap_files

    @cached_property
    def tap_lines(self) -> DataFrame:
        return self.tables.tap_lines

    @cached_property
    def lookup_files(self) -> DataFrame:
        return self.tables.lookup_files

    @cached_property
    def lookup_lines(self) -> DataFrame:
        return self.tables.lookup_lines

    @cached_property
    def run(self) -> TapImport:
        """One import run over every delivery, from an empty state."""
        return TapImport(self.tap_files, self.tap_lines, self.incoming, materialize=True, prune_lines=False)

    def run_before(self, cutoff) -> TapImport:
        """Import run over the deliveries that arrived before ``cutoff``."""
        found = self._runs_before.get(cutoff)
        if found is None:
            files = self.tap_files.where(F.col("arrived_at") < F.lit(cutoff))
            found = TapImport(files, self.tap_lines, self.incoming, materialize=True)
            self._runs_before[cutoff] = found
        return found

    @cached_property
    def flows(self) -> DataFrame:
        return self.run.totals

    @cached_property
    def hosts(self) -> DataFrame:
        """The current hosts table, parsed once (one lookup file: a bounded table)."""
        ensure_checkpoint_dir(self.spark)
        return lookups.load_hosts(self.lookup_files, self.lookup_lines).checkpoint()

    @cached_property
    def dest_map(self) -> DataFrame:
        """The current destination map, parsed and validated once."""
        ensure_checkpoint_dir(self.spark)
        return lookups.load_dest_map(self.lookup_files, self.lookup_lines).checkpoint()

    @cached_property
    def report(self) -> DataFrame:
        return enriched_flows(self.flows, self.hosts, self.dest_map)
