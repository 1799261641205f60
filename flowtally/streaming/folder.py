"""Watch a real folder of window files and keep the flow totals current.

The stream's progress, saved in its checkpoint, says which names the folder has
offered. Every offer starts the same run as a batch import of the folder
(:func:`flowtally.plans.imports.import_folder`) on the same store, so stream and
batch can take turns. The store's ledger decides what is new: a batch that is replayed
after a stop counts nothing twice, and files that failed are tried again, though
the stream offers a name only once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowtally.plans.imports import import_folder
from flowtally.sources.flowstore import FlowStore
from flowtally.sources.folder import WINDOW_FILES

LISTING = "path string, modificationTime timestamp, length bigint, content binary"


def arriving_files(spark: SparkSession, folder: str) -> DataFrame:
    """Stream of the paths of window files as they land in ``folder``, however old they are; no content is read."""
    return (
        spark.readStream.format("binaryFile").schema(LISTING)
        .option("pathGlobFilter", WINDOW_FILES)
        .option("maxFileAge", "36500d")
        .load(folder)
        .select("path")
    )


class FolderWatch:
    """A restartable stream from ``folder`` into ``store``, which keeps the newest versions only if ``keep_versions`` is given."""

    def __init__(self, store: FlowStore, folder: str, checkpoint: str, keep_versions: int | None = None):
        self.store, self.folder, self.checkpoint, self.keep_versions = store, folder, checkpoint, keep_versions

    def _take(self, batch: DataFrame, batch_id: int) -> None:
        # All new files go into one run, in the order of a batch import.
        import_folder(self.store, self.folder)
        if self.keep_versions:
            self.store.retain(self.keep_versions)

    def run(self, every: str | None = None) -> None:
        """Take what has landed since the last run and stop; with ``every`` (such as ``1 minute``) go on looking.

        Files replaced after they failed are taken along with the next new file,
        or at the end of a run that stops by itself.
        """
        writer = arriving_files(self.store.spark, self.folder).writeStream.foreachBatch(self._take).option(
            "checkpointLocation", self.checkpoint
        )
        started = (writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)).start()
        started.awaitTermination()
        import_folder(self.store, self.folder)
