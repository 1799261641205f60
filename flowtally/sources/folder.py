"""Read real folders of delivered CSV files into the delivery-table shape.

A deployment that lands files on a shared file system (rather than recording
them in ``tap_files`` / ``tap_lines``) can point the jobs at the folder
directly. Each file is listed with its path, name, size and modification
time, and its text is split into numbered lines: line 1 is the header, data
lines start at 2. Every file is read whole by one task (a window file holds
one quarter hour of one tap), and files are spread over all tasks.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtally.operators.windows import with_window
from flowtally.session import stored
from flowtally.sources.tables import LOOKUP_FILES_COLUMNS

LINE_END = r"\r?\n"
# Names that tap exports have, in any letter case.
WINDOW_FILES = "[Tt][Aa][Pp]_*.[Cc][Ss][Vv]"


def _whole_files(spark: SparkSession, paths: str | list[str], recursive: bool = False) -> DataFrame:
    """One row for each file that is not empty, with its text."""
    return spark.read.option("recursiveFileLookup", recursive).text(paths, wholetext=True).select(
        F.regexp_replace("_metadata.file_path", r"\Afile:", "").alias("path"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_size").alias("byte_size"),
        F.col("_metadata.file_modification_time").alias("arrived_at"),
        F.col("value").alias("content"),
    )


def _header() -> Column:
    return F.when(F.col("byte_size") > 0, F.split("content", LINE_END, 2)[0]).alias("header")


def _numbered_lines(whole: DataFrame) -> DataFrame:
    # With one kind of line end the text is split at a plain character, several times faster than at a pattern.
    content = F.col("content")
    text = whole.select("file_id", F.replace(content, F.lit("\r\n"), F.lit("\n")).alias("content")).select(
        "file_id", F.when(content.endswith("\n"), F.substring(content, F.lit(1), F.length(content) - 1)).otherwise(content).alias("content")
    )
    lines = text.select("file_id", F.posexplode(F.split("content", "\n", -1)).alias("pos", "line"))
    return lines.where("pos > 0").select("file_id", (F.col("pos") + 1).cast("int").alias("line_no"), "line")


def new_window_files(spark: SparkSession, folder: str, ledger: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(files, lines)`` of the window files now directly in ``folder`` whose windows ``ledger`` lacks.

    Only these are read, once: their text is kept in the shared work folder, so
    a file replaced meanwhile cannot mix with its former self. The folder's
    listing is held by the driver, as in any scan; empty files are in it too.
    """
    root = folder.rstrip("/")
    listed = spark.read.option("pathGlobFilter", WINDOW_FILES).text(root).inputFiles()
    names = spark.createDataFrame([(path.rsplit("/", 1)[1],) for path in listed], "file_name string")
    new = with_window(names).where("valid").join(ledger.select("file_token"), "file_token", "left_anti").select("file_name")
    chosen = sorted(row[0] for row in new.collect())
    # Reading nothing but a folder's name would read the whole folder.
    whole = _whole_files(spark, [f"{root}/{name}" for name in chosen] if chosen else root)

    def known(named: DataFrame) -> DataFrame:
        return named.withColumn("path", F.concat(F.lit(f"{root}/"), "file_name")).withColumn("file_id", F.xxhash64("path"))

    # Headers are cut off once here, so that reports on the files never read their texts.
    texts = stored(known(whole if chosen else whole.limit(0)).withColumn("header", _header()), "window-files")
    files = known(spark.createDataFrame([(name,) for name in chosen], "file_name string")).join(
        texts.select("file_id", "header", "byte_size", "arrived_at"), "file_id", "left"
    )
    return files.select(
        "file_id", "path", "file_name", "header", F.coalesce("byte_size", F.lit(0)).alias("byte_size"), "arrived_at"
    ), _numbered_lines(texts)


def read_delivery_folder(spark: SparkSession, folder: str, recursive: bool = True) -> tuple[DataFrame, DataFrame]:
    """``(files, lines)`` shaped like ``tap_files`` and ``tap_lines`` for a folder or one file.

    ``file_id`` is a hash of the path, so a file keeps its id whatever else
    arrives; ``arrived_at`` is its modification time. Lines keep their text
    without the newline.
    """
    raw = _whole_files(spark, folder, recursive).withColumn("file_id", F.xxhash64("path"))
    return raw.select("file_id", "path", "file_name", _header(), "byte_size", "arrived_at"), _numbered_lines(raw)


class DeliveryFolders:
    """The four delivery tables of a deployment that keeps its files as they came.

    ``incoming`` is the watched folder of window files; only files directly in
    it count. ``hosts`` and ``dest_map`` are lookup CSV files, or folders of
    them of which the one that arrived last is in force. The folders are listed
    once for each object; make a new one to see new files.
    """

    def __init__(self, spark: SparkSession, incoming: str, hosts: str, dest_map: str):
        self.spark = spark
        self.incoming = incoming.rstrip("/") + "/"
        self._lookup_paths = {"hosts": hosts, "dest_map": dest_map}

    @cached_property
    def _tap(self) -> tuple[DataFrame, DataFrame]:
        files, lines = read_delivery_folder(self.spark, self.incoming, recursive=False)
        # The store may spell the folder in another way than the caller did.
        return files.withColumn("path", F.concat(F.lit(self.incoming), "file_name")), lines

    @cached_property
    def _lookups(self) -> tuple[DataFrame, DataFrame]:
        (hosts, host_lines), (maps, map_lines) = (
            (files.withColumn("kind", F.lit(kind)).select(*LOOKUP_FILES_COLUMNS), lines)
            for kind, path in self._lookup_paths.items()
            for files, lines in [read_delivery_folder(self.spark, path)]
        )
        return hosts.unionByName(maps), host_lines.unionByName(map_lines)

    @property
    def tap_files(self) -> DataFrame:
        return self._tap[0]

    @property
    def tap_lines(self) -> DataFrame:
        return self._tap[1]

    @property
    def lookup_files(self) -> DataFrame:
        return self._lookups[0]

    @property
    def lookup_lines(self) -> DataFrame:
        return self._lookups[1]
