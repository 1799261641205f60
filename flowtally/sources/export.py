"""Write the enriched report as CSV or Parquet.

The report is sorted by the export order; Spark writes one part per sorted
range, so the parts read in name order are in report order. ``single_file``
coalesces to one part for small reports that a person will open.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowtally.operators.enrich import REPORT_ORDER

FORMATS = ("csv", "parquet")


def export_report(report: DataFrame, path: str, fmt: str = "csv", single_file: bool = False,
                  mode: str = "errorifexists") -> None:
    """Write ``report`` (already ordered) to ``path`` in ``fmt`` (case-insensitive).

    CSV has a header row, commas, double-quote quoting with doubled inner
    quotes, no trimming, and NULL as an empty field.
    """
    kind = fmt.lower()
    if kind not in FORMATS:
        raise ValueError(f"unsupported export format {fmt!r}; use 'csv' or 'parquet'")
    out = report.coalesce(1) if single_file else report
    writer = out.write.mode(mode)
    if kind == "parquet":
        writer.parquet(path)
        return
    writer.options(
        header=True,
        sep=",",
        quote='"',
        escape='"',
        nullValue="",
        emptyValue='""',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    ).csv(path)


def _csv_field(value: Column) -> Column:
    """A field as text: quoted only if it needs to be or is empty, nothing for NULL."""
    text = value.cast("string")
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.coalesce(F.when((text == "") | text.rlike('[,"\\r\\n]'), quoted).otherwise(text), F.lit(""))


def write_report_text(report: DataFrame, path: str) -> None:
    """Write ``report`` in export order as CSV text with one header.

    The text may span several files; joined in name order they are one CSV file.
    """
    record = F.concat_ws(",", *(_csv_field(F.col(f"`{name}`")) for name in report.columns))
    header = report.sparkSession.range(1).select(F.concat_ws(",", *(_csv_field(F.lit(name)) for name in report.columns)).alias("line"))
    records = report.select(F.lit(1).alias("_after"), *REPORT_ORDER, record.alias("line"))
    headed = records.unionByName(header.withColumn("_after", F.lit(0)), allowMissingColumns=True)
    headed.orderBy("_after", *REPORT_ORDER).select("line").write.text(path, lineSep="\n")


def read_report_text(spark: SparkSession, path: str) -> DataFrame:
    """The lines of a text written by :func:`write_report_text`, numbered from 1 over all its files.

    A block of a file is read by one task in order, so numbering takes a count
    of each block and no sort of the whole text.
    """
    block = ["_file", "_start"]
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("value").alias("line"), F.col("_metadata.file_name").alias("_file"), F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_at"),
    )
    before = Window.orderBy(*block).rowsBetween(Window.unboundedPreceding, -1)
    sizes = lines.groupBy(*block).agg(F.count(F.lit(1)).alias("_size"))
    shifts = sizes.select(*block, F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_shift"))
    place = F.row_number().over(Window.partitionBy(*block).orderBy("_at"))
    return lines.join(shifts, block).select((F.col("_shift") + place).alias("line_no"), "line")
