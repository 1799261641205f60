"""Window files: parse window bounds from file names and list candidate files.

A tap exporter writes one CSV per UTC window named
``TAP_<yyyy-MM-dd>_<HH-mm>_<HH-mm>.csv``. The name is the only place the time
lives: rows carry no timestamp. The token ``<date>_<start>_<end>`` identifies
a window; an end at or before the start rolls into the next day, so equal
times mean a 24-hour window. Lengths, alignment and overlaps are not checked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowtally.functions.timecols import MINUTES_PER_DAY, from_epoch_minute

# Whole-name pattern, any letter case. The name is fixed-width, so once it
# matches, fields are read by position (cheaper than one regex per field).
WINDOW_NAME_PATTERN = (
    r"(?i)\ATAP_[0-9]{4}-[0-9]{2}-[0-9]{2}_[0-9]{2}-[0-9]{2}_[0-9]{2}-[0-9]{2}\.csv\z"
)
TOKEN_LENGTH = 22


def _window_parts(text: Column, pattern: str, offset: int) -> dict[str, Column]:
    """Window fields of ``text`` whose token starts at 1-based ``offset``."""
    matched = text.rlike(pattern)
    token = F.substring(text, offset, TOKEN_LENGTH)
    date_text = F.substring(token, 1, 10)

    def number(position: int) -> Column:
        return F.substring(token, position, 2).cast("int")

    sh, sm, eh, em = number(12), number(15), number(18), number(21)
    day = F.unix_date(F.try_to_date(date_text, "yyyy-MM-dd"))
    valid = matched & day.isNotNull() & (sh <= 23) & (eh <= 23) & (sm <= 59) & (em <= 59)
    start_minute = day.cast("bigint") * MINUTES_PER_DAY + sh * 60 + sm
    end_same_day = day.cast("bigint") * MINUTES_PER_DAY + eh * 60 + em
    end_minute = F.when(end_same_day <= start_minute, end_same_day + MINUTES_PER_DAY).otherwise(
        end_same_day
    )
    return {
        "valid": F.coalesce(valid, F.lit(False)),
        "token": token,
        "start_minute": start_minute,
        "end_minute": end_minute,
    }


def with_window(df: DataFrame, name_col: str = "file_name") -> DataFrame:
    """Add ``valid``, ``file_token``, ``start_ts``, ``end_ts`` and ``minutes`` from a file name.

    The four window columns are NULL when the name does not parse.
    """
    parts = _window_parts(F.col(name_col), WINDOW_NAME_PATTERN, 5)
    valid = parts["valid"]
    return df.withColumns(
        {
            "valid": valid,
            "file_token": F.when(valid, parts["token"]),
            "start_ts": F.when(valid, from_epoch_minute(parts["start_minute"])),
            "end_ts": F.when(valid, from_epoch_minute(parts["end_minute"])),
            "minutes": F.when(valid, (parts["end_minute"] - parts["start_minute"]).cast("int")),
        }
    )


def window_from_filename(tap_files: DataFrame) -> DataFrame:
    """Window token, UTC start, end and length of every delivered file name."""
    return with_window(tap_files).select("file_id", "file_token", "start_ts", "end_ts", "minutes")


def in_folder(path: Column, folder: str) -> Column:
    """True when a path lies directly in ``folder`` (not in a subfolder)."""
    prefix = folder if folder.endswith("/") else folder + "/"
    rest = F.substring(path, len(prefix) + 1, 1 << 30)
    return path.startswith(prefix) & (F.length(rest) > 0) & ~rest.contains("/")


def looks_like_tap_export(file_name: Column) -> Column:
    lowered = F.lower(file_name)
    return lowered.startswith("tap_") & lowered.endswith(".csv")


def window_file_manifest(tap_files: DataFrame, folder: str) -> DataFrame:
    """Files directly in the watched folder that look like tap exports.

    ``valid`` flags names that parse as a window; the window columns are NULL
    for the others. Repeated names give one row per delivery.
    """
    listed = tap_files.where(in_folder(F.col("path"), folder) & looks_like_tap_export(F.col("file_name")))
    return with_window(listed)


def manifest_columns(manifest: DataFrame) -> DataFrame:
    return manifest.select("file_id", "path", "file_name", "valid", "file_token", "start_ts", "end_ts")
