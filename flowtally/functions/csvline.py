"""Split raw CSV text lines into fields with built-in Spark expressions.

Flow and lookup files arrive as raw text lines, and each file carries its own
header, so a line cannot be handed to the CSV reader with one fixed schema.
These helpers split a line on the JVM side (no Python per row):

* fields are separated by commas;
* a field may be wrapped in double quotes, inside which a doubled quote
  stands for one quote and commas are literal;
* an empty unquoted field becomes NULL, a quoted empty field the empty string;
* nothing is trimmed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field per match: its leading comma, then either a quoted field (quotes
# doubled inside) that ends at a comma or the end of the line, or a run of
# non-comma characters. The line gets a leading comma so that every match
# consumes at least its separator and no field is skipped after an empty one.
# The possessive runs never backtrack, so a field may be of any length.
_FIELD_PATTERN = r',("[^"]*+(?:""[^"]*+)*+"(?=,|\z)|[^,]*)'


def _unquote(field: Column, empty_as_null: bool) -> Column:
    inner = F.substring(field, F.lit(2), F.length(field) - 2)
    empty = F.lit(None).cast("string") if empty_as_null else F.lit("")
    return (
        F.when(field == "", empty)
        .when(
            field.startswith('"') & field.endswith('"') & (F.length(field) >= 2),
            F.replace(inner, F.lit('""'), F.lit('"')),
        )
        .otherwise(field)
    )


def csv_fields(line: Column, empty_as_null: bool = True) -> Column:
    """Return the fields of a CSV line as ``array<string>``.

    Lines without any double quote take a plain ``split``; others go through
    the quote-aware pattern. Without empty fields either (the common case) the
    split needs no look at each field. Header lines keep empty names as empty
    strings (``empty_as_null=False``).
    """
    plain = F.split(line, ",", -1)
    quoted = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD_PATTERN), 1)
    unquoted = ~line.contains('"')
    filled = (line != "") & ~line.contains(",,") & ~line.startswith(",") & ~line.endswith(",")
    raw = F.when(unquoted, plain).otherwise(quoted)
    return F.when(unquoted & filled, plain).otherwise(F.transform(raw, lambda field: _unquote(field, empty_as_null)))


def field_at(fields: Column, position: Column) -> Column:
    """Field at a 1-based position, NULL when the position is 0 or past the end."""
    return F.when(
        (position > 0) & (position <= F.size(fields)),
        F.get(fields, position - 1),
    )


def name_position(names: Column, name: str) -> Column:
    """1-based position of an exact header name in an array of names, 0 if absent."""
    return F.array_position(names, F.lit(name)).cast("int")
