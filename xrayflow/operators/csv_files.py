"""Whole CSV files ``(path, content)`` cut into records and fields inside the JVM.

A record ends at a line feed, with or without a carriage return before it. Quoted fields may hold commas,
line breaks and doubled quotes; a backslash is plain text. Quoting is taken to be well formed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _pieces(text: Column, end: str) -> Column:
    """Pieces of ``text`` up to each ``end`` outside quotes; ``text`` itself closes with ``end``."""
    return F.regexp_extract_all(text, F.lit(f'((?:[^"{end}]++|"[^"]*+")*+){end}'), F.lit(1))


def records(content: Column) -> Column:
    """The records of a CSV file, unparsed and without their line ends. An empty file has none."""
    whole = F.when(F.endswith(content, F.lit("\n")), content).otherwise(F.concat(content, F.lit("\n")))
    cut = F.transform(_pieces(whole, "\n"), lambda r: F.when(F.endswith(r, F.lit("\r")), F.substring(r, F.lit(1), F.length(r) - 1)).otherwise(r))
    return F.when(F.coalesce(content, F.lit("")) == "", F.array().cast("array<string>")).otherwise(cut)


def fields(record: Column) -> Column:
    """The fields of one record, without quotes around them and with doubled quotes made single."""
    plain = lambda f: F.replace(F.substring(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))
    return F.transform(_pieces(F.concat(record, F.lit(",")), ","), lambda f: F.when(F.startswith(f, F.lit('"')), plain(f)).otherwise(f))
