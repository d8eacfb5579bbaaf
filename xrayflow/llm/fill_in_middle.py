"""Fill-in-the-middle examples: a text is cut in three and its parts are put in another order.

Cuts are chosen in units (lines or characters) and needed both as bytes, where line ends are
found, and as code points, where texts are assembled. A UTF-8 text is mostly ASCII, where the two
are the same number, so :class:`MultibyteIndex` records only the characters that take several
bytes. A binary search among them converts a position; between them conversion is plain addition.

Python workers see the texts but return three numbers each. The JVM assembles the examples.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from xrayflow.functions.arrow_stage import bound_batches
from xrayflow.session import ship_package

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
LINE_END = 10


class MultibyteIndex:
    """Positions of the characters of UTF-8 ``data`` that take more than one byte.

    ``at_byte`` and ``at_char`` hold where each of them starts, and ``excess[i]`` how many bytes the
    first ``i`` of them take beyond one each."""

    def __init__(self, data: np.ndarray):
        self.at_byte = np.flatnonzero(data >= 0xC0)
        lead = data[self.at_byte]
        self.excess = np.zeros(len(lead) + 1, np.int64)
        np.cumsum(1 + (lead >= 0xE0) + (lead >= 0xF0), out=self.excess[1:])
        self.at_char = self.at_byte - self.excess[:-1]
        self.chars = len(data) - int(self.excess[-1])

    def to_char(self, byte: np.ndarray) -> np.ndarray:
        """Characters before each byte position; positions lie between characters."""
        return byte - self.excess[np.searchsorted(self.at_byte, byte)]

    def to_byte(self, char: np.ndarray) -> np.ndarray:
        """Bytes before each character position."""
        return char + self.excess[np.searchsorted(self.at_char, char)]


def cut_text(data: np.ndarray, draws: tuple[int, int], unit: str) -> tuple[int, int, int]:
    """``(n, prefix_chars, middle_chars)`` of one text: its ``n`` units are cut after
    ``draw % (n + 1)`` of them for both draws."""
    index = MultibyteIndex(data)
    if unit == "character":
        n = index.chars
        low, high = sorted(draw % (n + 1) for draw in draws)
        return n, low, high - low
    ends = np.flatnonzero(data == LINE_END) + 1
    if len(data) and (not len(ends) or ends[-1] < len(data)):
        ends = np.append(ends, len(data))
    n = len(ends)
    cuts = sorted(draw % (n + 1) for draw in draws)
    low, high = index.to_char(np.array([ends[c - 1] if c else 0 for c in cuts]))
    return n, int(low), int(high - low)


def _cut(unit: str):
    def cut(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, first, second in batches:
            texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
            bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
            data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
            found = [cut_text(data[a:b], draws, unit)
                     for a, b, *draws in zip(bounds, bounds[1:], first.to_pylist(), second.to_pylist())]
            columns = np.array(found, np.int64).reshape(-1, 3)
            yield pa.StructArray.from_arrays([pa.array(c) for c in columns.T], ["n", "prefix_chars", "middle_chars"])

    return F.arrow_udf(cut, "n long, prefix_chars long, middle_chars long").asNondeterministic()


def fill_in_middle(docs: DataFrame, seed: int = 7, unit: str = "line", percent: int = 100,
                   suffix_first_percent: int = 50) -> DataFrame:
    """Turn every text of ``docs (doc_id, text, ...)`` into a fill-in-the-middle example.

    A text of ``n`` units (``unit`` is ``line`` or ``character``) is cut in two places into prefix,
    middle and suffix. ``percent`` of the texts are reordered, and ``suffix_first_percent`` of those
    with the suffix first (form ``spm``) instead of the prefix (form ``psm``). All draws come from the
    SHA-256 of ``{seed}:{doc_id}``, so a document is always cut alike.

    Returns ``doc_id``, ``n``, ``form``, ``prefix_chars``, ``middle_chars`` (code points) and ``output``
    per input row. An empty or null text, one that is not drawn, and one that already contains a
    marker keep their text: form ``plain``, no lengths. A null id is hashed like an empty text.
    Repeated rows give equal examples; an empty table gives none; further columns are ignored.
    """
    if unit not in ("line", "character"):
        raise ValueError("unit must be line or character")
    ship_package(docs.sparkSession)
    bound_batches(docs)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draw = lambda i: F.conv(F.substring("digest", 8 * i + 1, 8), 16, 10).cast("long")
    rows = (docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"), digest.alias("digest"))
            .select("doc_id", "text", *[draw(i).alias(f"draw{i + 1}") for i in range(4)]))
    cut = rows.withColumn("cut", _cut(unit)("text", "draw1", "draw2")).select("*", "cut.*")
    marked = F.lit(False)
    for marker in (PREFIX, SUFFIX, MIDDLE):
        marked = marked | F.contains("text", F.lit(marker))
    form = (F.when((F.col("text") == "") | marked | (F.col("draw3") % 100 >= percent), "plain")
            .when(F.col("draw4") % 100 < suffix_first_percent, "spm").otherwise("psm"))
    start, length = F.col("prefix_chars").cast("int"), F.col("middle_chars").cast("int")
    prefix = F.substring("text", F.lit(1), start)
    middle = F.substring("text", start + 1, length)
    suffix = F.substring("text", start + length + 1, F.length("text"))
    parts = {"psm": (PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle), "spm": (SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle)}
    whole = lambda form: F.concat(*[F.lit(p) if isinstance(p, str) else p for p in parts[form]])
    output = F.when(F.col("form") == "plain", F.col("text")).when(F.col("form") == "psm", whole("psm")).otherwise(whole("spm"))
    moved = lambda name: F.when(F.col("form") != "plain", F.col(name)).alias(name)
    return cut.withColumn("form", form).select("doc_id", "n", "form", moved("prefix_chars"), moved("middle_chars"),
                                               output.alias("output"))


def restore(output: Column, form: Column) -> Column:
    """The text that an example was made from. Its parts hold no marker, so the first one ends a part."""
    body = F.substring(output, F.lit(len(PREFIX) + 1), F.length(output))
    after = lambda text, marker: F.substring(text, F.locate(marker, text) + len(marker), F.length(text))
    before = lambda text, marker: F.substring(text, F.lit(1), F.locate(marker, text) - 1)
    other = lambda marker: after(body, marker)
    psm = F.concat(before(body, SUFFIX), after(other(SUFFIX), MIDDLE), before(other(SUFFIX), MIDDLE))
    spm = F.concat(before(other(PREFIX), MIDDLE), after(other(PREFIX), MIDDLE), before(body, PREFIX))
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(output)
