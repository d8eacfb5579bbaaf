"""Column expressions over whole texts: words, hashed word windows and places of pattern matches.

All run inside the JVM. A column that a lambda reads is named as a stored column of the frame,
so that it is worked out once per row and not once per element.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
WHITE_SPACE = r"[\x20\x09-\x0D]+"
NOT_ALPHANUMERIC = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def lower_ascii(text: Column) -> Column:
    """A-Z as a-z and nothing else changed. Texts of ASCII alone take the quick built-in."""
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, UPPER, UPPER.lower()))


def words_between(text: Column, separator: str) -> Column:
    """Non-empty pieces of ``text`` between matches of ``separator``; a null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), separator), "")


def positions(count: Column) -> Column:
    """``[0, count)``, empty for a count of zero or less."""
    return F.when(count > 0, F.sequence(F.lit(0), (count - 1).cast("int"))).otherwise(F.array().cast("array<int>"))


def window_hashes(words: str, length: int) -> Column:
    """Hash of each run of ``length`` consecutive entries of the array column ``words``."""
    return F.transform(positions(F.size(words) - (length - 1)), lambda i: F.xxhash64(F.slice(words, i + 1, F.lit(length))))


def covered(spans: Column) -> Column:
    """How many positions lie in at least one of the sorted ``(start, length)`` spans."""
    def step(s, x):
        end = F.greatest(s["end"], x["start"] + x["length"])
        return F.struct((s["n"] + end - F.greatest(x["start"], s["end"])).alias("n"), end.alias("end"))

    return F.aggregate(spans, F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")), step, lambda s: s["n"])


FOUND = "array<struct<start:int,end:int,value:string,before:string>>"

# Long arrays are worked on in blocks of this many entries, where each entry would else look at all others.
BLOCK = 256


def in_blocks(entries: str | Column) -> Column:
    """The array cut into arrays of at most :data:`BLOCK` entries."""
    starts = F.when(F.size(entries) > 0, F.sequence(F.lit(1), F.size(entries), F.lit(BLOCK))).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.slice(entries, i, F.lit(BLOCK)))


def with_matches(frame: DataFrame, name: str, text: str, pattern: str, possible: Column) -> DataFrame:
    """``frame`` with an array column ``name`` of the leftmost non-overlapping matches of ``pattern``.

    Each has its place in code points (end exclusive), its text and the text between it and the
    match before. ``possible`` is a cheap test that holds for every text with a match. Patterns may
    start with ``\\G`` to begin right after the match before."""
    pieces, values, parts, blocks = (f"_{name}_{c}" for c in ("pieces", "values", "parts", "blocks"))
    frame = frame.withColumn(pieces, F.when(possible, F.split(text, pattern, -1)))
    frame = frame.withColumn(values, F.when(F.size(pieces) > 1, F.regexp_extract_all(text, F.lit(pattern), F.lit(0))))

    def step(state, x):
        start = state["at"] + F.length(x[pieces])
        end = start + F.coalesce(F.length(x[values]), F.lit(0))
        one = F.struct(start.alias("start"), end.alias("end"), x[values].alias("value"), x[pieces].alias("before"))
        return F.struct(end.alias("at"), F.concat(state["found"], F.array(one)).alias("found"))

    # Places are counted from the start of each block first, and then moved by the length of the blocks before.
    start = F.struct(F.lit(0).alias("at"), F.array().cast(FOUND).alias("found"))
    frame = frame.withColumn(parts, F.when(F.col(values).isNotNull(), F.arrays_zip(pieces, values)))
    frame = frame.withColumn(blocks, F.transform(in_blocks(parts), lambda b: F.aggregate(b, start, step)))
    offsets = F.aggregate(blocks, F.array(F.lit(0)), lambda s, b: F.concat(s, F.array(F.element_at(s, -1) + b["at"])))
    moved = F.zip_with(blocks, F.slice(offsets, 1, F.size(blocks)), lambda b, by: F.transform(b["found"], lambda x: F.struct(
        (x["start"] + by).alias("start"), (x["end"] + by).alias("end"), x["value"].alias("value"), x["before"].alias("before"))))
    return frame.withColumn(name, F.filter(F.flatten(moved), lambda x: x["value"].isNotNull()).cast(FOUND)).drop(pieces, values, parts, blocks)


def with_touching(found: str, spans: str) -> Column:
    """Each entry ``x`` of ``found`` as ``(match, spans)``, with the ``spans`` that share a place with it.

    ``found`` is sorted and free of overlaps, so a block of it needs only the spans between its ends."""
    touch = lambda s, start, end: (s["start"] < end) & (start < s["end"])

    def block(b):
        near = F.filter(spans, lambda s: touch(s, b[0]["start"], F.element_at(b, -1)["end"]))
        # An array of one binds ``near``, so that it is worked out once per block.
        return F.flatten(F.transform(F.array(near), lambda near: F.transform(b, lambda x: F.struct(
            x.alias("match"), F.filter(near, lambda s: touch(s, x["start"], x["end"])).alias("spans")))))

    return F.flatten(F.transform(in_blocks(found), block))


SPANS = "array<struct<start:int,rank:int,kind:string,end:int>>"


def as_spans(found: Column | str, kind: str, rank: int) -> Column:
    """Matches as spans that sort by start and then by ``rank``."""
    return F.transform(found, lambda x: F.struct(x["start"].alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"),
                                                 x["end"].alias("end"))).cast(SPANS)


def spell_spans(spans: Column | str) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
