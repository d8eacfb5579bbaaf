"""Secrets in texts: known formats, and strings that look drawn at random.

Two first-order Markov models over characters, one of random strings and one of ordinary
identifiers, are trained from labelled samples of the texts: values that a known format marks as
secret, and other words. A long string is reported when its log-likelihood ratio is high.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from xrayflow.llm.staging import store
from xrayflow.llm.text_columns import SPANS, as_spans, with_matches, with_touching

ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_=-"
ASSIGNMENT = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"
LONG_STRING = r"[A-Za-z0-9+/_=-]{20,}"
# A random string must be this many times likelier than an identifier: most long strings are none.
LEAST_ODDS = 10_000


def _with_formats(docs: DataFrame) -> DataFrame:
    """``docs`` with a null text made empty and the matches of each known format."""
    frame = docs.withColumn("text", F.coalesce(F.col("text").cast("string"), F.lit("")))
    frame = with_matches(frame, "assign", "text", ASSIGNMENT, F.contains("text", F.lit(":")) | F.contains("text", F.lit("=")))
    frame = with_matches(frame, "access", "text", ACCESS_KEY, F.contains("text", F.lit("AKIA")))
    frame = with_matches(frame, "hex", "text", HEX, F.col("text").rlike(HEX))
    value = lambda x: F.regexp_extract(x["value"], ASSIGNMENT, 1)
    return frame.withColumn("assign", F.filter("assign", lambda x: F.length(value(x)) >= 8))


def _codes(string: Column) -> Column:
    """Places of the characters in the alphabet, from 1, after a leading 0 for the start."""
    return F.concat(F.array(F.lit(0)), F.transform(F.split(string, ""), lambda c: F.position(c, F.lit(ALPHABET))))


def fit_string_model(docs: DataFrame, max_rows: int = 20_000) -> list[float]:
    """Log-likelihood ratio (random against ordinary) of each pair of neighbouring characters.

    Trained from at most ``max_rows`` texts with a known secret and as many others, chosen by a hash
    of the text. Every pair counts once more in both models, so without samples all ratios are 0."""
    texts = docs.select(F.col("text").cast("string").alias("text")).where("text is not null").withColumn(
        "secret", F.col("text").rlike(f"{ACCESS_KEY}|{HEX}|{ASSIGNMENT}")).withColumn("rank", F.xxhash64("text"))
    # Only hashes are ordered; those chosen, twice ``max_rows`` at most, pick their texts where these are read.
    chosen = [texts.where(F.col("secret") == kind).select("rank").distinct().orderBy("rank").limit(max_rows) for kind in (True, False)]
    sample = _with_formats(texts.join(F.broadcast(chosen[0].unionAll(chosen[1])), "rank", "left_semi").dropDuplicates(["rank"]))
    # Of assigned values only long ones with a digit: others are often words.
    assigned = F.filter(F.transform("assign", lambda x: F.regexp_extract(x["value"], ASSIGNMENT, 1)), lambda v: v.rlike("[0-9]") & (F.length(v) >= 16))
    secrets = F.concat(assigned, *[F.transform(c, lambda x: x["value"]) for c in ("access", "hex")])
    plain = F.filter(F.array_distinct(F.regexp_extract_all("text", F.lit("[A-Za-z_-]{6,}"), F.lit(0))),
                     lambda w: ~w.rlike(f"{ACCESS_KEY}|{HEX}"))
    labelled = sample.select(F.explode(F.concat(F.transform(secrets, lambda s: F.struct(F.lit(1).alias("random"), s.alias("string"))),
                                                F.transform(plain, lambda s: F.struct(F.lit(0).alias("random"), s.alias("string")))))
                             .alias("x")).select("x.*").distinct().withColumn("codes", _codes(F.col("string")))
    size = len(ALPHABET) + 1
    pairs = labelled.select("random", F.explode(F.transform(F.slice("codes", 2, F.length("string")),
                                                            lambda c, i: F.get("codes", i) * size + c)).alias("pair"))
    # At most two rows per pair of characters come to the driver.
    counts = {(r.random, r.pair): r["count"] for r in pairs.groupBy("random", "pair").count().collect()}
    ratios = []
    for first in range(size):
        row = [[counts.get((kind, first * size + second), 0) + 1 for second in range(size)] for kind in (1, 0)]
        totals = [sum(x) for x in row]
        ratios += [math.log(a / totals[0]) - math.log(b / totals[1]) for a, b in zip(*row)]
    return ratios


def _beside_known(found: str) -> Column:
    """The matches of the array column ``found``, without what ``known_spans`` cover and one joining
    sign next to it. What is left of a match on either side of a known span is an entry of its own."""
    def pieces(x):
        inside = lambda at: F.exists(x["known"], lambda k: (k["start"] <= at) & (at < k["end"]))
        starts = F.filter(F.array_distinct(F.concat(F.array(x["start"]), F.transform(x["known"], lambda k: k["end"]))),
                          lambda at: (at < x["end"]) & ~inside(at))
        until = lambda at: F.coalesce(F.array_min(F.filter(F.transform(x["known"], lambda k: k["start"]), lambda s: s > at)), x["end"])
        whole = F.transform(starts, lambda at: piece(x, at, until(at)))
        return F.transform(whole, lambda p: piece(x, p["start"] + ((p["start"] > x["start"]) & p["value"].rlike("^[+/_=-]")).cast("int"),
                                                  p["end"] - ((p["end"] < x["end"]) & p["value"].rlike("[+/_=-]$")).cast("int")))

    def piece(x, start, end):
        return F.struct(start.alias("start"), end.alias("end"), F.substring(x["value"], start - x["start"] + 1, end - start).alias("value"))

    matches = F.transform(with_touching(found, "known_spans"), lambda x: F.struct(
        x["match"]["start"].alias("start"), x["match"]["end"].alias("end"), x["match"]["value"].alias("value"), x["spans"].alias("known")))
    return F.flatten(F.transform(matches, lambda x: F.when(F.size(x["known"]) > 0, pieces(x)).otherwise(F.array(piece(x, x["start"], x["end"])))))


def find_secrets(docs: DataFrame, ratios: list[float] | None = None) -> DataFrame:
    """``docs`` with ``assign``, ``access`` and ``hex`` (matches of known formats), ``known_spans``
    and ``spans`` (those and random strings, of kind ``random``), over whole texts.

    A null or empty text has no spans and comes out empty. Texts are judged one by one, so repeated
    rows, null ids and an empty table need no care; columns of ``docs`` named like the ones added
    are replaced. Without ``ratios`` they are fitted on ``docs``."""
    ratios = ratios or fit_string_model(docs)
    size = len(ALPHABET) + 1
    # One constant array, looked up by pair number.
    table = F.split(F.lit(",".join(f"{x:.6f}" for x in ratios)), ",").cast("array<double>")
    found = with_matches(_with_formats(docs), "random", "text", LONG_STRING, F.col("text").rlike(LONG_STRING))
    start = F.struct(F.lit(0.0).alias("sum"), F.lit(0).alias("last"))
    step = lambda s, c: F.struct((s["sum"] + F.get(table, s["last"] * size + c)).alias("sum"), c.alias("last"))
    odds = lambda string: F.aggregate(F.slice(_codes(string), 2, F.length(string)), start, step, lambda s: s["sum"])
    known = F.array_sort(F.concat(as_spans("assign", "assign", 0), as_spans("access", "access", 1), as_spans("hex", "hex", 2)))
    found = found.withColumn("known_spans", known)
    # Numbers alone are no secrets: their digits always look random.
    new = F.filter(_beside_known("random"), lambda x: x["value"].rlike(f"^{LONG_STRING}$") & x["value"].rlike("[A-Za-z]") & (odds(x["value"]) > math.log(LEAST_ODDS)))
    return found.withColumn("spans", F.array_sort(F.concat("known_spans", as_spans(new, "random", 3)).cast(SPANS))).drop("random")


def redact(found: DataFrame, mark: str = "[secret]") -> DataFrame:
    """The rows of :func:`find_secrets` with each span of their texts replaced by ``mark``."""
    # Overlapping spans are cut out once: each starts where those before it have ended.
    step = lambda s, x: F.struct(
        F.when(x["end"] > s["at"], F.concat(s["done"], F.array(F.concat(
            F.substring("text", s["at"] + 1, F.greatest(x["start"] - s["at"], F.lit(0))),
            F.when(x["start"] >= s["at"], mark).otherwise("")))))
        .otherwise(s["done"]).alias("done"), F.greatest(s["at"], x["end"]).alias("at"))
    start = F.struct(F.array().cast("array<string>").alias("done"), F.lit(0).alias("at"))
    clean = F.aggregate("spans", start, step, lambda s: F.concat(F.array_join(s["done"], ""), F.substring("text", s["at"] + 1, F.length("text"))))
    return found.withColumn("text", F.when(F.size("spans") > 0, clean).otherwise(F.col("text")))
