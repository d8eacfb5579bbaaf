"""Passages that texts share with benchmark items, found by winnowed fingerprints.

Of every ``GRAM``-word hash in a sliding window of ``WINDOW - GRAM + 1`` hashes the smallest is
kept. Two texts that share ``WINDOW`` consecutive words keep the same hash for them, so no shared
passage of that length is missed. Texts whose fingerprints meet those of an item are then
compared window by window, on the words themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from xrayflow.llm.staging import store
from xrayflow.llm.text_columns import NOT_ALPHANUMERIC, covered, lower_ascii, positions, window_hashes, words_between

WINDOW, GRAM = 10, 5


def _words(text: str) -> Column:
    return words_between(lower_ascii(F.col(text).cast("string")), NOT_ALPHANUMERIC)


def _smallest_hashes(grams: str) -> Column:
    """The fingerprint of each ``WINDOW``-word window, from the hashes of its grams."""
    kept = WINDOW - GRAM + 1
    return F.transform(positions(F.size(grams) - (kept - 1)), lambda i: F.array_min(F.slice(grams, i + 1, F.lit(kept))))


def _with_fingerprints(frame: DataFrame, short: list[int]) -> DataFrame:
    """``frame (words)`` with ``marks``: fingerprints of all windows, and hashes of all runs of the
    lengths in ``short``."""
    marks = F.array_distinct(_smallest_hashes("grams"))
    for length in short:
        marks = F.concat(marks, F.array_distinct(window_hashes("words", length)))
    return frame.withColumn("grams", window_hashes("words", GRAM)).withColumn("marks", marks).drop("grams")


def _windows(words: str, length: int) -> Column:
    """``(start, length, passage)`` of every run of ``length`` words."""
    return F.transform(positions(F.size(words) - (length - 1)), lambda i: F.struct(
        i.alias("start"), F.lit(length).alias("length"), F.array_join(F.slice(words, i + 1, F.lit(length)), " ").alias("passage")))


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """How much of every whole text of ``docs (doc_id, text)`` also stands in ``benchmark (item_id, text)``.

    Words are runs of letters and digits with A-Z lowered. A passage of an item is any ten of its
    words in a row; an item of fewer words is one passage. Returns one row per input row: ``doc_id``,
    ``n_words``, ``n_hit`` (words inside a passage), ``items`` (ids with a passage in the text, as
    sorted strings) and ``text_key`` (equal for equal texts).

    Null and wordless texts or items share nothing. Equal texts are compared once, so repeated rows
    and ids do no harm. Null item ids name no item, but their passages still hit. Further columns are
    ignored; an empty table on either side gives no hits."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), _words("text").alias("words")).where("size(words) > 0")
    size = F.least(F.size("words"), F.lit(WINDOW))
    # At most nine numbers: the lengths of items that are shorter than a window.
    short = sorted(r.n for r in items.where(f"size(words) < {WINDOW}").select(F.size("words").alias("n")).distinct().collect())
    passages = F.when(size == WINDOW, _windows("words", WINDOW))
    for length in short:
        passages = passages.when(size == length, _windows("words", length))
    passages = store(items.select("item_id", F.explode(passages).alias("p")).select("item_id", "p.length", "p.passage").distinct(),
                     "benchmark-passages")
    marks = F.when(F.size("words") >= WINDOW, _smallest_hashes("grams"))
    for length in short:
        marks = F.when(F.size("words") == length, window_hashes("words", length)).otherwise(marks)
    marks = store(items.withColumn("grams", window_hashes("words", GRAM)).select(F.explode(marks).alias("mark")).distinct(),
                  "benchmark-marks")

    texts = docs.select(F.col("doc_id"), F.col("text").cast("string").alias("text")).withColumn("text_key", F.md5("text"))
    marked = store(_with_fingerprints(texts.withColumn("words", _words("text")), short)
                   .select("doc_id", "text_key", F.size("words").cast("long").alias("n_words"), "marks"), "benchmark-texts")
    met = marked.select("text_key", F.explode("marks").alias("mark")).join(marks, "mark", "left_semi").select("text_key").distinct()
    near = texts.join(store(met, "benchmark-met"), "text_key", "left_semi").dropDuplicates(["text_key"]).withColumn("words", _words("text"))
    lengths = [WINDOW, *short]
    spans = F.concat(*[_windows("words", n) for n in lengths])
    spans = near.select("text_key", F.explode(spans).alias("p")).select("text_key", "p.*")
    found = store(spans.join(passages, ["length", "passage"]).select("text_key", "start", "length", "item_id"), "benchmark-hits")
    places = found.groupBy("text_key", "start", "length").agg(F.lit(1)).groupBy("text_key").agg(
        F.array_sort(F.collect_list(F.struct("start", "length"))).alias("spans"))
    named = found.select("text_key", "item_id").distinct().groupBy("text_key").agg(F.array_sort(F.collect_list("item_id")).alias("items"))
    hits = places.select("text_key", covered(F.col("spans")).cast("long").alias("n_hit")).join(named, "text_key")
    return marked.drop("marks").join(hits, "text_key", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"), "text_key")
