"""Quality rules for texts whose limits adapt to the language and source of the text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from xrayflow.llm.staging import store
from xrayflow.llm.text_columns import WHITE_SPACE, covered, window_hashes, words_between

REPEAT_WORDS = 5


def measure_texts(docs: DataFrame) -> DataFrame:
    """``docs`` with measures of every whole text; a null text has no words and no lines."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    measured = (docs.withColumns({"_words": words_between(text, WHITE_SPACE), "_lines": lines})
                .withColumn("_windows", window_hashes("_words", REPEAT_WORDS)))
    # Only texts with a repeated window are sorted to find where it stands.
    placed = F.array_sort(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    measured = measured.withColumn(
        "_placed", F.when(F.size(F.array_distinct("_windows")) < F.size("_windows"), placed))
    same = lambda x, i, by: F.coalesce(F.try_element_at("_placed", i + 1 + by)["h"] == x["h"], F.lit(False))
    twice = F.filter("_placed", lambda x, i: same(x, i, 1) | ((i > 0) & same(x, i, F.when(i > 0, -1).otherwise(1))))
    runs = F.array_sort(F.transform(twice, lambda x: F.struct(x["i"].alias("start"), F.lit(REPEAT_WORDS).alias("length"))))
    return measured.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_repeat_words": F.coalesce(covered(runs), F.lit(0)).cast("long"),
    }).drop("_words", "_lines", "_windows", "_placed")


# Counts that are judged by how many of them a text has per word.
COUNTS = {"symbols": "n_symbols", "letters": "word_chars", "repeated_lines": "n_dup_lines"}
# Rates between these quantiles of a group are usual there.
OUTER = (0.1, 0.9)
# A text is out of line this many standard deviations of a chance count beyond the usual rates.
DEVIATIONS = 5
# A group's own quantiles weigh as much as its language's once it has this many texts.
PRIOR_TEXTS = 50


def adaptive_limits(measured: DataFrame) -> DataFrame:
    """``lang``, ``source`` and the lowest and highest usual rate of each count.

    Every group has one quantile sketch per rate, filled by each task and then merged. The
    sketches of a language are merged from those of its sources, so texts are read once. The
    fewer texts a group has, the more its limits lean on its language, and those on all texts."""
    names = list(COUNTS)
    sketches = store(measured.groupBy("lang", "source").agg(*[F.kll_sketch_agg_double(m).alias(m) for m in names]), "quality-sketches")
    merged = [F.kll_merge_agg_double(m).alias(m) for m in names]
    by_lang = sketches.groupBy(F.col("lang").alias("of_lang")).agg(*merged).withColumnsRenamed({m: f"lang_{m}" for m in names})
    everything = sketches.agg(*merged).withColumnsRenamed({m: f"all_{m}" for m in names})
    # ``everything`` is one row, ``by_lang`` one row per language.
    table = sketches.join(by_lang, F.col("lang").eqNullSafe(F.col("of_lang"))).crossJoin(F.broadcast(everything))

    def usual(measure: str, share: float) -> Column:
        rate = None
        for level in (f"all_{measure}", f"lang_{measure}", measure):
            n = F.kll_sketch_get_n_double(level)
            own = F.when(n > 0, F.kll_sketch_get_quantile_double(level, F.lit(share)))
            rate = own if rate is None else F.coalesce((n * own + PRIOR_TEXTS * rate) / (n + PRIOR_TEXTS), rate)
        return rate

    return store(table.select("lang", "source", *[usual(m, share).alias(f"{side}_{m}") for m in names
                                                  for side, share in zip(("least", "most"), OUTER)]), "quality-limits")


def judge_quality(docs: DataFrame) -> DataFrame:
    """Measures and verdict for every whole text of ``docs (doc_id, text, lang, source)``.

    ``base_failed`` marks texts of fewer than ten words and texts where more than a fifth of the
    words stand in a repeated run of five. The others are ``kept`` unless they have far more or fewer
    symbols, letters or repeated lines than a text of their length would have by chance at the rates
    usual for their language and source. A null or empty text fails. Null languages and sources form
    groups of their own, repeated rows are judged alike, further columns are ignored and an empty
    table gives an empty result."""
    rates = {m: F.when(F.col("n_words") > 0, F.col(n) / F.col("n_words")) for m, n in COUNTS.items()}
    measured = store(measure_texts(docs.select("doc_id", "text", "lang", "source")).drop("text").withColumns(rates), "quality-measures")
    limits = adaptive_limits(measured).withColumnsRenamed({"lang": "of_lang", "source": "of_source"})
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    usual = F.lit(True)
    for m, n in COUNTS.items():
        least, most = (F.col(f"{side}_{m}") * F.col("n_words") for side in ("least", "most"))
        # A count that is expected to be ``c`` varies by about the root of ``c``.
        usual &= F.coalesce(F.col(n).between(least - DEVIATIONS * F.sqrt(least + 1), most + DEVIATIONS * F.sqrt(most + 1)), F.lit(True))
    same_group = F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source"))
    return measured.join(limits, same_group, "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & usual).alias("kept"))
