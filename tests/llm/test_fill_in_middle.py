"""Fill-in-the-middle examples against plain Python string cutting."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from xrayflow.llm.fill_in_middle import MultibyteIndex, fill_in_middle, restore

UNITS = {"line": r"[^\n]*\n|[^\n]+", "character": r"(?s)."}


def plain_version(doc_id, text, unit, percent=100, suffix_first=50):
    text = text or ""
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    units = re.findall(UNITS[unit], text)
    n = len(units)
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h3 % 100 >= percent:
        return doc_id, n, "plain", None, None, text, text
    low, high = sorted((h1 % (n + 1), h2 % (n + 1)))
    prefix, middle, suffix = ("".join(part) for part in (units[:low], units[low:high], units[high:]))
    if h4 % 100 < suffix_first:
        return doc_id, n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}", text
    return doc_id, n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}", text


def odd_texts():
    rnd = random.Random(4)
    letters = ["a", "b", " ", "\n", "\n", "\r\n", "é", "ß", "語", "😀", " ", "<", "S", ">", "<P", "\t"]
    texts = [None, "", "\n", "\n\n", "one line", "ends\n", "<P>", "a <M> b", "é" * 5000, "语言\n" * 3000, "x" * 300_000,
             "".join(f"line {i} é\n" for i in range(40_000))]
    return texts + ["".join(rnd.choice(letters) for _ in range(rnd.randrange(60))) for _ in range(300)]


@pytest.mark.parametrize("unit, percent", [("line", 100), ("character", 70)])
def test_examples_match_plain_cutting(spark, unit, percent):
    rows = [*enumerate(odd_texts()), (3, "repeated\nid"), (3, "repeated\nid"), (None, "no\nid\n")]
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id long, text string, n int, form string")
    got = fill_in_middle(docs, unit=unit, percent=percent)
    got = got.withColumn("restored", restore(F.col("output"), F.col("form"))).collect()
    want = [plain_version(i, t, unit, percent) for i, t in rows]
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)
    assert {r.form for r in got} == {"plain", "psm", "spm"}


def test_no_documents(spark):
    assert fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_positions_convert_both_ways():
    for text in odd_texts()[8:60]:
        data = np.frombuffer(text.encode(), np.uint8)
        index = MultibyteIndex(data)
        chars = np.arange(len(text) + 1)[:500]
        starts = np.array([len(text[:c].encode()) for c in chars])
        assert index.chars == len(text)
        assert (index.to_byte(chars) == starts).all() and (index.to_char(starts) == chars).all()
