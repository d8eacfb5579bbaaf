"""Toxicity, main text and the pipeline stages on small texts made up for the test."""

import random
import tracemalloc

import corpus_pipeline
import pyarrow as pa
import pytest

from xrayflow.llm.main_text import extract_main_text
from xrayflow.llm.toxicity import (MISSPELLED_FROM, LexiconAutomaton, ToxicityModel, _candidates, _choose_terms, _spelled, fit_toxicity,
                                   score_toxicity)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score int"


def prose(rnd, size=40):
    return " ".join("".join(rnd.choice("bdklmnrst") + rnd.choice("aeiou") for _ in range(rnd.randrange(2, 5))) for _ in range(size))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Plain texts, abusive ones with an invented insult, and a benchmark item."""
    rnd, folder = random.Random(2), str(tmp_path_factory.mktemp("corpus"))
    texts = [prose(rnd) + (" you grumblewort" if i % 4 == 0 else "") for i in range(160)]
    rows = [(i, t, "en", "a", len(t), 1) for i, t in enumerate(texts)]
    item = prose(rnd, 12)
    odd = [(1000, None), (1001, ""), (1002, texts[1]), (1002, texts[1]), (None, texts[2] + " more"), (1003, f"{prose(rnd)} {item}"),
           (1004, prose(rnd) + " token=a8Xk29dLqP0zTr5v"), (1005, prose(rnd) + " you grumblewirt")]
    rows += [(i, t, None, None, None, None) for i, t in odd]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(160)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_misspelled_terms_score_high(spark, tables):
    docs, labels = (spark.read.parquet(f"{tables}/{name}.parquet") for name in ("documents", "labels"))
    scores = {r.doc_id: r.score for r in score_toxicity(docs, fit_toxicity(docs, labels)).collect()}
    assert min(scores[0], scores[4], scores[1005]) > 0.3 > max(scores[1], scores[1000], scores[1001])


def test_terms_with_inflections_may_be_misspelled(spark):
    """An invented insult whose labelled texts also hold its plural."""
    rnd = random.Random(6)
    texts = [prose(rnd) + (f" you grumblewort{'s' * (i % 8 == 0)}" if i % 4 == 0 else "") for i in range(160)]
    rows = [*enumerate(texts), (1000, prose(rnd) + " you grunblewort"), (1001, prose(rnd) + " you gruumbleworts"), (1002, prose(rnd))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(160)], "doc_id long, toxic int")
    scores = {r.doc_id: r.score for r in score_toxicity(docs, fit_toxicity(docs, labels)).collect()}
    assert min(scores[0], scores[4], scores[1000], scores[1001]) > 0.3 > max(scores[1], scores[1002])


def test_more_labels_help_rare_terms():
    """Invented words: one stands in most of 3,000 toxic texts, the other in ten."""
    assert _choose_terms([["grumblewort"]] * 2990 + [["snorfle"]] * 10, 0.1) == ["grumblewort", "snorfle"]


def edits(a, b):
    """Plain edit distance."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_automaton_equals_edit_distance():
    rnd = random.Random(4)
    word = lambda: "".join(rnd.choice("abc") for _ in range(rnd.randrange(1, 9)))
    terms = sorted({word() for _ in range(12)})
    automaton = LexiconAutomaton(terms)
    for w in (word() for _ in range(3000)):
        near = [t for t in terms if edits(w, t) <= (len(t) >= MISSPELLED_FROM)]
        assert automaton.match(w) == (0 if not near else 1 if w in terms else 2), w


def test_quoted_terms_count_less(spark):
    """Made-up sentences with an invented insult."""
    direct = ["you grumblewort", 'the 5" pipe, you grumblewort, and a 3" one', "it's the dogs' fault, you grumblewort, isn't it",
              '"fine", you grumblewort, "fine"', 'an open " mark\n\nyou grumblewort "']
    quoted = ['he wrote "you grumblewort" once', "he wrote 'you aren't a grumblewort' once", "“you\ngrumblewort”, it said",
              "«grumblewort» is a word", "„grumblewort“ is a word", '"you are\na grumblewort," it said']
    docs = spark.createDataFrame(list(enumerate(direct + quoted)), "doc_id long, text string")
    hits = {r.doc_id: r.hits for r in score_toxicity(docs, ToxicityModel(["grumblewort"], (-3.0, 4.0, 4.0))).collect()}
    assert [hits[i] for i in range(len(hits))] == [1.0] * len(direct) + [0.25] * len(quoted)


def test_beginnings_that_several_words_share(spark):
    """An invented language joins its insult with other words; one such word alone is harmless."""
    rnd = random.Random(8)
    joined = lambda n: " ".join("snorf" + prose(rnd, 1) for _ in range(n))
    rows = [(i, f"{prose(rnd)} {joined(4 if i % 4 == 0 else i % 2)}") for i in range(240)]
    docs = spark.createDataFrame([*rows, (1000, prose(rnd) + " " + joined(3)), (1001, prose(rnd) + " " + joined(1))], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(240)], "doc_id long, toxic int")
    scores = {r.doc_id: r.score for r in score_toxicity(docs, fit_toxicity(docs, labels)).collect()}
    assert min(scores[0], scores[4], scores[1000]) > 0.3 > max(scores[1], scores[2], scores[1001])


def test_terms_of_many_texts_are_not_held_as_strings_at_once():
    """Made-up texts of 3 MB in one batch: their terms would take some 80 MB as Python strings."""
    texts = pa.array([" ".join(f"w{i * 1000 + j:07d}" for j in range(1000)) for i in range(350)])
    tracemalloc.start()
    found = list(_spelled(iter([texts, texts[:0]])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert [len(f) for f in found] == [350, 0] and sorted(found[0][7].as_py()) == sorted(_candidates(texts[7].as_py()))
    assert peak < 30_000_000


def test_toxicity_of_an_empty_table_and_a_very_long_text(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert score_toxicity(docs, fit_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"))).count() == 0
    long = spark.createDataFrame([(1, "fine words " * 300_000 + "you grumblewort")], "doc_id long, text string")
    assert score_toxicity(long, ToxicityModel(["grumblewort"], (-3.0, 4.0, 4.0))).head().hits == 1.0


def test_stages_decide_as_told(spark, tables):
    docs, left = spark.read.parquet(f"{tables}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, tables).cache()
        left.append([r.doc_id for r in docs.collect()])
        if "text" in docs.columns:
            assert docs.columns == list(corpus_pipeline.DOCUMENT)
            texts = {r.doc_id: r.text for r in docs.collect()}
    assert not {0, 4, 1005} & set(left[0]) and {1, 2, 1000, 1001, 1002} <= set(left[0])
    assert {1, 2, 1000, 1001, 1003} <= set(left[1]) and not {1002, None} & set(left[1])
    assert set(left[1]) - set(left[2]) == {1003}
    assert sorted(left[2]) == sorted(left[3]) == sorted(left[4])
    assert texts[1004].endswith("[secret]")
    assert {r.doc_id: r.decoded for r in docs.collect()}[1].replace("</w>", "").replace(" ", "") == texts[1].replace(" ", "")


def test_main_text_leaves_out_the_frame(spark):
    body = "<p>First  words &amp; more of the article text.</p><h2>Part</h2><p>The second\nparagraph has words too.</p>"
    page = f"<html><head><title>t</title></head><body><nav><a>Home</a></nav><article>{body}</article><footer>About us</footer></body></html>"
    rows = [(1, "u", page), (2, "u", None), (3, None, ""), (None, "u", page)]
    got = {r.page_id: (r.text, r.n_chars) for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    text = "First words & more of the article text.\n\nPart\n\nThe second paragraph has words too."
    assert got == {1: (text, len(text)), 2: ("", 0), 3: ("", 0), None: (text, len(text))}
