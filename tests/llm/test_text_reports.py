"""The DataFrame operators on texts against plain Python, on stored and made-up rows."""

import random

import pytest
from brute_force import PERSONAL, SECRETS, benchmark_hits, quality_measures, spans, without_repeats

from xrayflow.llm.benchmark_overlap import benchmark_overlap
from xrayflow.llm.personal_data import find_personal_data, fit_span_classifier
from xrayflow.llm.repeated_passages import remove_repeats
from xrayflow.llm.secret_scan import find_secrets, fit_string_model, redact
from xrayflow.llm.text_quality import judge_quality

# All credentials, addresses and numbers below are made up for the test.
KEY = "AKIA" + "Q7ZT2M9XK4WB8RLC"


def passages(seed=3):
    """Made-up texts that repeat passages of each other and of themselves, and odd ones."""
    rnd = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(60)] + ["Été", "x y"]
    pool = [[rnd.choice(vocabulary) for _ in range(rnd.choice([9, 19, 20, 21, 35, 60]))] for _ in range(12)]
    texts = [None, "", " \n ", "one", "same " * 70, " ".join(f"n{i % 9000}" for i in range(20000))]
    for _ in range(60):
        parts = [rnd.choice(pool) if rnd.random() < 0.6 else [rnd.choice(vocabulary) for _ in range(rnd.randrange(25))]
                 for _ in range(rnd.randrange(1, 6))]
        texts.append(rnd.choice([" ", "\n", "\t "]).join(" ".join(p) for p in parts))
    return list(enumerate(texts, start=10))


def marked_texts():
    """Made-up texts full of near misses of the fixed formats."""
    rnd = random.Random(8)
    pieces = ["a@b.c", "a@b", "@", "a.b-c@d-e.f.g", "1.2.3.4", "256.1.1.1", "1.2.3.4.5.6.7.8", "4111 1111 1111 1111", "4111111111111112",
              "+1 (269) 555-3296", "+12", "+", "0", "-", " ", ".", "é", "😀", "password=hunter2hunter2", "Token : 'abc'", "api_key=",
              "SECRET=\"abcdefgh\"", KEY, "AKIA12", "0123456789abcdef" * 2, "deadbeef", "=", ":", "\n", "a" * 40]
    texts = [None, "", "x" * 50000, "1 " * 30000, "a@" * 20000]
    return list(enumerate(texts + ["".join(rnd.choice(pieces) for _ in range(rnd.randrange(1, 14))) for _ in range(400)]))


def documents(spark, rows):
    return spark.createDataFrame([(i, t, "en", None, 1, "x") for i, t in rows],
                                 "doc_id long, text string, lang string, source string, spans int, words string")


def by_id(rows):
    return sorted(tuple(r) for r in rows)


def test_repeated_passages(spark):
    rows = passages()
    got = remove_repeats(documents(spark, rows)).collect()
    assert by_id(got) == sorted(without_repeats(rows))


def test_repeated_rows_are_one_text(spark):
    text = " ".join(f"v{i}" for i in range(30))
    got = remove_repeats(documents(spark, [(1, text), (1, text), (None, text)])).collect()
    assert sorted(((r.doc_id, r.n_removed) for r in got), key=str) == [(1, 0), (1, 0), (None, 30)]


def test_quality_measures(spark):
    rows = [*passages(), (1, "a\na\n\n\nb *|\n a\nb *|"), (2, "short | $$ text")]
    got = judge_quality(documents(spark, rows)).drop("kept").collect()
    assert by_id(got) == sorted(quality_measures(rows))


def test_quality_limits_follow_the_source(spark):
    """Signs are usual in one made-up source and out of line in the other."""
    rnd = random.Random(1)
    text = lambda sign: " ".join(f"word{rnd.randrange(10**6)}{sign}" for _ in range(40))
    rows = [(i, text("$" if i % 2 else ""), "en", "shop" if i % 2 else "news") for i in range(600)] + [(1000, text("$"), "en", "news")]
    got = judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    assert [r.doc_id for r in got.where("not kept").collect()] == [1000]


def test_small_sources_lean_on_their_language(spark):
    """Made-up texts: signs in a source of one text are judged by the other texts of its language."""
    rnd = random.Random(2)
    text = lambda sign: " ".join(f"word{rnd.randrange(10**6)}{sign}" for _ in range(40))
    rows = [(i, text("$" if i % 2 else ""), "de" if i % 2 else "en", "a") for i in range(400)]
    rows += [(1000, text("$"), "en", "new"), (1001, text("$"), "de", "new"), (1002, text(""), "en", None)]
    got = judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    assert [r.doc_id for r in got.where("not kept").collect()] == [1000]


def test_personal_data_formats(spark):
    rows = marked_texts()
    got = {r.doc_id: [(s.start, s.kind, s.end) for s in r.base] for r in find_personal_data(documents(spark, rows)).collect()}
    assert got == {i: spans(t, PERSONAL) for i, t in rows}


def test_disguised_personal_data_is_added(spark):
    """Made-up spans that no fixed format covers, among numbers that are not personal."""
    rows = [(i, f"Please call our phone (030) {1000 + i}-4455 today") for i in range(40)]
    rows += [(100 + i, f"see order {20240000 + i} of this year") for i in range(40)]
    rows += [(200, "write mail to jane.roe (at) example (dot) com now")]
    got = {r.doc_id: [rows_text[s.start:s.end] for s in r.spans] for r in find_personal_data(documents(spark, rows)).collect()
           for rows_text in [dict(rows)[r.doc_id]]}
    assert got[3] == ["(030) 1003-4455"]
    assert got[103] == []


@pytest.mark.parametrize("size", [1, 100, 1_000_000])
def test_spans_without_a_vote_for_them_are_not_personal(size):
    """Made-up counts of votes on form, lists and words, and a class of length."""
    counts = {(-1, 0, 0, 1): size, (-1, 1, 0, 1): size // 2 + 1, (-1, 0, 1, 1): size // 5, (0, 0, 0, 1): size, (-1, 1, -1, 1): size // 5}
    assert not fit_span_classifier(counts) & {(-1, 0, 0, 1), (0, 0, 0, 1), (-1, 1, -1, 1)}


@pytest.mark.parametrize("ending", ["com", "pl", "ca", "br"])
def test_spelled_out_addresses_of_all_endings_are_added(spark, ending):
    """Made-up addresses whose signs are written as words."""
    rows = [(i, f"write to jane{i} (at) example (dot) {ending} today") for i in range(20)]
    rows += [(20, f"see jane20 (at) example (dot) {ending} today")]
    got = {r.doc_id: [dict(rows)[r.doc_id][s.start:s.end] for s in r.spans] for r in find_personal_data(documents(spark, rows)).collect()}
    assert got == {i: [f"jane{i} (at) example (dot) {ending}"] for i, _ in rows}


def test_secret_formats(spark):
    rows = marked_texts()
    got = {r.doc_id: [(s.start, s.kind, s.end) for s in r.known_spans] for r in find_secrets(documents(spark, rows)).collect()}
    assert got == {i: spans(t, SECRETS) for i, t in rows}


def assigned_keys():
    """A maker of made-up keys, and texts of identifiers that assign one each."""
    rnd = random.Random(4)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    key = lambda n: "".join(rnd.choice(letters) for _ in range(n))
    syllables = ["con", "fig", "ure", "set", "ting", "val", "ue", "in", "stal", "la", "tion", "ser", "ver", "Na", "me", "_"]
    word = lambda: "".join(rnd.choice(syllables) for _ in range(rnd.randrange(3, 7)))
    return key, [(i, " ".join(word() for _ in range(40)) + f" token={key(40)}") for i in range(300)]


def test_random_strings_are_found_and_hidden(spark):
    """A made-up key without any known format, beside long identifiers; others are assigned by name."""
    key, rows = assigned_keys()
    rows += [(1000, f"see {key(36)} here"), (1001, "the internationalization_of_connection_settings is done")]
    found = find_secrets(documents(spark, rows))
    got = {r.doc_id: r.text for r in redact(found).where("doc_id >= 1000").collect()}
    assert got == {1000: "see [secret] here", 1001: rows[-1][1]}


def test_random_strings_joined_to_known_secrets_are_hidden(spark):
    """Made-up keys written right beside a key id or a run of hex digits."""
    key, rows = assigned_keys()
    ratios = fit_string_model(documents(spark, rows))
    texts = {f"{KEY}/{key(40)}": "[secret]/[secret]", f"{key(40)}+{KEY}": "[secret]+[secret]",
             f"{key(40)}={KEY}_{'0123456789abcdef' * 2}-{key(40)}": "[secret]=[secret]_[secret]-[secret]",
             f"{KEY}/settings_of_the_connection": "[secret]/settings_of_the_connection"}
    found = find_secrets(documents(spark, [(i, f"see {t} here") for i, t in enumerate(texts)]), ratios)
    assert {r.doc_id: r.text for r in redact(found).collect()} == {i: f"see {t} here" for i, t in enumerate(texts.values())}


def test_benchmark_overlap(spark):
    rows = passages()
    items = [(1, " ".join(rows[20][1].split()[:30]).upper().replace("É", "é")), (2, rows[30][1]), (3, "W3, w4"), (12, "same same same"),
             (4, None), (5, "--")]
    got = benchmark_overlap(documents(spark, rows), spark.createDataFrame(items, "item_id long, text string")).drop("text_key").collect()
    assert by_id(got) == sorted(benchmark_hits(rows, items))


@pytest.mark.parametrize("run", [remove_repeats, judge_quality, find_personal_data, find_secrets])
def test_empty_tables(spark, run):
    assert run(documents(spark, [])).count() == 0


def test_empty_benchmark(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    assert [tuple(r)[:4] for r in benchmark_overlap(documents(spark, [(1, "a b")]), none).collect()] == [(1, 2, 0, [])]
    assert benchmark_overlap(documents(spark, []), none).count() == 0


@pytest.mark.parametrize("find", [find_personal_data, find_secrets])
def test_one_text_with_very_many_matches(spark, find):
    """A made-up log with an address and a key on each of 20,000 lines."""
    line = "10.0.0.1 call 030 1234-4455 token=abcdefgh12 é\n"
    row = find(documents(spark, [(1, line * 20_000), (2, "none")])).where("doc_id = 1").first()
    rank = "ip" if find is find_personal_data else "assign"
    known = [s for s in row["spans"] if s.kind == rank]
    at = line.index("10." if rank == "ip" else "token")
    assert [s.start for s in known] == [at + i * len(line) for i in range(20_000)]
