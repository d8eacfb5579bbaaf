import random

import pytest

from xrayflow.llm.components import connected_components
from xrayflow.llm.near_duplicates import near_duplicates


def words(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()


def brute_force(rows, length=4):
    sets = []
    for _, text in rows:
        w = words(text)
        sets.append({tuple(w[i:i + length]) for i in range(len(w) - length + 1)} or ({tuple(w)} if w else set()))
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                root[find(i)] = find(j)
    lowest = {}
    for i, (doc_id, _) in enumerate(rows):
        lowest[find(i)] = min(lowest.get(find(i), doc_id), doc_id)
    return sorted((d, len(s), lowest[find(i)], d == lowest[find(i)]) for i, ((d, _), s) in enumerate(zip(rows, sets)))


def run(spark, rows):
    df = spark.createDataFrame(rows, "doc_id long, text string")
    return sorted(tuple(r)[:4] for r in near_duplicates(df).collect())


def edited_copies(seed, groups=12, copies=14):
    """Made-up texts: originals, copies with some words replaced, and a common first line."""
    rnd = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)]
    rows = []
    for _ in range(groups):
        base = [rnd.choice(vocabulary) for _ in range(rnd.choice([15, 60, 200]))]
        for _ in range(copies):
            copy = [rnd.choice(vocabulary) if rnd.random() < rnd.choice([0, 0.01, 0.03, 0.05]) else w for w in base]
            rows.append("All rights reserved by the author\n" + " ".join(copy))
    rnd.shuffle(rows)
    return list(enumerate(rows, start=100))


@pytest.mark.parametrize("seed", [1, 2])
def test_components_match_brute_force(spark, seed):
    rows = edited_copies(seed)
    assert run(spark, rows) == brute_force(rows)


def test_odd_rows(spark):
    long_text = " ".join(f"x{i}" for i in range(30000))
    rows = [(5, None), (6, ""), (7, " \n\t"), (8, "One"), (3, "one"), (9, "one two"), (10, "one two three four five"),
            (11, long_text), (12, long_text.upper().replace("X", "x") + " end"), (13, "été x a b c d"), (14, "ÉTÉ x a b c d")]
    assert run(spark, rows) == brute_force(rows)


def test_repeated_rows_null_ids_and_extra_columns(spark):
    df = spark.createDataFrame([(1, "a b c d e", 5), (1, "a b c d e", 5), (None, "a b c d e", 6), (None, "z", 7)],
                               "doc_id long, text string, key int")
    got = sorted(((r.doc_id, r.component_id, r.kept) for r in near_duplicates(df).collect()), key=str)
    assert got == sorted([(1, 1, True), (1, 1, True), (None, 1, False), (None, None, True)], key=str)


def test_empty_table(spark):
    assert run(spark, []) == []


def test_components_of_a_path_and_a_ring(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 101), (101, 102), (102, 100), (7, 7)]
    got = dict(connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert got == {**{i: 0 for i in range(41)}, 100: 100, 101: 100, 102: 100}
