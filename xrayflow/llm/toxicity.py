"""Toxicity scores from a learned lexicon that also finds misspelled terms.

Terms are words, or beginnings shared by many words, that stand out in texts labelled toxic. Some
beginnings stand out only where several words of one text share them: languages that join words
spell one insult in many ways. The terms form a trie. Its intersection with a Levenshtein automaton of one edit is built state by
state as words are read, so most words leave it after two or three letters. Hits are
weighed by their surroundings: a term inside a quotation counts a quarter of one used
directly. A logistic curve over the weighed hits gives the score.
"""

from __future__ import annotations

import math
import re
from bisect import bisect
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from xrayflow.functions.arrow_stage import bound_batches
from xrayflow.llm.staging import free_name, store
from xrayflow.llm.word_hashes import text_slices
from xrayflow.session import ship_package

WORD = re.compile(r"\w(?:[\w@$*!]*\w)?")
# Quotations begin before a word and end after one, so inch marks and apostrophes begin none. They may
# run over lines, but not over an empty line.
QUOTATION = re.compile(r"""(?<!\w)"(?=\S)(?:[^"\n]|\n(?!\s*\n))*+"(?!\w)
                         | (?<!\w)'(?=\S)(?:[^'\n]|(?<=\w)'(?=\w)|\n(?!\s*\n))*+'(?!\w)
                         | “[^“”]*+” | „[^„“”]*+[“”] | «[^«»]*+» | »[^«»]*+« | ‘(?:[^‘’]|(?<=\w)’(?=\w))*+’""", re.VERBOSE)
QUOTED_WEIGHT = 0.25
# Shorter terms must be spelled exactly: one edit would make too many other words of them.
MISSPELLED_FROM = 5
SHORTEST_BEGINNING, LONGEST_BEGINNING = 4, 8
# So many different words of a text must share a beginning that ends in ``+``.
FAMILY = 3
# Words after which a task forgets those not met since it last did so: texts hold new words without end.
REMEMBERED = 250_000
# A word that has nothing to do with toxicity stands in toxic texts alone no more often than this.
CHANCE = 1e-6


class LexiconAutomaton:
    """Reads words through the terms' trie with at most one edit; states are made on demand.

    A term that ends in ``*`` accepts every word with that beginning, and one that ends in ``=``
    only itself; both must be spelled exactly. Beginnings that end in ``+`` are left to :meth:`family`."""

    def __init__(self, terms: list[str]):
        self.families = {t[:-1] for t in terms if t.endswith("+")}
        self.children: list[dict[str, int]] = [{}]
        self.whole: dict[int, int] = {}
        self.begins: set[int] = set()
        for term in terms:
            if term.endswith("+"):
                continue
            node = 0
            for letter in term.rstrip("*="):
                if letter not in self.children[node]:
                    self.children.append({})
                    self.children[node][letter] = len(self.children) - 1
                node = self.children[node][letter]
            if term.endswith("*"):
                self.begins.add(node)
            else:
                self.whole[node] = 0 if term.endswith("=") else len(term)
        self.start = self._close({(0, 0)})
        self.steps: dict[frozenset, dict[str, frozenset]] = {}

    def _close(self, state: set[tuple[int, int]]) -> frozenset:
        """Add what is reached by leaving out one letter of a term."""
        return frozenset(state | {(child, 1) for node, edits in state if not edits for child in self.children[node].values()})

    def _step(self, state: frozenset, letter: str) -> frozenset:
        out = set()
        for node, edits in state:
            if letter in self.children[node]:
                out.add((self.children[node][letter], edits))
            if not edits:
                out.add((node, 1))
                out.update((child, 1) for child in self.children[node].values())
        return self._close(out)

    def match(self, word: str) -> int:
        """0: no term, 1: a term as spelled, 2: a misspelled term."""
        state = self.start
        for letter in word:
            steps = self.steps.setdefault(state, {})
            after = steps.get(letter)
            if after is None:
                after = steps[letter] = self._step(state, letter)
            state = after
            if not state:
                return 0
            if any((node, 0) in state for node in self.begins):
                return 1
        ends = {edits for node, edits in state if node in self.whole and (not edits or self.whole[node] >= MISSPELLED_FROM)}
        return 0 if not ends else 1 if 0 in ends else 2

    def family(self, word: str) -> str | None:
        """The shortest beginning of ``word`` that counts where several words share it."""
        return next((word[:n] for n in range(SHORTEST_BEGINNING, LONGEST_BEGINNING + 1) if word[:n] in self.families), None)


@dataclass
class ToxicityModel:
    terms: list[str] = field(default_factory=list)
    weights: tuple[float, float, float] = (-3.0, 0.0, 0.0)


HITS = "exact double, near double, misspelled array<string>"


def _hits(docs: DataFrame, model: ToxicityModel, keep: tuple[str, ...]) -> DataFrame:
    """``keep`` columns with the weighed hits of each text and its misspelled hits as words.

    Texts go to Python but do not come back: the kept columns stay in the JVM."""
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = LexiconAutomaton(model.terms)
        known: set[str] = set()
        older: set[str] = set()
        found: dict[str, int] = {}
        families: dict[str, str] = {}
        for batch in batches:
            exact, near, misspelled = np.zeros(len(batch)), np.zeros(len(batch)), [[] for _ in range(len(batch))]
            for row, part in text_slices(batch):
                for i, text in enumerate(part.to_pylist(), start=row):
                    text = text.lower()
                    words = set(WORD.findall(text))
                    fresh = words - known
                    for word in fresh - older:
                        kind = automaton.match(word)
                        if kind:
                            found[word] = kind
                        if family := automaton.family(word):
                            families[word] = family
                    known |= fresh
                    hits = {word: found[word] for word in found.keys() & words}
                    related = families.keys() & words
                    if len(related) >= FAMILY:
                        sizes = Counter(families[word] for word in related)
                        hits = {word: 1 for word in related if sizes[families[word]] >= FAMILY} | hits
                    if hits:
                        quotations = [m.span() for m in QUOTATION.finditer(text)]
                        starts = [start for start, _ in quotations]
                        for hit in WORD.finditer(text):
                            kind = hits.get(hit[0])
                            if kind:
                                before = bisect(starts, hit.start())
                                quoted = before and hit.start() < quotations[before - 1][1]
                                weight = QUOTED_WEIGHT if quoted else 1.0
                                if kind == 1:
                                    exact[i] += weight
                                else:
                                    near[i] += weight
                                    misspelled[i].append(hit[0])
                if len(known) > REMEMBERED:
                    older, known = known, set()
                    found = {word: found[word] for word in found.keys() & older}
                    families = {word: families[word] for word in families.keys() & older}
            yield pa.StructArray.from_arrays([pa.array(exact), pa.array(near), pa.array(misspelled, pa.list_(pa.string()))],
                                             ["exact", "near", "misspelled"])

    ship_package(docs.sparkSession)
    bound_batches(docs)
    # Declared as not deterministic so that a later filter on the score does not evaluate it twice.
    hits = F.arrow_udf(find, HITS).asNondeterministic()
    name = free_name(docs, "hits")
    return docs.select(*keep, hits(F.col("text")).alias(name)).select(*keep, f"{name}.*")


def _candidates(text: str) -> list[str]:
    """The different words of a text and their beginnings, each as a term that would match the text."""
    words = set(re.findall(r"\w{3,40}", text.lower()))
    starts = Counter(w[:n] for w in words for n in range(SHORTEST_BEGINNING, min(len(w), LONGEST_BEGINNING) + 1))
    return [*words, *(s + "*" for s in starts), *(s + "+" for s, n in starts.items() if n >= FAMILY)]


def _spelled(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The candidates of each text. Only those of one slice of texts exist as Python strings at a time."""
    kind = pa.list_(pa.string())
    for batch in batches:
        yield pa.concat_arrays([pa.array([], kind), *(pa.array([_candidates(t) for t in part.to_pylist()], kind) for _, part in text_slices(batch))])


def _choose_terms(texts: list[list[str]], rate: float) -> list[str]:
    """Terms that explain toxic texts, the one that explains most first.

    ``texts`` holds the outstanding terms of each toxic text. A text that is explained ``n`` times
    already counts ``1 / (n + 1)``, so words that merely occur in the same texts drop out. Of equal
    terms, a whole word goes before a beginning and a long one before a short one. The outstanding
    words under a chosen beginning come with it: unlike the beginning, they may be misspelled.

    A term needs no more texts than rule out chance, where a share ``rate`` of all texts is toxic:
    the more labels there are, the rarer the terms that are learned. Few labels would not give any term
    that way, so a smaller share of the texts is enough then, but not for beginnings that end in ``+``."""
    holders: dict[str, set[int]] = {}
    for i, terms in enumerate(texts):
        for term in terms:
            holders.setdefault(term, set()).add(i)
    words = [t for t in holders if t[-1] not in "*+"]
    explained = np.zeros(len(texts))
    sure = math.log(CHANCE) / math.log(rate)
    chosen, least = [], max(3.0, min(len(texts) / 150, sure))
    holders = {t: at for t, at in holders.items() if not t.endswith("+") or len(at) >= sure}
    while holders:
        gains = {t: float((1 / (1 + explained[list(at)])).sum()) for t, at in holders.items()}
        holders = {t: at for t, at in holders.items() if gains[t] >= least}
        if not holders:
            break
        best = max(holders, key=lambda t: (round(gains[t], 6), t[-1] not in "*+", len(t), t))
        chosen.append(best)
        explained[list(holders.pop(best))] += 1
        stem = best.rstrip("*+")
        holders = {t: at for t, at in holders.items()
                   if not (best.endswith("*") and t.startswith(stem) or best.endswith("+") and t.endswith("+") and stem.startswith(t[:-1]))}
    stems = tuple(t[:-1] for t in chosen if t.endswith("*"))
    return sorted({*chosen, *(w for w in words if w.startswith(stems))})


def _fit_curve(rows: list) -> tuple[float, float, float]:
    """Ridge logistic regression over ``(exact, near, label, count)`` groups by Newton steps."""
    x = np.array([[1.0, min(r[0], 3), min(r[1], 3)] for r in rows]).reshape(-1, 3)
    y, n = np.array([r[2] for r in rows], float), np.array([r[3] for r in rows], float)
    weights, ridge = np.zeros(3), np.diag([1e-3, 0.05, 0.05])
    # Misspelled hits are rare in labels: two made-up groups say that they count like others.
    x, y, n = np.vstack([x, [[1, 0, 1], [1, 0, 2]]]), np.append(y, [1, 1]), np.append(n, [2, 2])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        step = np.linalg.solve((x * (n * p * (1 - p))[:, None]).T @ x + ridge + 1e-9 * np.eye(3),
                               x.T @ (n * (y - p)) - ridge @ weights)
        weights = weights + np.clip(step, -2, 2)
    return float(weights[0]), float(weights[1]), float(min(weights[1:]))


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> ToxicityModel:
    """Learn terms and curve from at most ``max_rows`` rows of ``labels (doc_id, toxic)``, chosen
    by a hash of the id, with the texts of ``docs (doc_id, text)``. Rows with a null are skipped."""
    chosen = (labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id")).limit(max_rows))
    # At most ``max_rows`` ids and labels: small enough to send to every task.
    texts = docs.select("text", "doc_id").where("text is not null").join(F.broadcast(chosen), "doc_id").select("text", "toxic")
    # Of edited copies one is enough: they share the smallest hash of three words in a row.
    runs = F.transform(F.sequence(F.lit(0), F.greatest(F.size("words") - 3, F.lit(0))),
                       lambda i: F.xxhash64(F.slice("words", i + 1, F.lit(3))))
    sample = store(texts.withColumn("words", F.split("text", r"\s+")).withColumn("low", F.array_min(runs))
                   .drop("words").dropDuplicates(["low", "toxic"]), "toxic-sample")
    sizes = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic or not clean:
        rate = (toxic + 0.1) / (toxic + clean + 1)
        return ToxicityModel(weights=(math.log(rate / (1 - rate)), 0.0, 0.0))
    ship_package(docs.sparkSession)
    bound_batches(docs)
    spelled = sample.select("toxic", F.arrow_udf(_spelled, "array<string>")("text").alias("terms"))
    terms = (spelled.select("toxic", F.explode("terms").alias("term"))
             .groupBy("term").agg(F.sum("toxic").cast("long").alias("hits"), F.count("*").alias("all"))
             .where(f"hits >= 3 and (hits + 0.5) / {toxic + 1} > 20 * (all - hits + 0.5) / {clean + 1}"))
    good = terms.select("term").orderBy(F.desc("hits"), "term").limit(max_rows)
    held = (spelled.where("toxic = 1").select(F.monotonically_increasing_id().alias("row"), "terms")
            .select("row", F.explode("terms").alias("term"))
            .join(F.broadcast(good), "term").groupBy("row").agg(F.collect_list("term").alias("terms")))
    chosen = _choose_terms([r.terms for r in held.collect()], toxic / (toxic + clean))
    # Terms that clean texts hold in a misspelled form are neighbours of usual words: no edits for them.
    usual = (_hits(sample.where("toxic = 0"), ToxicityModel(chosen), ("toxic",))
             .select(F.explode("misspelled").alias("word")).distinct().limit(max_rows).collect())
    crowded = {t for t in chosen if t[-1] not in "*+"
               and (alone := LexiconAutomaton([t])) and any(alone.match(r.word) == 2 for r in usual)}
    model = ToxicityModel([t + "=" if t in crowded else t for t in chosen])
    hits = _hits(sample, model, ("toxic",))
    groups = hits.groupBy(F.least("exact", F.lit(3.0)), F.least("near", F.lit(3.0)), "toxic").count().collect()
    model.weights = _fit_curve(groups)
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns, ``score`` (0 to 1) and ``hits`` (weighed terms) of every whole text of ``docs``.

    A null or empty text scores as one without hits. Only the text decides the score; repeated
    rows score alike, and null ids, an empty table and further columns do no harm."""
    bias, direct, near = model.weights
    power = (F.lit(bias) + direct * F.least("exact", F.lit(3.0)) + near * F.least("near", F.lit(3.0)))
    return _hits(docs, model, keep).select(
        *keep, (1 / (1 + F.exp(-power))).alias("score"), (F.col("exact") + F.col("near")).alias("hits"))
