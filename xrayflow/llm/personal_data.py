"""Personal data in texts: fixed formats, and looser spans judged by weak supervision.

Loose patterns propose spans. Three labelers vote on each one: its form, lists of known endings
and prefixes, and the words before it. Expectation-maximisation estimates how far each labeler can
be trusted, without labels, and its verdicts train the span classifier that decides. All texts are
read once; the models are fitted on counts of vote patterns, a few hundred rows at any size.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from xrayflow.llm.staging import store
from xrayflow.llm.text_columns import SPANS, as_spans, with_matches, with_touching

KINDS = ("email", "ip", "card", "phone")
# Possessive repeats: these patterns never need to go back, whatever the length of a text.
FORMATS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
LOOSE = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++\x20?(?:@|\(at\)|\[at\])\x20?[A-Za-z0-9-]++(?:(?:\.|\x20?(?:\(dot\)|\[dot\])\x20?)[A-Za-z0-9-]++)++",
    "card": r"(?<![0-9A-Za-z.+-])(?<![0-9]\x20)[0-9](?:[\x20-]?[0-9]){12,18}+(?![0-9A-Za-z])",
    "phone": r"(?<![0-9A-Za-z.+-])(?<![0-9]\x20)[(]?[0-9](?:[\x20().-]{0,2}[0-9]){6,14}+(?![0-9A-Za-z])",
}
ENDINGS = r"(?i)(?:com|org|net|edu|gov|info|io|eu|uk|de|fr|es|it|nl|ch|at)$"
PERSONAL_WORDS = {
    "email": r"(?i)(?:mail|contact|write|reach)\W*(?:\w+\W+)?$",
    "card": r"(?i)(?:card|visa|mastercard|amex|credit|debit|karte|tarjeta|carte)\W*(?:\w+\W+)?$",
    "phone": r"(?i)(?:phone|tel|telephone|mobile|cell|call|fax|telefon|móvil|teléfono|téléphone)\W*(?:\w+\W+)?$",
}
OTHER_WORDS = r"(?i)(?:isbn|issn|doi|order|invoice|version|item|serial|article|page|id|no|nr|number|total|case)\W*$"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether the last digit checks the others, as on payment cards."""
    def value(d, i):
        d = d.cast("int") * F.when(i % 2 == 1, 2).otherwise(1)
        return F.when(d > 9, d - 9).otherwise(d)

    return F.aggregate(F.transform(F.split(F.reverse(digits), ""), value), F.lit(0), lambda a, x: a + x) % 10 == 0


def _is_valid(kind: str, value: Column) -> Column:
    """Whether a match of a fixed format is one of its kind."""
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: part.rlike("^0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    size = F.length(_digits(value))
    if kind == "card":
        return F.when(size.between(14, 19), passes_luhn(_digits(value))).otherwise(False)
    return size.between(10, 15) if kind == "phone" else F.lit(True)


def _vote(yes: Column, no: Column) -> Column:
    return F.when(yes, 1).when(no, -1).otherwise(0)


def _votes(kind: str, x: Column) -> list[Column]:
    """Votes (1 personal, -1 not, 0 no opinion) of the form, the lists and the words before a span."""
    value, digits, none = x["value"], _digits(x["value"]), F.lit(False)
    before = F.right(x["before"], F.lit(32))
    if kind == "email":
        spelled = value.rlike(r"[(\[]at[)\]].*[(\[]dot[)\]]")
        form, known = _vote(spelled | value.contains("@") & ~value.contains(" "), none), _vote(value.rlike(ENDINGS), none)
    elif kind == "card":
        form, known = _vote(passes_luhn(digits), ~passes_luhn(digits)), _vote(digits.rlike("^[3-6]"), ~digits.rlike("^[3-6]"))
    else:
        grouped = value.rlike(r"^(?:\([0-9]{2,5}\)\x20?)?[0-9]{2,5}(?:[\x20.-][0-9]{2,5}){1,4}$") & value.rlike(r"\D")
        form = _vote(grouped & F.length(digits).between(9, 13), ~value.rlike(r"\D") | (F.length(digits) < 9))
        known = _vote(digits.rlike("^0[1-9]|^00[1-9]") | value.startswith("("), digits.rlike("^(?:19|20)[0-9]{2}[01]"))
    return [form, known, _vote(before.rlike(PERSONAL_WORDS[kind]), before.rlike(OTHER_WORDS))]


PROPOSED = "array<struct<start:int,end:int,form:int,known:int,words:int,size:int>>"


def _proposals(kind: str) -> Column:
    """Loose matches apart from all fixed ones, with their votes and a class of length."""
    def judged(x):
        form, known, words = _votes(kind, x)
        return F.struct(x["start"].alias("start"), x["end"].alias("end"), form.alias("form"), known.alias("known"), words.alias("words"),
                        F.least(F.floor(F.length(x["value"]) / 6), F.lit(5)).cast("int").alias("size"))

    apart = F.filter(with_touching(f"loose_{kind}", "base"), lambda x: F.size(x["spans"]) == 0)
    return F.transform(apart, lambda x: judged(x["match"])).cast(PROPOSED)


def estimate_labelers(counts: dict[tuple[int, int, int], int], steps: int = 50) -> dict[tuple[int, int, int], float]:
    """Probability that a span with the given votes is personal, by expectation-maximisation.

    Each labeler is right in a certain share of its votes, found from how far it agrees with the
    others. The share stays above one half, so a vote never speaks for its opposite, and labelers
    that disagree are settled by their shares. Without votes a span is rather not personal."""
    votes = np.array(list(counts), float)
    weight = np.array(list(counts.values()), float)
    right = np.full(3, 0.8)
    for _ in range(steps):
        personal = 1 / (1 + np.exp(0.25 - votes @ np.log(right / (1 - right))))
        agreed = np.where(votes > 0, personal[:, None], 1 - personal[:, None]) * (votes != 0)
        # Made-up counts: four right votes and a wrong one.
        right = np.clip((weight @ agreed + 4) / (weight @ (votes != 0) + 5), 0.6, 0.95)
    return dict(zip(counts, personal))


def fit_span_classifier(counts: dict[tuple[int, int, int, int], int]) -> set[tuple[int, int, int, int]]:
    """The combinations of votes and length that a logistic classifier, trained on the estimates
    of :func:`estimate_labelers`, takes for personal."""
    by_votes: dict[tuple[int, int, int], int] = defaultdict(int)
    for pattern, n in counts.items():
        by_votes[pattern[:3]] += n
    target = estimate_labelers(by_votes)
    row = lambda p: [1.0, *(float(p[i] == v) for i in range(3) for v in (-1, 1)), *(float(p[3] == s) for s in range(6))]
    x, n = np.array([row(p) for p in counts]), np.array(list(counts.values()), float)
    y, weights = np.array([target[p[:3]] for p in counts]), np.zeros(13)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        step = np.linalg.solve((x * (n * p * (1 - p))[:, None]).T @ x + np.eye(13), x.T @ (n * (y - p)) - weights)
        weights += np.clip(step, -3, 3)
    return {p for p in product((-1, 0, 1), (-1, 0, 1), (-1, 0, 1), range(6)) if np.dot(row(p), weights) > 0}


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``base`` (spans of the fixed formats) and ``spans`` (those and what the classifier adds).

    Works on whole texts; a null or empty one has no spans. Texts are judged one by one with the same
    model, so repeated rows and null ids do no harm. Further columns are ignored, and an empty table
    gives an empty result. Added spans never overlap one of a fixed format."""
    frame = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    number = F.col("text").rlike(r"[0-9]")
    possible = {"email": F.contains("text", F.lit("@")), "ip": number, "card": number, "phone": F.contains("text", F.lit("+"))}
    for kind in KINDS:
        frame = with_matches(frame, kind, "text", FORMATS[kind], possible[kind])
    possible["email"] |= F.contains("text", F.lit("at)")) | F.contains("text", F.lit("at]"))
    for kind in LOOSE:
        frame = with_matches(frame, f"loose_{kind}", "text", LOOSE[kind], number if kind == "phone" else possible[kind])
    valid = [as_spans(F.filter(kind, lambda x: _is_valid(kind, x["value"])), kind, rank) for rank, kind in enumerate(KINDS)]
    frame = frame.withColumn("base", F.array_sort(F.concat(*valid)))
    found = store(frame.select("doc_id", "base", *[_proposals(kind).alias(kind) for kind in LOOSE]), "personal-data")
    votes = ("form", "known", "words", "size")
    added = []
    for kind in LOOSE:
        # One row per combination of votes and length: at most 162.
        rows = found.select(F.explode(kind).alias("x")).groupBy(*[f"x.{v}" for v in votes]).count().collect()
        personal = fit_span_classifier({tuple(r)[:4]: r["count"] for r in rows}) if rows else set()
        key = lambda x: F.concat_ws(",", *[x[v] for v in votes])
        accepted = F.array(*[F.lit(",".join(map(str, p))) for p in sorted(personal)]).cast("array<string>")
        added.append(as_spans(F.filter(kind, lambda x: F.array_contains(accepted, key(x))), kind, KINDS.index(kind)))
    return found.select("doc_id", "base", F.array_sort(F.concat("base", *added).cast(SPANS)).alias("spans"))
