"""Label dictionaries: names to ids and back, indicator vectors.

A dictionary table has rows ``(scheme, label_id, label_name)``. A scheme is a short,
hand-made list (2, 14 or 15 names), so its entries are read once, checked against a size
bound and turned into literal maps and arrays that every task evaluates in the JVM,
with no join and no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A scheme larger than this is not a label dictionary; refuse rather than inline it.
MAX_SCHEME_ENTRIES = 10_000


def scheme_entries(dictionary: DataFrame, scheme: str) -> list[tuple[int, str]]:
    """``(label_id, label_name)`` pairs of one scheme, ordered by id."""
    rows = (dictionary.where(F.col("scheme") == scheme)
            .select("label_id", "label_name").distinct()
            .orderBy("label_id").limit(MAX_SCHEME_ENTRIES + 1).collect())
    if len(rows) > MAX_SCHEME_ENTRIES:
        raise ValueError(f"scheme {scheme!r} has more than {MAX_SCHEME_ENTRIES} entries")
    ids = [r.label_id for r in rows]
    if len(set(ids)) != len(ids):
        raise ValueError(f"scheme {scheme!r} gives one id two names")
    return [(int(r.label_id), r.label_name) for r in rows]


def names_in_order(entries: list[tuple[int, str]]) -> list[str]:
    return [name for _, name in sorted(entries)]


def id_of(name: Column, entries: list[tuple[int, str]]) -> Column:
    """The id of a name (exact, case-sensitive), or null for an unknown or null name."""
    if not entries:
        return F.lit(None).cast("bigint")
    lookup = F.create_map(*[x for i, n in entries for x in (F.lit(n), F.lit(i).cast("bigint"))])
    return F.try_element_at(lookup, name)


def name_of(label_id: Column, entries: list[tuple[int, str]], unknown: str = "UNK") -> Column:
    """The name of an id; ``unknown`` for an id outside the scheme and null for a null id."""
    if entries:
        lookup = F.create_map(*[x for i, n in entries for x in (F.lit(i).cast("bigint"), F.lit(n))])
        found = F.try_element_at(lookup, label_id.cast("bigint"))
    else:
        found = F.lit(None).cast("string")
    return F.when(label_id.isNull(), F.lit(None).cast("string")).otherwise(F.coalesce(found, F.lit(unknown)))


def one_hot(label_id: Column, k: int) -> Column:
    """``k`` floats with 1.0 at ``label_id``; all zeros outside ``0..k-1``; null for null."""
    vec = F.transform(F.sequence(F.lit(0), F.lit(k - 1)),
                      lambda i: F.when(i.cast("bigint") == label_id, F.lit(1.0)).otherwise(F.lit(0.0)).cast("float"))
    return F.when(label_id.isNull(), F.lit(None)).otherwise(vec)


def split_labels(text: Column, delimiter: str = "|") -> Column:
    """Pieces of a delimited label string, untrimmed; the delimiter is matched literally."""
    import re
    return F.split(text, re.escape(delimiter), -1)


def labels_known(pieces: Column, names: list[str]) -> Column:
    """Every piece is exactly one of ``names``."""
    vocab = F.array(*[F.lit(n) for n in names])
    return F.forall(pieces, lambda p: F.array_contains(vocab, p))


def multi_hot(pieces: Column, names: list[str]) -> Column:
    """``len(names)`` floats in name order: 1.0 where the name occurs (repeats once)."""
    vocab = F.array(*[F.lit(n) for n in names])
    # The row's pieces enter through zip_with so that they are computed once per row.
    return F.zip_with(vocab, F.array_repeat(pieces, len(names)),
                      lambda n, p: F.when(F.array_contains(p, n), F.lit(1.0)).otherwise(F.lit(0.0)).cast("float"))
