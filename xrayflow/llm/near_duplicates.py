"""Near-duplicate documents: MinHash signatures, banding, exact confirmation, components.

Two texts are linked when the Jaccard similarity of their sets of word shingles reaches the
threshold. The steps are:

1. Each text gets its shingle set, a key of that set and ``BANDS * ROWS`` universal hash
   minima. Texts with equal sets form one class and are represented once from there on.
2. Classes that agree in all minima of a band share a bucket. Each bucket has one leader: the
   class that meets most others over all its buckets, usually the original of a group of edited
   copies. Every class is compared with the best leader of its buckets.
3. Links give first components. The classes of a leader's buckets form its group. Where a group
   still holds several components, those outside the largest one are compared with all
   of the group, so nothing is compared inside a component that is known to hang together.
4. A comparison first estimates the similarity from the signatures and then counts
   the intersection of the full sets.

Comparisons run in blocks of bounded size that are spread over all tasks; no bucket, group
of copies or component is gathered in one place, and no table of pairs is made.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from xrayflow.functions.arrow_stage import arrow_stage
from xrayflow.llm.components import connected_components
from xrayflow.llm.staging import free_name, store
from xrayflow.llm.word_hashes import Words, fits, mix, sequence_hashes, words_of

# Seven minima a band: a pair at similarity 0.8 shares none of 48 bands once in 80,000 times.
BANDS, ROWS = 48, 7
# A signature of 336 minima is off by 0.022 (one standard deviation) at similarity 0.8.
SIGNATURE_SLACK = 0.1
BLOCK_SHINGLES = 500_000

_random = np.random.default_rng(20260301)
_FACTORS = _random.integers(0, 1 << 63, BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = _random.integers(0, 1 << 63, BANDS * ROWS, dtype=np.uint64)


def shingle_sets(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingles of each text, one after the other, and their counts. A text
    with fewer words than ``length`` has its whole word sequence as its only shingle."""
    counts = words.counts
    runs = sequence_hashes(words.hashes, length)
    valid = fits(words, length)[:len(runs)]
    owner = np.repeat(np.arange(len(counts)), counts)[:len(runs)][valid]
    found = [runs[valid]]
    owners = [owner]
    for short in range(1, length):
        texts = np.flatnonzero(counts == short)
        if len(texts):
            found.append(sequence_hashes(words.hashes, short)[words.first[texts]])
            owners.append(texts)
    flat, owner = np.concatenate(found), np.concatenate(owners)
    order = np.lexsort((flat, owner))
    flat, owner = flat[order], owner[order]
    fresh = np.ones(len(flat), bool)
    fresh[1:] = (flat[1:] != flat[:-1]) | (owner[1:] != owner[:-1])
    return flat[fresh], np.bincount(owner[fresh], minlength=len(counts))


def _set_keys(flat: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    return mix(np.add.reduceat(mix(flat), starts) + sizes.astype(np.uint64))


def _binary(blob: bytes, sizes: np.ndarray) -> pa.Array:
    """One value of ``sizes[i]`` bytes per row, cut from ``blob``."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return pa.Array.from_buffers(pa.large_binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(blob)])


def _sketch(docs: DataFrame, length: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for words in words_of(batch.column("text"), lower=True):
                flat, sizes = shingle_sets(words, length)
                some = np.flatnonzero(sizes)
                out = {"doc_id": batch.column("doc_id").slice(words.row, len(sizes)), "n_shingles": sizes,
                       "text_key": batch.column("text_key").slice(words.row, len(sizes)),
                       "key": pa.nulls(len(sizes), pa.int64()), "bands": pa.nulls(len(sizes), pa.list_(pa.int64())),
                       "signature": pa.nulls(len(sizes), pa.large_binary())}
                if len(some):
                    starts = (np.cumsum(sizes) - sizes)[some]
                    minima = np.empty((len(some), BANDS * ROWS), np.uint64)
                    for i in range(BANDS * ROWS):
                        minima[:, i] = np.minimum.reduceat(flat * _FACTORS[i] + _SHIFTS[i], starts)
                    bands = np.zeros((len(some), BANDS), np.uint64) + np.arange(1, BANDS + 1, dtype=np.uint64)
                    for i in range(ROWS):
                        bands = mix(bands + minima[:, i::ROWS])
                    rank = np.full(len(sizes), -1)
                    rank[some] = np.arange(len(some))
                    index = pa.array(rank, mask=rank < 0)
                    keys = _set_keys(flat, starts, sizes[some]).view(np.int64)
                    # Minima of large sets are small numbers: only their low bits tell them apart.
                    signs = mix(minima).astype(np.uint8).tobytes()
                    out["key"] = pa.array(keys).take(index)
                    out["bands"] = pa.ListArray.from_arrays(
                        np.arange(0, bands.size + 1, BANDS, dtype=np.int32),
                        pa.array(bands.view(np.int64).reshape(-1))).take(index)
                    out["signature"] = _binary(signs, np.full(len(some), BANDS * ROWS)).take(index)
                yield out

    return arrow_stage(docs, run, "doc_id long, text_key long, n_shingles long, key long, bands array<long>, signature binary")


def _sets(docs: DataFrame, length: int) -> DataFrame:
    """``(key, shingles)`` with the full shingle set of each text that has one."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for words in words_of(batch.column("text"), lower=True):
                flat, sizes = shingle_sets(words, length)
                sizes = sizes[sizes > 0]
                if len(sizes):
                    keys = _set_keys(flat, np.cumsum(sizes) - sizes, sizes).view(np.int64)
                    yield {"key": keys, "shingles": _binary(flat.tobytes(), sizes * 8)}

    return arrow_stage(docs, run, "key long, shingles binary")


def _blocks(asked: DataFrame, known: DataFrame, payloads: DataFrame) -> DataFrame:
    """Lay out the comparisons of ``asked (key, target, component, n)`` with all rows of ``known``
    (same columns) of their target as blocks: both sides are cut by their number of shingles
    and each part of one meets each part of the other."""
    parts = lambda name: F.ceil(F.sum("n") / F.lit(BLOCK_SHINGLES)).cast("int").alias(name)
    shape = known.groupBy("target").agg(parts("across")).join(asked.groupBy("target").agg(parts("down")), "target")
    part = lambda n: F.pmod(F.hash("key"), F.col(n))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    columns = ("key", "component", "target")
    rows = (known.join(shape, "target").select(*columns, part("across").alias("i"), every("down").alias("j"), F.lit(0).alias("role"))
            .unionAll(asked.join(shape, "target").select(*columns, every("across").alias("i"), part("down").alias("j"), F.lit(1).alias("role"))))
    return (rows.join(payloads, "key").repartition("target", "i", "j")
            .sortWithinPartitions("target", "i", "j", "role"))


class Block:
    """Texts of one block, to be compared with others. Links found so far join their components,
    so that each component is linked once and links never outnumber the texts."""

    def __init__(self, known: list[tuple[int, int, bytes, bytes]], percent: int):
        self.percent, self.least = percent, (percent / 100 - SIGNATURE_SLACK) * BANDS * ROWS
        self.keys = [k[0] for k in known]
        self.labels = np.array([k[1] for k in known])
        self.signatures = np.frombuffer(b"".join(k[2] for k in known), np.uint8).reshape(len(known), -1)
        self.sets = [np.frombuffer(k[3], np.uint64) for k in known]
        self.sizes = np.array([len(s) for s in self.sets])
        self.joined: dict[int, int] = {}

    def links(self, component: int, signature: bytes, shingles: bytes) -> Iterator[int]:
        """Keys of the texts that link the given one with further components."""
        while component in self.joined:
            component = self.joined[component]
        own, signature = np.frombuffer(shingles, np.uint64), np.frombuffer(signature, np.uint8)
        fits = 100 * np.minimum(self.sizes, len(own)) >= self.percent * np.maximum(self.sizes, len(own))
        near = np.flatnonzero(fits & (self.labels != component))
        near = near[(self.signatures[near] == signature).sum(1) >= self.least]
        if not len(near):
            return
        flat, sizes = np.concatenate([self.sets[i] for i in near]), self.sizes[near]
        at = np.minimum(np.searchsorted(own, flat), len(own) - 1)
        shared = np.add.reduceat((own[at] == flat).astype(np.int64), np.cumsum(sizes) - sizes)
        for i in near[100 * shared >= self.percent * (sizes + len(own) - shared)]:
            other = int(self.labels[i])
            if other != component:
                self.joined[other] = component
                self.labels[self.labels == other] = component
                yield self.keys[i]


def _links(asked: DataFrame, known: DataFrame, payloads: DataFrame, percent: int) -> DataFrame:
    """Links ``(a, b)`` between ``asked`` and ``known`` texts of the same target that join components."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        place, known, block = None, [], None
        for batch in batches:
            a, b = [], []
            names = ("target", "i", "j", "role", "key", "component", "signature", "shingles")
            for target, i, j, role, key, component, signature, shingles in zip(*(batch.column(n).to_pylist() for n in names)):
                if place != (target, i, j):
                    place, known, block = (target, i, j), [], None
                if role == 0:
                    known.append((key, component, signature, shingles))
                elif known:
                    block = block or Block(known, percent)
                    found = list(block.links(component, signature, shingles))
                    a += [key] * len(found)
                    b += found
            yield {"a": a, "b": b}

    return store(arrow_stage(_blocks(asked, known, payloads), run, "a long, b long"), "near-links")


def near_duplicates(docs: DataFrame, shingle_words: int = 4, percent: int = 80) -> DataFrame:
    """Group the texts of ``docs (doc_id, text, ...)`` by near-duplication.

    Words are split at ASCII white space with A-Z lowered. Returns one row per input row:
    ``doc_id``, ``n_shingles`` (distinct shingles), ``component_id`` (smallest ``doc_id``
    reachable over links of at least ``percent`` similarity, itself included), ``kept``
    (whether that is its own), ``group_key`` (equal within a component, null without shingles)
    and ``text_key`` (``xxhash64`` of the text).

    A null or wordless text has no shingles, is linked with nothing and is kept. A null
    ``doc_id`` never names a component that has another id. Repeated rows form one class and
    get the same answer. An empty table gives an empty result; further columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketches = store(_sketch(docs.withColumn("text_key", F.xxhash64("text")), shingle_words), "near-sketches")
    some = sketches.where("key is not null")

    # Buckets with more than one class; equal (band, class) entries are combined before the shuffle.
    entries = some.select(F.explode("bands").alias("band"), "key", F.col("n_shingles").alias("n")).distinct()
    full = entries.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    shared = store(entries.join(full, "band"), "near-buckets")
    classes = store(shared.groupBy("key").agg(F.max("n").alias("n"), F.sum("size").alias("met")), "near-classes")

    first = some.groupBy("key").agg(F.min("doc_id").alias("first_id"))
    asked = first.join(classes, "key", "left_semi").select(F.col("first_id").alias("doc_id")).distinct()
    texts = docs.join(asked.hint("shuffle_hash"), docs.doc_id.eqNullSafe(asked.doc_id), "left_semi")
    signatures = some.join(classes, "key", "left_semi").select("key", "signature").dropDuplicates(["key"])
    payloads = store(_sets(texts, shingle_words).dropDuplicates(["key"]).join(signatures, "key"), "near-payloads")

    leaders = (shared.join(classes.select("key", "met"), "key").groupBy("band")
               .agg(F.max(F.struct("met", "key")).alias("leader")))
    groups = store(shared.join(leaders, "band").groupBy("key", "n").agg(F.collect_set("leader").alias("leaders")), "near-groups")
    best = groups.select("key", F.array_max("leaders")["key"].alias("target"), F.col("key").alias("component"), "n").where("key <> target")
    alone = classes.select("key", F.col("key").alias("target"), F.col("key").alias("component"), "n")
    links = _links(best, alone, payloads, percent)

    # Groups that still hold several components: all but the largest ask the whole group.
    known = connected_components(links).withColumnRenamed("node", "key")
    members = store(groups.join(known, "key", "left").select(
        "key", F.explode("leaders.key").alias("target"), F.coalesce("component", "key").alias("component"), "n"), "near-members")
    largest = (members.groupBy("target", "component").agg(F.count("*").alias("size")).groupBy("target")
               .agg(F.max(F.struct("size", "component")).alias("largest"), F.count("*").alias("components"))
               .where("components > 1").select("target", F.col("largest.component").alias("home")))
    apart = store(members.join(largest, "target").where("component <> home").drop("home"), "near-apart")
    late = _links(apart, members, payloads, percent)
    known = store(connected_components(links.unionAll(late)), "near-components")

    labels = first.join(known.withColumnRenamed("node", "key"), "key", "left").withColumn(
        "component", F.coalesce("component", "key"))
    lowest = labels.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = labels.join(lowest, "component").select("key", "component_id", F.col("component").alias("group_key"))
    out = sketches.select("doc_id", "text_key", "n_shingles", "key").join(named, "key", "left")
    component = F.when(F.col("key").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return out.select("doc_id", "n_shingles", component.alias("component_id"),
                      F.col("doc_id").eqNullSafe(component).alias("kept"), "group_key", "text_key")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row left of each group of near copies: the one with the smallest ``doc_id``.

    Texts without words are copies of nothing and stay. Rows that repeat both id and text are one
    document. Groups are reduced to one small row each before the texts are read again."""
    groups = near_duplicates(docs, shingle_words, percent)
    row = F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")
    some = groups.where("group_key is not null").groupBy("group_key").agg(F.min(row).alias("r")).select("r.doc_id", "r.text_key")
    wordless = groups.where("group_key is null").select("doc_id", "text_key")
    row_key = lambda doc_id, text_key: F.xxhash64(doc_id, F.lit("/"), text_key)
    name = free_name(docs, "row_key")
    kept = some.unionAll(wordless).select(row_key("doc_id", "text_key").alias(name)).distinct()
    keyed = docs.withColumn(name, row_key(F.col("doc_id").cast("long"), F.xxhash64(F.col("text").cast("string"))))
    return keyed.join(store(kept, "near-kept").hint("shuffle_hash"), name, "left_semi").dropDuplicates([name]).drop(name)
