"""Removal of passages that stand word for word in an earlier text.

A passage is a run of ``length`` words. Any such run holds one whole block of half that length,
when each text is cut into blocks from its start. So it is enough to index the blocks and to probe
them with every rolling window of a block's length: where nothing hits, nothing is repeated. Around
blocks that are hit, the runs of full length are compared, and those that occur earlier grow
together to the maximal repeats that are removed.

Hashes travel in packed arrays, dealt out by value. A task sends each value once, however many of
its texts share it.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from xrayflow.functions.arrow_stage import arrow_stage
from xrayflow.llm.staging import store
from xrayflow.llm.word_hashes import fits, sequence_hashes, words_of

# Words whose hashes are dealt out together.
CHUNK_WORDS = 2_000_000
_LOW = np.uint64(0xFFFFFFFF)


def _pack_sorted(values: np.ndarray) -> bytes:
    """Sorted 32-bit numbers as gaps, whose upper halves are mostly zero and compress well."""
    gaps = np.diff(values, prepend=np.uint32(0)).astype(np.uint32)
    return (gaps & 0xFFFF).astype(np.uint16).tobytes() + zlib.compress((gaps >> 16).astype(np.uint16).tobytes(), 1)


def _unpack_sorted(packed: bytes, size: int) -> np.ndarray:
    low = np.frombuffer(packed, np.uint16, size).astype(np.uint32)
    return np.cumsum(low + (np.frombuffer(zlib.decompress(packed[2 * size:]), np.uint16).astype(np.uint32) << 16), dtype=np.uint32)


def _by_slot(slot: np.ndarray, slots: int, *columns: np.ndarray) -> list[list[np.ndarray]]:
    """Each column cut into one array per slot, in unchanged order."""
    order = np.argsort(slot, kind="stable")
    cuts = np.searchsorted(slot[order], np.arange(1, slots))
    return [np.split(c[order], cuts) for c in columns]


def _chunks(batches: Iterator[pa.RecordBatch], read) -> Iterator[list[np.ndarray]]:
    """Columns made by ``read(batch, words)`` from each slice of texts, joined up to a bounded size."""
    parts, size = [], 0
    for batch in batches:
        for words in words_of(batch.column("text"), lower=False):
            parts.append(read(batch, words))
            size += len(words.hashes)
            if size >= CHUNK_WORDS:
                yield [np.concatenate(x) for x in zip(*parts)]
                parts, size = [], 0
    if parts:
        yield [np.concatenate(x) for x in zip(*parts)]


def _repeated_blocks(docs: DataFrame, block: int, slots: int) -> DataFrame:
    """``(key, blocks)``: per text the hashes of its blocks that occur anywhere else as well."""
    def read(batch, words):
        rolling = sequence_hashes(words.hashes, block)
        whole = fits(words, block)[:len(rolling)]
        at = np.arange(len(words.hashes)) - np.repeat(words.first[:-1], words.counts)
        keys = np.repeat(np.asarray(batch.column("key"))[words.row:words.row + len(words.counts)], words.counts)
        return rolling[whole], at[:len(rolling)][whole] % block == 0, keys[:len(rolling)][whole]

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for rolling, aligned, keys in _chunks(batches, read):
            slot, value = (rolling & _LOW) % np.uint64(slots), (rolling >> np.uint64(32)).astype(np.uint32)
            probes = [np.unique(x) for x in _by_slot(slot[~aligned], slots, value[~aligned])[0]]
            values, owners = _by_slot(slot[aligned], slots, value[aligned], keys[aligned])
            yield {"slot": np.arange(slots), "n_probes": [len(x) for x in probes], "probes": [_pack_sorted(x) for x in probes],
                   "blocks": [x.tobytes() for x in values], "owners": [x.tobytes() for x in owners]}

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        """Mark the blocks of each slot that a probe or another block equals."""
        held: dict[int, list[tuple]] = {}
        for batch in batches:
            for row in batch.to_pylist():
                held.setdefault(row["slot"], []).append((row["n_probes"], row["probes"], row["blocks"], row["owners"]))
        for rows in held.values():
            values = np.concatenate([np.frombuffer(r[2], np.uint32) for r in rows])
            owners = np.concatenate([np.frombuffer(r[3], np.int64) for r in rows])
            known, which, times = np.unique(values, return_inverse=True, return_counts=True)
            hit = times > 1
            for size, packed, _, _ in rows:
                if size and len(known):
                    probes = _unpack_sorted(packed, size)
                    at = np.minimum(np.searchsorted(probes, known), size - 1)
                    hit |= probes[at] == known
            yield {"key": owners[hit[which]], "block": values[hit[which]].astype(np.int64)}

    sent = arrow_stage(docs.select("key", "text"), send, "slot int, n_probes int, probes binary, blocks binary, owners binary")
    met = arrow_stage(sent.repartition("slot"), meet, "key long, block long")
    return store(met.groupBy("key").agg(F.collect_set("block").alias("blocks")), "repeated-blocks")


def _later_runs(docs: DataFrame, length: int, slots: int) -> DataFrame:
    """``(key, starts)``: where runs of ``length`` words begin that also begin earlier, among the runs
    around the ``blocks`` of ``docs (key, place, text, blocks)``. Starts are packed 32-bit numbers."""
    block = length // 2

    def read(batch, words):
        runs, rolling = sequence_hashes(words.hashes, length), sequence_hashes(words.hashes, block)
        rows = slice(words.row, words.row + len(words.counts))
        owner = np.repeat(np.arange(len(words.counts)), words.counts)
        start = np.arange(len(words.hashes)) - words.first[owner]
        hit = np.zeros(len(words.hashes) + 1, np.int64)
        blocks = batch.column("blocks").slice(rows.start, len(words.counts))
        for i, marked in enumerate(blocks):
            at = np.arange(words.first[i], min(words.first[i + 1], len(rolling)), block)
            hit[at[np.isin((rolling[at] >> np.uint64(32)).astype(np.int64), np.asarray(marked.values))]] = 1
        before = np.concatenate([[0], np.cumsum(hit)])
        # A run is a candidate when a marked block lies whole inside it.
        chosen = np.flatnonzero(fits(words, length)[:len(runs)])
        chosen = chosen[before[chosen + length - block + 1] > before[chosen]]
        keys, places = (np.asarray(batch.column(c))[rows][owner[chosen]] for c in ("key", "place"))
        return runs[chosen], keys, places, start[chosen].astype(np.uint32)

    def first(runs, places, starts):
        """The earliest occurrence of each run: order, and whether an entry is the first of its kind."""
        order = np.lexsort((starts, places, runs))
        fresh = np.ones(len(order), bool)
        fresh[1:] = runs[order][1:] != runs[order][:-1]
        lead = np.maximum.accumulate(np.where(fresh, np.arange(len(order)), 0))
        # Repeated rows stand in the same place: neither is earlier.
        same = (places[order] == places[order][lead]) & (starts[order] == starts[order][lead])
        return order, fresh, same

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for runs, keys, places, starts in _chunks(batches, read):
            order, fresh, same = first(runs, places, starts)
            asked, gone = np.sort(order[same]), np.sort(order[~same])
            columns = _by_slot(runs[asked] % np.uint64(slots), slots, runs[asked], keys[asked], places[asked], starts[asked])
            columns += _by_slot(keys[gone].view(np.uint64) % np.uint64(slots), slots, keys[gone], starts[gone])
            names = ("runs", "keys", "places", "starts", "gone_keys", "gone_starts")
            yield {"slot": np.arange(slots), **{n: [x.tobytes() for x in c] for n, c in zip(names, columns)}}

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        held: dict[int, list[dict]] = {}
        for batch in batches:
            for row in batch.to_pylist():
                held.setdefault(row["slot"], []).append(row)
        for rows in held.values():
            column = lambda name, kind: np.concatenate([np.frombuffer(r[name], kind) for r in rows])
            runs, keys, places, starts = (column("runs", np.uint64), column("keys", np.int64), column("places", np.int64),
                                          column("starts", np.uint32))
            order, _, same = first(runs, places, starts)
            later = order[~same]
            keys = np.concatenate([keys[later], column("gone_keys", np.int64)])
            starts = np.concatenate([starts[later], column("gone_starts", np.uint32)])
            named, places = _by_slot(keys.view(np.uint64) % np.uint64(slots), slots, keys, starts)
            yield {"slot": np.arange(slots), "keys": [x.tobytes() for x in named], "starts": [x.tobytes() for x in places]}

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        """All starts of each text, from the packed parts of its slot."""
        held: dict[int, list[dict]] = {}
        for batch in batches:
            for row in batch.to_pylist():
                held.setdefault(row["slot"], []).append(row)
        for rows in held.values():
            keys, starts = (np.frombuffer(b"".join(r[name] for r in rows), kind) for name, kind in (("keys", np.int64), ("starts", np.uint32)))
            order = np.argsort(keys, kind="stable")
            named, cuts = np.unique(keys[order], return_index=True)
            yield {"key": named, "starts": [x.tobytes() for x in np.split(starts[order], cuts[1:])] if len(named) else []}

    sent = arrow_stage(docs, send, "slot int, runs binary, keys binary, places binary, starts binary, gone_keys binary, gone_starts binary")
    met = arrow_stage(sent.repartition("slot"), meet, "slot int, keys binary, starts binary")
    return store(arrow_stage(met.where("length(keys) > 0").repartition("slot"), gather, "key long, starts binary"), "repeated-runs")


def remove_repeats(docs: DataFrame, length: int = 20) -> DataFrame:
    """Texts of ``docs (doc_id, text)`` without the words of any run of ``length`` words that also
    starts earlier: in a text with a smaller id, or further up in the same text.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``kept`` (the remaining words joined by one
    space) per input row. All runs are judged on the texts as given. Words are split at ASCII white
    space. A null or empty text has no words. A null id counts as larger than any other. Repeated rows
    are one text and do not remove each other. Further columns are ignored."""
    if length % 2:
        raise ValueError("length must be even")
    spark = docs.sparkSession
    slots = int(spark.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    docs = docs.withColumn("key", F.xxhash64("doc_id", "text"))
    blocks = _repeated_blocks(docs, length // 2, slots)
    near = docs.join(blocks.hint("shuffle_hash"), "key").select(
        "key", F.coalesce("doc_id", F.lit(2**63 - 1)).alias("place"), "text", "blocks")
    runs = _later_runs(near, length, slots)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            totals, removed, kept = [], [], []
            for text, starts in zip(batch.column("text"), batch.column("starts").to_pylist()):
                words = text.as_py().encode().split()
                totals.append(len(words))
                if starts:
                    at = np.frombuffer(starts, np.uint32)
                    change = np.bincount(at, minlength=len(words) + 1) - np.bincount(at + length, minlength=len(words) + 1)
                    words = list(compress(words, np.cumsum(change)[:-1] == 0))
                removed.append(totals[-1] - len(words))
                kept.append(b" ".join(words).decode())
            yield {"doc_id": batch.column("doc_id"), "n_words": totals, "n_removed": removed, "kept": kept}

    return arrow_stage(docs.join(runs.hint("shuffle_hash"), "key", "left").select("doc_id", "text", "starts"), run,
                       "doc_id long, n_words long, n_removed long, kept string")
