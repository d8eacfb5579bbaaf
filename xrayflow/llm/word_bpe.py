"""Encoding and decoding with a BPE vocabulary whose words end in ``</w>``.

The different words of a batch are merged side by side: words of equal length form a matrix, in which
every row applies its lowest-ranked pair and so loses one column. Nothing is remembered between
batches, so a worker's memory does not grow with the words that it meets.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator
from functools import cached_property
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from xrayflow.functions.arrow_stage import arrow_stage
from xrayflow.llm.token_counts import byte_characters, read_definition, special_pattern
from xrayflow.llm.word_hashes import text_slices

WORDS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
WORD_END = "</w>"
# Words of more bytes are merged one by one, in time that hardly grows faster than their length.
LONG = 128
# Bytes of text encoded together: the more, the fewer words are met again.
TOGETHER = 1 << 20
# White space for Python, but not for the vocabulary.
SEPARATORS = "\x1c\x1d\x1e\x1f"
_NONE = np.iinfo(np.int32).max


def _starts(counts: np.ndarray) -> np.ndarray:
    return np.cumsum(counts) - counts


def _chain(values: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The runs of ``values`` with these starts and lengths, one after the other."""
    return values[np.repeat(starts - _starts(counts), counts) + np.arange(int(counts.sum()))]


def _sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum of each run of ``counts`` consecutive values."""
    total = np.concatenate([[0], np.cumsum(values)])
    return total[np.cumsum(counts)] - total[_starts(counts)]


class WordEncoder:
    """Encodes texts, many at once."""

    def __init__(self, definition: str):
        parsed = json.loads(definition)
        ids = parsed["model"]["vocab"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in parsed["model"]["merges"]]
        self.width = max(ids.values()) + 1
        pairs = {ids[a] * self.width + ids[b]: rank for rank, (a, b) in enumerate(merges)}
        self.keys = np.array(sorted(pairs), np.int64)
        self.ranks = np.array([pairs[key] for key in self.keys.tolist()], np.int32)
        self.made = np.array([ids[a + b] for a, b in merges], np.int32)
        letters = [c for _, c in sorted(byte_characters().items())]
        # The symbol of each byte inside a word, and of each byte that ends one.
        self.inner, self.final = (np.array([ids[c + end] for c in letters], np.int32) for end in ("", WORD_END))
        every = np.arange(256)
        self.first_ranks = np.stack([self.rank_pairs(np.repeat(self.inner, 256), last[np.tile(every, 256)]) for last in (self.inner, self.final)])
        self.special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        self.cut = special_pattern(list(self.special))
        # Pieces stand on lines of their own, and a special string has a space in front, as no word has.
        self.pattern = regex.compile("|".join([*(regex.escape(" " + name) for name in self.special), r"\n", WORDS]))

    def rank_pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of symbols, or the largest integer without one."""
        keys = left.astype(np.int64) * self.width + right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.ranks[at], _NONE)

    @cached_property
    def pairs(self) -> dict[int, int]:
        return dict(zip(self.keys.tolist(), self.ranks.tolist()))

    def merge_long(self, word: np.ndarray) -> list[int]:
        """Ids of one word, given as bytes: a queue holds its pairs by rank and place."""
        symbols = [*self.inner[word[:-1]].tolist(), int(self.final[word[-1]])]
        before, after = list(range(-1, len(symbols) - 1)), list(range(1, len(symbols) + 1))
        rank = lambda i, j: self.pairs.get(symbols[i] * self.width + symbols[j])
        queue = [(found, i) for i in range(len(symbols) - 1) if (found := rank(i, i + 1)) is not None]
        heapify(queue)
        while queue:
            known, i = heappop(queue)
            j = after[i]
            # Pairs that changed since they were queued are left out.
            if symbols[i] < 0 or j == len(symbols) or rank(i, j) != known:
                continue
            symbols[i], symbols[j], after[i] = int(self.made[known]), -1, after[j]
            if after[i] < len(symbols):
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < len(symbols) and (found := rank(a, b)) is not None:
                    heappush(queue, (found, a))
        return [s for s in symbols if s >= 0]

    def letters(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Symbols of words of equal length, given as rows of bytes, and the ranks of their pairs."""
        symbols = self.inner[words]
        symbols[:, -1] = self.final[words[:, -1]]
        pairs = words[:, :-1].astype(np.int32) * 256 + words[:, 1:]
        ranks = self.first_ranks[0][pairs]
        ranks[:, -1:] = self.first_ranks[1][pairs[:, -1:]]
        return symbols, ranks

    def merge(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``words``, one after the other, and how many each word has."""
        starts = np.frombuffer(words.buffers()[1], np.int64)[words.offset:words.offset + len(words) + 1]
        data, sizes = np.frombuffer(words.buffers()[2], np.uint8), np.diff(starts)
        long = np.flatnonzero(sizes > LONG)
        done = [(np.array([i]), np.array([self.merge_long(data[starts[i]:starts[i + 1]])], np.int32)) for i in long]
        which = np.empty(0, np.int64)
        by_size = np.argsort(sizes, kind="stable")
        bounds = np.searchsorted(sizes[by_size], np.arange(LONG + 2))
        for size in range(int(sizes[sizes <= LONG].max(initial=0)), 0, -1):
            # Words of this size join the longer ones that have been merged down to it.
            fresh = by_size[bounds[size]:bounds[size + 1]]
            if len(fresh):
                new, new_ranks = self.letters(data[starts[fresh][:, None] + np.arange(size)])
                symbols, ranks = (np.concatenate([symbols, new]), np.concatenate([ranks, new_ranks])) if len(which) else (new, new_ranks)
                which = np.concatenate([which, fresh])
            if not len(which):
                continue
            if size == 1:
                done.append((which, symbols))
                break
            at = ranks.argmin(axis=1)
            lowest = ranks[np.arange(len(which)), at]
            open_ = lowest != _NONE
            done.append((which[~open_], symbols[~open_]))
            which, symbols, ranks, at, lowest = which[open_], symbols[open_], ranks[open_], at[open_], lowest[open_]
            row = np.arange(len(which))
            symbols[row, at] = self.made[lowest]
            symbols = symbols[np.arange(size) != at[:, None] + 1].reshape(len(which), size - 1)
            ranks = ranks[np.arange(size - 1) != at[:, None]].reshape(len(which), size - 2)
            for left in (at - 1, at):
                inside = np.flatnonzero((left >= 0) & (left < size - 2))
                left = left[inside]
                ranks[inside, left] = self.rank_pairs(symbols[inside, left], symbols[inside, left + 1])
        counts = np.zeros(len(words), np.int64)
        for at, found in done:
            counts[at] = found.shape[1]
        ids, first = np.empty(int(counts.sum()), np.int32), _starts(counts)
        for at, found in done:
            ids[first[at][:, None] + np.arange(found.shape[1])] = found
        return ids, counts

    def pieces(self, text: str) -> list[str]:
        """A text without special strings, lowered letter by letter and cut at white space."""
        if not text.isascii():
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        text = text.lower()
        return regex.split(r"\s+", text) if any(c in text for c in SEPARATORS) else text.split()

    def encode_together(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``texts``, one after the other, and how many each text has."""
        pieces, sizes = [], []
        for text in texts:
            before = len(pieces)
            for i, part in enumerate(self.cut.split(text) if self.cut else [text]):
                pieces += self.pieces(part) if i % 2 == 0 else [" " + part]
            sizes.append(len(pieces) - before)
        # Different pieces are cut into words once, and different words are merged once.
        pieces = pa.array(pieces, pa.large_string()).dictionary_encode()
        together = pa.ListArray.from_arrays([0, len(pieces.dictionary)], pieces.dictionary)
        lines = pc.binary_join(together, pa.scalar("\n", pa.large_string()))[0].as_py()
        found = self.pattern.findall(lines + "\n")
        words = pa.array(found, pa.large_string()).dictionary_encode()
        ids, counts = self.merge(words.dictionary)
        starts = _starts(counts)
        for name, id_ in self.special.items():
            if (at := pc.index(words.dictionary, " " + name).as_py()) >= 0:
                starts[at], counts[at], ids = len(ids), 1, np.append(ids, np.int32(id_))
        line_end = pc.index(words.dictionary, "\n").as_py()
        counts[line_end] = 0
        which = words.indices.to_numpy()
        ids, word_counts = _chain(ids, starts[which], counts[which]), np.diff(np.flatnonzero(which == line_end), prepend=-1)
        counts = _sums(counts[which], word_counts)
        which = pieces.indices.to_numpy()
        return _chain(ids, _starts(counts)[which], counts[which]), _sums(counts[which], np.array(sizes, np.int64))

    def encode(self, texts: list[str]) -> Iterator[list[int]]:
        """The ids of each text."""
        ids, counts = self.encode_together(texts)
        for start, count in zip(_starts(counts).tolist(), counts.tolist()):
            yield ids[start:start + count].tolist()


def _tokens(definition: str) -> pa.Array:
    parsed = json.loads(definition)
    names = {**{i: t for t, i in parsed["model"]["vocab"].items()}, **{t["id"]: t["content"] for t in parsed["added_tokens"]}}
    return pa.array([names.get(i, "") for i in range(max(names) + 1)], pa.large_string())


def encode_texts(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """``doc_id`` and the token ``ids`` of every whole text of ``docs``.

    Texts are lowered and white space is dropped, as the vocabulary asks. A special string
    inside a text becomes its own id; none is added. A null or blank text has no ids. Rows are
    independent: repeated rows, null ids, an empty table and further columns need no care.
    """
    # Sent as a broadcast, the tables leave a worker's memory once it does other work.
    encoder = docs.sparkSession.sparkContext.broadcast(WordEncoder(read_definition(tokenizer, "word_bpe_49k.json")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for row, texts in text_slices(batch.column("text"), TOGETHER):
                ids, counts = encoder.value.encode_together(texts.to_pylist())
                offsets = np.concatenate([[0], np.cumsum(counts)])
                yield {"doc_id": batch.column("doc_id").slice(row, len(texts)),
                       "ids": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids))}

    return arrow_stage(docs.select("doc_id", "text"), run, "doc_id long, ids array<int>")


def decode_ids(encoded: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """``encoded (doc_id, ids)`` with ``decoded``: the tokens of ``ids``, special ones included,
    joined by one space (the vocabulary names no other way). Null ids give an empty text."""
    names = encoded.sparkSession.sparkContext.broadcast(_tokens(read_definition(tokenizer, "word_bpe_49k.json")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        tokens = names.value
        for batch in batches:
            for row in range(0, batch.num_rows, 256):
                part = batch.slice(row, 256)
                ids = part.column("ids")
                ends = np.cumsum(pc.fill_null(pc.list_value_length(ids), 0), dtype=np.int64)
                words = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), tokens.take(ids.flatten()))
                yield {"doc_id": part.column("doc_id"), "ids": ids, "decoded": pc.binary_join(words, pa.scalar(" ", words.type.value_type))}

    return arrow_stage(encoded.select("doc_id", "ids"), run, "doc_id long, ids array<int>, decoded string")
