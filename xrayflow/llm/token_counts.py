"""Token counts of whole texts under a byte-level BPE vocabulary.

Texts are cut into pre-tokens, and all pre-tokens not seen before are merged together as one
ragged array: in every step each sequence applies its lowest-ranked pair, all sequences at
once. The symbols that survive are the tokens.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from xrayflow.functions.arrow_stage import arrow_stage
from xrayflow.llm.word_hashes import text_slices

# The byte-level pre-tokenizer: contractions, words, numbers, other signs, white space.
PRE_TOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Counts remembered per task before the memory starts afresh.
REMEMBERED = 500_000
_NONE = np.iinfo(np.int64).max


def byte_characters() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies: bytes
    with a visible Latin-1 character keep it, the others take characters from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(visible)]
    return {**{b: chr(b) for b in visible}, **{b: chr(256 + i) for i, b in enumerate(hidden)}}


def special_pattern(strings: list[str]):
    """A pattern that cuts a text at the vocabulary's special strings, or None without any."""
    ordered = sorted(strings, key=len, reverse=True)
    return regex.compile("(" + "|".join(map(regex.escape, ordered)) + ")") if ordered else None


class MergeTable:
    """The merges of a vocabulary as sorted pair keys with their rank and resulting symbol."""

    def __init__(self, definition: str):
        parsed = json.loads(definition)
        vocabulary, merges = parsed["model"]["vocab"], parsed["model"]["merges"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in merges]
        self.width = max(vocabulary.values()) + 1
        first, second, made = (np.array([vocabulary[x] for x in column], np.int64)
                               for column in (*zip(*merges), [a + b for a, b in merges]))
        keys = first * self.width + second
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks, self.made = keys[order], order, made
        self.bytes = np.array([vocabulary[c] for _, c in sorted(byte_characters().items())], np.int64)
        self.special = special_pattern([t["content"] for t in parsed["added_tokens"]])
        self.pattern = regex.compile(PRE_TOKENS)

    def rank_pairs(self, symbols: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Rank of the pair that starts at each symbol, or the largest integer without one."""
        keys = symbols[:-1] * self.width + symbols[1:]
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        ranks = np.full(len(symbols), _NONE)
        ranks[:-1] = np.where(self.keys[at] == keys, self.ranks[at], _NONE)
        ranks[last] = _NONE
        return ranks

    def count_tokens(self, sequences: list[bytes]) -> np.ndarray:
        """Number of symbols left of each non-empty byte sequence after all merges."""
        counts = np.zeros(len(sequences), np.int64)
        lengths = np.fromiter(map(len, sequences), np.int64, len(sequences))
        symbols = self.bytes[np.frombuffer(b"".join(sequences), np.uint8)]
        which = np.arange(len(sequences))
        while len(which):
            starts = np.cumsum(lengths) - lengths
            ranks = self.rank_pairs(symbols, starts + lengths - 1)
            lowest = np.minimum.reduceat(ranks, starts)
            open_ = lowest != _NONE
            counts[which[~open_]] = lengths[~open_]
            keep = np.repeat(open_, lengths)
            symbols, ranks = symbols[keep], ranks[keep]
            which, lengths, lowest = which[open_], lengths[open_], lowest[open_]
            if not len(which):
                break
            chosen = ranks == np.repeat(lowest, lengths)
            # In a run such as "aaa" the pairs overlap: take every second one from the left.
            at = np.arange(len(chosen))
            before = np.maximum.accumulate(np.where(chosen, -1, at))
            chosen &= (at - before) % 2 == 1
            symbols[chosen] = self.made[ranks[chosen]]
            gone = np.zeros(len(chosen), bool)
            gone[1:] = chosen[:-1]
            lengths = lengths - np.add.reduceat(gone.astype(np.int64), np.cumsum(lengths) - lengths)
            symbols = symbols[~gone]
        return counts


@lru_cache(maxsize=2)
def _merge_table(definition: str) -> MergeTable:
    return MergeTable(definition)


def read_definition(path: str | None, default: str) -> str:
    """The tokenizer file at ``path``, or ``default`` in the folder ``$TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], default), encoding="utf-8") as file:
        return file.read()


def count_tokens(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every whole text of ``docs``.

    ``tokenizer`` is a byte-level BPE file in JSON form, read on the driver and sent to the
    tasks. A special string inside a text counts as its one token; none is added. A null text
    counts as empty: no bytes, no tokens. Rows are independent, so repeated rows, null ids,
    an empty table and further columns need no special care.
    """
    definition = docs.sparkSession.sparkContext.broadcast(read_definition(tokenizer, "byte_bpe_50k.json"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        table, known = _merge_table(definition.value), {}
        for batch in batches:
            for row, texts in text_slices(batch.column("text")):
                pieces, extra = [], []
                for text in texts.to_pylist():
                    parts = table.special.split(text) if table.special else [text]
                    found = table.pattern.findall(parts[0])
                    for part in parts[2::2]:
                        found += table.pattern.findall(part)
                    pieces.append(found)
                    extra.append(len(parts) // 2)
                if len(known) > REMEMBERED:
                    known.clear()
                fresh = list({p for found in pieces for p in found if p not in known})
                if fresh:
                    known.update(zip(fresh, table.count_tokens([p.encode() for p in fresh]).tolist()))
                yield {"doc_id": batch.column("doc_id").slice(row, len(texts)),
                       "n_bytes": pc.binary_length(texts),
                       "n_tokens": [sum(map(known.__getitem__, found)) + n for found, n in zip(pieces, extra)]}

    return arrow_stage(docs.select("doc_id", "text"), run, "doc_id long, n_bytes long, n_tokens long")
