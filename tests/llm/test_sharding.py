"""Shards hold equally many rows without gaps, and equal texts share one as far as they fit."""

import zlib
from collections import defaultdict

import numpy as np
import pytest

from xrayflow.llm.sharding import allowed_flows, shard_documents

SCHEMA = "doc_id long, text string, shard int, row string"


def shards_of(spark, texts, shards):
    rows = [(i if i % 7 else None, t, 1, "x") for i, t in enumerate(texts)]
    got = shard_documents(spark.createDataFrame(rows, SCHEMA), shards).collect()
    expected = sorted((i or -1, len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for i, t, *_ in rows)
    assert sorted((r.doc_id or -1, r["size"], r.text_crc32) for r in got) == expected
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    counts = [len(slots[i]) for i in range(shards)]
    assert sum(counts) == len(texts) and max(counts) - min(counts) <= 1
    homes = defaultdict(set)
    for r in got:
        homes[r.text_crc32].add(r.shard)
    return homes


def test_equal_texts_stay_together(spark):
    texts = [f"alone {i}" for i in range(300)] + [f"é twice {i}" for i in range(60)] * 2 + ["ten"] * 10 + [None] * 5 + ["", ""]
    homes = shards_of(spark, texts, 8)
    assert all(len(homes[zlib.crc32(t.encode())]) == 1 for t in texts if t)


def test_a_text_with_a_third_of_all_rows_takes_few_shards(spark):
    texts = ["hot"] * 200 + [f"pair {i}" for i in range(100)] * 2 + [f"alone {i}" for i in range(200)]
    homes = shards_of(spark, texts, 10)
    assert len(homes[zlib.crc32(b"hot")]) <= 5
    assert sum(len(homes[zlib.crc32(f"pair {i}".encode())]) > 1 for i in range(100)) <= 5


@pytest.mark.parametrize("texts", [[], ["a"], ["a", "a", "b"], ["same"] * 50])
def test_few_or_only_equal_rows(spark, texts):
    shards_of(spark, texts, 6)


def test_flows_keep_quotas():
    rnd = np.random.default_rng(2)
    for _ in range(50):
        wishes = rnd.integers(0, 40, (7, 7)).astype(float)
        room = wishes.sum() / 7 * rnd.uniform(0.9, 1.3)
        moved = wishes * allowed_flows(wishes, room) * (1 - np.eye(7))
        held = wishes.sum(1)
        assert (held - moved.sum(1) + moved.sum(0) <= np.maximum(room, held) * 1.001).all()
