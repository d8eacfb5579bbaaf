"""Sharding of documents by balanced label propagation.

Documents with an equal link value (by default the same text) are neighbours and should share a
shard. Every document starts in a shard drawn by hash. In each round the neighbours of a document
vote, and it moves to the shard that most of them are in, as far as quotas allow: the flows
between shards are cut back until no shard holds more linked documents than its share. Large groups
move first, since small ones fit into what is left. Groups beyond one shard's share spread over as many
shards as they need.

Documents without neighbours are placed last, into the free slots. Moving them cuts no link, so they
make the counts exactly even.
"""

from __future__ import annotations

from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from xrayflow.llm.staging import store
from xrayflow.operators.ordering import running_offsets

ROUNDS = 12
# Groups of at least this part of a shard move in the first round.
LARGE = 0.1
# A shard filled to this part takes a group only if no other shard holds as many of its documents.
FULL = 0.95


def allowed_flows(wishes: np.ndarray, room: float) -> np.ndarray:
    """Shares of the ``wishes`` (from, to) that may move so that no shard ends with more than ``room``
    documents, unless it held more before. ``wishes[i, i]`` stay where they are."""
    held, moving = wishes.sum(1), wishes * (1.0 - np.eye(len(wishes)))
    share = np.ones_like(moving)
    for _ in range(1000):
        flows = moving * share
        arriving, leaving = flows.sum(0), flows.sum(1)
        most = np.maximum(room - held + leaving, 0)
        over = arriving > most * 1.0001 + 1e-6
        if not over.any():
            break
        share[:, over] *= most[over] / arriving[over]
    return share


def _array(values: list) -> Column:
    return F.expr(f"array({', '.join(map(str, values))})")


def _pick(values: list, at: Column) -> Column:
    """``values[at]`` as an expression."""
    return F.element_at(_array(values), (at + 1).cast("int"))


def _uniform(*columns) -> Column:
    return F.pmod(F.xxhash64(*columns), F.lit(1 << 20)) / float(1 << 20)


def propagate_labels(nodes: DataFrame, shards: int, share: int) -> DataFrame:
    """``(row, link, shard)`` of all ``nodes (row, link)`` that have a neighbour; ``share`` documents make a
    full shard."""
    state = nodes.where("link is not null").select("row", "link", F.pmod(F.xxhash64("row"), F.lit(shards)).cast("int").alias("shard"))
    held = np.zeros(shards)
    for step in range(ROUNDS):
        cells = state.groupBy("link", "shard").agg(F.count("*").alias("n"))
        full = _pick([str(h >= FULL * share) for h in held], F.col("shard"))
        votes = (cells.withColumn("vote", F.struct(full.alias("full"), (-F.col("n")).alias("n"), F.xxhash64("link", "shard").alias("tie"), "shard"))
                 .groupBy("link").agg(F.sum("n").alias("size"), F.sort_array(F.collect_list("vote")).alias("votes")))
        least = max(2, int(LARGE * share)) if step == 0 else 2
        spread = F.ceil(F.col("size") / F.lit(share)).cast("int")
        # Groups that spread go by size alone: they need full shards.
        widest = F.array_sort(F.transform("votes", lambda v: F.struct(v["n"], v["tie"], v["shard"])))
        # Stored, so that the documents of a large group come to the join in a shuffle of their own, which
        # can be split.
        homes = store(votes.where(F.col("size") >= least).select(
            "link", F.when(spread > 1, F.slice(widest, F.lit(1), spread)["shard"]).otherwise(F.array(F.col("votes")[0]["shard"])).alias("homes")), "shard-homes")
        choice = F.col("homes")[F.pmod(F.xxhash64("row", F.lit(step)), F.size("homes")).cast("int")]
        wish = F.when(F.array_contains("homes", F.col("shard")), F.col("shard")).otherwise(choice)
        # Members of a group move together, those of a spread group one by one.
        draw = F.when(F.size("homes") > 1, _uniform("row", F.lit(step + ROUNDS))).otherwise(_uniform("link", F.lit(step)))
        wished = store(state.join(homes, "link").select("row", "link", "shard", wish.alias("wish"), draw.alias("draw")), "shard-votes")
        wishes = np.zeros((shards, shards))
        # At most one row per pair of shards.
        for r in wished.groupBy("shard", "wish").count().collect():
            wishes[r.shard, r.wish] = r["count"]
        allowed = allowed_flows(wishes, share)
        flows = wishes * allowed * (1 - np.eye(shards))
        held = wishes.sum(1) + flows.sum(0) - flows.sum(1)
        may = F.col("draw") < _pick([f"{a:.6f}D" for a in allowed.flat], F.col("shard") * shards + F.col("wish"))
        after = wished.select("row", "link", F.when(may, F.col("wish")).otherwise(F.col("shard")).alias("shard"))
        if step == 0:
            # Small groups join with the labels they started with.
            state = state.join(after.select("row", F.col("shard").alias("moved")), "row", "left").select(
                "row", "link", F.coalesce("moved", "shard").alias("shard"))
            continue
        state = after
        if flows.sum() < 1:
            break
    return state


def shard_documents(docs: DataFrame, shards: int = 40, link: Column | None = None) -> DataFrame:
    """Put every row of ``docs (doc_id, text, ...)`` into one of ``shards`` shards of equal counts.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text plus 16), ``text_crc32``, ``shard`` and ``slot``, the
    row's place in its shard without gaps from 0. Shards differ by one row at most. ``link`` is an
    expression over ``docs``; rows with an equal value are kept together as far as the counts allow.

    A null text has no bytes, the checksum of an empty one and no neighbours; empty texts are equal
    texts. Repeated rows are neighbours with a slot each. Null ids, an empty table, fewer rows than
    shards and further columns do no harm.
    """
    text = F.col("text").cast("string")
    link = F.when(text.isNotNull(), F.xxhash64(text)) if link is None else link
    nodes = store(docs.select("doc_id", (F.coalesce(F.octet_length(text), F.lit(0)) + 16).cast("long").alias("size"),
                              F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"), link.alias("link"))
                  .withColumn("row", F.monotonically_increasing_id()), "shard-nodes")
    count = nodes.count()
    quotas = [count // shards + (i < count % shards) for i in range(shards)]
    labels = store(propagate_labels(nodes.select("row", "link"), shards, max(1, count // shards)).select("row", "shard"), "shard-labels")
    linked = {r.shard: r["count"] for r in labels.groupBy("shard").count().collect()}
    linked = [linked.get(i, 0) for i in range(shards)]

    # Linked rows come first, shard by shard and group by group. What exceeds a shard's quota goes to
    # the free slots of the others, followed by the rows without neighbours.
    placed = nodes.join(labels, "row", "left").withColumn("shard", F.coalesce("shard", F.lit(shards)))
    ordered = running_offsets(placed, [F.col("shard"), F.col("link"), F.col("row")])
    before = lambda counts: [0, *accumulate(counts)]
    surplus = [max(0, n - q) for n, q in zip(linked, quotas)]
    free = before(max(0, q - n) for n, q in zip(linked, quotas))
    at = F.col("_offset") - _pick(before(linked), F.col("shard"))
    stays = (F.col("shard") < shards) & (at < _pick([*quotas, 0], F.col("shard")))
    waiting = _pick(before(surplus), F.col("shard")) + at - _pick([*quotas, 0], F.col("shard"))
    target = F.size(F.filter(_array(free[1:]), lambda end: end <= F.col("waiting")))
    found = ordered.select("doc_id", "size", "text_crc32", "shard", at.alias("at"), stays.alias("stays"), waiting.alias("waiting"))
    found = found.withColumn("target", F.when(~F.col("stays"), target))
    slot = _pick([min(n, q) for n, q in zip(linked, quotas)], F.col("target")) + F.col("waiting") - _pick(free, F.col("target"))
    return found.select("doc_id", "size", "text_crc32", F.when(F.col("stays"), F.col("shard")).otherwise(F.col("target")).alias("shard"),
                        F.when(F.col("stays"), F.col("at")).otherwise(slot).cast("long").alias("slot"))
