"""The most similar vectors of other owners, found cell by cell.

Vectors belong to the cell of their nearest anchor, an anchor being a sampled vector. A vector is first
compared with its own cell. The distance of the last match then tells which other cells can hold a closer
vector: the triangle inequality rules the rest out, so the result is exact. Cells are compared in blocks
of bounded size, each pair of blocks as one row, so a crowded cell spreads over many tasks and the memory
of a task does not depend on the number of vectors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from xrayflow.functions.arrow_stage import arrow_stage, map_partitions, map_rows
from xrayflow.session import new_work_dir

# Vectors in a cell on average.
CELL = 2048
# Most vectors, and about the most numbers, in a block.
BLOCK, BLOCK_VALUES = 4096, 1 << 20
# Vectors of a block that are compared with another block at once.
SLICE = 256
# Room for rounding when cells are ruled out by distance, and between similarities that count as equal.
SLACK, TIE = 1e-6, 1e-11
POINT = "id long, owner string, v array<double>"


def _stored(df: DataFrame) -> DataFrame:
    """``df`` written once below the checkpoint folder and read back."""
    path = f"{new_work_dir(df.sparkSession, 'neighbours')}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _best(rows: DataFrame, k: int, by: list[str], *order) -> DataFrame:
    return rows.withColumn("rank", F.row_number().over(Window.partitionBy(*by).orderBy(*order))).where(F.col("rank") <= k)


def _distances(v, anchors: dict[int, tuple[int, np.ndarray]]) -> tuple[int, np.ndarray]:
    """Number of the first anchor as wide as ``v``, and the distances to all of that width."""
    first, matrix = anchors[len(v)]
    return first, np.sqrt(np.maximum(0.0, 2 - 2 * (matrix @ np.array(v))))


def _in_blocks(points: DataFrame, name: str, *more: str) -> DataFrame:
    """``(cell, part, name)``: the points of each cell with the columns ``more``, in blocks of bounded size."""
    size = F.least(F.lit(BLOCK), F.ceil(F.lit(BLOCK_VALUES) / F.max(F.size("v"))))
    # One row per cell.
    parts = points.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / size).alias("_parts"))
    return (points.join(F.broadcast(parts), "cell").groupBy("cell", F.pmod(F.xxhash64("id"), "_parts").alias("part"))
            .agg(F.collect_list(F.struct("id", "owner", "v", *more)).alias(name)))


def _matches(asked: pa.StructArray, held: pa.StructArray, k: int) -> Iterator[dict]:
    """The ``k`` best of ``held (id, owner, v)`` for each of ``asked (id, owner, v, least)`` that have another owner
    and at least the similarity ``least``, if there is one."""
    (asked_ids, asked_owners, asked_v, least), (ids, owners, v) = asked.flatten(), held.flatten()
    codes = pa.concat_arrays([asked_owners, owners]).dictionary_encode().indices.to_numpy()
    asked_owners, owners = codes[:len(asked)], codes[len(asked):]
    asked_ids, ids = asked_ids.to_numpy(), ids.to_numpy()
    asked_v, v = (x.flatten().to_numpy().reshape(len(x), -1) for x in (asked_v, v))
    least = least.fill_null(-np.inf).to_numpy(zero_copy_only=False)
    for start in range(0, len(asked), SLICE):
        part = slice(start, start + SLICE)
        similar, own, enough = asked_v[part] @ v.T, asked_owners[part], least[part].copy()
        unknown = np.flatnonzero(np.isneginf(enough))
        if len(unknown) and len(ids) > k:
            others = np.where(own[unknown, None] == owners, -np.inf, similar[unknown])
            enough[unknown] = np.partition(others, -k, axis=1)[:, -k]
        q, m = np.nonzero(similar >= enough[:, None] - TIE)
        other = own[q] != owners[m]
        q, m = q[other], m[other]
        # Rounded, so that equal vectors tie wherever they stand in a block.
        values = np.round(similar[q, m], 12)
        order = np.lexsort((ids[m], -values, q))
        q, m, values = q[order], m[order], values[order]
        best = np.arange(len(q)) - np.searchsorted(q, q) < k
        yield {"id": asked_ids[part][q[best]], "neighbour_id": ids[m[best]], "similarity": values[best]}


def _compare(queries: DataFrame, members: DataFrame, pairs: DataFrame, k: int) -> DataFrame:
    """``(id, neighbour_id, similarity)``: for the ``queries`` of a cell, the ``k`` best of the blocks of ``members`` in
    each cell that ``pairs (cell, other)`` name."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for asked, held in zip(batch.column("queries"), batch.column("members")):
                yield from _matches(asked.values, held.values, k)

    held = members.withColumnRenamed("cell", "other").withColumnRenamed("part", "at")
    asked = _in_blocks(queries, "queries", "least").join(pairs.join(held.select("other", "at"), "other"), "cell")
    both = asked.repartition("other", "at").join(held, ["other", "at"]).select("queries", "members")
    return arrow_stage(both, run, "id long, neighbour_id long, similarity double")


def similar_vectors(vectors: DataFrame, k: int = 5, max_anchors: int = 1000, cell: int = CELL) -> DataFrame:
    """``(id, rank, neighbour_id, similarity)``: for each of ``vectors (id, owner, v)`` the ``k`` vectors of other
    owners and the same width with the highest cosine, ties to the lower id.

    ``v`` has length 1 and ``id`` is unique. There is an anchor of a width for every ``cell`` vectors, but there
    are at most ``max_anchors``."""
    vectors = _stored(vectors.select("id", "owner", "v"))
    # Equal vectors of one owner have the same neighbours, so one of them asks for all.
    asking = vectors.groupBy("v", "owner").agg(F.min("id").alias("id"))
    # Of equal vectors, these always include the k lowest ids of owners other than any given one.
    members = _best(_best(vectors, k, ["v", "owner"], "id").drop("rank"), 2 * k, ["v"], "id").drop("rank")
    count = min(max_anchors, math.ceil(vectors.count() / cell))
    sample = _best(vectors.select("v").distinct().withColumn("width", F.size("v")), count, ["width"], F.xxhash64("v"), "v")
    anchors, first = {}, 0
    by_width: dict[int, list] = {}
    for r in sample.orderBy("width", "rank").collect():
        by_width.setdefault(r.width, []).append(r.v)
    for width, rows in by_width.items():
        anchors[width] = (first, np.array(rows))
        first += len(rows)

    def place(row):
        start, distance = _distances(row["v"], anchors)
        nearest = int(distance.argmin())
        yield {**row, "cell": start + nearest, "distance": float(distance[nearest])}

    asking = _stored(map_rows(asking.select("id", "owner", "v"), place, f"{POINT}, cell int, distance double"))
    members = _stored(map_rows(members.select("id", "owner", "v"), place, f"{POINT}, cell int, distance double"))
    blocks = _stored(_in_blocks(members, "members"))
    own = members.select("cell", F.col("cell").alias("other")).distinct()
    near = _stored(_best(_compare(asking.withColumn("least", F.lit(None).cast("double")), blocks, own, k), k, ["id"],
                         F.desc("similarity"), "neighbour_id").drop("rank"))

    # One row per cell: its radius, and how many members any owner finds in it at least.
    cells = (members.groupBy("cell", "owner").agg(F.count(F.lit(1)).alias("n"), F.max("distance").alias("r"))
             .groupBy("cell").agg(F.max("r").alias("radius"), (F.sum("n") - F.max("n")).alias("others")).collect())
    radius, others = np.full(first, -np.inf), np.zeros(first)
    for c in cells:
        radius[c.cell], others[c.cell] = c.radius, c.others

    def visit(rows):
        seen: dict[int, np.ndarray] = {}
        for row in rows:
            start, distance = _distances(row["v"], anchors)
            size, held = radius[start:start + len(distance)], others[start:start + len(distance)]
            farthest = np.where(held > 0, distance + size, np.inf)
            order = np.argsort(farthest)
            enough = np.flatnonzero(np.cumsum(held[order]) >= k)
            limit = farthest[order[enough[0]]] if len(enough) else np.inf
            if row["least"] is not None:
                limit = min(limit, math.sqrt(max(0.0, 2 - 2 * row["least"])))
            known = seen.setdefault(row["cell"], np.arange(start, start + len(distance)) == row["cell"])
            fresh = np.flatnonzero((distance - size <= limit + SLACK) & (size >= 0) & ~known)
            known[fresh] = True
            for other in fresh:
                yield {"cell": row["cell"], "other": int(start + other)}

    least = near.groupBy("id").agg(F.when(F.count(F.lit(1)) == k, F.min("similarity")).alias("least"))
    asking = _stored(asking.join(least, "id", "left").select("id", "owner", "v", "cell", "least"))
    pairs = _stored(map_partitions(asking.select("v", "cell", "least"), visit, "cell int, other int").distinct())
    found = _stored(_best(near.unionByName(_compare(asking, blocks, pairs, k)), k, ["id"], F.desc("similarity"), "neighbour_id"))
    answers = asking.select(F.col("id").alias("_asked"), "owner", "v").join(found.withColumnRenamed("id", "_asked"), "_asked").drop("_asked")
    return vectors.join(answers, ["owner", "v"]).select("id", "rank", "neighbour_id", "similarity")
