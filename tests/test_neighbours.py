import numpy as np
import pytest
from oracle import tables_dir

from xrayflow.functions.arrow_stage import map_partitions
from xrayflow.operators.neighbours import similar_vectors
from xrayflow.plans import feature_maps as M


def nearest(rows, k=5):
    """Every vector against all others, in plain Python."""
    want = {}
    for i, owner, v in rows:
        others = [(-round(float(np.dot(v, w)), 12), j) for j, other, w in rows if other != owner and len(w) == len(v)]
        for rank, (s, j) in enumerate(sorted(others)[:k], start=1):
            want[i, rank] = (j, -s)
    return want


def test_neighbours_are_exact(spark):
    """Made-up vectors: one owner holds a third, many are equal, and a few have another width."""
    rnd = np.random.default_rng(5)
    centres = rnd.normal(size=(12, 6))
    vectors = [centres[rnd.integers(12)] + 0.2 * rnd.normal(size=6) for _ in range(500)] + [centres[0]] * 150 + [rnd.normal(size=3) for _ in range(4)]
    rows = [(i, "busy" if i % 3 == 0 else f"p{rnd.integers(80)}", (v / np.linalg.norm(v)).tolist()) for i, v in enumerate(vectors)]
    got = {(r.id, r.rank): (r.neighbour_id, r.similarity)
           for r in similar_vectors(spark.createDataFrame(rows, "id long, owner string, v array<double>")).collect()}
    want = nearest(rows)
    assert got.keys() == want.keys()
    assert [g[1] for g in got.values()] == pytest.approx([want[key][1] for key in got], abs=1e-9)
    assert sum(got[key][0] == want[key][0] for key in got) >= 0.99 * len(got)


def test_small_cells_and_blocks_lose_no_neighbour(spark, monkeypatch):
    """Made-up vectors in many cells, one of them crowded, so that cells are ruled out and cut into several blocks."""
    monkeypatch.setattr("xrayflow.operators.neighbours.BLOCK", 20)
    rnd = np.random.default_rng(6)
    vectors = [*rnd.normal(size=(400, 3)), *([5, 0, 0] + 0.1 * rnd.normal(size=(200, 3)))]
    rows = [(i, f"p{i % 70}" if i < 500 else "busy", (v / np.linalg.norm(v)).tolist()) for i, v in enumerate(vectors)]
    found = similar_vectors(spark.createDataFrame(rows, "id long, owner string, v array<double>"), cell=25)
    got, want = {(r.id, r.rank): (r.neighbour_id, r.similarity) for r in found.collect()}, nearest(rows)
    assert got.keys() == want.keys()
    assert [g[1] for g in got.values()] == pytest.approx([want[key][1] for key in got], abs=1e-9)
    assert sum(got[key][0] == want[key][0] for key in got) >= 0.99 * len(got)


def test_python_gets_wide_rows_in_small_batches(spark):
    """Rows of a megabyte each: a worker's memory must not grow with the rows that fit Spark's own batches."""
    def size(rows):
        for _ in rows:
            yield {"size": rows.gi_frame.f_locals["batch"].nbytes}

    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    wide = spark.range(0, 20, 1, 1).selectExpr("cast(repeat('x', 1000000) as binary) as content", "id")
    sizes = [r["size"] for r in map_partitions(wide, size, "size long").collect()]
    assert len(sizes) == 20 and max(sizes) < 8_000_000


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_similar_cases(spark, scale):
    paths = {r.map_id: r.image_path for r in spark.read.parquet(f"{tables_dir(scale)}/feature_maps.parquet").select("map_id", "image_path").collect()}
    pooled = [r for r in M.global_avg_pool(spark, tables_dir(scale)).collect() if any(r.pooled)]
    rows = [(r.map_id, paths[r.map_id].split("/")[5], np.array(r.pooled) / np.linalg.norm(r.pooled)) for r in pooled]
    got = {(r.map_id, r.rank): r.similarity for r in M.similar_cases(spark, tables_dir(scale)).collect()}
    want = nearest(rows)
    assert got.keys() == want.keys() and len(got) >= 100
    assert list(got.values()) == pytest.approx([want[key][1] for key in got], abs=1e-9)
