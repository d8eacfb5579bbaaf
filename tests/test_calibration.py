"""Confidence scales against a plain golden-section search over the same scores."""

import math
from collections import defaultdict

import numpy as np
import pytest
from oracle import tables_dir

from xrayflow.plans.calibration import calibrate_scores


def mean_loss(z, label, b):
    s = z * b
    top = s.max(1)
    return float(np.mean(np.log(np.exp(s - top[:, None]).sum(1)) + top - s[np.arange(len(s)), label]))


def smallest_loss(z, label):
    """Golden-section search, started on every decade since the loss may be flat far out."""
    best = mean_loss(z, label, 0.0)
    edges = [0.0, *(10.0 ** e for e in range(-6, 3))]
    for low, high in zip(edges, edges[1:]):
        for _ in range(60):
            a, b = high - (high - low) * 0.618034, low + (high - low) * 0.618034
            if mean_loss(z, label, a) < mean_loss(z, label, b):
                high = b
            else:
                low = a
        best = min(best, mean_loss(z, label, low), mean_loss(z, label, high))
    return best


def check(spark, tables, expected):
    rows = {r.run_id: r for r in calibrate_scores(spark, tables).collect()}
    assert rows.keys() == expected.keys() and rows
    for run, scores in expected.items():
        z, label = np.array([s[0] for s in scores], float), np.array([s[1] for s in scores])
        r = rows[run]
        assert r.n == len(scores) and 0 <= r.scale <= 100
        assert r.loss_before == pytest.approx(mean_loss(z, label, 1.0), rel=1e-9)
        assert r.loss_after == pytest.approx(mean_loss(z, label, r.scale), abs=1e-9)
        assert r.loss_after <= smallest_loss(z, label) + 1e-6
        assert r.loss_after <= min(r.loss_before, math.log(14)) + 1e-6


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stored_scores(spark, scale):
    tables, expected = tables_dir(scale), defaultdict(dict)
    for r in spark.read.parquet(f"{tables}/class_logits.parquet").where("split = 'eval' and label_id between 0 and 13").collect():
        if r.logits and len(r.logits) == 14 and None not in r.logits:
            expected[r.run_id][r.score_id] = (r.logits, r.label_id)
    check(spark, tables, {run: list(s.values()) for run, s in expected.items()})


def test_extreme_logits(spark, tmp_path):
    """Made-up runs: perfect, always wrong, all tied, and logits in the thousands."""
    rnd = np.random.default_rng(3)
    one = lambda label, high: [high if i == label else 0.0 for i in range(14)]
    runs = {"perfect": [(one(i % 14, 5.0), i % 14) for i in range(28)], "wrong": [(one(i % 14, 5.0), (i + 1) % 14) for i in range(28)],
            "tied": [([2.0] * 14, i) for i in range(14)],
            "huge": [((rnd.standard_normal(14) * 2000).round().tolist(), int(rnd.integers(14))) for _ in range(50)]
                    + [(one(i % 14, 3000.0), i % 14) for i in range(50)]}
    rows = [(i, run, "eval", label, [float(x) for x in z]) for run, scores in runs.items() for i, (z, label) in enumerate(scores)]
    rows = [(100 * n + i, *rest) for n, (i, *rest) in enumerate(rows)]
    df = spark.createDataFrame(rows + rows[:40], "score_id long, run_id string, split string, label_id long, logits array<float>")
    df.write.parquet(str(tmp_path / "class_logits.parquet"))
    check(spark, str(tmp_path), runs)
