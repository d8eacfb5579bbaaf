import math

import numpy as np
import pytest
from oracle import assert_same_rows, tables_dir
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from xrayflow.functions.png import encode_png
from xrayflow.plans import cross_validation as CV
from xrayflow.plans import feature_maps as M
from xrayflow.plans import label_review, run_comparison

REPORTS = {"label errors": (label_review.find_label_errors, label_review.FIND_LABEL_ERRORS_SQL),
           "run comparison": (run_comparison.compare_chest_runs, run_comparison.COMPARE_CHEST_RUNS_SQL)}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_its_statement(spark, name, scale):
    job, sql = REPORTS[name]
    assert assert_same_rows(job(spark, tables_dir(scale)), sql, tables_dir(scale)) > 0


def save(df, folder, name):
    df.write.parquet(f"{folder}/{name}.parquet")


def test_clearly_favoured_class_is_suggested(spark, tmp_path):
    """Made-up scores: one image labelled 0 looks like class 1, and one was scored under two labels."""
    logits = lambda c, size=3000.0: [size if k == c else 0.0 for k in range(14)]
    rows = [(i, "eval", f"{i % 2}-{i}", i % 2, logits(i % 2, 2.0)) for i in range(20)]
    rows += [(100, "eval", "odd", 0, logits(1)), (100, "eval", "odd", 0, logits(1)), (101, "eval", "odd", 0, logits(1)), (102, "train", "odd", 0, logits(0)),
             (103, "eval", "two", 0, logits(1)), (104, "eval", "two", 1, logits(1)), (105, "eval", "unlabelled class", 0, logits(5))]
    save(spark.createDataFrame(rows, "score_id long, split string, image_path string, label_id long, logits array<float>"), tmp_path, "class_logits")
    assert [tuple(r) for r in label_review.find_label_errors(spark, str(tmp_path)).collect()] == [("odd", 2, 0, 1, 0.0, 1.0)]


@pytest.mark.parametrize("values,cells", [
    ([[0, 5, 1], [0, 0, 1], [5, 0, 1]], [(0, 1), (0, 2), (1, 2), (2, 2)]),
    ([[0.19, 1], [1, 0.2]], [(0, 1), (1, 1), (1, 0)]),
    ([[-1, -2]], None), ([[0, 0]], None)])
def test_hottest_region(values, cells):
    region = M.hottest_region(np.array(values, float))
    assert (region if cells is None else sorted(map(tuple, region.tolist()))) == (cells and sorted(cells))


def test_boxes_are_in_image_pixels(spark, tmp_path):
    """Made-up maps of 2 x 4 positions; the second has no stored image and the third a broken one."""
    acts = [0.0, 0.0, 3.0, 0.0, 0.0, 0.0, 1.0, 2.0]
    save(spark.createDataFrame([(i, p, 0, 2, 4, 1, acts) for i, p in enumerate(["a", "gone", "broken"])],
                               "map_id long, image_path string, class_id long, height int, width int, channels int, activations array<float>"), tmp_path, "feature_maps")
    save(spark.createDataFrame([(0, [2.0])], "class_id long, weights array<float>"), tmp_path, "cam_weights")
    png = encode_png(np.zeros((15, 20, 3), np.uint8))
    save(spark.createDataFrame([("a", png), ("broken", png[:40]), ("other", png)], "path string, content binary"), tmp_path, "image_files")
    assert [tuple(r) for r in M.locate_findings(spark, str(tmp_path)).collect()] == [(0, "a", 0, 3, 0.0, 10.0, 15.0, 20.0)]


def test_located_maps_have_evidence_and_an_image(spark, sf001):
    maps = {r.map_id for r in M.activation_maps(spark, sf001).where("cam is not null and array_max(cam) > 0").collect()}
    overlaid = {r.map_id for r in M.locate_findings(spark, sf001).collect()}
    assert overlaid and overlaid <= maps


def newton_weights(x, y, decay, steps=60):
    """Weights of the penalised softmax model, by damped Newton steps on the whole training set."""
    n, d, k = len(x), x.shape[1], 14
    target = np.eye(k)[y]

    def value(w):
        z = x @ w
        top = z.max(1, keepdims=True)
        return (np.log(np.exp(z - top).sum(1)) + top[:, 0] - z[range(n), y]).mean() + decay / 2 * (w ** 2).sum()

    w = np.zeros((d, k))
    for _ in range(steps):
        p = np.exp(x @ w - (x @ w).max(1, keepdims=True))
        p /= p.sum(1, keepdims=True)
        gradient = x.T @ (p - target) / n + decay * w
        curvature = np.einsum("na,nb,nj,jl->ajbl", x, x, p, np.eye(k)) - np.einsum("na,nb,nj,nl->ajbl", x, x, p, p)
        step = np.linalg.solve(curvature.reshape(d * k, -1) / n + decay * np.eye(d * k), gradient.ravel()).reshape(d, k)
        size = 1.0
        while size > 1e-9 and value(w - size * step) > value(w):
            size /= 2
        w = w - size * step
    return w


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_cross_validation_matches_newton_steps(spark, scale, tmp_path):
    rows = CV.cross_validate_classifier(spark, tables_dir(scale), output=str(tmp_path)).orderBy("weight_decay").collect()
    pooled = spark.read.parquet(str(tmp_path / "pooled"))
    data = pooled.collect()
    x = np.array([[*r.pooled, 1.0] for r in data])
    y, fold = np.array([r.class_id for r in data]), np.array([r.fold for r in data])
    assert [r.weight_decay for r in rows] == list(CV.WEIGHT_DECAYS) and {r.n for r in rows} == {len(data)}
    for r in rows:
        total = 0.0
        for k in set(fold):
            z = x[fold == k] @ newton_weights(x[fold != k], y[fold != k], r.weight_decay)
            top = z.max(1)
            total += (np.log(np.exp(z - top[:, None]).sum(1)) + top - z[range(len(z)), y[fold == k]]).sum()
        assert r.loss == pytest.approx(total / len(data), rel=1e-3)
    assert [r.loss for r in rows if r.chosen] == [min(r.loss for r in rows)]
    model = PipelineModel.load(str(tmp_path / "model"))
    assert model.transform(pooled.select("pooled")).where(F.col("probability").isNotNull()).count() == len(data)


def test_one_fold_leaves_all_classes_equally_likely(spark, tmp_path):
    """Made-up maps of two patients of the same fold."""
    rows = [(i, f"file:/lake/xr-bone/train/XR_HAND/patient000000{5 * (i % 2)}/s/i.png", i, 1, 1, 8, [float(i + k) for k in range(8)]) for i in range(4)]
    rows += [(9, "file:/lake/xr-bone/train/XR_HAND/other/s/i.png", 1, 1, 1, 8, [1.0] * 8)]
    schema = "map_id long, image_path string, class_id long, height int, width int, channels int, activations array<float>"
    save(spark.createDataFrame(rows, schema), tmp_path, "feature_maps")
    got = CV.cross_validate_classifier(spark, str(tmp_path)).collect()
    assert {r.n for r in got} == {4} and sum(r.chosen for r in got) == 1
    assert [r.loss for r in got] == pytest.approx([math.log(14)] * 5)
