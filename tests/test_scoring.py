import numpy as np
import pytest
from pyspark.sql import functions as F

from xrayflow.functions import colormap
from xrayflow.plans import scoring as SC


def test_jet_end_points():
    assert colormap.jet(np.array([0.0, 0.5, 1.0])).tolist() == [[0, 0, 0.5], [0.5, 1, 0.5], [0.5, 0, 0]]


def test_overlays_are_png_of_their_image_size(spark, odd):
    from xrayflow.functions.png import decode_png
    rows = SC.overlay_heatmaps(spark, odd).collect()
    assert rows
    for r in rows:
        px = decode_png(r.overlay)
        assert px.shape == (r.height, r.width, 3)


def _linear_model(weights):
    def make():
        w = weights.astype(np.float32)

        def predict(x):
            return x @ w
        return predict
    return make


def test_scores_match_numpy(spark, sf001):
    files = spark.read.parquet(f"{sf001}/image_files.parquet").select("path", "content").limit(40)
    weights = np.random.default_rng(1).normal(size=(24 * 24 * 3, 14)) / 50
    names = [(i, f"c{i}") for i in range(14)]
    got = SC.score_images(files, _linear_model(weights), names).collect()
    data = {r.path: np.asarray(r.data, dtype=np.float32) for r in SC.preprocess_column(files).collect()}
    assert len(got) == 2 * len(data)
    for r in got:
        z = (data[r.path] @ weights.astype(np.float32)).astype(np.float64)
        p = np.exp(z - z.max())
        p /= p.sum()
        order = sorted(range(14), key=lambda i: (-p[i], i))
        assert r.class_id == order[r.rank - 1]
        assert r.class_name == f"c{r.class_id}"
        assert r.prob == pytest.approx(p[r.class_id], rel=1e-4)


def test_training_feed_laws(spark, sf001, tmp_path):
    feed = SC.training_feed_job(spark, sf001, epochs=2, batch_size=16, output=str(tmp_path / "f")).collect()
    keys = {r.key for r in feed}
    n = len(keys)
    assert len(feed) == 2 * n
    assert sorted(r.step for r in feed) == list(range(2 * n))
    sizes = {}
    for r in feed:
        assert r.batch_id == r.step // 16 and len(r.data) == 24 * 24 * 3
        sizes[r.batch_id] = sizes.get(r.batch_id, 0) + 1
    assert all(v == 16 for b, v in sizes.items() if b < max(sizes))
    for e in (0, 1):
        assert {r.key for r in feed if r.epoch == e} == keys


def test_a_class_without_centroid_never_wins():
    centroids = np.array([[0.0, 0.0], [np.nan, np.nan], [1.0, 1.0]])
    scores = SC.nearest_mean_classifier(centroids)()(np.array([[0.0, 0.1], [5.0, 5.0]], np.float32))
    assert scores.argmax(1).tolist() == [0, 2] and (scores[:, 1] < -1e20).all()
