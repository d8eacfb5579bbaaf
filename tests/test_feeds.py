import numpy as np
import pytest

from xrayflow.plans import feeds, image_jobs
from xrayflow.plans.common import shard_counts


@pytest.fixture(scope="module")
def preprocessed(spark, sf001):
    return {r.path: np.array(r.data) for r in image_jobs.preprocess_images(spark, sf001).collect()}


@pytest.mark.parametrize("file_records", [7, 100_000])
def test_evaluation_feed_keeps_the_order_of_paths(spark, sf001, tmp_path, preprocessed, file_records):
    rows = sorted(feeds.evaluation_feed_job(spark, sf001, str(tmp_path / "e"), file_records).collect())
    files = spark.read.parquet(f"{sf001}/image_files.parquet")
    labels = image_jobs.folder_labels(files, spark.read.parquet(f"{sf001}/label_dictionary.parquet"))
    ids = {r.path: r.label_id for r in labels.where("split = 'eval' and reason is null").collect()}
    paths = sorted(p for p in ids if p in preprocessed)
    assert [r.pos for r in rows] == list(range(len(paths))) and len(paths) > 16
    for r, path in zip(rows, paths):
        assert r.batch_id == r.pos // 16 and r.class_id == ids[path]
        assert np.array_equal(np.array(r.data), preprocessed[path])


def test_multilabel_feed_covers_each_epoch(spark, sf001, tmp_path, preprocessed):
    rows = feeds.multilabel_training_feed(spark, sf001, output=str(tmp_path / "m")).collect()
    train = {r.image_index: list(r.labels) for r in spark.read.parquet(str(tmp_path / "m" / "rows")).where("split = 'train'").collect()}
    n = len(train)
    assert sorted(r.pos for r in rows) == list(range(2 * n))
    orders = [[r.filename for r in sorted(rows, key=lambda r: r.pos) if r.epoch == e] for e in (0, 1)]
    assert orders[0] != orders[1] and all(sorted(o) == sorted(train) for o in orders)
    for r in rows:
        assert r.epoch == r.pos // n and r.batch_id == r.pos // 16 and list(r.labels) == train[r.filename]
        plain = preprocessed["file:/lake/xr-chest/images/" + r.filename].reshape(24, 24, 3)
        assert np.allclose(np.array(r.data).reshape(24, 24, 3), plain[:, ::-1] if r.flipped else plain, atol=1e-5)
    assert 0.3 < np.mean([r.flipped for r in rows]) < 0.7
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 3)
    again = feeds.multilabel_training_feed(spark, sf001, output=str(tmp_path / "again")).select("filename", "pos", "flipped").collect()
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    assert sorted((r.filename, r.pos, r.flipped) for r in rows) == sorted(map(tuple, again))


def test_many_small_images_get_several_shards(spark):
    """45,000 made-up images of ten bytes: one shard would leave all of them to one task."""
    images = spark.range(45_000).selectExpr("if(id < 44000, 'train', 'eval') as split", "10L as length")
    assert shard_counts(images, ["train", "eval", "other"], "auto") == {"train": 3, "eval": 1, "other": 1}
    assert shard_counts(images, ["train", "eval"], 1) == {"train": 1, "eval": 1}
