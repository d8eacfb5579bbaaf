import hashlib
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from xrayflow.plans import chest_dataset as CD
from xrayflow.sources.record_source import RecordWriter, read_records


def test_split_sizes_and_shards(spark, sf001, tmp_path):
    rows = CD.build_manifest_dataset(spark, sf001, output=str(tmp_path / "m")).collect()
    n = len(rows)
    train = [r for r in rows if r.split == "train"]
    assert len(train) == round(0.85 * n)
    per = -(-len(train) // 10)
    counts = {}
    for r in train:
        counts[r.shard_id] = counts.get(r.shard_id, 0) + 1
    assert all(counts.get(i, 0) == per for i in range(len(train) // per))
    assert {r.shard_id for r in rows if r.split == "eval"} == {0}
    assert all(len(r.labels) == 15 and r.format == "png" for r in rows)
    files = sorted(os.listdir(tmp_path / "m" / "records"))
    assert [f for f in files if f.endswith(".tfrecord")] == sorted(f for _, _, f in CD.shard_file_names("xray", CD.DEFAULT_SHARDS))
    assert CD.missing_shards(spark, str(tmp_path / "m")).count() == 0
    back = CD.scan_multilabel_records(spark, str(tmp_path / "m" / "records" / "xray_train_*.tfrecord"))
    sizes = {r.path.rsplit("/", 1)[-1]: r.length for r in spark.read.parquet(f"{sf001}/image_files.parquet")
             .where(F.col("path").startswith("file:/lake/xr-chest/images/")).collect()}
    got = sorted((r.filename, tuple(r.labels), r.length) for r in back.collect())
    want = sorted((r.image_index, tuple(r.labels), sizes[r.image_index]) for r in train)
    assert got == want


def test_rejects_follow_the_rules(spark, odd, tmp_path):
    rows = {r.image_index for r in CD.build_manifest_dataset(spark, odd, output=str(tmp_path / "o")).collect()}
    rejects = {r.image_index: r.reason for r in spark.read.parquet(str(tmp_path / "o" / "rejects")).collect()}
    assert rows.isdisjoint(rejects)
    manifest = spark.read.parquet(f"{odd}/finding_manifest.parquet")
    whole = spark.read.parquet(str(tmp_path / "o" / "rejects"))
    assert set(whole.columns) == {*manifest.columns, "reason"}
    assert whole.count() == manifest.where(F.col("image_index").isin(*rejects)).count()
    assert rows | set(rejects) == {r.image_index for r in manifest.select("image_index").distinct().collect()}
    assert set(rejects.values()) <= {"conflicting_rows", "missing_file", "undecodable", "bad_labels"}


def test_missing_shards_and_skip(spark, sf001, tmp_path):
    out = str(tmp_path / "s")
    CD.build_manifest_dataset(spark, sf001, output=out)
    os.remove(os.path.join(out, "records", "xray_train_00003-of-00010.tfrecord"))
    missing = CD.missing_shards(spark, out).collect()
    assert [(r.split, r.shard_id) for r in missing] == [("train", 3)]
    assert not CD.build_complete(out, "xray", CD.DEFAULT_SHARDS)


def digests(folder):
    return {f: hashlib.sha256((folder / f).read_bytes()).hexdigest() for f in os.listdir(folder) if f.endswith(".tfrecord")}


def test_a_stopped_build_is_resumed(spark, sf001, tmp_path, monkeypatch):
    out = tmp_path / "r"
    rows = CD.build_manifest_dataset(spark, sf001, output=str(out)).collect()
    records = out / "records"
    whole = digests(records)
    lost = [f for _, _, f in CD.shard_file_names("xray", CD.DEFAULT_SHARDS) if "_00003-" in f or "_00007-" in f or "_eval_" in f]
    for f in lost:
        (records / f).unlink()
    kept = {f: (records / f).stat().st_mtime_ns for f in whole if f not in lost}

    # The first resume stops after one shard: the others are not in its list.
    expected = CD.absent_shards
    monkeypatch.setattr(CD, "absent_shards", lambda *a: expected(*a)[:1])
    CD.build_manifest_dataset(spark, sf001, output=str(out))
    monkeypatch.undo()
    assert len(CD.absent_shards(str(out), "xray", CD.DEFAULT_SHARDS)) == 2
    CD.build_manifest_dataset(spark, sf001, output=str(out))
    assert digests(records) == whole
    assert {f: (records / f).stat().st_mtime_ns for f in kept} == kept
    back = sorted((r.image_index, r.split, r.shard_id, list(r.labels)) for r in CD.read_shards(spark, str(out)).collect())
    assert back == sorted((r.image_index, r.split, r.shard_id, list(r.labels)) for r in rows)


def test_a_failing_write_keeps_finished_shards_only(spark, tmp_path):
    """The second made-up file fails while it is written; the first one is there, whole."""
    def rows():
        for n in range(20):
            if n == 15:
                raise OSError("stopped")
            yield ("a.tfrecord" if n < 10 else "b.tfrecord", n)

    schema = StructType().add("_file", "string").add("n", "long")
    writer = RecordWriter({"path": str(tmp_path / "w"), "keep_finished": "true"}, schema, overwrite=False)
    with pytest.raises(OSError):
        writer.write(rows())
    assert [f for f in os.listdir(tmp_path / "w") if not f.startswith("_")] == ["a.tfrecord"]
    assert read_records(spark, str(tmp_path / "w" / "a.tfrecord"), "n long").count() == 10
    assert read_records(spark, str(tmp_path / "w" / "a.tfrecord"), "_file string, _index long").count() == 10
