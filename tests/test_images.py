import struct
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from xrayflow.functions import imaging
from xrayflow.functions.png import PNG_SIGNATURE, decode_png, encode_png, to_rgb, try_decode_png
from xrayflow.operators import images as I
from xrayflow.plans import image_jobs as J


def _paeth(a, b, c):
    p = a + b - c
    pa, pb, pc = abs(p - a), abs(p - b), abs(p - c)
    return a if pa <= pb and pa <= pc else (b if pb <= pc else c)


def filtered_png(img, kinds):
    """PNG bytes whose rows use the given filter types, written independently of the decoder."""
    h, w, ch = img.shape
    raw = img.reshape(h, w * ch).astype(int)
    out = bytearray()
    for y in range(h):
        kind = kinds[y % len(kinds)]
        out.append(kind)
        for i in range(w * ch):
            a = raw[y, i - ch] if i >= ch else 0
            b = raw[y - 1, i] if y else 0
            c = raw[y - 1, i - ch] if (y and i >= ch) else 0
            pred = [0, a, b, (a + b) // 2, _paeth(a, b, c)][kind]
            out.append((raw[y, i] - pred) % 256)

    def chunk(t, body):
        return struct.pack(">I", len(body)) + t + body + struct.pack(">I", zlib.crc32(t + body) & 0xFFFFFFFF)
    colour = {1: 0, 2: 4, 3: 2, 4: 6}[ch]
    return (PNG_SIGNATURE + chunk(b"IHDR", struct.pack(">IIBBBBB", w, h, 8, colour, 0, 0, 0))
            + chunk(b"IDAT", zlib.compress(bytes(out))) + chunk(b"IEND", b""))


@pytest.mark.parametrize("channels", [1, 2, 3, 4])
def test_every_filter_type_decodes(channels):
    rng = np.random.default_rng(channels)
    img = rng.integers(0, 256, size=(7, 5, channels), dtype=np.uint8)
    assert np.array_equal(decode_png(filtered_png(img, [0, 1, 2, 3, 4])), img)
    assert np.array_equal(decode_png(encode_png(img)), img)


@pytest.mark.parametrize("channels,kinds", [(1, [4]), (3, [3]), (2, [0, 1, 2, 3, 4]), (4, [2, 4, 1, 3])])
def test_large_images_decode_by_diagonal_sweep(channels, kinds):
    from xrayflow.functions import png
    rng = np.random.default_rng(10 + channels)
    img = rng.integers(0, 256, size=(72, 60 + channels, channels), dtype=np.uint8)
    assert img.size >= png.SWEEP_FROM_BYTES
    assert np.array_equal(decode_png(filtered_png(img, kinds)), img)


def test_damaged_bytes_do_not_decode():
    good = encode_png(np.zeros((4, 4, 3), dtype=np.uint8))
    assert try_decode_png(good) is not None
    for bad in (b"", good[:-5], good[:40], b"<html>not found</html>", b"\xff\xd8\xff\xe0junk",
                good[:20] + bytes([good[20] ^ 1]) + good[21:]):
        assert try_decode_png(bad) is None


def test_rgb_conversion():
    grey = np.array([[[7]]], dtype=np.uint8)
    rgba = np.array([[[1, 2, 3, 4]]], dtype=np.uint8)
    assert to_rgb(grey).tolist() == [[[7, 7, 7]]]
    assert to_rgb(rgba).tolist() == [[[1, 2, 3]]]


def test_fixed_statistics():
    img = np.array([[[0, 0, 255], [255, 0, 255]], [[0, 51, 255], [255, 51, 255]]], dtype=np.uint8)
    s = imaging.image_statistics(imaging.scale_to_unit(img))
    assert s["gen_mean"] == pytest.approx(0.533333, abs=1e-6)
    assert s["gen_var"] == pytest.approx(0.222222, abs=1e-6)
    assert s["gen_stddev"] == pytest.approx(0.471405, abs=1e-6)
    assert [s["r_mean"], s["g_mean"], s["b_mean"]] == pytest.approx([0.5, 0.1, 1.0])
    assert [s["r_stddev"], s["g_stddev"], s["b_stddev"]] == pytest.approx([0.5, 0.1, 0.0])
    v = imaging.scale_to_unit(img)
    assert np.abs(v - v.mean()).mean() == pytest.approx(0.466667, abs=1e-6)


def test_fixed_normalisation():
    px = imaging.normalize_channels(np.array([[[0.0, 0.0, 1.0]]]))
    assert px.reshape(-1).tolist() == pytest.approx([-2.118062, -2.044450, 2.632871], abs=1e-6)


def test_fixed_resizes():
    row = np.array([0.0, 10.0]).reshape(1, 2, 1)
    assert imaging.resize_bilinear(row, 1, 4).reshape(-1).tolist() == [0, 5, 10, 10]
    row = np.array([0.0, 10.0, 20.0, 30.0]).reshape(1, 4, 1)
    assert imaging.resize_bilinear(row, 1, 2).reshape(-1).tolist() == [0, 20]
    assert imaging.shortest_side_size(4, 5, 2) == (2, 2)
    same = np.random.default_rng(0).random((5, 6, 3))
    assert np.allclose(imaging.resize_bilinear(same, 5, 6), same)


@pytest.fixture(scope="module")
def small_images(spark):
    """A built table of PNG files and damaged files, made up for the test."""
    rng = np.random.default_rng(5)
    rows = []
    for i, (h, w, ch) in enumerate([(12, 14, 1), (16, 13, 3), (20, 20, 4), (13, 17, 2), (12, 12, 3)]):
        img = rng.integers(0, 256, size=(h, w, ch), dtype=np.uint8)
        rows.append((f"file:/lake/xr-bone/train/XR_HAND/patient{i:07d}/study1_positive/image{i}.png",
                     filtered_png(img, [0, 1, 2, 3, 4])))
    rows.append(("file:/lake/xr-bone/train/XR_HAND/patient0000009/study1_negative/empty.png", b""))
    rows.append(("file:/lake/xr-bone/valid/XR_HAND/patient0000009/study1_negative/cut.png", rows[1][1][:60]))
    rows.append(("file:/lake/xr-bone/valid/XR_HAND/patient0000009/study1_negative/page.png", b"  <html></html>"))
    return spark.createDataFrame(rows, "path string, content binary")


def test_decode_and_crop_against_numpy(small_images):
    got = {r.path: r for r in I.decode_rgb(small_images).collect()}
    assert len(got) == 5
    for path, content in small_images.collect():
        px = try_decode_png(content)
        if px is None:
            assert path not in got
            continue
        rgb = to_rgb(px)
        assert got[path].data == rgb.reshape(-1).tolist()
    cropped = {r.path: r for r in I.center_crop(small_images, 12, 12).collect()}
    for path, content in small_images.collect():
        px = try_decode_png(content)
        if px is not None:
            rgb = to_rgb(px)
            oy, ox = (rgb.shape[0] - 12) // 2, (rgb.shape[1] - 12) // 2
            assert (cropped[path].off_y, cropped[path].off_x) == (oy, ox)
            assert cropped[path].data == rgb[oy:oy + 12, ox:ox + 12].reshape(-1).tolist()


def test_crop_that_does_not_fit_fails(small_images):
    with pytest.raises(Exception):
        I.crop(small_images, 2, 3, 30, 30).collect()


def test_flip_twice_is_identity(small_images):
    flipped = I.random_flip(small_images.withColumn("flipped", F.lit(True)))
    once = {r.path: r.data for r in flipped.collect()}
    for path, content in small_images.collect():
        px = try_decode_png(content)
        if px is not None:
            rgb = to_rgb(px)
            assert once[path] == rgb[:, ::-1].reshape(-1).tolist()
            assert np.array_equal(imaging.flip_left_right(imaging.flip_left_right(rgb)), rgb)


def test_pixel_moments_against_numpy(small_images):
    stats = I.pixel_moments(small_images.withColumn("split", F.lit("train")), 4, "split").collect()
    imgs = [imaging.resize_bilinear(imaging.scale_to_unit(to_rgb(px)), 4, 4)
            for px in (try_decode_png(c) for _, c in small_images.collect()) if px is not None]
    stack = np.stack(imgs)
    assert len(stats) == 48
    for r in stats:
        assert r.n == 5
        assert r.mean == pytest.approx(stack[:, r.y, r.x, r.c].mean(), abs=1e-9)
        assert r.stddev == pytest.approx(stack[:, r.y, r.x, r.c].std(), abs=1e-9)


@pytest.mark.parametrize("partitions", [1, 3, 8])
def test_pixel_moments_merge_across_partitions(small_images, partitions):
    images = small_images.withColumn("split", F.when(F.col("path").contains("image1"), F.lit("b"))
                                     .otherwise(F.lit("a"))).repartition(partitions)
    stats = I.pixel_moments(images, 4, "split").collect()
    decoded = [(p, try_decode_png(c)) for p, c in small_images.collect()]
    for split, members in (("a", [px for p, px in decoded if px is not None and "image1" not in p]),
                           ("b", [px for p, px in decoded if px is not None and "image1" in p])):
        stack = np.stack([imaging.resize_bilinear(imaging.scale_to_unit(to_rgb(px)), 4, 4) for px in members])
        rows = [r for r in stats if r.split == split]
        assert len(rows) == 48
        for r in rows:
            assert r.n == len(members)
            assert r.mean == pytest.approx(stack[:, r.y, r.x, r.c].mean(), abs=1e-9)
            assert r.stddev == pytest.approx(stack[:, r.y, r.x, r.c].std(), abs=1e-9)


def test_single_image_has_zero_spread(small_images):
    one = small_images.limit(1).withColumn("split", F.lit("eval"))
    assert all(r.stddev == 0.0 for r in I.pixel_moments(one, 4, "split").collect())


JOBS = [J.decode_images, J.scale_to_unit, J.channel_stats, J.image_mean_mad, J.scan_decoded_images,
        J.validate_images, J.describe_images, J.resize_images, J.resize_shortest_side, J.crop_images,
        J.center_crop, J.random_crop, J.random_flip, J.normalize_channels, J.preprocess_images,
        J.pixel_mean, J.pixel_stddev, J.write_pixel_stats, J.value_histogram, J.split_class_summary,
        J.build_folder_dataset, J.count_records, J.scan_records]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_jobs_run_on_odd_tables(spark, odd, job):
    assert job(spark, odd).count() > 0


def test_histogram_counts_every_value(spark, sf001):
    hist = J.value_histogram(spark, sf001).orderBy("bin").collect()
    assert [r.bin for r in hist] == list(range(10))
    files = spark.read.parquet(f"{sf001}/image_files.parquet").where(
        F.col("path").startswith("file:/lake/xr-bone/train/")).collect()
    values = np.concatenate([to_rgb(px).reshape(-1) / 255.0 for px in
                             (try_decode_png(r.content) for r in files) if px is not None])
    want = np.bincount(np.minimum((values * 10).astype(int), 9), minlength=10)
    assert [r["count"] for r in hist] == want.tolist()


def test_folder_rows_match_scan_and_counts(spark, sf001, tmp_path):
    rows = J.build_folder_dataset(spark, sf001, output=str(tmp_path / "b"))
    counts = {r.split: r.n for r in J.count_records(spark, sf001).collect()}
    assert counts == {r.split: r["count"] for r in rows.groupBy("split").count().collect()}
    scanned = J.scan_records(spark, sf001)
    files = spark.read.parquet(f"{sf001}/image_files.parquet")
    want = rows.where(F.col("split") == "train").join(files, "path").select("content", "label_id")
    assert sorted(map(tuple, scanned.collect())) == sorted(map(tuple, want.collect()))


def test_random_draws_are_reproducible_and_fair(spark, sf001):
    a = {r.path: (r.off_y, r.off_x) for r in J.random_crop(spark, sf001).collect()}
    b = {r.path: (r.off_y, r.off_x) for r in J.random_crop(spark, sf001).collect()}
    assert a == b
    flips = [r.flipped for r in J.random_flip(spark, sf001).collect()]
    assert 0.3 < sum(flips) / len(flips) < 0.7


def test_requested_shard_count_is_honoured(spark, sf001, tmp_path):
    import os
    from xrayflow.sources.record_source import read_records
    out = str(tmp_path / "sharded")
    rows = J.build_folder_dataset(spark, sf001, output=out, shards=3)
    names = sorted(f for f in os.listdir(os.path.join(out, "records")) if f.endswith(".tfrecord"))
    assert names == sorted(f"bone_{s}_{i:05d}-of-00003.tfrecord" for s in ("train", "eval") for i in range(3))
    back = read_records(spark, os.path.join(out, "records", "bone_*.tfrecord"), "`image/class/id` long")
    assert back.count() == rows.count()
    stats = read_records(spark, os.path.join(out, "stats", "*.tfrecord"), "`image/stats/gen_mean` float")
    assert stats.count() == rows.count()


@pytest.mark.parametrize("limit", [0, 1_000_000])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_score_coverage_against_brute_force(spark, request, monkeypatch, folder, limit):
    import duckdb
    tables = request.getfixturevalue(folder)
    monkeypatch.setattr(J, "MAX_BROADCAST_PATHS", limit)
    got = {r.run_id: (r.n_scores, r.n_images, r.n_missing, r.n_broken) for r in J.score_coverage(spark, tables).collect()}
    con = duckdb.connect()
    files = dict(con.execute(f"SELECT path, content FROM '{tables}/image_files.parquet'").fetchall())
    pairs = con.execute(f"SELECT DISTINCT run_id, image_path FROM '{tables}/class_logits.parquet'").fetchall()
    n_scores = dict(con.execute(f"SELECT run_id, count(DISTINCT score_id) FROM '{tables}/class_logits.parquet' "
                                "GROUP BY run_id").fetchall())
    want = {}
    for run, n in n_scores.items():
        paths = [p for r, p in pairs if r == run]
        missing = sum(1 for p in paths if p not in files)
        broken = sum(1 for p in paths if p in files and try_decode_png(files[p]) is None)
        want[run] = (n, len(paths), missing, broken)
    assert got == want


def test_folder_records_same_with_and_without_broadcast(spark, odd, tmp_path, monkeypatch):
    from xrayflow.sources.record_source import read_records
    schema = "`image/encoded` binary, `image/class/id` long, _file string"
    out = {}
    for limit in (0, 1_000_000):
        monkeypatch.setattr(J, "MAX_BROADCAST_PATHS", limit)
        folder = str(tmp_path / f"limit{limit}")
        J.build_folder_dataset(spark, odd, output=folder)
        out[limit] = sorted((r._file, r["image/class/id"], bytes(r["image/encoded"]))
                            for r in read_records(spark, f"{folder}/records/*.tfrecord", schema).collect())
    assert out[0] == out[1_000_000] and len(out[0]) > 0


def stored_images(spark, folder):
    files = {r.path: bytes(r.content) for r in spark.read.parquet(f"{folder}/image_files.parquet").select("path", "content").collect()}
    return files, {path: px for path, content in files.items() if (px := try_decode_png(content)) is not None}


def test_checks_and_statistics_against_numpy(spark, odd, tmp_path):
    files, images = stored_images(spark, odd)
    pngs = {path for path in files if path.endswith(".png")}
    shape = lambda px: px.shape if px.ndim == 3 else (*px.shape, 1)
    scanned = {r.path: (r.height, r.width, r.channels, r.decoded) for r in J.scan_decoded_images(spark, odd).collect()}
    assert scanned == {p: (*shape(images[p]), True) if p in images else (-1, -1, -1, False) for p in pngs}

    def reason(path):
        if not files[path]:
            return "empty"
        return "undecodable" if path not in images else "too_small" if min(images[path].shape[:2]) < 16 else None

    checked = J.validate_images(spark, odd, output=str(tmp_path / "v"))
    assert {r.path: (r.valid, r.reason) for r in checked.collect()} == {p: (reason(p) is None, reason(p)) for p in pngs}
    rejects = {r.path: r.reason for r in spark.read.parquet(str(tmp_path / "v" / "rejects")).collect()}
    assert rejects == {p: reason(p) for p in pngs if reason(p)} and len(set(rejects.values())) > 1

    for r in J.channel_stats(spark, odd).collect():
        values = images[r.path].reshape(*shape(images[r.path]))[:, :, r.channel] / 255
        assert r.mean == pytest.approx(values.mean()) and r.stddev == pytest.approx(values.std(), abs=1e-9)
    spread = {r.path: (r.mean, r.mad) for r in J.image_mean_mad(spark, odd).collect()}
    assert spread.keys() == images.keys()
    for path, (mean, mad) in spread.items():
        values = to_rgb(images[path]) / 255
        assert mean == pytest.approx(values.mean()) and mad == pytest.approx(abs(values - values.mean()).mean(), abs=1e-9)
    sizes = np.array([shape(px) for px in images.values()], float)
    for r in J.describe_images(spark, odd).collect():
        v = sizes[:, ("height", "width", "channels").index(r.measure)]
        assert (r["count"], r.min, r.max) == (len(v), v.min(), v.max())
        assert r.mean == pytest.approx(v.mean()) and r.stddev == pytest.approx(v.std(ddof=1))


def test_pixels_of_image_jobs_against_numpy(spark, odd):
    _, images = stored_images(spark, odd)
    scaled = {r.path: np.array(r.data) for r in J.scale_to_unit(spark, odd).collect()}
    assert scaled.keys() == images.keys()
    assert all(np.allclose(scaled[p], to_rgb(px).reshape(-1) / 255, atol=1e-7) for p, px in images.items())
    cut = J.random_crop(spark, odd).collect()
    assert len(cut) == len(images)
    for r in cut:
        box = to_rgb(images[r.path])[r.off_y:r.off_y + 12, r.off_x:r.off_x + 12]
        assert box.shape == (12, 12, 3) and list(r.data) == box.reshape(-1).tolist()
    mean, std = np.array([123.68, 116.779, 103.939]) / 255, np.array([58.393, 57.12, 57.375]) / 255
    for r in J.preprocess_images(spark, odd).collect():
        px = to_rgb(images[r.path]) / 255
        h, w = px.shape[:2]
        ys, xs = np.arange(24) * h / 24, np.arange(24) * w / 24
        y0, x0 = np.floor(ys).astype(int), np.floor(xs).astype(int)
        y1, x1, fy, fx = np.minimum(y0 + 1, h - 1), np.minimum(x0 + 1, w - 1), (ys - y0)[:, None, None], (xs - x0)[None, :, None]
        top = px[y0][:, x0] * (1 - fx) + px[y0][:, x1] * fx
        low = px[y1][:, x0] * (1 - fx) + px[y1][:, x1] * fx
        want = (top * (1 - fy) + low * fy - mean) / std
        assert np.allclose(np.array(r.data), want.reshape(-1), atol=1e-4)


def test_split_summary_averages_the_folder_rows(spark, odd):
    groups = {}
    for r in J.build_folder_dataset(spark, odd).collect():
        groups.setdefault((r.split, r.label_name), []).append((r.gen_mean, r.gen_stddev if "gen_stddev" in r else r.gen_var ** 0.5))
    got = {(r.split, r.label_name): (r.n, r.avg_mean, r.avg_stddev) for r in J.split_class_summary(spark, odd).collect()}
    assert got.keys() == groups.keys()
    for key, rows in groups.items():
        assert got[key] == pytest.approx((len(rows), *np.mean(rows, axis=0)))
