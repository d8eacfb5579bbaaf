import hashlib
from collections import defaultdict

import numpy as np

from oracle import assert_same_rows
from xrayflow.operators.files import byte_format
from xrayflow.functions.png import encode_png
from xrayflow.plans import chest as C
from xrayflow.plans import image_jobs as J

BONE = "file:/lake/xr-bone/"
CHEST = "file:/lake/xr-chest/images/"


def _write_files(spark, folder, rows):
    spark.createDataFrame(rows, "path string, modified_at timestamp, length long, content binary") \
        .write.parquet(f"{folder}/image_files.parquet")


def test_content_duplicates_against_brute_force(spark, tmp_path):
    a = encode_png(np.full((3, 4, 1), 7, dtype=np.uint8))
    b = encode_png(np.full((2, 2, 3), 9, dtype=np.uint8))
    page = b"  <html>not found</html>"
    # Made-up listing: a copy across train and eval, a copy within one split, a bone/chest
    # copy, empty and missing contents, and a unique file.
    rows = [(f"{BONE}train/XR_HAND/patient0000001/study1_positive/image1.png", None, len(a), a),
            (f"{BONE}valid/XR_HAND/patient0000002/study1_negative/image1.png", None, len(a), a),
            (f"{BONE}train/XR_WRIST/patient0000003/study1_negative/image1.png", None, len(b), b),
            (f"{BONE}train/XR_WRIST/patient0000003/study1_negative/image 2.png", None, len(b), b),
            (f"{CHEST}00000001_000.png", None, len(b), b),
            (f"{BONE}train/XR_HAND/patient0000004/study1_positive/image1.png", None, len(page), page),
            (f"{CHEST}00000002_000.png", None, len(page), page),
            (f"{BONE}train/XR_HAND/patient0000005/study1_positive/empty.png", None, 0, b""),
            (f"{BONE}train/XR_HAND/patient0000006/study1_positive/empty.png", None, 0, b""),
            (f"{CHEST}00000003_000.png", None, None, None),
            (f"{CHEST}00000004_000.png", None, 5, b"\x00\x01\x02\x03\x04")]
    folder = str(tmp_path)
    _write_files(spark, folder, rows)
    got = {r.path: r for r in J.image_content_duplicates(spark, folder, output=f"{folder}/out").collect()}

    groups = defaultdict(list)
    for path, _, _, content in rows:
        if content:
            groups[hashlib.sha256(content).hexdigest()].append(path)
    want = {}
    for digest, paths in groups.items():
        if len(paths) > 1:
            splits = {("eval" if "/valid/" in p else "train") for p in paths if p.startswith(BONE)}
            for p in paths:
                want[p] = (digest, len(paths), len(splits))
    assert {p: (r.content_hash, r.n_copies, r.n_splits) for p, r in got.items()} == want
    assert got[rows[1][0]].split == "eval" and got[rows[4][0]].collection == "chest"
    assert got[rows[6][0]].format == "html" and got[rows[0][0]].format == "png"


def test_content_duplicates_match_sql(spark, sf001):
    assert_same_rows(J.image_content_duplicates(spark, sf001), J.IMAGE_CONTENT_DUPLICATES_SQL, sf001)


def test_size_check_reads_png_headers(spark, tmp_path):
    wide = encode_png(np.zeros((20, 30, 1), dtype=np.uint8))
    square = encode_png(np.zeros((25, 25, 3), dtype=np.uint8))
    # Made-up manifest rows and files: agreeing and disagreeing aspects, a file that is not
    # a PNG, a missing recorded width and a manifest row without a stored file.
    _write_files(spark, str(tmp_path), [(f"{CHEST}a.png", None, len(wide), wide),
                                         (f"{CHEST}b.png", None, len(square), square),
                                         (f"{CHEST}c.png", None, 4, b"junk"),
                                         (f"{CHEST}d.png", None, len(wide), wide)])
    spark.createDataFrame(
        [("a.png", 3000, 2000), ("a.png", 3000, 2000), ("b.png", 3000, 2000), ("c.png", 100, 100),
         ("d.png", None, 2000), ("e.png", 10, 10)],
        "image_index string, orig_width long, orig_height long").write.parquet(f"{tmp_path}/finding_manifest.parquet")
    got = {r.image_index: r for r in C.manifest_image_size_check(spark, str(tmp_path)).collect()}
    assert set(got) == {"a.png", "b.png", "c.png", "d.png"}
    assert (got["a.png"].stored_width, got["a.png"].stored_height, got["a.png"].aspect_agrees) == (30, 20, True)
    assert (got["b.png"].stored_width, got["b.png"].aspect_agrees) == (25, False)
    assert got["c.png"].stored_width is None and got["c.png"].aspect_agrees is None
    assert got["d.png"].aspect_agrees is None


def test_a_page_after_much_white_space_is_html(spark):
    rows = [(b" \n" * 2500 + b"<html>",), (b" " * 5000 + b"x<",), (b"",), (b"\xff\xd8\xff<",)]
    got = [r[0] for r in spark.createDataFrame(rows, "content binary").select(byte_format("content")).collect()]
    assert got == ["html", "other", "", "jpeg"]
