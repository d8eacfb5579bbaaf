"""Jobs that decode stored image bytes: checks, statistics, transforms and datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from xrayflow.functions.columns import uniform01
from xrayflow.operators import files as FL
from xrayflow.operators import images as I
from xrayflow.operators import labels as L
from xrayflow.operators import ordering as O
from xrayflow.plans.common import (BONE_ROOT, CHEST_IMAGES, CHEST_ROOT, MAX_BROADCAST_PATHS, output_folder,
                                   shard_counts, shard_file_column, shard_file_names, stage)
from xrayflow.sources.record_source import write_records
from xrayflow.tables import read_table

# Seeds of the augmentation draws; distinct from the seeds that order and split data.
CROP_SEED = 7
FLIP_SEED = 11


def _images(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "image_files").select("path", "content")


def decode_images(spark: SparkSession, tables: str) -> DataFrame:
    """Stored bytes to 3-channel RGB pixel arrays (grey copied, alpha dropped)."""
    return I.decode_rgb(_images(spark, tables))


def scale_to_unit(spark: SparkSession, tables: str) -> DataFrame:
    """Decoded RGB pixels as floats ``v / 255``."""
    return I.scale_to_unit(_images(spark, tables))


def channel_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Mean and population stddev of each stored channel of each image."""
    return I.channel_stats(_images(spark, tables))


def image_mean_mad(spark: SparkSession, tables: str) -> DataFrame:
    """Mean and mean absolute deviation of each image's RGB values in [0, 1]."""
    return I.mean_mad(_images(spark, tables))


def scan_decoded_images(spark: SparkSession, tables: str) -> DataFrame:
    """Every ``.png`` path with its stored height, width and channels, or -1s if it doesn't decode."""
    files = _images(spark, tables).where(F.col("path").endswith(".png"))
    return I.probe(files).drop("empty")


def validate_images(spark: SparkSession, tables: str, min_side: int = 16, output: str | None = None) -> DataFrame:
    """Pre-training check of each ``.png`` file with a reason per failure; rejects are written."""
    out = output_folder(spark, output, "validate_images")
    probed = I.probe(_images(spark, tables).where(F.col("path").endswith(".png")))
    reason = (F.when(F.col("empty"), F.lit("empty"))
              .when(~F.col("decoded"), F.lit("undecodable"))
              .when((F.col("height") < min_side) | (F.col("width") < min_side), F.lit("too_small")))
    checked = stage(probed.select("path",
                                  F.when(F.col("decoded"), F.col("height")).alias("height"),
                                  F.when(F.col("decoded"), F.col("width")).alias("width"),
                                  reason.isNull().alias("valid"), reason.alias("reason")), f"{out}/checked")
    checked.where(~F.col("valid")).write.mode("overwrite").parquet(f"{out}/rejects")
    return checked


def describe_images(spark: SparkSession, tables: str) -> DataFrame:
    """Count, mean, sample stddev, min and max of height, width and channels of decodable images."""
    dims = I.probe(_images(spark, tables)).where(F.col("decoded"))
    measures = F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("v"))
                                   for m in ("height", "width", "channels")]))
    return (dims.select(measures.alias("m")).select("m.measure", "m.v")
            .groupBy("measure")
            .agg(F.count("v").alias("count"), F.avg("v").alias("mean"), F.stddev_samp("v").alias("stddev"),
                 F.min("v").alias("min"), F.max("v").alias("max")))


def resize_images(spark: SparkSession, tables: str, size: int = 24) -> DataFrame:
    """Bilinear resize of every decodable image to ``size x size``."""
    return I.resize(_images(spark, tables), size, size)


def resize_shortest_side(spark: SparkSession, tables: str, side: int = 16) -> DataFrame:
    """Aspect-preserving resize so that the shorter side is ``side``."""
    return I.resize_shortest_side(_images(spark, tables), side)


def crop_images(spark: SparkSession, tables: str) -> DataFrame:
    """The 9 x 9 box at row 2, column 3 of every decodable image."""
    return I.crop(_images(spark, tables), 2, 3, 9, 9)


def center_crop(spark: SparkSession, tables: str, size: int = 12) -> DataFrame:
    """The central ``size x size`` box of every decodable image."""
    return I.center_crop(_images(spark, tables), size, size)


def random_crop(spark: SparkSession, tables: str, size: int = 12, seed: int = CROP_SEED) -> DataFrame:
    """A ``size x size`` box at a seeded offset drawn from the seed and the path only."""
    files = _images(spark, tables).select("path", "content",
                                          uniform01(seed, F.lit("crop_y"), "path").alias("u_y"),
                                          uniform01(seed, F.lit("crop_x"), "path").alias("u_x"))
    return I.random_crop(files, size, size)


def random_flip(spark: SparkSession, tables: str, seed: int = FLIP_SEED) -> DataFrame:
    """A left-right mirror with probability 1/2, decided from the seed and the path."""
    files = _images(spark, tables).select("path", "content", O.coin(seed, "path", "flip").alias("flipped"))
    return I.random_flip(files)


def normalize_channels(spark: SparkSession, tables: str) -> DataFrame:
    """Per-channel standardisation with the fixed dataset means and stddevs."""
    return I.normalize(_images(spark, tables))


def preprocess_images(spark: SparkSession, tables: str, size: int = 24) -> DataFrame:
    """Evaluation preprocessing: resize to ``size x size``, then standardise channels."""
    return I.preprocess_eval(_images(spark, tables), size, size)


def _bone_pngs(spark, tables, root=BONE_ROOT) -> DataFrame:
    parts = FL.bone_parts(root)
    return (read_table(spark, tables, "image_files").where(F.col("path").startswith(root))
            .select("path", "content", FL.eval_split(parts["split_folder"]).alias("split"))
            .where(F.col("split").isNotNull()))


def pixel_mean(spark: SparkSession, tables: str, size: int = 16) -> DataFrame:
    """The mean image of each bone split after resizing to ``size x size``, with the image count."""
    return I.pixel_moments(_bone_pngs(spark, tables), size, "split").select("split", "y", "x", "c", "mean", "n")


def pixel_stddev(spark: SparkSession, tables: str, size: int = 16) -> DataFrame:
    """Population stddev of each resized pixel across each bone split."""
    return I.pixel_moments(_bone_pngs(spark, tables), size, "split").select("split", "y", "x", "c", "stddev", "n")


def write_pixel_stats(spark: SparkSession, tables: str, size: int = 32, output: str | None = None) -> DataFrame:
    """Mean and stddev image of the chest images resized to ``size x size``, stored as a table."""
    out = output_folder(spark, output, "pixel_stats")
    chest = (read_table(spark, tables, "image_files").where(F.col("path").startswith(CHEST_IMAGES))
             .select(F.lit("chest").alias("set"), "content"))
    stats = I.pixel_moments(chest, size, "set").select("y", "x", "c", "mean", "stddev", "n")
    return stage(stats, f"{out}/pixel_stats")


# Ten equal bins over [0, 1]; the value 1.0 joins the last bin.
HISTOGRAM_BINS = 10


def value_histogram(spark: SparkSession, tables: str, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Distribution of scaled pixel values of the bone training images in equal bins.

    Each task counts its values per bin with NumPy and ships one count vector; Spark adds
    them per bin, so no row per pixel is ever materialised.
    """
    import numpy as np

    from xrayflow.functions.arrow_stage import map_partitions
    from xrayflow.functions.png import to_rgb, try_decode_png

    files = read_table(spark, tables, "image_files").where(F.col("path").startswith(BONE_ROOT + "train/"))

    def fold(rows):
        counts = np.zeros(bins, dtype=np.int64)
        for row in rows:
            px = try_decode_png(row["content"])
            if px is None:
                continue
            v = to_rgb(px).astype(np.float64).reshape(-1) / 255.0
            idx = np.minimum(np.floor(v * bins).astype(np.int64), bins - 1)
            counts += np.bincount(idx, minlength=bins)
        for b in range(bins):
            yield {"bin": b, "count": int(counts[b])}

    partial = map_partitions(files.select("content"), fold, "bin int, count bigint")
    every_bin = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    totals = partial.groupBy("bin").agg(F.sum("count").alias("count"))
    return (every_bin.join(totals, "bin", "left")
            .select("bin", (F.col("bin") / bins).alias("lower"), ((F.col("bin") + 1) / bins).alias("upper"),
                    F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count")))


# ----- binary-labelled dataset with statistics ---------------------------------------------------

FOLDER_COLUMNS = ["path", "split", "label_name", "label_id", "height", "width", "gen_mean", "gen_var",
                  "gen_stddev", "r_mean", "r_stddev", "g_mean", "g_stddev", "b_mean", "b_stddev"]


def folder_labels(files: DataFrame, dictionary: DataFrame, root: str = BONE_ROOT) -> DataFrame:
    """Bone files with split, binary label name and id, and a rejection reason."""
    binary = L.scheme_entries(dictionary, "binary")
    parts = FL.bone_parts(root)
    split = FL.eval_split(parts["split_folder"])
    label_id = L.id_of(parts["label_name"], binary)
    reason = F.when(split.isNull(), F.lit("unknown_split")).when(label_id.isNull(), F.lit("unknown_label"))
    return (files.where(F.col("path").startswith(root))
            .select("path", "length", "content", split.alias("split"), parts["label_name"].alias("label_name"),
                    label_id.alias("label_id"), reason.alias("reason")))


def build_folder_dataset(spark: SparkSession, tables: str, output: str | None = None, name: str = "bone",
                         shards="auto") -> DataFrame:
    """Binary-labelled train and eval records with eight statistics per image.

    Writes ``records`` (encoded bytes and label id; ``shards`` files per split, or about
    one per 256 MB or 20,000 images with ``"auto"``; one shard keeps the unsharded name),
    ``stats/{name}_{split}_stats[_{shard}-of-{n}].tfrecord`` (one statistics record per
    image, sharded like the images), ``rejects``
    (path and reason) and ``rows``; returns the rows.
    """
    out = output_folder(spark, output, "folder_dataset")
    labelled = folder_labels(read_table(spark, tables, "image_files"), read_table(spark, tables, "label_dictionary"))
    known = labelled.where(F.col("reason").isNull())
    stats = I.image_statistics(known, keep=("path", "split", "label_name", "label_id"),
                               keep_schema="path string, split string, label_name string, label_id bigint")
    rows = stage(stats.select(*FOLDER_COLUMNS), f"{out}/rows")
    decodable = rows.select("path")
    rejects = (labelled.select("path", "reason").join(decodable, "path", "left_anti")
               .select("path", F.coalesce(F.col("reason"), F.lit("undecodable")).alias("reason")))
    rejects.write.mode("overwrite").parquet(f"{out}/rejects")
    # Undecodable files are few: found on narrow path columns and, up to a checked count,
    # broadcast, so the image bytes are not shuffled to drop them before the record write.
    undecodable = known.select("path").join(decodable, "path", "left_anti")
    if undecodable.limit(MAX_BROADCAST_PATHS + 1).count() <= MAX_BROADCAST_PATHS:
        accepted = known.join(F.broadcast(undecodable), "path", "left_anti")
    else:
        accepted = known.join(decodable, "path", "left_semi")
    counts = shard_counts(accepted, ["train", "eval"], shards)
    write_records(accepted.select(shard_file_column(name, counts).alias("_file"),
                                  F.col("content").alias("image/encoded"),
                                  F.col("label_id").alias("image/class/id"), "path"),
                  f"{out}/records", expected_files=shard_file_names(name, counts), order_by=["path"])
    # The statistics file keeps the historical feature names; gen_stddev holds the variance.
    stat_features = rows.select(
        F.regexp_replace(shard_file_column(name, counts), f"^({name}_(?:train|eval))", "$1_stats").alias("_file"),
        F.col("label_name").alias("image/class/str"), F.col("label_id").alias("image/class/label"),
        F.col("gen_mean").cast("float").alias("image/stats/gen_mean"),
        F.col("gen_var").cast("float").alias("image/stats/gen_stddev"),
        *[F.col(f"{c}_{m}").cast("float").alias(f"image/stats/{c}_{m}") for c in "rgb" for m in ("mean", "stddev")],
        "path")
    stat_files = [f.replace(f"{name}_train", f"{name}_train_stats", 1).replace(f"{name}_eval", f"{name}_eval_stats", 1)
                  for f in shard_file_names(name, counts)]
    write_records(stat_features, f"{out}/stats", expected_files=stat_files, order_by=["path"])
    return rows


def split_class_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Images per split and binary class with their average intensity and average spread."""
    labelled = folder_labels(read_table(spark, tables, "image_files"), read_table(spark, tables, "label_dictionary"))
    stats = I.image_statistics(labelled.where(F.col("reason").isNull()), keep=("path", "split", "label_name"),
                               keep_schema="path string, split string, label_name string")
    return (stats.groupBy("split", "label_name")
            .agg(F.count(F.lit(1)).alias("n"), F.avg("gen_mean").alias("avg_mean"),
                 F.avg("gen_stddev").alias("avg_stddev")))


def count_records(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Records per split in the record files written by :func:`build_folder_dataset`."""
    from xrayflow.sources.record_source import read_records
    out = output_folder(spark, output, "count_records")
    build_folder_dataset(spark, tables, output=out)
    records = read_records(spark, f"{out}/records/*.tfrecord", "_file string")
    split = F.regexp_extract(F.col("_file"), r"_(train|eval)(?:_\d{5}-of-\d{5})?\.tfrecord$", 1)
    return records.groupBy(split.alias("split")).agg(F.count(F.lit(1)).alias("n"))


def scan_records(spark: SparkSession, tables: str, phase: str = "train", output: str | None = None,
                 name: str = "bone") -> DataFrame:
    """Single-label records of one split read back as encoded bytes and class id."""
    from xrayflow.sources.record_source import read_records
    if phase not in ("train", "eval"):
        raise ValueError("phase must be train or eval")
    out = output_folder(spark, output, "scan_records")
    build_folder_dataset(spark, tables, output=out, name=name)
    records = read_records(spark, f"{out}/records/{name}_{phase}*.tfrecord",
                           "`image/encoded` binary, `image/class/id` long")
    return records.select(F.col("`image/encoded`").alias("encoded"), F.col("`image/class/id`").alias("class_id"))


def score_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """Per run: scores, scored images, and scored images whose file is missing or broken.

    Scores are reduced to distinct ``(run, image)`` pairs before the join, so an image
    scored very often meets the file table once per run. The file side decodes each file
    once to test it; when the distinct scored paths fit ``MAX_BROADCAST_PATHS`` (counted
    with a bounded job), they are broadcast first so that unscored files are not decoded.
    """
    scores = read_table(spark, tables, "class_logits").select("score_id", "run_id", "image_path")
    per_run = scores.groupBy("run_id").agg(F.count_distinct("score_id").alias("n_scores"))
    pairs = scores.select("run_id", "image_path").distinct()
    files = _images(spark, tables)
    scored = scores.select(F.col("image_path").alias("path")).where(F.col("path").isNotNull()).distinct()
    if scored.limit(MAX_BROADCAST_PATHS + 1).count() <= MAX_BROADCAST_PATHS:
        files = files.join(F.broadcast(scored), "path", "left_semi")
    probed = I.probe(files).select(F.col("path").alias("image_path"), "decoded")
    status = (pairs.join(probed, "image_path", "left")
              .groupBy("run_id")
              .agg(F.count(F.lit(1)).alias("n_images"),
                   F.count_if(F.col("decoded").isNull()).alias("n_missing"),
                   F.count_if(~F.col("decoded")).alias("n_broken")))
    return per_run.join(status, "run_id").select("run_id", "n_scores", "n_images", "n_missing", "n_broken")


def image_content_duplicates(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Every non-empty stored file whose exact bytes are also stored under another path.

    Copies leak between train and eval and count twice in any per-file statistic. Each file
    is hashed once (SHA-256, in the JVM) into a narrow staged table; copies are counted per
    hash with map-side combining, so a hash held by a large share of the files never lands
    whole in one task, and the (usually small) table of repeated hashes is joined back.
    Columns: content_hash, path, collection (bone, chest or null), split (bone files),
    format (of the leading bytes), length, n_copies, n_splits (distinct splits among the
    copies).
    """
    out = output_folder(spark, output, "content_duplicates")
    files = read_table(spark, tables, "image_files").select("path", "content")
    parts = FL.bone_parts(BONE_ROOT)
    is_bone = F.col("path").startswith(BONE_ROOT)
    collection = F.when(is_bone, F.lit("bone")).when(F.col("path").startswith(CHEST_ROOT), F.lit("chest"))
    hashed = stage(files.where(F.length("content") > 0)
                   .select(F.sha2(F.col("content"), 256).alias("content_hash"), "path", collection.alias("collection"),
                           F.when(is_bone, FL.eval_split(parts["split_folder"])).alias("split"),
                           FL.byte_format(F.col("content")).alias("format"),
                           F.length("content").cast("bigint").alias("length")),
                   f"{out}/hashed")
    repeated = (hashed.groupBy("content_hash")
                .agg(F.count(F.lit(1)).alias("n_copies"), F.count_distinct("split").alias("n_splits"))
                .where(F.col("n_copies") > 1))
    return hashed.join(repeated, "content_hash").select(
        "content_hash", "path", "collection", "split", "format", "length", "n_copies", "n_splits")


IMAGE_CONTENT_DUPLICATES_SQL = """
WITH h AS (
  SELECT sha256(content) AS content_hash, path,
         CASE WHEN starts_with(path, 'file:/lake/xr-bone/') THEN 'bone'
              WHEN starts_with(path, 'file:/lake/xr-chest/') THEN 'chest' END AS collection,
         CASE WHEN starts_with(path, 'file:/lake/xr-bone/') AND len(string_split(substr(path, 20), '/')) > 1
              THEN CASE string_split(substr(path, 20), '/')[1] WHEN 'train' THEN 'train' WHEN 'valid' THEN 'eval' END
         END AS split,
         CASE WHEN content[1:8] = '\\x89PNG\\x0D\\x0A\\x1A\\x0A'::BLOB THEN 'png'
              WHEN content[1:3] = '\\xFF\\xD8\\xFF'::BLOB THEN 'jpeg'
              WHEN regexp_matches(hex(content), '^(?:20|09|0A|0B|0C|0D)*3C') THEN 'html'
              ELSE 'other' END AS format,
         octet_length(content)::BIGINT AS length
  FROM image_files WHERE octet_length(content) > 0),
g AS (SELECT content_hash, count(*)::BIGINT AS n_copies, count(DISTINCT split)::BIGINT AS n_splits
      FROM h GROUP BY content_hash HAVING count(*) > 1)
SELECT h.content_hash, h.path, h.collection, h.split, h.format, h.length, g.n_copies, g.n_splits
FROM h JOIN g USING (content_hash)
"""
