"""Scoring and feeding jobs around a classifier: overlays, batch scoring and the training feed."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from xrayflow.functions import colormap, imaging
from xrayflow.functions.arrow_stage import map_rows
from xrayflow.functions.columns import softmax
from xrayflow.functions.png import encode_png, to_rgb, try_decode_png
from xrayflow.operators import features as FT
from xrayflow.operators import images as I
from xrayflow.operators import labels as L
from xrayflow.operators import ordering as O
from xrayflow.plans.bone_tree import composite_labels
from xrayflow.plans.common import output_folder, stage
from xrayflow.session import new_work_dir, ship_package
from xrayflow.sources.record_source import read_records
from xrayflow.tables import read_table

# The classifier's input size.
INPUT_SIZE = 24


def overlay_heatmaps(spark: SparkSession, tables: str) -> DataFrame:
    """Each activation map resized to its image, coloured with jet and blended onto it.

    Maps are joined to their image bytes by path; the decode, resize, colouring and PNG
    encoding of the overlay happen in one Python stage per partition. Maps without a
    defined activation map (maximum 0) and images that don't decode give no overlay.
    """
    cams = FT.activation_maps(read_table(spark, tables, "feature_maps"), read_table(spark, tables, "cam_weights"))
    files = read_table(spark, tables, "image_files").select(F.col("path").alias("image_path"), "content")
    joined = cams.join(files, "image_path")

    def kernel(row):
        px = try_decode_png(row["content"])
        if px is None or row["cam"] is None:
            return
        rgb = imaging.scale_to_unit(to_rgb(px))
        cam = np.asarray(row["cam"], dtype=np.float64).reshape(row["map_h"], row["map_w"])
        blended = colormap.overlay(rgb, cam)
        yield {"map_id": row["map_id"], "image_path": row["image_path"], "height": rgb.shape[0],
               "width": rgb.shape[1], "overlay": encode_png(np.rint(blended * 255).astype(np.uint8))}

    return map_rows(joined.select("map_id", "image_path", F.col("height").alias("map_h"),
                                  F.col("width").alias("map_w"), "cam", "content"), kernel,
                    "map_id long, image_path string, height int, width int, overlay binary")


def preprocess_column(df: DataFrame, size: int = INPUT_SIZE, keep=("path",), keep_schema="path string") -> DataFrame:
    """Evaluation preprocessing of encoded ``content`` into a ``data`` array (height x width x 3)."""
    def kernel(row):
        px = try_decode_png(row["content"])
        if px is None:
            return
        small = imaging.resize_bilinear(imaging.scale_to_unit(to_rgb(px)), size, size)
        out = {k: row[k] for k in keep}
        out["data"] = imaging.normalize_channels(small).reshape(-1).astype(np.float32)
        yield out
    return map_rows(df.select(*keep, "content"), kernel, f"{keep_schema}, data array<float>")


def score_images(images: DataFrame, make_predict_fn: Callable, names: list[tuple[int, str]], k: int = 2,
                 size: int = INPUT_SIZE, batch_size: int = 64) -> DataFrame:
    """Top-``k`` named classes of each decodable image under a user-supplied classifier.

    ``make_predict_fn`` returns a function from a float array ``(n, size * size * 3)`` to
    logits ``(n, classes)``; Spark calls it once per Python worker and feeds it Arrow
    batches of ``batch_size`` preprocessed images.
    """
    ship_package(images.sparkSession)
    predict = predict_batch_udf(make_predict_fn, return_type=ArrayType(FloatType()), batch_size=batch_size,
                                input_tensor_shapes=[[size * size * 3]])
    scored = preprocess_column(images, size).select("path", predict(F.col("data")).alias("logits"))
    probs = scored.select("path", softmax(F.col("logits")).alias("p"))
    ranked = F.slice(F.array_sort(F.transform("p", lambda p, i: F.struct((-p).alias("neg"), i.alias("id")))), 1, k)
    out = probs.select("path", F.posexplode(ranked).alias("pos", "e"))
    return out.select("path", (F.col("pos") + 1).cast("int").alias("rank"),
                      F.col("e.id").cast("bigint").alias("class_id"),
                      L.name_of(F.col("e.id"), names).alias("class_name"), (-F.col("e.neg")).alias("prob"))


def nearest_mean_classifier(centroids: np.ndarray, temperature: float = 1.0) -> Callable:
    """A classifier factory scoring ``-||x - centroid_c||^2 / (temperature * dims)`` per class. A class whose
    centroid is not a number has probability 0."""
    def make():
        absent = np.isnan(centroids).any(axis=1)
        c = np.where(absent[:, None], 0, centroids).astype(np.float32)
        c_sq = (c * c).sum(axis=1)

        def predict(x: np.ndarray) -> np.ndarray:
            d = (x * x).sum(axis=1)[:, None] - 2.0 * x @ c.T + c_sq[None, :]
            return np.where(absent, np.float32(-1e30), -d / (temperature * c.shape[1])).astype(np.float32)
        return predict
    return make


def class_centroids(spark: SparkSession, tables: str, size: int = INPUT_SIZE) -> np.ndarray:
    """Mean preprocessed training image of each of the 14 body-part classes.

    Class means come from the per-pixel moments job; only 14 vectors of ``size*size*3``
    values reach the driver, as Arrow columns. A class with no training image gets NaNs.
    """
    dictionary = read_table(spark, tables, "label_dictionary")
    entries = L.scheme_entries(dictionary, "body_part")
    labelled = composite_labels(read_table(spark, tables, "image_files"), dictionary)
    train = labelled.where(F.col("reason").isNull() & (F.col("split") == "train")).select(
        F.col("class_id").cast("string").alias("cls"), "content")
    moments = I.pixel_moments(train, size, "cls").select(F.col("cls").cast("int").alias("cls"), "y", "x", "c", "mean")
    table = moments.toArrow()
    out = np.full((len(entries), size, size, 3), np.nan)
    index = tuple(table.column(name).to_numpy() for name in ("cls", "y", "x", "c"))
    out[index] = table.column("mean").to_numpy()
    return imaging.normalize_channels(out.reshape(-1, size, size, 3)).reshape(len(entries), -1)


def score_images_job(spark: SparkSession, tables: str) -> DataFrame:
    """Score every stored image with a nearest-class-mean classifier built from the training images."""
    entries = L.scheme_entries(read_table(spark, tables, "label_dictionary"), "body_part")
    model = nearest_mean_classifier(class_centroids(spark, tables))
    return score_images(read_table(spark, tables, "image_files").select("path", "content"), model, entries)


# Seed of the per-epoch shuffle and of the flip draws of the training feed.
FEED_SEED = 3


def training_feed(records: DataFrame, epochs: int, batch_size: int, training: bool, size: int = INPUT_SIZE,
                  seed=FEED_SEED, label: str = "class_id", label_type: str = "long", keys: DataFrame | None = None) -> DataFrame:
    """Records ``(key, encoded)`` with a ``label`` column of ``label_type``, shuffled per epoch, repeated, preprocessed and batched.

    The per-epoch orders are computed on keys alone: on ``keys (key)`` if given, which must be those of
    ``records``, else on a stored copy. The encoded bytes are joined to them once at the end, so they cross
    the network and are decoded once whatever the number of epochs, and decoded pixels never cross it. Positions run across epochs (``epoch * n + pos``), so, as with
    a repeat-then-batch pipeline, a batch may span two epochs; the last batch may be short.
    Training adds a seeded left-right flip, told by ``flipped``.
    """
    if keys is None:
        keys = stage(records.select("key"), f"{new_work_dir(records.sparkSession, 'feed')}/keys")
    ordered = O.repeat_epochs(keys, "key", seed, epochs)
    ordered = ordered.withColumn("step", F.col("epoch") * F.col("group_size") + F.col("pos"))
    ordered = ordered.withColumn("batch_id", O.batch_of(F.col("step"), batch_size))
    flip = O.coin(seed, F.concat_ws(":", "key", F.col("epoch").cast("string")), "flip") if training else F.lit(False)
    ordered = ordered.withColumn("flip", flip)

    def kernel(row):
        px = try_decode_png(row["content"])
        if px is None:
            return
        small = imaging.resize_bilinear(imaging.scale_to_unit(to_rgb(px)), size, size)
        for place in row["places"]:
            pixels = imaging.flip_left_right(small) if place["flipped"] else small
            yield {"key": row["key"], label: row[label], **place, "data": imaging.normalize_channels(pixels).reshape(-1).astype(np.float32)}

    # One row per record, so that each is decoded once for all epochs.
    places = ordered.groupBy("key").agg(F.collect_list(F.struct("epoch", "step", "batch_id", F.col("flip").alias("flipped"))).alias("places"))
    with_bytes = places.join(records.select("key", label, F.col("encoded").alias("content")), "key")
    return map_rows(with_bytes.select("key", "places", label, "content"), kernel,
                    f"key string, epoch int, step long, batch_id long, {label} {label_type}, flipped boolean, data array<float>")


def training_feed_job(spark: SparkSession, tables: str, epochs: int = 2, batch_size: int = 16,
                      output: str | None = None) -> DataFrame:
    """Build the bone records, then feed the train split for ``epochs`` epochs in batches of 16."""
    from xrayflow.plans.image_jobs import build_folder_dataset
    out = output_folder(spark, output, "training_feed")
    build_folder_dataset(spark, tables, output=out)
    pattern, key = f"{out}/records/bone_train*.tfrecord", F.concat_ws(":", "_file", F.col("_index").cast("string")).alias("key")
    records = read_records(spark, pattern, "`image/encoded` binary, `image/class/id` long, _file string, _index long")
    keyed = records.select(key, F.col("`image/encoded`").alias("encoded"), F.col("`image/class/id`").alias("class_id"))
    # Without other columns, records are counted and not decoded.
    keys = read_records(spark, pattern, "_file string, _index long").select(key)
    return training_feed(keyed, epochs, batch_size, training=True, keys=keys).drop("flipped")
